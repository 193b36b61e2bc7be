"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The vocabulary file is the JSON form of a BPE model with word ends: texts are
composed (NFC), lower-cased and split by a pattern, and every word's bytes are
merged by rank.  A word's merges wait in a priority queue over a doubly linked
list of symbols; an entry whose symbols have changed since it was queued is
skipped.  Words repeat, so each worker keeps a bounded table of encoded words.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.llm.texts import row_slices, schema_with, utf8, with_arrays
from reelframe.sources import read_table

WORD_BPE_FILE = "word_bpe_49k.json"
# Encoded words a worker keeps: this many recent ones and as many older ones.
MOST_CACHED_WORDS = 400_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself where it is printable, otherwise the next one from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordEncoder(dict):
    """Maps a word to its token ids, as little-endian unsigned 32-bit integers.

    It is built once on the driver and broadcast; a vocabulary is a few
    megabytes whatever the size of the corpus.
    """

    def __init__(self, file_text: str):
        super().__init__()
        self.file_text = file_text
        self.older: dict[str, bytes] = {}
        spec = json.loads(file_text)
        model = spec["model"]
        vocabulary = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        self.strings = {i: s for s, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings |= {i: s for s, i in self.special.items()}
        self.letters = [vocabulary.get(c) for c in byte_letters()]
        self.last_letters = [vocabulary.get(c + self.end) for c in byte_letters()]
        self.ranks, self.joined = {}, []
        for rank, (left, right) in enumerate(model["merges"]):
            self.ranks[vocabulary[left] << 32 | vocabulary[right]] = rank
            self.joined.append(vocabulary[left + right])
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split

    def __reduce__(self):
        return WordEncoder, (self.file_text,)

    def __missing__(self, chunk: str) -> bytes:
        """Encode text without white space: a word with its punctuation."""
        if len(self) >= MOST_CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        if chunk in self.older:
            self[chunk] = self.older[chunk]
            return self[chunk]
        # lower() alone would write a word's last capital sigma in its final form
        plain = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        words = self.split(plain)
        ids = self.encode_word(chunk) if words == [chunk] else b"".join(
            self.get(word) or self.encode_word(word) for word in words)
        self[chunk] = ids
        return ids

    def encode_word(self, word: str) -> bytes:
        data = word.encode()
        symbols = [self.letters[b] for b in data[:-1]] + [self.last_letters[data[-1]]]
        return array("I", merge_by_rank(symbols, self.ranks, self.joined)).tobytes()

    def encode(self, text: str) -> bytes:
        ids = []
        for part in self.parts(text) if "<|" in text else [text]:
            if part in self.special:
                ids.append(self.special[part].to_bytes(4, "little"))
            else:
                ids.extend(map(self.__getitem__, chunks(part)))
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> str:
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


def chunks(text: str) -> list[str]:
    """The text split at Unicode white space.  str.split() also splits at the
    separators U+001C to U+001F, which are not white space to the vocabulary."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.findall(r"\P{White_Space}+", text)
    return text.split()


def merge_by_rank(symbols: list[int], ranks: dict[int, int], joined: list[int]) -> list[int]:
    """Join neighbouring symbols, lowest rank first and leftmost among equals.

    ``ranks`` has the rank of a pair of ids (left << 32 | right) and
    ``joined`` the id that a rank's pair becomes.  The queue holds
    rank << 32 | position of the left symbol; ``current`` has the rank that is
    valid for a position, so an older entry is known as stale.
    """
    count = len(symbols)
    after = list(range(1, count + 1))
    before = list(range(-1, count - 1))
    current = [ranks.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
    queue = [rank << 32 | at for at, rank in enumerate(current) if rank >= 0]
    heapify(queue)
    while queue:
        entry = heappop(queue)
        rank, left = entry >> 32, entry & 0xFFFFFFFF
        if current[left] != rank:
            continue
        right = after[left]
        symbols[left] = joined[rank]
        symbols[right] = current[right] = -1
        following = after[left] = after[right]
        changed = [left] if following < count else []
        if following < count:
            before[following] = left
        else:
            current[left] = -1
        if before[left] >= 0:
            changed.append(before[left])
        for at in changed:
            rank = current[at] = ranks.get(symbols[at] << 32 | symbols[after[at]], -1)
            if rank >= 0:
                heappush(queue, rank << 32 | at)
    return [s for s in symbols if s >= 0]


def load_encoder(tokenizer: str | None = None) -> WordEncoder:
    """Read a vocabulary file; by default the word BPE file in $TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE_FILE)
    with open(path, encoding="utf-8") as file:
        return WordEncoder(file.read())


def encode_texts(docs: DataFrame, tokenizer: str | None = None, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the text's ids as little-endian unsigned 32-bit
    integers, the layout of packed training shards.

    Every row is encoded on its own, whole.  A null or empty text has no ids;
    repeated rows stay; a column already named ``token_ids`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer))

    def encode(batches):
        encoder = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text))
            for first, last in row_slices(utf8(column)[1]):
                ids = [encoder.encode(t or "") for t in column[first:last].to_pylist()]
                yield with_arrays(batch.slice(first, last - first), token_ids=pa.array(ids, pa.binary()))

    return docs.mapInArrow(encode, schema_with(docs, token_ids=T.BinaryType()))


def decode_tokens(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``: the vocabulary strings of ``token_ids``, concatenated
    with a space between tokens.  No ids or null give an empty string."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_encoder(tokenizer))

    def decode(batches):
        encoder = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("token_ids"))
            for first in range(0, batch.num_rows, 512):
                part = batch.slice(first, 512)
                texts = [encoder.decode(np.frombuffer(ids or b"", "<u4"))
                         for ids in column[first:first + 512].to_pylist()]
                yield with_arrays(part, decoded=pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, schema_with(encoded, decoded=T.StringType()))


def run_encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; the result holds counts and digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs).select("doc_id", "token_ids")
    return decode_tokens(encoded).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
