"""Language identification by unigrams of pieces, summed over segmentations.

For every language, each piece of a fixed published vocabulary has a
probability.  A word can be cut into pieces in many ways; its probability is
the sum over all of them, which a forward pass over the word's bytes computes.
Short words pass together in a matrix; for long ones only the last bytes, as
many as the longest piece has, are kept in view.
A text's likelihood is the product over its words, and the language with the
greatest posterior (languages are equally likely beforehand) is predicted.

The probabilities are fitted by expectation maximisation on a bounded sample
of labelled documents; predictions read the text alone, and read all of it.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.llm.texts import (
    FOLD_CASE,
    broadcast_if_small,
    row_slices,
    schema_with,
    span_hashes,
    utf8,
    with_arrays,
    word_parts,
    word_spans,
)
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
SAMPLE_DOCUMENTS = 400  # about as many labelled documents per language are learned from
FITTED_AT_ONCE = 20_000  # words
MOST_SHORT_BYTES = 31  # longer words are scored by themselves, and fitted in parts
RESCALED_BYTES = 16
ROUNDS = 4
UNKNOWN = "und"
SLICE_BYTES = 8 << 20

# Words are runs of ASCII letters and of bytes beyond ASCII.
IS_GAP = np.ones(256, dtype=bool)
IS_GAP[128:] = IS_GAP[ord("A"):ord("Z") + 1] = IS_GAP[ord("a"):ord("z") + 1] = False


# A piece's code is the polynomial of its bytes, each plus one, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
LENGTH_STEP = np.uint64(0xD1B54A32D192ED03)


def piece_codes(pieces: set[bytes]) -> list[np.ndarray]:
    """Sorted codes of the pieces, by length."""
    def code(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(BASE) + byte + 1) % (1 << 64)
        return value
    return [np.array(sorted(code(p) for p in pieces if len(p) == n), dtype=np.uint64)
            for n in range(1, max(map(len, pieces)) + 1)]


def load_pieces(path: str | None = None) -> list[np.ndarray]:
    """Codes of the vocabulary's pieces that can be part of a word with a
    space before it.  All single bytes are pieces, so every word has a
    segmentation."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]).lower() for line in file if line.strip()}
    within = {p for p in pieces if not IS_GAP[list(p.removeprefix(b" "))].any()}
    return piece_codes(within | {bytes([b]) for b in range(256)})


class Segmenter:
    """Finds the pieces in a batch of words, grouped for forward passes.

    ``words`` is a matrix of bytes, each row a space, a word and padding.
    """

    def __init__(self, pieces: list[np.ndarray], words: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        words, self.lengths = words[self.order], lengths[self.order]
        first_ids = np.cumsum([0] + [len(p) for p in pieces])
        self.missing = int(first_ids[-1])  # the id of what is no piece
        # ends[e]: for pieces that end at e, (start, piece id of every word at least e long)
        self.ends: list[list[tuple[int, np.ndarray]]] = [[] for _ in range(words.shape[1] + 1)]
        reach = np.searchsorted(-self.lengths, -np.arange(words.shape[1] + 1), side="right")
        for start in range(words.shape[1]):
            code = np.zeros(len(words), dtype=np.uint64)
            for size, table in enumerate(pieces[:words.shape[1] - start], 1):
                count = reach[start + size]
                if not count:
                    break
                code = code[:count] * BASE + words[:count, start + size - 1] + np.uint64(1)
                at = np.searchsorted(table, code)
                at[at == len(table)] = 0
                ids = np.where(table[at] == code, at + first_ids[size - 1], self.missing) if len(table) else None
                if ids is not None and (ids != self.missing).any():
                    self.ends[start + size].append((start, ids))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """alpha[e]: probability of the first e bytes of each word, summed
        over all segmentations, one column per language."""
        alpha = np.zeros((len(self.ends), len(self.lengths), chances.shape[1]))
        alpha[0] = 1
        for end, found in enumerate(self.ends):
            for start, ids in found:
                alpha[end, :len(ids)] += alpha[start, :len(ids)] * chances[ids]
        return alpha

    def word_chances(self, chances: np.ndarray) -> np.ndarray:
        alpha = self.forward(chances)
        out = np.empty(alpha.shape[1:])
        out[self.order] = alpha[self.lengths, np.arange(len(self.lengths))]
        return out

    def expected_pieces(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` readings of the words."""
        alpha, counts = self.forward(chances), counts[self.order]
        rows = np.arange(len(self.lengths))
        beta = np.zeros_like(alpha)
        beta[self.lengths, rows] = counts / np.maximum(alpha[self.lengths, rows], 1e-300)
        used = np.zeros_like(chances)
        for end in range(len(self.ends) - 1, 0, -1):
            for start, ids in self.ends[end]:
                rest = beta[end, :len(ids)] * chances[ids]
                beta[start, :len(ids)] += rest
                for language in range(chances.shape[1]):
                    used[:, language] += np.bincount(
                        ids, alpha[start, :len(ids), language] * rest[:, language], len(chances))
        used[self.missing] = 0
        return used


@dataclass
class LanguageModel:
    """Piece probabilities: a row per piece, a column per language."""
    languages: list[str]
    pieces: list[np.ndarray]
    chances: np.ndarray


def long_word_logs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-probabilities of words of any length, summed over all
    segmentations: all words advance by one byte at a time."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order] + 1  # with a space before
    sizes = np.arange(1, len(model.pieces) + 1)
    by_length = LENGTH_STEP * sizes.astype(np.uint64)  # tells apart pieces of equal code
    keys = np.concatenate([codes + step for codes, step in zip(model.pieces, by_length)])
    ids = np.argsort(keys)
    keys = keys[ids]
    shifts = np.cumprod(np.full(len(sizes), BASE))[:, None]

    view = len(sizes) + 1
    codes = np.zeros((view, len(starts)), np.uint64)  # of the first bytes of each word
    alpha = np.zeros((view, len(starts), len(model.languages)))
    alpha[0] = 1
    scale, out = np.zeros(alpha.shape[1:]), np.empty(alpha.shape[1:])
    count = len(starts)
    for end in range(1, int(lengths.max(initial=0)) + 1):
        now, known = end % view, min(end, len(sizes))
        letter = np.full(count, ord(" "), np.uint8) if end == 1 else data[starts[:count] + end - 2]
        codes[now, :count] = codes[now - 1, :count] * BASE + letter + np.uint64(1)
        before = (end - sizes[:known]) % view
        wanted = codes[now, :count] - codes[before, :count] * shifts[:known] + by_length[:known, None]
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        chances = model.chances[np.where(keys[at] == wanted, ids[at], len(keys))]
        alpha[now, :count] = np.einsum("swl,swl->wl", alpha[before, :count], chances)
        if end % RESCALED_BYTES == 0:
            size = alpha[now, :count].copy()
            alpha[:, :count] /= size
            scale[:count] += np.log(size)
        left = int(np.searchsorted(-lengths, -end))  # words longer than this
        done = slice(left, count)
        out[order[done]] = np.log(alpha[now, done]) + scale[done]
        count = left
    return out


def cut_words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of words, of which long ones are cut."""
    starts, ends = word_spans(data, rows, IS_GAP)
    parts = -(-(ends - starts) // MOST_SHORT_BYTES)
    place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, ends = np.repeat(starts, parts) + place * MOST_SHORT_BYTES, np.repeat(ends, parts)
    return starts, np.minimum(ends, starts + MOST_SHORT_BYTES)


def word_matrix(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = ends - starts + 1
    at = starts[:, None] + np.arange(lengths.max(initial=1) - 1)
    words = np.where(at < ends[:, None], data[np.minimum(at, len(data) - 1)], np.uint8(0))
    return np.column_stack([np.full(len(starts), ord(" "), np.uint8), words]), lengths


def _sample_words(batches):
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data, offsets = utf8(pa.array([text.as_py()]))
            for _, part, rows in word_parts(data, offsets):
                part = FOLD_CASE[part]
                raw = part.tobytes()
                words = [raw[a:b] for a, b in zip(*cut_words(part, rows))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(words, pa.binary())], names=["lang", "word"])


def fit_languages(labelled: DataFrame, pieces_path: str | None = None,
                  documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit the model on (doc_id, text, lang).

    About ``documents`` documents per language, chosen by a hash, are learned
    from, whatever the size of the corpus.  Null texts and labels are left out.
    """
    checkpoint_root(labelled.sparkSession)
    labelled = labelled.filter("text is not null and lang is not null")
    rates = labelled.groupBy("lang").count().select(
        F.col("lang").alias("of"), (F.lit(documents * 1_000_000) / F.col("count")).alias("rate")).checkpoint()
    chosen = labelled.join(broadcast_if_small(rates), F.col("lang") == F.col("of")).filter(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < F.col("rate"))
    words = chosen.select("lang", "text").mapInArrow(_sample_words, "lang string, word binary")
    counted = words.groupBy("lang", "word").count()
    learned: dict[str, list[tuple[bytes, int]]] = {}
    for row in counted.orderBy("lang", "word").collect():
        learned.setdefault(row.lang, []).append((bytes(row.word), row["count"]))
    pieces = load_pieces(pieces_path)
    total = sum(len(p) for p in pieces)
    chances = np.zeros((total + 1, len(learned)))
    for language, words in enumerate(learned.values()):
        parts = []
        for at in range(0, len(words), FITTED_AT_ONCE):
            part = words[at:at + FITTED_AT_ONCE]
            raw, ends = np.frombuffer(b"".join(w for w, _ in part), np.uint8), np.cumsum([len(w) for w, _ in part])
            parts.append((Segmenter(pieces, *word_matrix(raw, np.append(0, ends[:-1]), ends)),
                          np.array([[n] for _, n in part], dtype=float)))
        fitted = np.full((total + 1, 1), 1 / total)
        for _ in range(ROUNDS):
            fitted[total] = 0
            used = sum(segmenter.expected_pieces(fitted, counts) for segmenter, counts in parts) + 0.01
            fitted = used / used.sum()
        fitted[total] = 0
        chances[:, language] = fitted[:, 0]
    return LanguageModel(list(learned), pieces, chances)


def text_scores(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of every row's whole text, one column per language."""
    data, offsets = utf8(column)
    hashes, rows, places = [], [], []
    for low, part, row_starts in word_parts(data, offsets):
        part = FOLD_CASE[part]
        starts, ends = word_spans(part, row_starts, IS_GAP)
        hashed = span_hashes(part, starts, ends)
        new, first = np.unique(hashed, return_index=True)
        hashes.append(hashed)
        rows.append(np.searchsorted(offsets, starts + low, side="right") - 1)
        places.append((new, starts[first] + low, ends[first] + low))
    scores = np.zeros((len(column), len(model.languages)))
    if not hashes:
        return scores
    known, first = np.unique(np.concatenate([p[0] for p in places]), return_index=True)
    starts, ends = (np.concatenate([p[i] for p in places])[first] for i in (1, 2))
    logs = np.zeros((len(known), len(model.languages)))
    folded = FOLD_CASE[data]
    short = np.flatnonzero(ends - starts <= MOST_SHORT_BYTES)
    for at in range(0, len(short), 50_000):
        part = short[at:at + 50_000]
        segmenter = Segmenter(model.pieces, *word_matrix(folded, starts[part], ends[part]))
        with np.errstate(divide="ignore"):
            logs[part] = np.log(segmenter.word_chances(model.chances))
    # Long words, and those whose chances are too small for a number.
    long = np.flatnonzero((ends - starts > MOST_SHORT_BYTES) | np.isinf(logs).any(axis=1))
    logs[long] = long_word_logs(folded, starts[long], ends[long], model)
    for own, row in zip(hashes, rows):
        at = np.searchsorted(known, own)
        for language in range(scores.shape[1]):
            scores[:, language] += np.bincount(row, logs[at, language], len(column))
    return scores


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score (the posterior, 0 to 1) from text alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.  Of languages that fit equally well,
    the first in byte order is predicted.  Rows that repeat get the same result.
    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter = regex.compile(r"\p{L}")

    def identify(batches):
        model = shared.value
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            for first, last in row_slices(utf8(column)[1], SLICE_BYTES):
                part = column.slice(first, last - first)
                if not model.languages:
                    best, score = [UNKNOWN] * len(part), np.zeros(len(part))
                else:
                    logs = text_scores(part, model)
                    odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                    score = 1 / odds.sum(axis=1)
                    best = [model.languages[i] for i in odds.argmax(axis=1)]
                    for i, text in enumerate(part):
                        if not letter.search(text.as_py() or ""):
                            best[i], score[i] = UNKNOWN, 0
                yield with_arrays(batch.slice(first, last - first), lang_pred=pa.array(best, pa.string()),
                                  lang_score=pa.array(score, pa.float64()))

    return docs.mapInArrow(identify, schema_with(docs, lang_pred=T.StringType(), lang_score=T.DoubleType()))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by a checksum of the id, is not
    learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    return fit_languages(docs.filter(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"))


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs.select("doc_id", "text"), fit_on_documents(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))
