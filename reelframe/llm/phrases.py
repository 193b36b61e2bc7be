"""Phrases of a corpus whose words keep together, by dynamic itemset counting.

The documents are dealt into shards that are scanned one after another, in a
cycle.  Words are counted from the start.  A longer phrase is counted as soon
as both phrases that are one word shorter have reached the threshold, so
several lengths are counted in the same scan.  It goes on for exactly one
cycle, in which it has seen every shard once.  The scans end with the last
phrase's cycle.

These counts are kept by a 64-bit hash in Spark, so phrases that turn out to
be rare never cost a text.  Tasks learn which phrases reached the threshold
from a table of fixed size: one byte per slot of hashes, the scan from which
on its phrases can be extended.  Phrases that share a slot or a hash can only
make more phrases be counted.  A last scan fetches the texts of the phrases
that are left and confirms their numbers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.texts import FOLD_CASE, SPACES, broadcast_if_small, mix, span_hashes, utf8, word_parts, word_spans
from reelframe.session import scratch_path
from reelframe.sources import read_table

LEAST_COUNT = 100
MOST_WORDS = 5
SHARDS = 3
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

SLOT_BITS = 25
NEVER = 255
BUFFERED_KEYS = 1 << 21

# Words end at spaces and tabs, pieces at punctuation and the other white space.
IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[ord(c) for c in SPACES]] = True

DEALT = "lang string, text string, shard int"
COUNTS = "key long, n long"
FOUND = "lang string, phrase string, n_words int, n long"


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _words(texts: pa.Array, carried: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The words of a text column in parts of bounded length: starts, ends,
    hashes, rows and numbers of the piece.  A part begins with the last
    ``carried`` words of the one before; their number comes first."""
    data, offsets = utf8(texts)
    last, pieces = [np.zeros(0, np.int64)] * 5, 0
    for low, part, rows in word_parts(data, offsets):
        starts, ends = word_spans(part, rows, IS_GAP)
        breaks = np.cumsum(IS_BREAK[part])
        row = np.searchsorted(offsets, starts + low, side="right") - 1
        new = starts + low, ends + low, span_hashes(FOLD_CASE[part], starts, ends), row, breaks[starts] + pieces
        pieces += int(breaks[-1])
        both = [np.concatenate((a.astype(b.dtype), b)) for a, b in zip(last, new)]
        yield len(last[0]), both
        last = [a[max(len(a) - carried, 0):] for a in both]


def _phrases(old: int, words: list[np.ndarray], seeds: np.ndarray, reached: np.ndarray,
             longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Occurrences of all phrases that may be counted, by length: the length,
    their first words, hashes, and the scan from which on they are counted.
    Those that end within the first ``old`` words are left out."""
    _, _, hashes, row, breaks = words
    piece = np.append(0, np.cumsum((np.diff(row) != 0) | (np.diff(breaks) != 0)))
    # The factor keeps a word "en" in the language "de" apart from "de" in "en".
    at, own = np.arange(len(hashes)), mix(seeds[row] * np.uint64(3) + hashes)
    since = np.zeros(len(at), np.uint8)
    yield 1, at[old:], own[old:], since[old:]
    for length in range(2, longest + 1):
        since = np.maximum(since, reached[_slots(own)])  # a shared slot may be reached before the phrase is counted
        since = np.maximum(since[:-1], since[1:])
        live = (since < NEVER) & (np.diff(at) == 1) & (piece[at[:-1]] == piece[at[:-1] + length - 1])
        at, since = at[:-1][live], since[live]
        own = mix(own[:-1][live] * np.uint64(3) + hashes[at + length - 1])
        new = at + length > old
        yield length, at[new], own[new], since[new]


def _seeds(langs: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The languages of a column, each row's place among them, and its hash."""
    coded = langs.dictionary_encode()
    data, offsets = utf8(coded.dictionary)
    places = coded.indices.to_numpy(zero_copy_only=False)
    return coded.dictionary, places, span_hashes(data, offsets[:-1], offsets[1:])[places]


def _scan(shared, scan: int, shards: int, longest: int):
    """Count the phrases whose cycle includes this scan.  A key holds the
    hash, the scan from which on the phrase is counted, and its length."""
    def count(batches):
        keys, waiting = [], 0
        for batch in batches:
            seeds = _seeds(batch.column(0))[2]
            for old, words in _words(batch.column(1), longest - 1):
                for length, _, hashes, since in _phrases(old, words, seeds, shared.value, longest):
                    active = since.astype(np.int64) + shards > scan
                    low = since[active].astype(np.uint64) * np.uint64(8) + np.uint64(length)
                    keys.append(hashes[active] & ~np.uint64(255) | low)
                    waiting += len(keys[-1])
                if waiting >= BUFFERED_KEYS:
                    yield _counted(keys)
                    keys, waiting = [], 0
        if waiting:
            yield _counted(keys)
    return count


def _counted(keys: list[np.ndarray]) -> pa.RecordBatch:
    unique, counts = np.unique(np.concatenate(keys), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(counts.astype(np.int64))],
                                      names=["key", "n"])


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, length: int) -> pa.Array:
    """Phrases of ``length`` words from word ``at`` on, joined by single spaces."""
    words = at[:, None] + np.arange(length)
    sizes = ends[words] - starts[words]
    sizes[:, :-1] += 1  # the gap after a word becomes a space
    stops = np.cumsum(sizes)
    places = np.repeat(starts[words].reshape(-1) - stops + sizes.reshape(-1), sizes.reshape(-1)) + np.arange(sizes.sum())
    joined = FOLD_CASE[data[places]]
    joined[stops.reshape(sizes.shape)[:, :-1] - 1] = ord(" ")
    offsets = np.append(0, stops[length - 1::length]).astype(np.int32)
    return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(joined))


def _fetch(shared, longest: int):
    """Texts and numbers of the phrases that reached the threshold, and the
    number of words of each language as a phrase of no words."""
    def fetch(batches):
        for batch in batches:
            langs, places, seeds = _seeds(batch.column(0))
            data = utf8(batch.column(1))[0]
            for old, words in _words(batch.column(1), longest - 1):
                totals = np.bincount(places[words[3][old:]], minlength=len(langs))
                yield _found(langs, pa.array([""] * len(langs)), 0, totals)
                for length, at, hashes, _ in _phrases(old, words, seeds, shared.value, longest):
                    left = shared.value[_slots(hashes)] < NEVER
                    _, first, counts = np.unique(hashes[left], return_index=True, return_counts=True)
                    first = at[left][first]
                    yield _found(langs.take(pa.array(places[words[3][first]])),
                                 _texts(data, words[0], words[1], first, length), length, counts)
    return fetch


def _found(langs: pa.Array, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [langs, phrases, pa.array(np.full(len(counts), length, np.int32)), pa.array(counts.astype(np.int64))],
        names=["lang", "phrase", "n_words", "n"])


def _mark(reached: np.ndarray, counts: DataFrame, scan: int, longest: int) -> int:
    """Note the slots whose phrases reached the threshold by the end of
    ``scan``.  Returns the last scan from which on one of them is extended, or
    0.  At most one bit per slot comes to the driver."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS) + 1  # bitmaps start at 1
    bits = counts.groupBy(F.bitmap_bucket_number(slot).alias("bucket"),
                          (F.col("key").bitwiseAND(7) < longest).alias("extends")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    newest = 0
    for bucket, extends, bitmap in bits.collect():
        hit = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").astype(bool)
        own = reached[(bucket - 1) * len(hit):bucket * len(hit)]
        hit = hit[:len(own)]
        own[hit & (own == NEVER)] = scan + 1
        if extends:
            newest = max(newest, int(own[hit].max(initial=0)))
    return newest


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = MOST_WORDS,
                     shards: int = SHARDS) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times.

    ``docs`` needs lang and text.  A to Z are lowered, words are parted by
    spaces and tabs, and no phrase crosses ``.,;:!?`` or a line's end.  Null
    texts are empty, and a null language is ``und``.  Every occurrence counts,
    also overlapping ones and those in rows that repeat.  At most 7 shards
    and words.

    Returns lang, phrase (joined by single spaces), n_words and n, and for
    each language one row with no words: the number of all its words.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrases")
    (docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
                 F.pmod(F.monotonically_increasing_id(), F.lit(shards)).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(f"{folder}/documents"))
    dealt = spark.read.schema(DEALT).parquet(f"{folder}/documents")

    reached = np.full(1 << SLOT_BITS, NEVER, dtype=np.uint8)
    going = spark.createDataFrame([], COUNTS)
    scan, newest = 0, 0
    while scan < newest + shards:
        shared = spark.sparkContext.broadcast(reached)
        shard = dealt.filter(F.col("shard") == scan % shards).select("lang", "text")
        unfinished = F.shiftright("key", 3).bitwiseAND(31) + shards > scan + 1
        (shard.mapInArrow(_scan(shared, scan, shards, longest), COUNTS).unionByName(going)
         .groupBy("key").agg(F.sum("n").alias("n")).filter(unfinished | (F.col("n") >= least))
         .write.parquet(f"{folder}/counts-{scan}"))
        shared.destroy()
        counts = spark.read.schema(COUNTS).parquet(f"{folder}/counts-{scan}")
        newest = max(newest, _mark(reached, counts.filter(F.col("n") >= least), scan, longest))
        going = counts.filter(unfinished)
        scan += 1
    found = dealt.select("lang", "text").mapInArrow(_fetch(spark.sparkContext.broadcast(reached), longest), FOUND)
    return (found.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | ((F.col("n_words") == 0) & (F.col("n") > 0))).checkpoint())


def _first_words(phrase: Column, count: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), count)


def _after(phrase: Column, first: Column) -> Column:
    return F.substring(phrase, F.length(first) + 2, F.length(phrase))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = MOST_WORDS,
                 top: int = TOP_PHRASES) -> DataFrame:
    """The phrases of each language that occur most above chance.

    A phrase of two or more words can be cut after each word but the last.
    With a, l and r the numbers of the phrase and of both parts and n that of
    all words, a cut scores ``floor(1000 * a * n / (l * r))``; the lowest score
    counts, of ties the earliest cut.  A phrase that occurs only inside one
    longer frequent phrase is left out.  Texts are read as in
    ``frequent_phrases``.

    Returns the best ``top`` of each language: lang, rank, phrase, a, l, r, n
    and score.  Ties go to the more frequent phrase, then by byte order.
    """
    found = frequent_phrases(docs, least, longest)
    words = found.filter("n_words = 0").select("lang", F.col("n").alias("n_all"))
    sizes = found.filter("n_words > 0").select("lang", "phrase", "n")
    phrases = found.filter("n_words > 1").withColumnRenamed("n", "a")

    first = _first_words(F.col("phrase"), F.col("cut"))
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
            .withColumn("first", first).withColumn("rest", _after(F.col("phrase"), F.col("first")))
            .join(sizes.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(sizes.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(broadcast_if_small(words), "lang"))
    # Products may pass 64 bits, so they are decimals; "div" rounds down.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n_all as decimal(18))) div "
                   "(cast(l as decimal(18)) * cast(r as decimal(18)))")
    lowest = (cuts.groupBy("lang", "phrase", "a", F.col("n_all").alias("n"))
              .agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low")))

    # Any longer phrase around it holds one that is a single word longer and at least as frequent.
    longer = phrases.filter("n_words > 2").select("lang", "phrase", F.col("a").alias("around"), "n_words")
    start = _first_words(F.col("phrase"), F.col("n_words") - 1)
    end = _after(F.col("phrase"), _first_words(F.col("phrase"), F.lit(1)))
    covered = (longer.select("lang", F.explode(F.array(start, end)).alias("phrase"), "around")
               .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    own = (lowest.join(covered, ["lang", "phrase"], "left")
           .filter("around is null or around < a")
           .select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (own.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of all documents, by language."""
    return collocations(read_table(spark, folder, "documents"))
