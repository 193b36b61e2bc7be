"""Vectorised views of text columns inside Arrow batches.

A text column of an Arrow batch is one buffer of UTF-8 bytes with offsets.
The helpers work on that buffer with numpy, a bounded slice at a time, so no
Python string is made per word and memory does not follow the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space is the space and U+0009 to U+000D.
SPACES = " \t\n\v\f\r"
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[ord(c) for c in SPACES]] = True
FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[ord("A"):ord("Z") + 1] += 32

SLICE_BYTES = 1 << 20

# Narrow rows (ids, hashes, counts) that may be broadcast: some tens of megabytes.
BROADCAST_ROWS = 200_000

# Base of the word polynomial and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; null is empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = ends.astype(np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def row_slices(offsets: np.ndarray, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most_bytes``, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit integers over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``count``."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        table = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        known = _powers[base] = np.cumprod(table, dtype=np.uint64)
    return known[:count]


def _next_gap(data: np.ndarray, offsets: np.ndarray, at: int) -> int:
    """The first position from ``at`` on that is white space or starts a row."""
    row = int(offsets[np.searchsorted(offsets, at)])
    while at < row:
        spaces = np.flatnonzero(IS_SPACE[data[at:min(row, at + 4096)]])
        if len(spaces):
            return at + int(spaces[0])
        at += 4096
    return row


def _word_cuts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of bounded length that never split a word."""
    at = 0
    while at < len(data):
        end = _next_gap(data, offsets, min(at + SLICE_BYTES, len(data)))
        yield at, end
        at = end


def word_spans(data: np.ndarray, row_starts: np.ndarray,
               is_gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``: runs of bytes that are no
    gap.  A row start also parts words."""
    solid = ~is_gap[data]
    fresh = np.ones(len(data), dtype=bool)
    fresh[1:] = ~solid[:-1]
    fresh[row_starts[row_starts < len(data)]] = True
    closes = np.ones(len(data), dtype=bool)
    closes[:-1] = fresh[1:] | ~solid[1:]
    return np.flatnonzero(solid & fresh), np.flatnonzero(solid & closes) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span stands."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])


def word_parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of bounded length that never split a word: where the part
    starts, its bytes, and where rows start in it."""
    for low, high in _word_cuts(data, offsets):
        rows = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, high)]
        yield low, data[low:high], rows - low


def word_hashes(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of every row, in order, and
    the number of words of each row.  ``fold_case`` lowers A to Z."""
    data, offsets = utf8(column)
    found, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for low, part, rows in word_parts(data, offsets):
        if fold_case:
            part = FOLD_CASE[part]
        starts, ends = word_spans(part, rows)
        found.append(span_hashes(part, starts, ends))
        places.append(starts + low)
    starts = np.concatenate(places)
    return np.concatenate(found), np.diff(np.searchsorted(starts, offsets))


def with_arrays(batch: pa.RecordBatch, **arrays: pa.Array) -> pa.RecordBatch:
    """The batch with further columns; one of the same name is replaced."""
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names)} | arrays
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def schema_with(df: DataFrame, **types: T.DataType) -> T.StructType:
    """The schema that ``with_arrays`` gives for the rows of ``df``."""
    fields = {field.name: field for field in df.schema.fields}
    fields |= {name: T.StructField(name, kind) for name, kind in types.items()}
    return T.StructType(list(fields.values()))


def text_key(text: Column) -> Column:
    """A hash that tells apart rows that share an id but not their text."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def own_prefix(df: DataFrame) -> str:
    """A prefix for columns that are added for a while: no column of ``df``
    starts with it."""
    prefix = "_"
    while any(name.startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark the side of a join for broadcasting if it has few rows.  ``df``
    should be checkpointed, as its rows are counted; beyond the bound Spark
    shuffles both sides."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (doc_id, text_key, kept) keeps.

    There is one decision per row.  Of rows that repeat both id and text as
    many as one stay, whatever their other columns hold.
    """
    own = own_prefix(docs)
    per_text = (decisions.groupBy("doc_id", "text_key")
                .agg(F.count("*").alias("copies"), F.max("kept").alias(f"{own}kept"))
                .filter(~F.col(f"{own}kept") | (F.col("copies") > 1))
                .select(F.col("doc_id").alias(f"{own}id"), F.col("text_key").alias(f"{own}key"), f"{own}kept").checkpoint())
    keyed = docs.withColumn(f"{own}text_key", text_key(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col(f"{own}id")) & (F.col(f"{own}text_key") == F.col(f"{own}key"))
    once = keyed.join(broadcast_if_small(per_text), same, "left_anti").drop(f"{own}text_key")
    repeated = per_text.filter(F.col(f"{own}kept"))
    if repeated.isEmpty():
        return once
    # One of each is picked by a running aggregate, so that copies never gather.
    columns = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    picked = (keyed.join(broadcast_if_small(repeated), same, "left_semi")
              .groupBy("doc_id", f"{own}text_key").agg(F.first(columns).alias(f"{own}row")).select(f"{own}row.*"))
    return once.unionByName(picked)
