"""Vectors compressed to a few bytes by product quantisation.

A vector is cut into consecutive parts, and every part is replaced by the
index of the nearest entry of a codebook for its position.  The codebooks are
learned in a few rounds: all parts are assigned to their nearest entries, and
each entry moves to the mean of its parts.  All arithmetic is on integers, so
the result is the same however Spark deals out the rows.

The nearest entry is found by equal-average search.  Entries are sorted by the
sum of their components.  A part starts at its own sum and looks outward on
both sides; as ``(difference of sums) ** 2 / length`` is never more than the
squared distance, a side is done once that bound exceeds the best distance.

Tasks send one sum per entry and component, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texts import broadcast_if_small
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

PARTS = 4
ENTRIES = 256  # an index fits a byte
ROUNDS = 4
SCALE = 1024
SLICE_ROWS = 8192
FARTHEST = np.iinfo(np.int64).max
# Squared distances stay within 64 bits while a component times the length doesn't exceed this.
LARGEST_VECTOR = 1 << 30

TOTALS = "entry int, position int, total long"


@dataclass
class Codebooks:
    """One array of entries (rows of integers) for each part position."""
    books: list[np.ndarray]
    dimensions: int

    def cut(self, vectors: np.ndarray) -> list[np.ndarray]:
        ends = [self.dimensions * i // len(self.books) for i in range(len(self.books) + 1)]
        return [vectors[:, low:high] for low, high in zip(ends, ends[1:])]

    def digest(self) -> str:
        """SHA-256 of all components as decimal text, by part, entry and position."""
        values = (str(x) for book in self.books for x in book.reshape(-1).tolist())
        return hashlib.sha256(",".join(values).encode()).hexdigest()


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the entry nearest to each point, the lower one of ties,
    and its squared distance, by equal-average search."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    entries, sums = book[order], book.sum(axis=1)[order]
    own = points.sum(axis=1)
    index = np.full(len(points), len(book), dtype=np.int64)
    best = np.full(len(points), FARTHEST)
    limit = best.copy()  # the best distance times the length
    above = np.searchsorted(sums, own)
    sides = [(np.arange(len(points)), above, 1), (np.arange(len(points)), above - 1, -1)]
    while sides:
        going = []
        for rows, at, step in sides:
            inside = (at >= 0) & (at < len(book))
            rows, at = rows[inside], at[inside]
            near = (sums[at] - own[rows]) ** 2 <= limit[rows]
            rows, at = rows[near], at[near]
            if not len(rows):
                continue
            apart = points[rows] - entries[at]
            distance = np.einsum("ij,ij->i", apart, apart)
            better = (distance < best[rows]) | ((distance == best[rows]) & (order[at] < index[rows]))
            found = rows[better]
            index[found], best[found] = order[at[better]], distance[better]
            limit[found] = best[found] * points.shape[1]
            going.append((rows, at + step, step))
        sides = going
    return index, best


def _integers(column: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    whole = np.floor(values * scale)
    if len(whole) and np.abs(whole).max() * dimensions > LARGEST_VECTOR:
        raise ValueError(f"components times {scale} must not exceed {LARGEST_VECTOR // dimensions}")
    return whole.astype(np.int64).reshape(len(column), dimensions)


def _slices(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose ``embedding`` is neither null nor holds null or
    non-finite components, and has the most frequent length (the longest of
    ties)."""
    finite = vectors.filter("embedding is not null and forall(embedding, x -> "
                            "x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    usual = (finite.groupBy(F.size("embedding").alias("length")).count()
             .orderBy(F.desc("count"), F.desc("length")).first())
    return finite.filter(F.size("embedding") == (usual["length"] if usual else 0))


def fit_codebooks(usable: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  scale: int = SCALE) -> Codebooks:
    """Learn codebooks from all rows of ``usable`` (vec_id, embedding).

    They start as the parts of the vectors with the smallest ids (of equal
    ids, the smaller vector first; null ids last), so fewer vectors than
    ``entries`` make smaller books.  Means are rounded down, and an entry
    without parts stays as it is.
    """
    first = (usable.select("vec_id", "embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding")
             .limit(entries).select("embedding").toArrow().column(0).combine_chunks())
    dimensions = len(first[0]) if len(first) else 0
    codebooks = Codebooks([np.zeros((0, 0))] * parts, dimensions)
    codebooks.books = codebooks.cut(_integers(first, dimensions, scale))
    for _ in range(rounds if len(first) else 0):
        shared = usable.sparkSession.sparkContext.broadcast(codebooks)
        totals = (usable.select("embedding").mapInArrow(_part_sums(shared, scale), TOTALS)
                  .groupBy("entry", "position").agg(F.sum("total").alias("total")).toArrow())
        codebooks = _moved(codebooks, *(totals.column(i).to_numpy() for i in range(3)))
    return codebooks


def _part_sums(shared, scale: int):
    def add(batches):
        """One row per used entry and position; the last position counts parts."""
        codebooks = shared.value
        sums = [np.zeros((len(book), book.shape[1] + 1), dtype=np.int64) for book in codebooks.books]
        for batch in _slices(batches):
            vectors = _integers(batch.column(0), codebooks.dimensions, scale)
            for points, book, total in zip(codebooks.cut(vectors), codebooks.books, sums):
                index, _ = nearest_entries(points, book)
                order = np.argsort(index, kind="stable")
                used, starts, counts = np.unique(index[order], return_index=True, return_counts=True)
                total[used, :-1] += np.add.reduceat(points[order], starts, axis=0)
                total[used, -1] += counts
        for part, total in enumerate(sums):
            used = np.flatnonzero(total[:, -1])
            width = total.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used + part * len(total), width).astype(np.int32)),
                 pa.array(np.tile(np.arange(width, dtype=np.int32), len(used))), pa.array(total[used].reshape(-1))],
                names=["entry", "position", "total"])
    return add


def _moved(old: Codebooks, entry: np.ndarray, position: np.ndarray, total: np.ndarray) -> Codebooks:
    books = []
    for part, book in enumerate(old.books):
        sums = np.zeros((len(book), book.shape[1] + 1), dtype=np.int64)
        own = entry // len(book) == part
        sums[entry[own] % len(book), position[own]] = total[own]
        counts = sums[:, -1:]
        books.append(np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), book))
    return Codebooks(books, old.dimensions)


def encode_vectors(usable: DataFrame, codebooks: Codebooks, scale: int = SCALE) -> DataFrame:
    """All columns of ``usable``, but for ``embedding``, with ``code`` (the
    indexes of the nearest entries in order, two hex digits each) and
    ``error`` (the squared distances, summed over the parts)."""
    shared = usable.sparkSession.sparkContext.broadcast(codebooks)
    others = [F.col(f"`{name}`") for name in usable.columns if name not in ("embedding", "code", "error")]
    rows = usable.select(F.col("embedding"), *others)
    schema = rows.drop("embedding").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema

    def encode(batches):
        for batch in _slices(batches):
            books = shared.value
            parts = books.cut(_integers(batch.column(0), books.dimensions, scale))
            found = [nearest_entries(points, book) for points, book in zip(parts, books.books)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([code.tobytes().hex() for code in codes]),
                 pa.array(sum(distance for _, distance in found))], names=schema.names)

    return rows.mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors, with the error of every label.

    ``vectors`` needs vec_id, embedding and label; further columns are left
    out.  Rows that ``usable_vectors`` leaves out have no code.  Rows that
    repeat an id are coded one by one.  Returns vec_id, code, error,
    label_error (the errors of all rows with the same label; null labels are
    one) and codebooks_sha256.
    """
    checkpoint_root(vectors.sparkSession)
    usable = usable_vectors(vectors.select("vec_id", "embedding", "label")).checkpoint()
    codebooks = fit_codebooks(usable)
    coded = encode_vectors(usable, codebooks).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error")).checkpoint()
    return coded.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
