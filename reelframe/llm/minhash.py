"""Groups of near duplicates by MinHash.

A document is the set of its word shingles.  Its signature holds the smallest
value of the set under each of many universal hash functions; the share of
equal minima estimates the Jaccard similarity of two sets.  Signatures are cut
into bands, and documents that agree in a band meet in a bucket.

Pairs of a bucket are confirmed in two steps, first by their signatures, then
on the full sets.  To find the groups, not all pairs are needed:

1. Every document of a bucket is compared with the bucket's first one.
2. Links become groups, by alternating large-star and small-star rounds.
3. Where a bucket still holds several groups, the documents outside its
   largest group are compared with all others of another group.

So a bucket of thousands of near copies costs one comparison each, and no
link between two groups is missed.  Documents with equal sets are one from the
start.  Comparisons are dealt out in cells: some outer documents, held in
memory, and a stream of inner ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texts import broadcast_if_small, mix, row_slices, text_key, utf8, word_hashes
from reelframe.operators.graph import connected_components
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

SHINGLE_WORDS = 3
PERCENT = 85
# A pair at the limit shares no band once in two million times.
BANDS = 25
BAND_ROWS = 5
# Signatures may fall short of the expected share of equal minima by so many standard deviations.
SLACK = 6
OUTER_TEXTS = 256
INNER_TEXTS = 20_000

SKETCH = "doc_id long, text_key long, n_shingles long, set_low long, set_high long, bands array<long>, minima binary"
MEMBER = "cell long, outer boolean, node long, minima binary, shingles array<long>"
LINK = "src long, dst long"


def names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct shingles of each row, and the rows'
    offsets.  A text with fewer words is one shingle, one without has none."""
    hashes, counts = word_hashes(column, fold_case=True)
    row = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    whole = (left >= words) | (left == counts[row])
    at, row = np.flatnonzero(whole), row[whole]
    length = np.minimum(left[whole], words)
    joined = mix(length.astype(np.uint64))
    for i in range(words):
        longer = length > i
        joined[longer] = mix(joined[longer] * np.uint64(3) + hashes[at[longer] + i])
    order = np.lexsort((joined, row))
    row, joined = row[order], joined[order]
    fresh = np.append(True, (np.diff(row) != 0) | (joined[1:] != joined[:-1]))[:len(row)]
    return joined[fresh], np.searchsorted(row[fresh], np.arange(len(counts) + 1))


def signatures(shingles: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The minima of each row's set under ``size`` hash functions
    ``(a * x + b) >> 32``; all zero for an empty set."""
    random = np.random.default_rng(11)
    out = np.zeros((len(offsets) - 1, size), dtype=np.uint32)
    full = np.flatnonzero(np.diff(offsets))
    for i in range(size if len(full) else 0):
        a, b = random.integers(0, 1 << 64, 2, dtype=np.uint64)
        out[full, i] = np.minimum.reduceat(shingles * (a | np.uint64(1)) + b, offsets[full]) >> np.uint64(32)
    return out


def _sketch(batches):
    for batch in batches:
        for first, last in row_slices(utf8(batch.column(1))[1]):
            part = batch.slice(first, last - first)
            shingles, offsets = shingle_sets(part.column(1), SHINGLE_WORDS)
            minima = signatures(shingles, offsets, BANDS * BAND_ROWS)
            bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64)
            for i in range(BAND_ROWS):
                bands = mix(bands * np.uint64(3) + minima[:, i::BAND_ROWS])
            sums = np.zeros((2, len(shingles) + 1), dtype=np.uint64)  # a sum doesn't depend on the order
            np.cumsum(shingles, out=sums[0, 1:])
            np.cumsum(mix(shingles), out=sums[1, 1:])
            low, high = np.diff(sums[:, offsets]).view(np.int64)
            ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(np.diff(offsets)), pa.array(low), pa.array(high),
                 pa.ListArray.from_arrays(ends, pa.array(bands.reshape(-1).view(np.int64))),
                 pa.array([m.tobytes() for m in minima], pa.binary())], names=names(SKETCH))


def _members(batches):
    """The set of each text, once for every cell that needs it."""
    for batch in batches:
        for first, last in row_slices(utf8(batch.column(0))[1], 1 << 18):
            part = batch.slice(first, last - first)
            shingles, offsets = shingle_sets(part.column(0), SHINGLE_WORDS)
            nodes, minima, cells = (part.column(i).to_pylist() for i in (1, 2, 3))
            out = [(c["cell"], c["outer"], node, own, shingles[low:high].view(np.int64))
                   for node, own, places, low, high in zip(nodes, minima, cells, offsets, offsets[1:]) for c in places]
            kinds = pa.int64(), pa.bool_(), pa.int64(), pa.binary(), pa.list_(pa.int64())
            for at in range(0, len(out), 1000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out[at:at + 1000]), kinds)], names=names(MEMBER))


class Cell:
    """The outer texts of one cell.  ``group`` is a node that each is known
    to be linked with."""

    def __init__(self, cell: int, percent: int):
        self.cell, self.percent = cell, percent
        self.nodes, self.minima, self.sets = [], [], []
        self.group = None

    def add(self, node: int, minima: np.ndarray, shingles: np.ndarray) -> None:
        self.nodes.append(node)
        self.minima.append(minima)
        self.sets.append(shingles)

    def links(self, node: int, minima: np.ndarray, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links between an inner text and outer ones of other groups."""
        if self.group is None:
            self.group, self.table = np.array(self.nodes), np.stack(self.minima)
            self.sizes = np.array([len(s) for s in self.sets])
        share, size = self.percent / 100, len(shingles)
        least = len(minima) * share - SLACK * np.sqrt(len(minima) * share * (1 - share))
        alike = (np.minimum(self.sizes, size) * 100 >= self.percent * np.maximum(self.sizes, size))
        alike &= (self.group != node) & ((self.table == minima).sum(axis=1) >= least)
        for i in np.flatnonzero(alike):
            if self.group[i] == node:
                continue
            at = np.minimum(np.searchsorted(self.sets[i], shingles), self.sizes[i] - 1)
            common = int((self.sets[i][at] == shingles).sum())
            if 100 * common >= self.percent * (self.sizes[i] + size - common):
                yield node, self.nodes[i]
                self.group[self.group == self.group[i]] = node


def _compare(percent: int):
    def compare(batches):
        cell = Cell(-1, percent)
        for batch in batches:
            cells, outer, nodes, minima = (batch.column(i).to_pylist() for i in range(4))
            shingles, found = batch.column(4), []
            for i, key in enumerate(cells):
                if key != cell.cell:
                    cell = Cell(key, percent)
                text = nodes[i], np.frombuffer(minima[i], np.uint32), shingles[i].values.to_numpy().view(np.uint64)
                if outer[i]:
                    cell.add(*text)
                elif cell.nodes:
                    found += cell.links(*text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in found], pa.int64()) for i in (0, 1)], names=names(LINK))
    return compare


def _linked(source: DataFrame, sketch: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Compare the texts of each cell: ``places`` has row, node (what a link
    joins), cell and outer."""
    cells = places.groupBy("row", "node").agg(F.collect_set(F.struct("cell", "outer")).alias("cells")).checkpoint()
    needed = cells.join(sketch.select("row", F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "minima"),
                        "row").checkpoint()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    texts = source.join(broadcast_if_small(needed, 50_000), same).select("text", "node", "minima", "cells")
    return (texts.mapInArrow(_members, MEMBER).repartition("cell").sortWithinPartitions("cell", F.desc("outer"))
            .mapInArrow(_compare(percent), LINK).checkpoint())


def _first_links(members: DataFrame) -> DataFrame:
    """Cells that compare every text with the first of each of its buckets."""
    pairs = members.filter("row != first").select("row", "first").distinct().checkpoint()
    blocks = F.coalesce(F.ceil(F.col("n") / INNER_TEXTS), F.lit(1)).cast("int")
    large = (pairs.groupBy("first").agg(F.count("*").alias("n")).filter(F.col("n") > INNER_TEXTS).checkpoint())
    large = broadcast_if_small(large)
    inner = pairs.join(large, "first", "left").select(
        "row", F.xxhash64("first", F.pmod(F.xxhash64("row"), blocks).cast("int")).alias("cell"), F.lit(False).alias("outer"))
    outer = (pairs.select("first").distinct().join(large, "first", "left")
             .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select(F.col("first").alias("row"), F.xxhash64("first", "block").alias("cell"), F.lit(True).alias("outer")))
    return inner.unionByName(outer).withColumn("node", F.col("row"))


def _other_links(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells that compare the groups that are left in each bucket."""
    rest = (members.filter("row != first").join(groups, F.col("row") == F.col("member"), "left")
            .select("bucket", "row", F.coalesce("component", "row").alias("node")).checkpoint())
    by_group = rest.groupBy("bucket", "node").agg(F.count("*").alias("n"))
    mixed = (by_group.groupBy("bucket").agg(F.max(F.struct("n", "node")).alias("most"), F.sum("n").alias("n"),
                                            F.count("*").alias("groups"))
             .filter("groups > 1")
             .select("bucket", F.col("most.node").alias("main"),
                     F.ceil(F.col("n") / INNER_TEXTS).cast("int").alias("inners"),
                     F.ceil((F.col("n") - F.col("most.n")) / OUTER_TEXTS).cast("int").alias("outers")).checkpoint())
    left = rest.join(broadcast_if_small(mixed), "bucket")
    spread = F.xxhash64("row")
    inner = (left.withColumn("outer_block", F.explode(F.sequence(F.lit(0), F.col("outers") - 1)))
             .withColumn("inner_block", F.pmod(spread, F.col("inners")).cast("int")).withColumn("outer", F.lit(False)))
    outer = (left.filter("node != main")
             .withColumn("inner_block", F.explode(F.sequence(F.lit(0), F.col("inners") - 1)))
             .withColumn("outer_block", F.pmod(spread, F.col("outers")).cast("int")).withColumn("outer", F.lit(True)))
    return inner.unionByName(outer).select(
        "row", "node", F.xxhash64("bucket", "outer_block", "inner_block").alias("cell"), "outer")


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Label the groups of documents that near duplicates link.

    ``docs`` needs doc_id and text.  A to Z are lowered and words are parted
    by white space.  Two documents are linked if they share at least
    ``percent`` of 100 of all their distinct three-word shingles; a text of
    fewer words is one shingle.  Null, empty and blank texts are linked with
    nothing.

    Returns one row per row of ``docs``, also for rows that repeat: doc_id,
    n_shingles, component_id (the smallest doc_id of all documents that links
    lead to, null if all are null) and kept (doc_id is component_id).
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key(F.col("text")).alias("text_key"))
    sketch = (source.mapInArrow(_sketch, SKETCH).withColumn("row", F.monotonically_increasing_id()).checkpoint())
    equal = ["set_low", "set_high", "n_shingles"]
    texts = sketch.filter("n_shingles > 0").groupBy(*equal).agg(F.min("row").alias("text_row")).checkpoint()

    placed = (sketch.join(texts.select(F.col("text_row").alias("row")), "row", "left_semi")
              .select("row", F.posexplode("bands").alias("band", "value"))
              .select("row", F.xxhash64("band", "value").alias("bucket")))
    shared = (placed.groupBy("bucket").agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1")
              .select("bucket", "first").checkpoint())
    members = placed.join(broadcast_if_small(shared), "bucket").checkpoint()

    links = _linked(source, sketch, _first_links(members), percent)
    groups = connected_components(links).select(F.col("node").alias("member"), "component").checkpoint()
    # The second links join the groups of the first.
    links = _linked(source, sketch, _other_links(members, groups), percent)
    if not links.isEmpty():
        joined = connected_components(links.unionByName(groups.toDF("src", "dst")))
        groups = joined.select(F.col("node").alias("member"), "component").checkpoint()

    labels = texts.join(groups, F.col("text_row") == F.col("member"), "left").select(
        *equal, F.coalesce("component", "text_row").alias("component")).checkpoint()
    found = (sketch.select("doc_id", "row", *equal).join(labels, equal, "left")
             .withColumn("component", F.coalesce("component", "row")).checkpoint())
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    return found.join(least, "component").select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
