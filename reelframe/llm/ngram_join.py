"""Similarity join of documents on their sets of word n-grams.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  MinHash values are banded: texts that agree in all
rows of a band meet in a bucket, and the numbers of bands and rows are chosen
so that a pair at the threshold meets with the target recall.  Every pair that
meets is then verified on the full sets.

Texts with equal sets are one text from the start.  Buckets are compared where
they lie: a large one is dealt out in cells of two blocks each, only counts of
links and one spanning edge per text leave a cell, and a pair is looked at in
the first band in which it meets only.  So no list of pairs is ever made.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texts import broadcast_if_small, keep_rows, mix, row_slices, text_key, utf8, word_hashes
from reelframe.operators.graph import connected_components
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TARGET_RECALL = 0.995
MOST_MINHASHES = 128
BLOCK_TEXTS = 2000

SKETCH = ("doc_id long, text_key long, n_shingles long, set_low long, set_high long, bands array<long>")
CELL = "cell long, row long, band int, block int, blocks int, bands array<long>, shingles array<long>"
LINKS = "row long, root long, n_links long"


def choose_bands(similarity: float, recall: float, most: int = MOST_MINHASHES) -> tuple[int, int]:
    """(bands, rows): the most rows per band, hence the fewest chance
    meetings, with which a pair at ``similarity`` meets with ``recall``."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = next((b for b in range(1, most // rows + 1)
                      if 1 - (1 - similarity ** rows) ** b >= recall), None)
        if bands:
            best = bands, rows
    return best


def shingle_sets(column: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row, sorted, and their offsets.  A text
    with fewer words is one shingle; one without words has none."""
    hashes, counts = word_hashes(column)
    ends = np.cumsum(counts)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - np.repeat(ends - counts, counts)
    length = np.minimum(counts, words)[row]
    rolled = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(words):
        word = np.roll(hashes, -i)
        rolled = np.where(i < length, mix(rolled * np.uint64(3) + word), rolled)
    starts = place + length <= counts[row]
    row, rolled = row[starts], rolled[starts]
    order = np.lexsort((rolled, row))
    row, rolled = row[order], rolled[order]
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (row[1:] != row[:-1]) | (rolled[1:] != rolled[:-1])
    return rolled[fresh], np.searchsorted(row[fresh], np.arange(len(counts) + 1))


def band_hashes(shingles: np.ndarray, offsets: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per row and band over the row's smallest permuted shingles."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((len(offsets) - 1, bands), dtype=np.uint64)
    factors = np.random.default_rng(5).integers(1, 1 << 62, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for i, factor in enumerate(factors if len(full) else []):
        permuted = shingles * factor
        permuted ^= permuted >> np.uint64(32)
        least = np.minimum.reduceat(permuted * np.uint64(0x9E3779B97F4A7C15), offsets[full])
        band = i // rows
        out[full, band] = mix(out[full, band] + least + np.uint64(band))
    return out


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketches(bands: int, rows: int):
    def sketch(batches):
        for batch in batches:
            for first, last in row_slices(utf8(batch.column(1))[1]):
                part = batch.slice(first, last - first)
                shingles, offsets = shingle_sets(part.column(1))
                hashes = band_hashes(shingles, offsets, bands, rows)
                sums = np.zeros((2, len(shingles) + 1), dtype=np.uint64)  # order does not matter to a sum
                np.cumsum(shingles, out=sums[0, 1:])
                np.cumsum(mix(shingles), out=sums[1, 1:])
                low, high = np.diff(sums[:, offsets]).view(np.int64)
                band_ends = np.arange(part.num_rows + 1) * bands
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(np.diff(offsets)), pa.array(low), pa.array(high),
                     _lists(hashes.reshape(-1), band_ends)], names=[f.split()[0] for f in SKETCH.split(", ")])
    return sketch


def shared_buckets(texts: DataFrame, bands: int) -> DataFrame:
    """Where texts must be compared: row, bands, and band, bucket and n_texts
    of each bucket with at least two texts.

    A bucket whose texts also share an earlier band's bucket is left out, as
    all its pairs meet there.
    """
    placed = texts.select("row", "bands", F.posexplode("bands").alias("band", "value")).withColumn(
        "bucket", F.xxhash64("band", "value"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n_texts")).filter("n_texts > 1").checkpoint()
    members = placed.join(broadcast_if_small(shared), "bucket").checkpoint()
    value = F.col("bands")
    same = [F.min(value[i]) == F.max(value[i]) for i in range(bands)]
    needed = (members.groupBy("bucket", "band").agg(F.array(*same).alias("same"))
              .filter("not exists(slice(same, 1, band), x -> x)").select("bucket").checkpoint())
    return members.join(broadcast_if_small(needed), "bucket", "left_semi").select(
        "row", "bands", "band", "bucket", "n_texts")


def _cell_rows(batches):
    """Shingle sets, once for every cell in which a text is compared."""
    for batch in batches:
        for first, last in row_slices(utf8(batch.column(0))[1], 1 << 18):
            part = batch.slice(first, last - first)
            shingles, offsets = shingle_sets(part.column(0))
            rows, bands, cells = (part.column(i).to_pylist() for i in (1, 2, 3))
            out = [(c["cell"], row, c["band"], c["block"], c["blocks"], own, shingles[low:high].view(np.int64))
                   for row, own, places, low, high in zip(rows, bands, cells, offsets, offsets[1:]) for c in places]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()))
            for at in range(0, len(out), 2000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out[at:at + 2000]), kinds)],
                    names=[f.split()[0] for f in CELL.split(", ")])


def compare_cell(rows: list[int], sets: list[np.ndarray], bands: np.ndarray, blocks: np.ndarray,
                 band: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Verify all pairs of a cell that meet in ``band`` first.  Returns for
    each text a linked root (itself if none) and its number of links."""
    count = len(rows)
    sizes = np.array([len(s) for s in sets])
    texts = np.repeat(np.arange(count), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    texts_by_value, ordered = texts[order], values[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    group = np.empty(len(values), dtype=np.int64)
    group[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    ends = np.append(starts[1:], len(values))
    links, root = np.zeros(count, dtype=np.int64), np.arange(count)
    across = blocks.min() != blocks.max()
    ends_of = np.cumsum(sizes)
    for i in range(count - 1):
        own = group[ends_of[i] - sizes[i]:ends_of[i]]
        low, lengths = starts[own], ends[own] - starts[own]
        at = np.repeat(low - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(texts_by_value[at], minlength=count)[i + 1:]
        near = i + 1 + np.flatnonzero(common >= similarity * (sizes[i] + sizes[i + 1:] - common))
        near = near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]
        if across:
            near = near[blocks[near] != blocks[i]]
        links[i] += len(near)
        links[near] += 1
        roots = np.unique(root[np.append(near, i)])
        if len(roots) > 1:
            root[np.isin(root, roots)] = roots[0]
    return np.array(rows)[root], links


def _links(similarity: float):
    def members(batches):
        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            bands, shingles = batch.column(5), batch.column(6)
            for i, row in enumerate(zip(*(c.to_pylist() for c in columns))):
                yield (*row, bands[i].values.to_numpy(), shingles[i].values.to_numpy())

    def link(batches):
        for _, cell in groupby(members(batches), key=lambda m: m[0]):
            rows, sets, bands, blocks = [], [], [], []
            for _, row, band, block, _, own, shingles in cell:
                if not rows or rows[-1] != row:  # rows that repeat id and text come twice
                    rows.append(row)
                    sets.append(shingles)
                    bands.append(own)
                    blocks.append(block)
            if len(rows) > 1:
                root, links = compare_cell(rows, sets, np.stack(bands), np.array(blocks), band, similarity)
                linked = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(rows)[linked]), pa.array(root[linked]), pa.array(links[linked])],
                    names=["row", "root", "n_links"])
    return link


def near_groups(docs: DataFrame, similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> DataFrame:
    """Link documents with similar texts and label the groups they form.

    ``docs`` needs doc_id and text.  Words are split at white space; a text
    of fewer than five words is compared as a whole; null, empty and blank
    texts are one group without links.  Documents with equal shingle sets are
    in one group and have the same links.

    Returns one row per row of ``docs``: doc_id, text_key, group_id (the
    smallest doc_id of all documents joined by links, null if all are null),
    n_links (number of different texts that are similar), group_size and kept
    (true for one row of each group, with doc_id group_id).
    """
    checkpoint_root(docs.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         text_key(F.col("text")).alias("text_key"))
    sketch = (source.mapInArrow(_sketches(bands, rows), SKETCH)
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    texts = sketch.groupBy("set_low", "set_high", "n_shingles").agg(F.min("row").alias("text_row")).checkpoint()
    firsts = texts.filter("n_shingles > 0").select(F.col("text_row").alias("row"))
    places = shared_buckets(sketch.join(firsts, "row", "left_semi").select("row", "bands"), bands)

    blocks = F.ceil(F.col("n_texts") / BLOCK_TEXTS).cast("int")
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    cells = (places.withColumn("blocks", blocks).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("cell", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))))
    needed = cells.groupBy("row").agg(
        F.first("bands").alias("bands"), F.collect_list(F.struct("cell", "band", "block", "blocks")).alias("cells"))
    needed = needed.join(sketch.select("row", F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "row")
    compared = source.join(broadcast_if_small(needed.checkpoint(), 50_000), F.col("doc_id").eqNullSafe(F.col("id"))
                           & (F.col("text_key") == F.col("key"))).select("text", "row", "bands", "cells")
    links = (compared.mapInArrow(_cell_rows, CELL).repartition("cell").sortWithinPartitions("cell", "row")
             .mapInArrow(_links(similarity), LINKS).checkpoint())

    joined = connected_components(links.select(F.col("row").alias("src"), F.col("root").alias("dst")))
    counts = links.groupBy("row").agg(F.sum("n_links").alias("n_links"))
    labels = joined.join(counts, joined["node"] == counts["row"]).select("node", "component", "n_links").checkpoint()
    labelled = (texts.join(labels, F.col("text_row") == F.col("node"), "left")
                .select("set_low", "set_high", "n_shingles", F.coalesce("component", "text_row").alias("component"),
                        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    found = sketch.drop("bands").join(labelled, ["set_low", "set_high", "n_shingles"]).checkpoint()
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    groups = found.groupBy("component").agg(F.min(first).alias("first"), F.count("*").alias("group_size")).checkpoint()
    return found.join(groups, "component").select(
        "doc_id", "text_key", F.col("first.id").alias("group_id"), "n_links", "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group of ``near_groups``, with all its columns."""
    return keep_rows(docs, near_groups(docs, similarity))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups and numbers of links of all documents."""
    return near_groups(read_table(spark, folder, "documents")).drop("text_key")
