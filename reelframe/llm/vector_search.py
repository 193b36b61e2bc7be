"""Approximate nearest neighbours by inner product, with a k-means tree.

The tree is fitted on a bounded sample: every node's vectors are clustered
again until few are left.  All vectors are then indexed by the leaf they
descend to.  A search visits leaves best bin first: a priority queue holds the
nodes seen so far by their centre's product with the query.  How many leaves to
visit is calibrated: for some queries the true neighbours are found by brute
force, and the visits are widened until the wanted share of them is reached.

Equal vectors are one point with its smallest ids, so a vector that many rows
repeat costs as much as any other; a leaf with many points is searched in
blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.session import checkpoint_root
from reelframe.sources import read_table

NEIGHBOURS = 20
SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 200
TARGET_RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 32
BLOCK_POINTS = 4096
QUERY_ROWS = 512
ROWS_PER_BATCH = 4096

FOUND = "query_id long, point long, score double"


@dataclass
class Tree:
    """A node's centre, its children (none for a leaf) and its leaf number."""
    centres: np.ndarray
    children: list[list[int]]
    leaves: np.ndarray

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre on every level."""
        out = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not self.children[node]:
                out[rows] = self.leaves[node]
            elif len(rows):
                nearest = nearest_centre(vectors[rows], self.centres[self.children[node]])
                waiting += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a search visits them."""
        products = self.centres @ query
        queue = [(-products[0], 0)]
        while queue:
            _, node = heappop(queue)
            if not self.children[node]:
                yield int(self.leaves[node])
            for child in self.children[node]:
                heappush(queue, (-products[child], child))


def nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray) -> Tree:
    """Cluster the sample, then each cluster, down to ``LEAF_SAMPLE`` vectors."""
    random = np.random.default_rng(3)
    centres, children, leaves, n_leaves = [sample.mean(axis=0)], [[]], [-1], 0
    waiting = [(0, sample)]
    while waiting:
        node, members = waiting.pop()
        parts = []
        if len(members) > LEAF_SAMPLE:
            means = members[random.choice(len(members), BRANCHES, replace=False)]
            for _ in range(8):
                nearest = nearest_centre(members, means)
                parts = [members[nearest == i] for i in range(BRANCHES)]
                parts = [p for p in parts if len(p)]
                means = np.stack([p.mean(axis=0) for p in parts])
                if len(parts) < BRANCHES:
                    means = np.concatenate([means, members[random.choice(len(members), BRANCHES - len(parts))]])
        if len(parts) < 2:
            leaves[node], n_leaves = n_leaves, n_leaves + 1
            continue
        for part in parts:
            children[node].append(len(centres))
            waiting.append((len(centres), part))
            centres.append(part.mean(axis=0))
            children.append([])
            leaves.append(-1)
    return Tree(np.stack(centres), children, np.array(leaves))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch in double precision."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that take part.

    Left out are null ids, vectors that are null, zero or hold null or
    non-finite components, and vectors of another length than most.  Of rows
    with the same id the one with the smallest vector counts.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (vectors.filter("vec_id is not null and vector is not null")
              .filter(finite & F.exists("vector", lambda x: x != 0))
              .groupBy("vec_id").agg(F.min("vector").alias("vector")).checkpoint())
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.filter(F.size("vector") == (length.n if length else 0))


def distinct_points(usable: DataFrame, most_ids: int) -> DataFrame:
    """Equal vectors as one point: point (the smallest id), ids (the smallest
    ``most_ids`` ids; no search needs more) and vector."""
    first_ids = Window.partitionBy("vector").orderBy("vec_id")
    kept = usable.withColumn("place", F.row_number().over(first_ids)).filter(F.col("place") <= most_ids)
    return kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(
        F.col("ids")[0].alias("point"), "ids", "vector")


def _top(query_ids: np.ndarray, queries: np.ndarray, points: np.ndarray, vectors: np.ndarray,
         count: int, visited: np.ndarray | None = None) -> pa.RecordBatch:
    """The ``count`` points with the largest products for each query; of
    equal ones, those that come first.  ``visited`` tells which are compared."""
    scores = queries @ vectors.T
    if visited is not None:
        scores[~visited] = -np.inf
    count = min(count, len(points))
    near = np.argsort(-scores, axis=1, kind="stable")[:, :count]
    best = np.take_along_axis(scores, near, axis=1).ravel()
    found = best > -np.inf
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(query_ids, count)[found]), pa.array(points[near].ravel()[found]), pa.array(best[found])],
        names=["query_id", "point", "score"])


def best_points(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "point")
    return found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= count).drop("place")


def calibrate(index: DataFrame, queries: DataFrame, tree: Tree, count: int, recall: float) -> int:
    """How many leaves to visit: widened until the share ``recall`` of the
    true neighbours of a bounded number of queries lies in them."""
    total = queries.count()
    rate = 1_000_000 * CALIBRATION_QUERIES / max(total, 1)
    chosen = queries.filter(F.pmod(F.xxhash64("query_id"), F.lit(1_000_000)) < rate).toArrow()
    if not chosen.num_rows:
        return 1
    ids, vectors = chosen["query_id"].to_numpy(), matrix(chosen["vector"].combine_chunks())
    shared = index.sparkSession.sparkContext.broadcast((ids, vectors))

    def compare(batches):
        ids, vectors = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_POINTS):
                part = batch.slice(at, BLOCK_POINTS)
                yield _top(ids, vectors, part.column(0).to_numpy(), matrix(part.column(1)), count)

    truth = best_points(index.select("point", "vector").mapInArrow(compare, FOUND), count)
    leaves = truth.join(index.select("point", "leaf"), "point").select("query_id", "leaf").collect()
    turns = {int(i): {leaf: turn for turn, leaf in enumerate(tree.best_bins(v), 1)} for i, v in zip(ids, vectors)}
    needed = sorted(turns[r.query_id][r.leaf] for r in leaves)
    visits = 1
    while sum(n <= visits for n in needed) < recall * len(needed):
        visits += 1
    return visits


def lay_out(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first cell and the number of cells of each leaf.

    A cell holds about ``BLOCK_POINTS`` points: neighbouring small leaves
    share one, and a large leaf is split into several.
    """
    places, cell, held = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if held and held + size > BLOCK_POINTS:
            cell, held = cell + 1, 0
        blocks = -(-size // BLOCK_POINTS)
        places[leaf] = cell, blocks
        cell, held = (cell + blocks, 0) if blocks > 1 else (cell, held + size)
    return places


def _visits(shared, count: int):
    """For each query the cells it is compared in, with the leaves it visits
    there.  The leaves hold at least ``count`` points if there are so many."""
    def visit(batches):
        tree, sizes, places, visits = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS)
                cells, rows, leaves = [], [], []
                for row, query in enumerate(matrix(part.column(1))):
                    visited: dict[int, list[int]] = {}
                    seen = 0
                    for turn, leaf in enumerate(tree.best_bins(query)):
                        if turn >= visits and seen >= count:
                            break
                        seen += sizes.get(leaf, 0)
                        first, blocks = places.get(leaf, (0, 0))
                        for cell in range(first, first + blocks):
                            visited.setdefault(cell, []).append(leaf)
                    cells += visited
                    leaves += visited.values()
                    rows += [row] * len(visited)
                for low in range(0, len(cells), ROWS_PER_BATCH):
                    taken = pa.array(rows[low:low + ROWS_PER_BATCH], pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells[low:low + ROWS_PER_BATCH], pa.int64()), pa.array([True] * len(taken)),
                         part.column(0).take(taken), part.column(1).take(taken),
                         pa.array(leaves[low:low + ROWS_PER_BATCH], pa.list_(pa.int64()))],
                        names=["cell", "is_query", "id", "vector", "leaves"])
    return visit


def _search(count: int):
    """Compare each cell's queries with its points, which come first, in the
    leaves that the query visits."""
    def search(batches):
        cell, points, vectors, leaves = None, [], [], []
        for batch in batches:
            cells, is_query = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            ids = batch.column(2).to_numpy()
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (is_query[1:] != is_query[:-1])) + 1
            for low, high in zip(np.append(0, cuts), np.append(cuts, len(cells))):
                if low == high:
                    continue
                if cells[low] != cell:
                    cell, points, vectors, leaves = cells[low], [], [], []
                if not is_query[low]:
                    points.append(ids[low:high])
                    vectors.append(matrix(batch.column(3).slice(low, high - low)))
                    leaves.append(batch.column(4).slice(low, high - low).flatten().to_numpy())
                    continue
                if not points:  # no point fell into this part of a large leaf
                    continue
                points, vectors, leaves = ([np.concatenate(x)] for x in (points, vectors, leaves))
                for at in range(low, high, QUERY_ROWS):
                    size = min(QUERY_ROWS, high - at)
                    visited = [np.isin(leaves[0], x) for x in batch.column(4).slice(at, size).to_pylist()]
                    yield _top(ids[at:at + size], matrix(batch.column(3).slice(at, size)), points[0], vectors[0],
                               count, np.stack(visited))
    return search


def fit_on_sample(points: DataFrame, total: int) -> Tree:
    rate = 1_000_000 * SAMPLE_VECTORS / total
    sample = points.filter(F.pmod(F.xxhash64("point"), F.lit(1_000_000)) < rate).select("vector").toArrow()
    if not sample.num_rows:
        sample = points.select("vector").limit(1).toArrow()
    return fit_tree(matrix(sample["vector"].combine_chunks()))


def build_index(points: DataFrame, tree: Tree) -> DataFrame:
    """Every point with its leaf and its block (of bounded size) within it."""
    fitted = points.sparkSession.sparkContext.broadcast(tree)

    def descend(batches):
        for batch in batches:
            leaves = fitted.value.assign(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], names=["point", "vector", "leaf"])

    kind = points.schema["vector"].dataType.simpleString()
    return points.select("point", "vector").mapInArrow(
        descend, f"point long, vector {kind}, leaf long").checkpoint()


def search_index(index: DataFrame, queries: DataFrame, tree: Tree, visits: int, count: int) -> DataFrame:
    """The best ``count`` points (query_id, point, score) in the visited leaves."""
    spark = index.sparkSession
    sizes = {r.leaf: r["count"] for r in index.groupBy("leaf").count().collect()}  # bounded by the sample
    places = lay_out(sizes)
    shared = spark.sparkContext.broadcast((tree, sizes, places, visits))
    kind = index.schema["vector"].dataType.simpleString()
    asked = queries.select("query_id", "vector").mapInArrow(
        _visits(shared, count), f"cell long, is_query boolean, id long, vector {kind}, leaves array<long>")
    cells = spark.createDataFrame([(leaf, *place) for leaf, place in places.items()], "leaf long, first long, blocks long")
    cell = F.col("first") + F.pmod(F.xxhash64("point"), F.col("blocks"))
    placed = index.join(F.broadcast(cells), "leaf").select(
        cell.alias("cell"), F.lit(False).alias("is_query"), F.col("point").alias("id"), "vector",
        F.array("leaf").alias("leaves"))
    cells = placed.unionByName(asked).repartition("cell").sortWithinPartitions("cell", "is_query", "id")
    return best_points(cells.mapInArrow(_search(count), FOUND), count)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS,
                    recall: float = TARGET_RECALL) -> DataFrame:
    """The ``count`` nearest vectors by inner product of each query.

    ``vectors`` needs vec_id and vector (array of numbers); ``is_query`` is a
    condition on vec_id.  ``usable_vectors`` tells which rows take part.  A
    vector is not its own neighbour; ties go to the smaller vec_id; a query
    has fewer rows only if there are fewer other vectors.

    Returns query_id, rank (from 1), vec_id and score.
    """
    checkpoint_root(vectors.sparkSession)
    usable = usable_vectors(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector"))
    points = distinct_points(usable, count + 1).checkpoint()
    total = points.count()
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = fit_on_sample(points, total)
    index = build_index(points, tree)
    # Queries with equal vectors are searched once.
    asked = usable.filter(is_query).join(points.select("vector", "point"), "vector").select("vec_id", "point").checkpoint()
    queries = points.join(asked.select("point").distinct(), "point").select(F.col("point").alias("query_id"), "vector")
    visits = calibrate(index, queries, tree, count + 1, recall)
    found = search_index(index, queries, tree, visits, count + 1)

    ranked = found.join(points.select("point", "ids"), "point").select(
        "query_id", "score", F.explode("ids").alias("point"))
    nearest = best_points(ranked, count + 1).groupBy("query_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("distance"), F.col("point").alias("vec_id")))).alias("near"))
    own = asked.join(nearest, asked["point"] == nearest["query_id"]).select(asked["vec_id"].alias("own"), "near")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("own")), 1, count)
    return own.select(F.col("own").alias("query_id"), F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", (-F.col("found.distance")).alias("score"))


def run_nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0)
