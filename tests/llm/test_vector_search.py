"""Nearest vectors against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelframe.llm import vector_search

VECTORS = "vec_id long, vector array<float>, point string"


def true_neighbours(rows, count=20):
    usable = {}
    for i, v in rows:
        if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v):
            usable[i] = min(usable.get(i, v), v)
    ids = np.array(sorted(usable))
    vectors = np.array([usable[i] for i in ids], dtype=np.float32).astype(np.float64)
    out = {}
    for i in ids[ids % 20 == 0]:
        scores = np.array([float(np.dot(usable_v, vectors[ids == i][0])) for usable_v in vectors])
        order = [j for j in np.lexsort((ids, -np.round(scores, 12))) if ids[j] != i][:count]
        out[int(i)] = [(int(ids[j]), scores[j]) for j in order]
    return out


def found_neighbours(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_the_table(spark):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(data_dir("sf0.1") + "/embeddings.parquet").collect()]
    wanted = true_neighbours(rows)
    found = found_neighbours(vector_search.run_nearest_embeddings(spark, data_dir("sf0.1")))
    assert set(found) == set(wanted) and all(len(x) == 20 for x in found.values())
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) for q in wanted)
    assert hits >= 0.93 * 20 * len(wanted)


@pytest.mark.parametrize("block", [4096, 3])
def test_odd_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_POINTS", block)
    random = np.random.default_rng(2)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 4)]) for i in range(1, 60)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(60, 160)]  # one vector that many rows repeat
    rows += [(200, None), (220, [0.0] * 4), (240, [1.0, None, 0.0, 0.0]), (260, [float("nan")] * 4), (280, [float("inf")] * 4),
             (None, [1.0] * 4), (300, [1.0] * 4), (300, [1.0] * 4)]
    df = spark.createDataFrame([(*r, "x") for r in rows], VECTORS)
    found = found_neighbours(vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, recall=1.0))
    wanted = true_neighbours(rows)
    assert set(found) == set(wanted)
    for query, near in wanted.items():
        assert [s for _, s in found[query]] == pytest.approx([s for _, s in near])
        assert [i for i, _ in found[query]] == [i for i, _ in near]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 1.0], "x")], VECTORS)
    query = F.col("vec_id") % 20 == 0
    assert found_neighbours(vector_search.nearest_vectors(few, query)) == {0: [(1, 0.5)]}
    assert vector_search.nearest_vectors(few.filter("vec_id = 0"), query).count() == 0
    assert vector_search.nearest_vectors(few.limit(0), query).count() == 0


def test_small_clusters_give_full_lists(spark):
    """Leaves with fewer vectors than a list is long."""
    random = np.random.default_rng(8)
    centres = random.normal(0, 10, (700, 8))
    rows = [(i, (centres[i % 700] + random.normal(0, 0.01, 8)).tolist(), "x") for i in range(3500)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, VECTORS), F.col("vec_id") >= 0, recall=0.5)
    counts = found.groupBy("query_id").count().groupBy("count").count().collect()
    assert [tuple(r) for r in counts] == [(20, 3500)]
