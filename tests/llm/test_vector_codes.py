"""Vector codes against comparing every part with every entry in plain Python."""

import hashlib
import math

import numpy as np
import pytest

from conftest import data_dir
from reelframe.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def by_brute_force(rows, parts=4, entries=256, rounds=4):
    kept = [(i, [math.floor(1024 * x) for x in np.array(v, np.float32).tolist()], label) for i, v, label in rows
            if v is not None and None not in v and all(map(math.isfinite, v))]
    kept.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    width = len(kept[0][1]) // parts
    split = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in split[:entries]] for p in range(parts)]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for v in split:
                members.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, points in members.items():
                book[i] = [sum(column) // len(points) for column in zip(*points)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    coded = []
    for (vec_id, _, label), v in zip(kept, split):
        found = [nearest(v[p], books[p]) for p in range(parts)]
        coded.append((vec_id, label, "".join(f"{i:02x}" for _, i in found), sum(d for d, _ in found)))
    errors = {}
    for _, label, _, error in coded:
        errors[label] = errors.get(label, 0) + error
    return sorted(((i, code, error, errors[label], digest) for i, label, code, error in coded), key=str)


def codes(spark, rows):
    table = spark.createDataFrame([(*r, "own") for r in rows], VECTORS)
    return sorted(map(tuple, vector_codes.compress_vectors(table).collect()), key=str)


def test_matches_brute_force(spark):
    table = spark.read.parquet(data_dir("sf0.001") + "/embeddings.parquet")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = vector_codes.run_vector_codes(spark, data_dir("sf0.001"))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == by_brute_force(rows)


def test_odd_vectors(spark):
    random = np.random.default_rng(4)
    rows = [(i, random.integers(-2, 3, 8).astype(float).tolist(), i % 3 or None) for i in range(5, 600)]
    rows += [(i, [0.5] * 8, 1) for i in range(600, 900)] + [(5, [0.0] * 8, 2)] * 3  # copies, and one id for several rows
    rows += [(1, None, 1), (2, [None] + [1.0] * 7, 1), (3, [math.nan] * 8, 1), (4, [-math.inf] * 8, 1), (None, [1.0] * 8, 7)]
    assert codes(spark, rows) == by_brute_force(rows)


def test_few_no_and_unequal_vectors(spark):
    few = [(1, [1.0, 2.0, 3.0, 4.0], None), (2, [-0.0001, 0.0, 0.0, 0.0], None)]
    assert codes(spark, few) == by_brute_force(few)
    assert codes(spark, few + [(0, [1.0, 2.0], 1)] + [(3, [], 1)]) == by_brute_force(few)
    assert codes(spark, []) == [] and codes(spark, [(1, None, 1)]) == []


@pytest.mark.parametrize("spread", [2, 300])
def test_search_finds_the_first_nearest_entry(spread):
    random = np.random.default_rng(spread)
    book, points = random.integers(-spread, spread, (256, 5)), random.integers(-spread, spread, (3000, 5))
    distances = ((points[:, None] - book) ** 2).sum(axis=2)
    index, best = vector_codes.nearest_entries(points, book)
    assert (index == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()
