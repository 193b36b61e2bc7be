"""Text scores: counts against plain Python, normalised probabilities, and
held-out texts against word frequencies."""

import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelframe.llm import neural_lm
from rows import docs_table


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0d]+", lowered) + [None]


def check_counts(rows, found, learned):
    counts = Counter(t for text in learned for t in tokens(text))
    total = sum(counts.values())
    log_size = log10(total + 0.1 * (len(counts) + 1))
    wanted = []
    for doc_id, text in rows:
        own = tokens(text)
        wanted.append((doc_id, len(own), sum(counts[t] > 0 for t in own), total,
                       sum(log10(counts[t] + 0.1) - log_size for t in own)))
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in found]
    for a, b in zip(sorted(wanted, key=repr), sorted(got, key=repr), strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], rel=1e-9)


@pytest.mark.parametrize("shared", [1_000_000, 10, 0])
def test_odd_rows(spark, shared):
    rows = [(1, "The the THE É é"), (2, None), (2, None), (3, ""), (None, "x\x0by"), (4, "a b c d e f " * 3000),
            (5, "only here"), (6, "x the a"), (7, "  ")]
    df = docs_table(spark, rows, extra={"hash": 1, "row": 2, "n": 3, "learn": "x"})
    found = neural_lm.score_texts(df, F.col("doc_id") < 5, shared).collect()
    check_counts(rows, found, [t for i, t in rows if i is not None and i < 5])
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)


def test_nothing_to_learn_from(spark):
    found = neural_lm.score_texts(docs_table(spark, ["a b"]), F.lit(False)).first()
    assert (found.n_tokens, found.n_known, found.train_tokens) == (3, 0, 0) and np.isfinite(found.score)
    assert neural_lm.score_texts(docs_table(spark, []), F.lit(True)).count() == 0


def test_probabilities_are_normalised():
    order, starts = neural_lm.arrange_classes(np.random.default_rng(2).integers(0, neural_lm.GROUPS, 5000))
    assert sorted(order) == list(range(5000)) and 256 < len(starts) < 500
    model = neural_lm.LogBilinear.start(np.full(5001, 1 / 5001), np.append(starts, [5000, 5001]))
    random = np.random.default_rng(1)
    model.table += random.normal(0, 0.3, model.table.shape).astype(np.float32)
    before = random.integers(0, 5002, neural_lm.CONTEXT)
    logs = [model.log_chances(np.append(before, token))[0] for token in range(5001)]
    assert np.exp(logs).sum() == pytest.approx(1, rel=1e-4)


def test_runs_are_summed():
    random = np.random.default_rng(4)
    rows, values = random.zipf(1.5, 3000) % 500, random.normal(size=(3000, 3))
    order = np.argsort(rows, kind="stable")
    found, first = np.unique(rows[order], return_index=True)
    wanted = [values[rows == row].sum(axis=0) for row in found]
    assert np.allclose(neural_lm.sum_runs(values, order, first), wanted)


def test_texts_are_parted_in_the_stream():
    stream, rows = neural_lm.token_stream(np.array([5, 6, 7]), np.array([2, 0, 1]), end=9)
    start = [10] * neural_lm.CONTEXT
    assert stream.tolist() == [*start, 5, 6, 9, *start, 9, *start, 7, 9]
    real = stream[neural_lm.CONTEXT:] < 10
    assert rows[real].tolist() == [0, 0, 0, 1, 2, 2]


def test_rare_words_are_learned_from_context(spark):
    # Made-up words with one ending, each always followed by the same other one.
    pairs = [(f"a{i}xx", f"b{i}xx") for i in range(1000)]
    random = np.random.default_rng(3)
    texts = [" ".join(" ".join(pairs[i]) for i in random.permutation(1000)) for _ in range(60)]
    right = [" ".join(pair) for pair in pairs]
    wrong = [f"{pairs[i][0]} {pairs[i - 1][1]}" for i in range(1000)]
    docs = docs_table(spark, texts + right + wrong).coalesce(1)
    scores = {r.doc_id: r.score for r in neural_lm.score_texts(docs, F.col("doc_id") < 60).collect()}
    better = sum(scores[60 + i] > scores[1060 + i] + 0.1 for i in range(1000))
    assert better > 900


def test_held_out_texts_are_better_predicted(spark):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text").collect()
    found = neural_lm.run_document_scores(spark, data_dir("sf0.01")).collect()
    check_counts(docs, found, [r.text for r in docs if crc32(str(r.doc_id).encode()) % 10])
    held = [r for r in found if r.held_out]
    assert len(held) > 50
    gain = sum(r.score - r.base_score for r in held) / sum(r.n_tokens for r in held)
    print("gain in log10 per token", gain, "of", sum(r.base_score for r in held) / sum(r.n_tokens for r in held))
    assert gain > 0.05
