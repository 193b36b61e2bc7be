"""Mixed sources against their limits and budgets."""

from collections import Counter, defaultdict
from math import log2

import pytest
from pyspark.sql import functions as F

from reelframe.llm import source_mixing
from rows import DOCS


def table(spark, sizes, words=5):
    rows = [(i, "w " * words, None, source, None) for source, n in sizes.items() for i in range(n)]
    return spark.createDataFrame(rows, DOCS)


def read_words(mixed, words=5):
    return {r.source: r["count"] * words for r in mixed.groupBy("source").count().collect()}


def test_repetition_limit(spark):
    sizes = {"big": 4000, "mid": 400, None: 100}
    mixed = source_mixing.mix_sources(table(spark, sizes), most_passes=3.0)
    found = read_words(mixed)
    assert found["big"] == 4000 * 5                       # the largest is read once
    assert found[None] == pytest.approx(3.0 * 100 * 5, rel=0.03)  # the smallest up to the limit
    assert sizes["mid"] * 5 < found["mid"] < 3 * sizes["mid"] * 5
    each = mixed.groupBy("source", "doc_id").count().agg(F.min("count"), F.max("count")).first()
    assert each[0] == 1 and each[1] == 3


def test_entropy_and_budget(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "DOCS_PER_BLOCK", 64)
    mixed = source_mixing.mix_sources(table(spark, {"a": 3000, "b": 600, "c": 300}), entropy=1.3, budget_words=6000)
    found = read_words(mixed)
    total = sum(found.values())
    assert total == pytest.approx(6000, rel=0.02)
    assert -sum(n / total * log2(n / total) for n in found.values()) == pytest.approx(1.3, abs=0.02)


def test_entropy_below_the_natural_one(spark):
    docs = table(spark, {"a": 3000, "b": 2000, "c": 1000})
    found = read_words(source_mixing.mix_sources(docs, entropy=1.0, budget_words=10_000))
    total = sum(found.values())
    assert -sum(n / total * log2(n / total) for n in found.values()) == pytest.approx(1.0, abs=0.02)
    with pytest.raises(ValueError):
        source_mixing.mix_sources(table(spark, {"a": 10, "b": 10}), entropy=0.5)


def test_passes_match_the_formula(spark):
    """Sizes of the mix against weights computed here, for a known exponent."""
    sizes = {"a": 4000, "b": 1000, "c": 500}
    found = read_words(source_mixing.mix_sources(table(spark, sizes), most_passes=2.0))
    exponent = 1 - log2(2.0) / log2(4000 / 500)  # the smallest source is read twice, the largest once
    for source, n in sizes.items():
        assert found[source] / 5 == pytest.approx(n * (n / 4000) ** (exponent - 1), rel=0.03)


def test_every_stretch_has_the_weights(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "DOCS_PER_BLOCK", 50)
    mixed = source_mixing.mix_sources(table(spark, {"a": 3000, "b": 1000}), most_passes=2.0)
    whole, half = read_words(mixed), read_words(mixed.filter("mix_position < 0.5"))
    for source in whole:
        assert half[source] == pytest.approx(whole[source] / 2, rel=0.12)


def test_odd_rows(spark):
    rows = [(1, None, None, "a", None), (1, None, None, "a", None), (None, "", None, None, None),
            (2, "x " * 50_000, None, "b", None)]
    df = spark.createDataFrame(rows, DOCS).withColumn("block", F.lit(1)).withColumn("words", F.lit("w")).withColumns({"_key": F.lit(1), "__pass": F.lit(2)})
    mixed = source_mixing.mix_sources(df)
    assert mixed.columns == [*df.columns, "mix_pass", "mix_position"]
    found = Counter(r.doc_id for r in mixed.collect())
    assert found[1] >= 2 and found[None] >= 1 and found[2] == 1
    assert source_mixing.mix_sources(df.limit(0)).count() == 0
