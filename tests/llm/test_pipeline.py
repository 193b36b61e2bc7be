"""The corpus pipeline on odd rows and on the smallest tables."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import data_dir
from rows import DOCS

ENGLISH = "the and of with that from this have " * 4
GERMAN = "der und die mit das von ist nicht " * 4


def test_stages_on_odd_rows(spark, scratch):
    rows = [(i, f"{ENGLISH} one{i} " * 3, "en", "a", None) for i in range(6)]
    rows += [(i, f"{GERMAN} zwei{i} " * 3, "de", None, 3) for i in range(6, 12)]
    rows += [(20, rows[0][1], "en", "a", None), rows[1], (None, None, None, None, None), (21, "", "en", "b", 0),
             (22, "123 !!", "en", "b", None), (23, "the and of", None, "b", None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("lang_pred", F.lit("x")).withColumn("row", F.lit(1))
    for table in (docs, docs.limit(0)):
        for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
            columns = table.columns
            result = stage(spark, table, scratch)
            assert result.columns[:len(columns)] == columns, name
            path = f"{scratch}/{i}-{columns.count('x')}-{id(docs)}-{id(table)}"
            result.write.parquet(path)
            table = spark.read.parquet(path)
        found = {r.doc_id for r in table.collect()}
        assert found == set() or {1, 6, 7, 23} <= found and not found & {None, 20, 21, 22}


def test_every_stretch_of_the_written_mix_has_the_weights(spark, scratch):
    rows = [(i, f"some words {i}", "en", "a" if i < 3000 else "b", None) for i in range(4000)]
    corpus_pipeline.mix_sources(spark, spark.createDataFrame(rows, DOCS), scratch).write.parquet(f"{scratch}/mix")
    files = sorted(Path(f"{scratch}/mix").glob("*.parquet"))
    written = [row for file in files for row in pq.read_table(file, columns=["doc_id", "source"]).to_pylist()]
    assert 4990 <= len(written) <= 5000  # the small source is read twice, up to its budget of words
    for at in range(0, 4500, 500):
        assert abs(sum(row["source"] == "b" for row in written[at:at + 500]) / 500 - 0.4) < 0.1
    assert all(a["doc_id"] != b["doc_id"] for a, b in zip(written, written[1:]))


def test_whole_run(spark):
    found = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert found.count() > 100 and "token_ids" in found.columns
