"""Small tables for the tests of text operators."""

from pyspark.sql import functions as F

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_table(spark, texts, extra=None, source="s"):
    """Documents from a list of texts (ids count from 0) or of (id, text)."""
    rows = [(i, t) if not isinstance(t, tuple) else t for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, None, source, None) for i, t in rows], DOCS)
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df
