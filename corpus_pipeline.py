"""A corpus pipeline: raw documents in, token ids for training out.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; its
result is written as Parquet and read again as the next stage's documents.  All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm import bpe, exact_dedup, language_id, ngram_join, source_mixing
from reelframe.session import scratch_path
from reelframe.sources import read_table

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without letters go, and those that no language fits better than
    all others together."""
    found = language_id.identify_languages(docs, language_id.fit_on_documents(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("lang_score") > LEAST_SCORE)
    return found.filter(known).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of texts that are equal without white space, the longest original stays."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of texts linked by similarity, one stays."""
    return ngram_join.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Small sources are read up to twice, so that large ones weigh less.  The
    rows are in the order of the mix: every stretch has the sources' weights."""
    mixed = source_mixing.mix_sources(docs)
    return mixed.orderBy("mix_position", F.xxhash64("doc_id")).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids, packed for training."""
    return bpe.encode_texts(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixed sources", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
