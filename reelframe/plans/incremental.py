"""Per-movie rating statistics refreshed incrementally.

Each run folds the rows ingested after the previous run's high-water mark,
up to a cut-off, into the stored statistics.  The statistics are sums, counts
and maxima, so merging partial results gives exactly the full recompute.  The
stored table is a versioned snapshot whose version number *is* the
high-water mark (epoch microseconds): the mark and the result are committed by
one write, a failed run leaves the previous version in force, and a repeated
run with the same cut-off finds its version already present and does nothing.
Rows ingested exactly at the mark were taken by the earlier run (its window
is closed on the right), so none is skipped or counted twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.functions.text import trim_text
from reelframe.session import scratch_path
from reelframe.sources.snapshots import latest_version, read_snapshot, write_snapshot
from reelframe.sources.tables import read_table

PARTIAL_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating_rows", T.LongType()),
    T.StructField("rated_count", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("last_ingested_at", T.TimestampType()),
])

OUTPUT_COLUMNS = ("movie_id", "rating_rows", "rated_count", "total", "avg_rating",
                  "last_ingested_at")


def partial_movie_stats(ratings: DataFrame) -> DataFrame:
    """Mergeable per-movie statistics of some ratings rows."""
    return (ratings.groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count("rating").alias("rated_count"),
                 F.coalesce(F.sum(F.col("rating").cast("long")), F.lit(0)).alias("total"),
                 F.max("ingested_at").alias("last_ingested_at")))


def merge_movie_stats(*parts: DataFrame) -> DataFrame:
    """Combine partial statistics of disjoint row sets."""
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.groupBy("movie_id")
            .agg(F.sum("rating_rows").alias("rating_rows"),
                 F.sum("rated_count").alias("rated_count"),
                 F.sum("total").alias("total"),
                 F.max("last_ingested_at").alias("last_ingested_at")))


def finish_movie_stats(stats: DataFrame) -> DataFrame:
    """Add the mean (NULL when no rating has a value) and order the columns."""
    avg = F.when(F.col("rated_count") > 0, F.col("total") / F.col("rated_count"))
    return stats.withColumn("avg_rating", avg).select(*OUTPUT_COLUMNS)


def movie_ingest_stats(ratings: DataFrame) -> DataFrame:
    """The full recompute that every sequence of refreshes must equal."""
    return finish_movie_stats(partial_movie_stats(ratings))


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(moment: datetime) -> int:
    """Exact epoch microseconds; a naive datetime is read as local time, as
    PySpark does when it converts one to a timestamp."""
    if moment.tzinfo is None:
        moment = moment.astimezone(timezone.utc)
    return (moment - _EPOCH) // timedelta(microseconds=1)


def _from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=int(micros))


def refresh_movie_stats(spark: SparkSession, ratings: DataFrame, table_path: str,
                        cutoff: datetime) -> bool:
    """Fold rows with mark < ingested_at <= ``cutoff`` into the table at
    ``table_path``.  Returns False when the table is already at or past the
    cut-off (nothing to do)."""
    mark = latest_version(spark, table_path)
    target = _micros(cutoff)
    if mark is not None and mark >= target:
        return False
    window = F.col("ingested_at") <= F.lit(cutoff)
    if mark is not None:
        # a timestamp literal, so that the lower bound reaches the scan too
        window = window & (F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    fresh = partial_movie_stats(ratings.where(window))
    previous = read_snapshot(spark, table_path, PARTIAL_SCHEMA, mark) if mark is not None else None
    merged = merge_movie_stats(previous, fresh) if previous is not None else fresh
    write_snapshot(merged, table_path, target)
    return True


def read_movie_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """The statistics as of the latest committed run."""
    snap = read_snapshot(spark, table_path, PARTIAL_SCHEMA)
    if snap is None:
        snap = spark.createDataFrame([], PARTIAL_SCHEMA)
    return finish_movie_stats(snap)


def incremental_movie_stats(spark: SparkSession, ratings: DataFrame, table_path: str,
                            cutoffs: list[datetime]) -> DataFrame:
    """Run one refresh per cut-off, in order, and return the resulting table."""
    for cutoff in cutoffs:
        refresh_movie_stats(spark, ratings, table_path, cutoff)
    return read_movie_stats(spark, table_path)


def run_incremental_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three refreshes over the whole table: cut at the first and third
    quartile of ingestion time (computed by Spark), then at the latest row."""
    ratings = read_table(spark, tables_dir, "ratings")
    micros = ratings.select(F.unix_micros("ingested_at").alias("t"))
    quartiles = micros.approxQuantile("t", [0.25, 0.75], 0.001)  # none for an empty table
    last = micros.agg(F.max("t")).first()[0]
    cutoffs = [_from_micros(v) for v in (*quartiles, last) if v is not None]
    return incremental_movie_stats(spark, ratings, scratch_path(spark, "movie-stats"), cutoffs)


INCREMENTAL_MOVIE_STATS_SQL = """
SELECT trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS movie_id,
       count(*) AS rating_rows, count(rating) AS rated_count,
       CAST(coalesce(sum(rating), 0) AS BIGINT) AS total, avg(rating) AS avg_rating,
       max(ingested_at) AS last_ingested_at
FROM ratings GROUP BY 1"""
