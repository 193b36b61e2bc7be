"""Run each streaming job over the parquet tables of a folder until the
available data is consumed, and return its result table.

The tables are streamed in file order (``availableNow``), at most 128 MB per
micro-batch (or one file) however many files that is, with the job's state,
checkpoint and result below a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelframe.session import scratch_path
from reelframe.sources.tables import read_table
from reelframe.streaming import bursts, jobs


# State that a watermark has closed is only dropped between micro-batches, so
# executors hold the state of one whole micro-batch (and of the one before it).
BATCH_BYTES = 128 << 20


def table_glob(tables_dir: str, name: str) -> str:
    """A glob naming exactly one table, whether it is stored as one parquet
    file or as a folder (the file stream source lists a folder or a glob)."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType) -> DataFrame:
    return jobs.parquet_stream(spark, table_glob(tables_dir, name), schema, bytes_per_batch=BATCH_BYTES)


def _ratings_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _table_stream(spark, tables_dir, "ratings", jobs.RATINGS_STREAM_SCHEMA)


def run_stream_movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-movie-rating-counts")
    _finish(jobs.stream_movie_rating_counts(_ratings_stream(spark, tables_dir), f"{base}/table",
                                            f"{base}/checkpoint"))
    return jobs.read_table_state(spark, f"{base}/table", jobs.MOVIE_COUNTS_SCHEMA, ["movie_id"])


def run_stream_hourly_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-hourly-movie-counts")
    _finish(jobs.stream_hourly_movie_counts(_ratings_stream(spark, tables_dir), f"{base}/table",
                                            f"{base}/checkpoint"))
    return jobs.read_ended_hours(spark, f"{base}/table", read_table(spark, tables_dir, "ratings"))


def run_stream_late_rating_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-late-rating-monitor")
    _finish(jobs.stream_late_rating_monitor(_ratings_stream(spark, tables_dir), f"{base}/table",
                                            f"{base}/checkpoint"))
    return jobs.read_table_state(spark, f"{base}/table", jobs.LATE_MONITOR_SCHEMA, ["rating_date"])


def run_stream_windowed_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-windowed-top-movies")
    _finish(jobs.stream_windowed_top_movies(_ratings_stream(spark, tables_dir), f"{base}/table",
                                            f"{base}/checkpoint"))
    return jobs.top_movies_per_day(jobs.read_daily_parts(spark, f"{base}/table"))


def run_stream_rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-rating-bursts")
    _finish(bursts.stream_rating_bursts(_ratings_stream(spark, tables_dir), f"{base}/table", f"{base}/checkpoint"))
    return bursts.read_bursts(spark, f"{base}/table")


def run_stream_ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-ingest-ratings")
    lines = _table_stream(spark, tables_dir, "feed_lines", jobs.FEED_STREAM_SCHEMA)
    _finish(jobs.stream_ingest_ratings(lines, f"{base}/ratings", f"{base}/quarantine",
                                       f"{base}/checkpoint"))
    return jobs.read_loaded(spark, f"{base}/ratings", jobs.LOADED_RATINGS_SCHEMA)


def run_stream_apply_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "stream-apply-user-updates")
    updates = _table_stream(spark, tables_dir, "user_updates", jobs.UPDATES_STREAM_SCHEMA)
    _finish(jobs.stream_apply_user_updates(updates, f"{base}/log", f"{base}/checkpoint"))
    return jobs.read_users(spark, read_table(spark, tables_dir, "users"), f"{base}/log")


# -- expected-result SQL (DuckDB): the batch results each stream converges to --

_MID = "trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

STREAM_MOVIE_RATING_COUNTS_SQL = f"""
SELECT {_MID} AS movie_id, count(*) AS rating_rows, count(rating) AS rated_count,
       CAST(coalesce(sum(rating), 0) AS BIGINT) AS total, avg(rating) AS avg_rating
FROM ratings GROUP BY 1"""

STREAM_HOURLY_MOVIE_COUNTS_SQL = f"""
SELECT {_MID} AS movie_id, time_bucket(INTERVAL 1 HOUR, rated_at) AS window_start,
       count(*) AS rating_rows, count(rating) AS rated_count, avg(rating) AS avg_rating
FROM ratings
WHERE rated_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(rated_at) <= 86400000000
GROUP BY 1, 2"""

STREAM_LATE_RATING_MONITOR_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS rating_date, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000) AS late_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 30 * 86400000000)
         AS very_late_rows
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1"""

STREAM_RATING_BURSTS_SQL = """
WITH timely AS (
  SELECT DISTINCT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
  WHERE rated_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(rated_at) <= 86400000000),
loads AS (
  SELECT DISTINCT user_id, rated_at, count(*) OVER (
    PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW) AS load
  FROM timely),
runs AS (
  SELECT *, count(*) FILTER (WHERE load < 10) OVER (PARTITION BY user_id ORDER BY rated_at) AS run FROM loads)
SELECT user_id, min(rated_at) AS burst_start, max(rated_at) AS burst_end, max(load) AS peak_count
FROM runs WHERE load >= 10 GROUP BY user_id, run"""
