"""Streaming jobs over the rating stream, the landing-file stream and the
profile change feed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelframe.functions.text import trim_text, utc_date
from reelframe.operators.ordering import top_k_per_group
from reelframe.plans import feeds
from reelframe.plans.profiles import USER_COLUMNS, apply_changes, winning_changes
from reelframe.operators.aggregates import latest_by
from reelframe.schemas import FEED_LINES, RATINGS, USER_UPDATES
from reelframe.sources.changelog import append_changes, read_changes, read_latest
from reelframe.sources.commits import VERSION, read_all_versions, read_version

DAY_US = 24 * 3600 * 1_000_000


# -- sinks -------------------------------------------------------------------

def upsert_sink(table_path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: append a micro-batch's keyed rows (the new values
    of the keys it touched) to a change log as version batch_id + 1; read the
    table with :func:`read_table_state`."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, table_path, batch_id + 1)

    return write


def read_table_state(spark: SparkSession, table_path: str, schema: T.StructType,
                     keys: Sequence[str]) -> DataFrame:
    """The latest state of a streaming job's result table (empty before the
    first batch)."""
    return read_latest(spark, table_path, schema, keys)


def _start(df: DataFrame, sink, checkpoint: str, mode: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# -- running per-movie counts ------------------------------------------------

MOVIE_COUNTS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating_rows", T.LongType()),
    T.StructField("rated_count", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
])


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """The running aggregate (works on a stream or a table)."""
    return (ratings.groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count("rating").alias("rated_count"),
                 F.coalesce(F.sum(F.col("rating").cast("long")), F.lit(0)).cast("long").alias("total"),
                 F.avg("rating").alias("avg_rating")))


def stream_movie_rating_counts(ratings_stream: DataFrame, table_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep per-movie counts and means up to date; the state store holds the
    running sums and each micro-batch upserts the movies it changed."""
    return _start(movie_rating_counts(ratings_stream), upsert_sink(table_path, ["movie_id"]),
                  checkpoint, "update", trigger)


# -- hourly event-time windows -----------------------------------------------

HOUR_US = 3600 * 1_000_000

HOURLY_PARTS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("known_hour", T.TimestampType()),
    T.StructField("rating_rows", T.LongType()),
    T.StructField("rated_count", T.LongType()),
    T.StructField("total", T.LongType()),
])


def hourly_count_parts(ratings: DataFrame, allowed_lateness_hours: int = 24) -> DataFrame:
    """Counts per movie and UTC hour of rated_at, in parts that add up.

    A row is late, and left out, when ingested_at is more than the allowed
    lateness after rated_at.  The watermark follows the earlier of the two
    times, so a rating dated ahead of its arrival can't close the hours before
    it.  Such a rating is counted apart, by the hour in which it arrived
    (known_hour); for all others known_hour is the hour of rated_at.  Since the
    stream comes in ingested_at order, no row that isn't late is dropped.
    """
    late = (F.unix_micros("ingested_at") - F.unix_micros("rated_at")) > F.lit(allowed_lateness_hours * HOUR_US)
    rows = ratings.where(F.col("rated_at").isNotNull())
    rows = rows.observe("lateness", F.count(F.when(late, 1)).alias("late_rows_dropped")).where(~late)
    rows = rows.withColumn("known_at", F.least("rated_at", "ingested_at"))
    if ratings.isStreaming:
        rows = rows.withWatermark("known_at", f"{allowed_lateness_hours} hours")
    rated = F.unix_micros("rated_at")
    parts = (rows.groupBy(F.window("known_at", "1 hour").alias("known"), trim_text("movie_id").alias("movie_id"),
                          F.timestamp_micros(rated - F.pmod(rated, F.lit(HOUR_US))).alias("window_start"))
             .agg(F.count(F.lit(1)).alias("rating_rows"), F.count("rating").alias("rated_count"),
                  F.coalesce(F.sum(F.col("rating").cast("long")), F.lit(0)).cast("long").alias("total")))
    return parts.withColumn("known_hour", F.col("known.start")).select(*HOURLY_PARTS_SCHEMA.names)


def add_hourly_parts(parts: DataFrame) -> DataFrame:
    """One row per movie and hour."""
    return (parts.groupBy("movie_id", "window_start")
            .agg(F.sum("rating_rows").alias("rating_rows"), F.sum("rated_count").alias("rated_count"),
                 F.sum("total").alias("total"))
            .select("movie_id", "window_start", "rating_rows", "rated_count",
                    F.when(F.col("rated_count") > 0, F.col("total") / F.col("rated_count")).alias("avg_rating")))


def hourly_movie_counts(ratings: DataFrame, allowed_lateness_hours: int = 24) -> DataFrame:
    """The counts of a whole table, which the stream arrives at."""
    return add_hourly_parts(hourly_count_parts(ratings, allowed_lateness_hours))


def stream_hourly_movie_counts(ratings_stream: DataFrame, table_path: str, checkpoint: str,
                               allowed_lateness_hours: int = 24, output_mode: str = "append",
                               trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts per movie.  In ``append`` mode counts are written once,
    when they can no longer change, by the parquet file sink (whose commit log
    makes every micro-batch land exactly once; read the folder with
    :func:`read_closed_hours`, or :func:`read_ended_hours` when the input has
    ended).  ``update`` mode upserts counts into a change
    log as they change, open hours included (read it with
    :func:`read_all_hours`).  The number of late rows dropped is reported as
    the ``lateness`` observed metric of each progress event."""
    parts = hourly_count_parts(ratings_stream, allowed_lateness_hours)
    if output_mode == "append":
        writer = (parts.writeStream.outputMode("append").format("parquet")
                  .option("path", table_path).option("checkpointLocation", checkpoint))
        return writer.trigger(**(trigger or {"availableNow": True})).start()
    return _start(parts, upsert_sink(table_path, HOURLY_PARTS_SCHEMA.names[:3]), checkpoint, output_mode, trigger)


def read_hour_parts(spark: SparkSession, path: str) -> DataFrame:
    """The counts written so far to an ``append`` mode table."""
    try:
        return spark.read.schema(HOURLY_PARTS_SCHEMA).parquet(path)
    except AnalysisException as error:  # nothing written yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], HOURLY_PARTS_SCHEMA)


def read_closed_hours(spark: SparkSession, path: str) -> DataFrame:
    """The hours that can no longer change, from an ``append`` mode table.
    Parts are written in the order of known_hour, so every hour up to the
    latest known_hour is complete; ratings dated ahead wait for their hour."""
    parts = read_hour_parts(spark, path)
    closed = parts.agg(F.max("known_hour").alias("last_closed"))  # one row
    return add_hourly_parts(parts.join(F.broadcast(closed), F.col("window_start") <= F.col("last_closed")))


def read_ended_hours(spark: SparkSession, path: str, ratings: DataFrame, allowed_lateness_hours: int = 24) -> DataFrame:
    """All hours once the input has ended: those of an ``append`` mode table,
    and those that were still open.  The latter are counted from ``ratings``, the
    table that was streamed, of which only the rows after the latest known_hour
    are read."""
    parts = read_hour_parts(spark, path)
    last = parts.agg(F.max(F.unix_micros("known_hour"))).first()[0]
    if last is not None:
        still_open = F.timestamp_micros(F.lit(last + HOUR_US))
        ratings = ratings.where((F.col("rated_at") >= still_open) & (F.col("ingested_at") >= still_open))
    return add_hourly_parts(parts.unionByName(hourly_count_parts(ratings, allowed_lateness_hours)))


def read_all_hours(spark: SparkSession, table_path: str) -> DataFrame:
    """All hours so far, open ones included, from an ``update`` mode table."""
    return add_hourly_parts(read_table_state(spark, table_path, HOURLY_PARTS_SCHEMA, HOURLY_PARTS_SCHEMA.names[:3]))


# -- late arrival monitor ----------------------------------------------------

LATE_MONITOR_SCHEMA = T.StructType([
    T.StructField("rating_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("late_rows", T.LongType()),
    T.StructField("very_late_rows", T.LongType()),
])


def late_rating_monitor(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating: rows, rows over a day late, rows over 30 days late."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    return (ratings.where(F.col("rated_at").isNotNull())
            .groupBy(utc_date("rated_at").alias("rating_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(delay > F.lit(DAY_US), 1)).alias("late_rows"),
                 F.count(F.when(delay > F.lit(30 * DAY_US), 1)).alias("very_late_rows")))


def stream_late_rating_monitor(ratings_stream: DataFrame, table_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Late-arrival counts per event day; state is one row per calendar day."""
    return _start(late_rating_monitor(ratings_stream), upsert_sink(table_path, ["rating_date"]),
                  checkpoint, "update", trigger)


# -- daily top movies under a watermark ----------------------------------------

DAY_MOVIE_SCHEMA = T.StructType([
    T.StructField("rating_date", T.DateType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("batch", T.LongType()),
    T.StructField("rating_count", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("latest", T.LongType()),
])
DAY_MOVIE_KEYS = DAY_MOVIE_SCHEMA.names[:3]

LATEST_SCHEMA = T.StructType([T.StructField("latest", T.LongType())])


def known_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a value and a time, and when they were known: ``known_us``
    is the earlier of rated_at and ingested_at, so a rating dated ahead of its
    arrival can't close the days before it."""
    return (ratings.where(F.col("rated_at").isNotNull() & F.col("rating").isNotNull())
            .select(utc_date("rated_at").alias("rating_date"), trim_text("movie_id").alias("movie_id"), "rating",
                    F.unix_micros(F.least("rated_at", "ingested_at")).alias("known_us")))


def count_per_day(known: DataFrame) -> DataFrame:
    return known.groupBy("rating_date", "movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.sum(F.col("rating").cast("long")).alias("total"),
        F.max("known_us").alias("latest"))


def daily_movie_counts(ratings: DataFrame) -> DataFrame:
    """Ratings per (UTC day, movie) of a whole table."""
    return count_per_day(known_ratings(ratings))


def top_movies_per_day(parts: DataFrame, k: int = 10) -> DataFrame:
    """The published list: per day, the ``k`` most-rated movies (then higher
    mean, then movie id)."""
    day_movie = (parts.groupBy("rating_date", "movie_id")
                 .agg(F.sum("rating_count").alias("rating_count"),
                      (F.sum("total") / F.sum("rating_count")).alias("avg_rating")))
    ranked = top_k_per_group(day_movie, ["rating_date"],
                             [F.desc("rating_count"), F.desc("avg_rating"), F.asc("movie_id")], k)
    return ranked.select("rating_date", "rank", "movie_id", "rating_count", "avg_rating")


def stream_windowed_top_movies(ratings_stream: DataFrame, table_path: str, checkpoint: str,
                               watermark_hours: int = 48, trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-(day, movie) counts under a watermark; the daily top list
    is :func:`top_movies_per_day` over the table (:func:`read_daily_parts`).

    Each micro-batch appends its own counts, which add up with those of the
    others.  So no running count is kept in a state store, which would hold
    nearly a row per rating.  The watermark is ``watermark_hours`` before the
    latest time known from earlier micro-batches; a rating whose day had ended
    by then is dropped by design.  The micro-batch just before doesn't count yet,
    since files that land together may be read in either order.
    """
    latest_path = f"{table_path}/latest"

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_all_versions(batch.sparkSession, latest_path, LATEST_SCHEMA).where(F.col(VERSION) < batch_id)
        latest = earlier.agg(F.max("latest")).first()[0]
        if latest is not None:
            watermark = latest - watermark_hours * HOUR_US
            batch = batch.where(F.col("known_us") >= F.lit(watermark - watermark % DAY_US))
        parts = count_per_day(batch).withColumn("batch", F.lit(batch_id).cast("long"))
        append_changes(parts.select(*DAY_MOVIE_SCHEMA.names), table_path, batch_id + 1)
        written = read_version(batch.sparkSession, table_path, DAY_MOVIE_SCHEMA, batch_id + 1)
        append_changes(written.agg(F.max("latest").alias("latest")), latest_path, batch_id + 1)

    return _start(known_ratings(ratings_stream), write, checkpoint, "append", trigger)


def read_daily_parts(spark: SparkSession, table_path: str) -> DataFrame:
    """The counts of all micro-batches so far."""
    return read_changes(spark, table_path, DAY_MOVIE_SCHEMA)


# -- landing files -------------------------------------------------------------

LOADED_RATINGS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
])

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
])

def stream_ingest_ratings(lines_stream: DataFrame, ratings_path: str, quarantine_path: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Load ratings lines as they land.  A (file_path, line_no) is loaded once
    however late a second delivery arrives (streaming de-duplication keeps
    the keys seen so far in the checkpointed state store); valid rows are
    appended to the ratings table and bad lines to the quarantine table."""
    lines = lines_stream.where(feeds.file_kind() == F.lit("ratings"))
    first = lines.dropDuplicates(["file_path", "line_no"])
    classified = feeds.classify(feeds.with_kind_and_text(first))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        append_changes(feeds.rating_rows(batch), ratings_path, batch_id + 1)
        append_changes(feeds.quarantine_rows(batch), quarantine_path, batch_id + 1)
        batch.unpersist()

    return _start(classified, write, checkpoint, "append", trigger)


def read_loaded(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended by :func:`stream_ingest_ratings`."""
    return read_changes(spark, path, schema)


# -- profile change feed -------------------------------------------------------

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("op", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in ("gender", "age", "occupation", "zip_code")],
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_seq", T.LongType()),
])


def stream_apply_user_updates(updates_stream: DataFrame, log_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Record profile changes per micro-batch.

    Each batch appends its winning change per user to a change log.  The
    users table is the base table with, per user, the change with the
    greatest changed_at, then change_seq, over the whole log applied
    (:func:`read_users`): a late change with an older changed_at loses to a
    newer one already recorded, redeliveries are the same change, and a
    replayed batch appends nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(winning_changes(batch).select(*CHANGE_LOG_SCHEMA.names), log_path,
                       batch_id + 1)

    return _start(updates_stream, write, checkpoint, "append", trigger)


def read_users(spark: SparkSession, base_users: DataFrame, log_path: str) -> DataFrame:
    """The users table: ``base_users`` with the log's winning changes applied."""
    log = read_changes(spark, log_path, CHANGE_LOG_SCHEMA)
    winners = latest_by(log, "user_id", ["changed_at", "change_seq"],
                        [c for c in CHANGE_LOG_SCHEMA.names if c != "user_id"])
    return apply_changes(base_users, winners).select(*USER_COLUMNS)


# -- stream sources over parquet tables ----------------------------------------

def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   files_per_batch: int = 1, bytes_per_batch: int | None = None) -> DataFrame:
    """Stream the parquet files of ``path`` (a file or a folder) in file order,
    a few files per micro-batch or, with ``bytes_per_batch``, as many as have
    about that size.  Every micro-batch has a fixed cost for its tasks, state
    and commits, so a backlog of many small files is best read by size."""
    limit = ({"maxFilesPerTrigger": files_per_batch} if bytes_per_batch is None
             else {"maxBytesPerTrigger": bytes_per_batch})
    return spark.readStream.schema(schema).options(**limit).parquet(path)


RATINGS_STREAM_SCHEMA = RATINGS
FEED_STREAM_SCHEMA = FEED_LINES
UPDATES_STREAM_SCHEMA = USER_UPDATES
