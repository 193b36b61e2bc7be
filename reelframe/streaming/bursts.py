"""Accounts that rate implausibly fast, found while ratings stream in.

The stream drops repeated deliveries and appends, per micro-batch, how many
ratings each user made at each moment.  Bursts are read from that table at any
time, while the stream runs or after it; since counts add up, they depend
neither on the batches nor on restarts.

A busy account may hold a large part of all ratings, so no step sorts all
moments of a user in one task.  Loads and runs are found per user and period,
and only what may continue in the next period is then joined up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelframe.sources.changelog import append_changes, read_changes

MINUTE_US = 60 * 1_000_000
HOUR_US = 60 * MINUTE_US
PERIOD_US = 6 * HOUR_US

MOMENTS_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("at_us", T.LongType()),
    T.StructField("ratings", T.LongType()),
])


def timely_ratings(ratings: DataFrame, allowed_lateness_hours: int = 24) -> DataFrame:
    """Ratings with a time that arrived within the allowed lateness, each once
    however often it was delivered (works on a stream or a table).  On a stream,
    arrivals may be out of order by the same number of hours."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    rows = ratings.where(F.col("rated_at").isNotNull() & (delay <= F.lit(allowed_lateness_hours * HOUR_US)))
    if ratings.isStreaming:
        rows = rows.withWatermark("ingested_at", f"{allowed_lateness_hours} hours")
    return rows.dropDuplicates(["user_id", "movie_id", "rating", "rated_at", "ingested_at"])


def count_moments(ratings: DataFrame) -> DataFrame:
    """How many ratings each user made at each moment."""
    return (ratings.groupBy("user_id", F.unix_micros("rated_at").alias("at_us"))
            .agg(F.count(F.lit(1)).alias("ratings")))


def find_bursts(moments: DataFrame, min_count: int = 10, span_minutes: int = 10) -> DataFrame:
    """Longest runs of successive moments of a user that all have a load of at
    least ``min_count``: the ratings made in the ``span_minutes`` up to then.

    ``moments`` holds counts that add up.  Returns user_id, burst_start,
    burst_end and peak_count, the greatest load.
    """
    span = span_minutes * MINUTE_US
    length = max(PERIOD_US, span)
    moments = moments.groupBy("user_id", "at_us").agg(F.sum("ratings").alias("ratings"))

    # A moment counts in its own period, and in the next one if it reaches into it.
    own, last = (at - F.pmod(at, F.lit(length)) for at in (F.col("at_us"), F.col("at_us") + (span - 1)))
    placed = moments.withColumn("own", own).withColumn("period", F.explode(F.sequence(own, last, F.lit(length))))
    by_period = Window.partitionBy("user_id", "period")
    in_order = by_period.orderBy("at_us")
    loads = (placed.withColumn("load", F.sum("ratings").over(in_order.rangeBetween(1 - span, 0)))
             .where(F.col("own") == F.col("period")).withColumn("quiet", (F.col("load") < min_count).cast("long")))

    # A quiet moment starts a new run, which the busy moments after it belong to.
    runs = (loads.withColumn("run", F.sum("quiet").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("last_run", F.sum("quiet").over(by_period)))
    busy = F.col("quiet") == 0
    runs = (runs.groupBy("user_id", "period", "run", "last_run")
            .agg(F.max("quiet").alias("parted"), F.min(F.when(busy, F.col("at_us"))).alias("first"),
                 F.max(F.when(busy, F.col("at_us"))).alias("last"), F.max(F.when(busy, F.col("load"))).alias("peak"))
            .where(F.col("first").isNotNull() | (F.col("run") == F.col("last_run"))))

    # The first run of a period continues the last one before it, unless a quiet moment parts them.
    ordered = Window.partitionBy("user_id").orderBy("period", "run").rowsBetween(Window.unboundedPreceding, 0)
    return (runs.withColumn("burst", F.sum("parted").over(ordered)).where(F.col("first").isNotNull())
            .groupBy("user_id", "burst")
            .agg(F.timestamp_micros(F.min("first")).alias("burst_start"),
                 F.timestamp_micros(F.max("last")).alias("burst_end"), F.max("peak").alias("peak_count"))
            .drop("burst"))


def stream_rating_bursts(ratings_stream: DataFrame, table_path: str, checkpoint: str,
                         allowed_lateness_hours: int = 24, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table that :func:`read_bursts` reads up to date.  A batch that
    is replayed after a stop adds nothing twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(count_moments(batch), table_path, batch_id + 1)

    writer = (timely_ratings(ratings_stream, allowed_lateness_hours).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_bursts(spark: SparkSession, table_path: str, min_count: int = 10, span_minutes: int = 10) -> DataFrame:
    """The bursts in all ratings that have arrived so far."""
    return find_bursts(read_changes(spark, table_path, MOMENTS_SCHEMA), min_count, span_minutes)
