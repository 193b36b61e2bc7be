"""Gap-based sessionization that stays distributed for very active keys.

A plain ``lag`` over ``Window.partitionBy(user)`` would put every row of an
automated account -- possibly a large share of all rows -- into one task.
Instead time is cut into buckets as long as the gap.  Rows of one bucket are
closer than the gap, so they always share a session, and a session can only
start with a bucket's first row.  Sessions are therefore found on one summary
per key and bucket, whose number is bounded by the time span, not by the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_bucket(ts: str, gap_seconds: int) -> Column:
    """The number of the bucket a time falls into."""
    return F.floor(F.unix_micros(ts) / F.lit(gap_seconds * 1_000_000))


def bucket_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """For each key and ``bucket`` (see :func:`gap_bucket`) with rows: the
    start of their session.

    A session starts at a key's first row and at every row more than
    ``gap_seconds`` after the previous row of the same key.  ``ts`` must not be
    NULL.
    """
    by_bucket = Window.partitionBy(key).orderBy("bucket")
    summary = (df.groupBy(key, gap_bucket(ts, gap_seconds).alias("bucket"))
               .agg(F.min(F.unix_micros(ts)).alias("first"), F.max(F.unix_micros(ts)).alias("last"))
               .withColumn("before", F.lag("last").over(by_bucket)))
    starts = F.when(F.col("before").isNull() | (F.col("first") - F.col("before") > gap_seconds * 1_000_000), F.col("first"))
    return summary.withColumn("start", starts).select(
        key, "bucket", F.timestamp_micros(F.max("start").over(by_bucket)).alias("session_start"))


def session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int, times: DataFrame | None = None) -> DataFrame:
    """Add ``session_start``: the start time of the session each row belongs to.
    ``times`` may give the (key, ts) pairs where they are cheaper to read."""
    found = bucket_sessions(df if times is None else times, key, ts, gap_seconds)
    return (df.withColumn("bucket", gap_bucket(ts, gap_seconds)).join(found, [key, "bucket"]).drop("bucket"))
