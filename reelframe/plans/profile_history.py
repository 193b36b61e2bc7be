"""Profiles over time: which profile a user had when, and the ratings next to
the profile of that moment.

A user's changes count once per ``changed_at``, as the one with the greatest
change_seq.  So redelivered and late changes end up where they belong, in
whatever order they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.text import utc_date
from reelframe.operators.aggregates import latest_by
from reelframe.plans.profiles import USER_COLUMNS
from reelframe.schemas import PROFILE_COLUMNS
from reelframe.session import checkpoint_root
from reelframe.sources.snapshots import latest_version, read_snapshot, write_snapshot
from reelframe.sources.tables import read_table

PERIOD = ("valid_from", "valid_to")


def counted_changes(updates: DataFrame) -> DataFrame:
    """One change per user and changed_at, with the user's next changed_at.

    Changes are ordered within a UTC day; a day's last change takes the
    first of the user's next day with changes.  So not even an account that
    changes constantly becomes one task.
    """
    changes = (latest_by(updates, ["user_id", "changed_at"], ["change_seq"], ["op", *PROFILE_COLUMNS])
               .withColumn("day", utc_date("changed_at")))
    by_time = Window.partitionBy("user_id", "day").orderBy("changed_at")
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = (changes.groupBy("user_id", "day").agg(F.min("changed_at").alias("first"))
            .select("user_id", "day", F.lead("first").over(by_day).alias("next_day")))
    return (changes.withColumn("next", F.lead("changed_at").over(by_time)).join(days, ["user_id", "day"])
            .select(*USER_COLUMNS, (F.upper("op") == F.lit("D")).alias("deleted"), "changed_at",
                    F.coalesce("next", "next_day").alias("next_at")))


def _versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """The history from counted changes."""
    first = changes.groupBy("user_id").agg(F.min("changed_at").alias("valid_to"))
    stored = (users.select(*USER_COLUMNS).distinct().join(first, "user_id", "left")
              .select(*USER_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    changed = changes.where(~F.col("deleted")).select(
        *USER_COLUMNS, F.col("changed_at").alias("valid_from"), F.col("next_at").alias("valid_to"))
    return stored.unionByName(changed)


def user_profile_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every profile with the period in which it was valid.

    Stored profiles hold from the beginning (valid_from is null), changed
    ones from their change on.  Each ends with the user's next change, a
    deletion included; valid_to is null if none followed.  A user stored with
    several profiles has them all until the first change.
    """
    return _versions(users, counted_changes(updates))


def ratings_with_profile_at_time(ratings: DataFrame, users: DataFrame, updates: DataFrame) -> DataFrame:
    """Each rating with the profile its user had at rated_at.

    Users with several stored profiles give a row for each.  Ratings without
    a profile at that time (unknown, deleted or not yet created users, or no
    rated_at) have nulls in its place.

    Ratings meet only the versions that are valid on their UTC day: those
    that began on it and the one that was in force when it began, found per
    user and day.  So the work for a user with both many ratings and many
    changes stays in proportion to them.
    """
    checkpoint_root(ratings.sparkSession)
    changes = counted_changes(updates).checkpoint()
    versions = _versions(users, changes).checkpoint()
    rated_days = ratings.where("rated_at is not null").select("user_id", utc_date("rated_at").alias("day")).distinct()
    changed_days = changes.groupBy("user_id", utc_date("changed_at").alias("day")).agg(F.max("changed_at").alias("last"))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rated_days.join(changed_days, ["user_id", "day"], "full")
              .select("user_id", "day", F.max("last").over(before).alias("in_force")))

    in_force = (starts.join(versions.withColumnRenamed("user_id", "owner"),
                            (F.col("user_id") == F.col("owner")) & F.col("in_force").eqNullSafe(F.col("valid_from")))
                .select("user_id", "day", *PROFILE_COLUMNS, *PERIOD))
    begun = versions.where("valid_from is not null").select(
        "user_id", utc_date("valid_from").alias("day"), *PROFILE_COLUMNS, *PERIOD)
    valid = in_force.unionByName(begun).withColumnsRenamed({"user_id": "owner"}).checkpoint()

    fits = ((F.col("user_id") == F.col("owner")) & (utc_date("rated_at") == F.col("day"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("rated_at")))
            & (F.col("valid_to").isNull() | (F.col("rated_at") < F.col("valid_to"))))
    return (ratings.join(valid, fits, "left")
            .select("user_id", "movie_id", "rating", "rated_at", "ingested_at", *PROFILE_COLUMNS))


def write_profile_history(spark: SparkSession, users: DataFrame, updates: DataFrame, table_path: str) -> DataFrame:
    """Write the history as the next version of the table at ``table_path``,
    to which readers switch once it is complete, and return it."""
    version = (latest_version(spark, table_path) or 0) + 1
    history = user_profile_history(users, updates)
    write_snapshot(history, table_path, version)
    return read_snapshot(spark, table_path, history.schema, version)


def run_user_profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_profile_history(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "user_updates"))


def run_ratings_with_profile_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_with_profile_at_time(*(read_table(spark, tables_dir, t) for t in ("ratings", "users", "user_updates")))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

USER_PROFILE_HISTORY_SQL = """
WITH c AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at) AS next_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_seq DESC) AS rn FROM user_updates
  ) WHERE rn = 1
)
SELECT user_id, gender, age, occupation, zip_code, NULL::TIMESTAMPTZ AS valid_from, min(changed_at) AS valid_to
FROM (SELECT DISTINCT user_id, gender, age, occupation, zip_code FROM users) LEFT JOIN
     (SELECT user_id, changed_at FROM user_updates) USING (user_id)
GROUP BY ALL
UNION ALL
SELECT user_id, gender, age, occupation, zip_code, changed_at, next_at FROM c WHERE upper(op) <> 'D'"""

RATINGS_WITH_PROFILE_AT_TIME_SQL = f"""
WITH v AS ({USER_PROFILE_HISTORY_SQL})
SELECT r.user_id, movie_id, rating, rated_at, ingested_at, gender, age, occupation, zip_code
FROM ratings r LEFT JOIN v ON r.user_id = v.user_id AND rated_at IS NOT NULL
  AND (valid_from IS NULL OR valid_from <= rated_at) AND (valid_to IS NULL OR rated_at < valid_to)"""
