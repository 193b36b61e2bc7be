"""Applying the profile change feed to the users table.

The winning change per user is the one with the greatest changed_at, then
the greatest change_seq (redelivered copies are the same change); it is found
with a ``max`` over a struct, so a user who changes constantly is reduced
inside each task.  Users without changes keep their rows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.operators.aggregates import latest_by
from reelframe.operators.joins import anti_join
from reelframe.schemas import PROFILE_COLUMNS, USERS
from reelframe.sources.snapshots import latest_version, read_snapshot, write_snapshot
from reelframe.sources.tables import read_table

USER_COLUMNS = ("user_id",) + PROFILE_COLUMNS


def winning_changes(updates: DataFrame) -> DataFrame:
    """The latest change per user id: (user_id, op upper-cased, profile columns,
    changed_at, change_seq)."""
    latest = latest_by(updates, "user_id", ["changed_at", "change_seq"],
                       ["op", *PROFILE_COLUMNS, "changed_at", "change_seq"])
    return latest.withColumn("op", F.upper("op"))


def apply_changes(users: DataFrame, winners: DataFrame) -> DataFrame:
    """Users after applying one winning change per user id."""
    kept = anti_join(users.select(*USER_COLUMNS), winners, "user_id")
    upserts = winners.where(F.col("op") != F.lit("D")).select(*USER_COLUMNS)
    return kept.unionByName(upserts)


def apply_user_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """The users table with inserts, updates and deletes applied, latest change winning."""
    return apply_changes(users, winning_changes(updates))


def write_users_with_updates(spark: SparkSession, users: DataFrame, updates: DataFrame,
                             table_path: str) -> DataFrame:
    """Write the merged users table as the next version of the snapshot
    table at ``table_path`` (readers switch to it when the write commits)
    and return it.  The same inputs always give the same table."""
    version = latest_version(spark, table_path)
    write_snapshot(apply_user_updates(users, updates), table_path, (version or 0) + 1)
    return read_snapshot(spark, table_path, USERS)


def run_apply_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_user_updates(read_table(spark, tables_dir, "users"),
                              read_table(spark, tables_dir, "user_updates"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

APPLY_USER_UPDATES_SQL = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_seq DESC) AS rn
    FROM user_updates
  ) WHERE rn = 1
)
SELECT user_id, gender, age, occupation, zip_code FROM users
WHERE user_id NOT IN (SELECT user_id FROM user_updates)
UNION ALL
SELECT user_id, gender, age, occupation, zip_code FROM w WHERE upper(op) <> 'D'"""
