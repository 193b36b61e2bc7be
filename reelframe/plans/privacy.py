"""Ratings for people outside the service, and the removal of deleted accounts."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import age_band, is_int32_text, utc_date
from reelframe.plans.common import trim_sql
from reelframe.plans.history import RATINGS_LATEST_PER_USER_MOVIE_SQL, current_ratings
from reelframe.plans.profiles import winning_changes
from reelframe.session import checkpoint_root
from reelframe.sources.commits import VERSION, committed_writes, latest_version
from reelframe.sources.snapshots import read_snapshot, write_snapshot
from reelframe.sources.tables import read_table

TRAITS = ("gender", "age_band", "zip_area")
LEAST_RATERS = 5


def pseudonym(user_id: str, secret: str):
    """A keyed hash of the id: equal ids have equal ones, and nobody can
    compute it, or try out ids, without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), F.col(user_id)), 256)
    return F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)


def coarse_profiles(users: DataFrame) -> DataFrame:
    """Gender, age in tens and first character of the zip code of each user
    whose stored profiles agree on them; unreadable values are null."""
    gender, zip_area = F.upper("gender"), F.substring("zip_code", 1, 1)
    traits = users.select("user_id", F.struct(
        F.when(gender != "", gender).alias("gender"), F.when(is_int32_text("age"), age_band("age")).alias("age_band"),
        F.when(zip_area != "", zip_area).alias("zip_area")).alias("traits"))
    return (traits.groupBy("user_id").agg(F.min("traits").alias("traits"), F.max("traits").alias("other"))
            .where(F.col("traits").eqNullSafe(F.col("other"))).select("user_id", *[f"traits.{t}" for t in TRAITS]))


def _same_traits(left: DataFrame, right: DataFrame):
    same = F.lit(True)
    for trait in TRAITS:
        same &= left[trait].eqNullSafe(right[trait])
    return same


def publish_anonymous_ratings(users: DataFrame, ratings: DataFrame, secret: str,
                              least_raters: int = LEAST_RATERS) -> DataFrame:
    """Current ratings under a pseudonym, with the month of rating and the
    rater's coarse profile.

    A profile is only given if at least ``least_raters`` of the raters share
    it; otherwise, and for unknown or contradictory users, all of it is null.
    The secret is part of the query's plan, so keep Spark's event logs as
    private as the ratings.  With a new secret, releases cannot be linked.
    """
    checkpoint_root(ratings.sparkSession)
    rows = current_ratings(ratings).checkpoint()
    raters = rows.select("user_id").distinct().join(coarse_profiles(users), "user_id").checkpoint()
    shared = raters.groupBy(*TRAITS).count().where(F.col("count") >= F.lit(least_raters)).select(*TRAITS)
    known = raters.join(shared, _same_traits(raters, shared), "left_semi").checkpoint()
    return rows.join(known, "user_id", "left").select(
        pseudonym("user_id", secret).alias("rater"), "movie_id", "rating",
        F.trunc(utc_date("rated_at"), "month").alias("rated_month"), *TRAITS)


def write_anonymous_ratings(spark: SparkSession, users: DataFrame, ratings: DataFrame, secret: str, table_path: str,
                            least_raters: int = LEAST_RATERS) -> DataFrame:
    """Write the release as the next version of the table at ``table_path``,
    unless a profile in it has too few raters after all."""
    release = publish_anonymous_ratings(users, ratings, secret, least_raters).checkpoint()
    given = release.where(" or ".join(f"{t} is not null" for t in TRAITS))
    rare = given.groupBy(*TRAITS).agg(F.count_distinct("rater").alias("n")).where(F.col("n") < F.lit(least_raters))
    if not rare.isEmpty():
        raise ValueError(f"the release has a profile with fewer than {least_raters} raters")
    version = (latest_version(spark, table_path) or 0) + 1
    write_snapshot(release, table_path, version)
    return read_snapshot(spark, table_path, release.schema, version)


def without_deleted_users(rows: DataFrame, updates: DataFrame) -> DataFrame:
    """The rows whose exact user_id isn't that of an account whose latest
    change is its deletion.  Accounts that were restored later stay."""
    checkpoint_root(rows.sparkSession)
    # Checkpointed, so that Spark can split the rows of a hot user in the join.
    deleted = winning_changes(updates).where(F.col("op") == "D").select("user_id").checkpoint()
    return rows.join(deleted, "user_id", "left_anti").select(*rows.columns)


def erase_deleted_users(spark: SparkSession, ratings: DataFrame, users: DataFrame, updates: DataFrame,
                        ratings_path: str, users_path: str) -> None:
    """Write both tables anew without deleted accounts.

    The new versions have the same number, and :func:`read_erased` takes the
    greatest number that both tables have.  So its readers never see one
    table changed and the other not, also if a run fails in between."""
    version = max(latest_version(spark, path) or 0 for path in (ratings_path, users_path)) + 1
    write_snapshot(without_deleted_users(ratings, updates), ratings_path, version)
    write_snapshot(without_deleted_users(users, updates), users_path, version)


def read_erased(spark: SparkSession, ratings_path: str, users_path: str, ratings_schema,
                users_schema) -> tuple[DataFrame, DataFrame] | None:
    """Ratings and users as of the last complete erasure, None before the first."""
    both = committed_writes(spark, ratings_path).join(committed_writes(spark, users_path), VERSION)
    version = both.agg(F.max(VERSION)).first()[0]
    if version is None:
        return None
    return (read_snapshot(spark, ratings_path, ratings_schema, version),
            read_snapshot(spark, users_path, users_schema, version))


def run_publish_anonymous_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A release under a secret that nobody keeps."""
    return publish_anonymous_ratings(read_table(spark, tables_dir, "users"), read_table(spark, tables_dir, "ratings"),
                                     secrets.token_hex(32))


def run_erase_deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratings that stay."""
    return without_deleted_users(read_table(spark, tables_dir, "ratings"), read_table(spark, tables_dir, "user_updates"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

# All columns but the pseudonym.
ANONYMOUS_RATINGS_SQL = f"""
WITH current_ratings AS ({RATINGS_LATEST_PER_USER_MOVIE_SQL}), t AS (
  SELECT DISTINCT user_id, nullif(upper(gender), '') AS gender,
         CAST(floor(TRY_CAST(nullif({trim_sql('age')}, '') AS INTEGER) / 10) * 10 AS INTEGER) AS age_band,
         nullif(zip_code[1], '') AS zip_area
  FROM users
), one AS (
  SELECT * FROM t WHERE user_id IN (SELECT user_id FROM t GROUP BY user_id HAVING count(*) = 1)
                    AND user_id IN (SELECT user_id FROM current_ratings)
), known AS (SELECT *, count(*) OVER (PARTITION BY gender, age_band, zip_area) AS n FROM one)
SELECT movie_id, rating, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS rated_month,
       gender, age_band, zip_area
FROM current_ratings LEFT JOIN (SELECT * FROM known WHERE n >= 5) USING (user_id)"""

ERASE_DELETED_USERS_SQL = """
SELECT * FROM ratings WHERE user_id NOT IN (
  SELECT user_id FROM user_updates GROUP BY user_id HAVING upper(arg_max(op, (changed_at, change_seq))) = 'D')"""
