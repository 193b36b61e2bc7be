"""Data-quality reports on the ratings, users and catalogue tables: dangling
references, conflicting records, duplicates, out-of-range values and late
arrival.  All are single-pass aggregations or anti-joins against the other
table's distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import contains_ignore_case, trim_text, utc_date
from reelframe.operators.joins import anti_join
from reelframe.plans.common import trim_sql as _tr
from reelframe.schemas import PROFILE_COLUMNS
from reelframe.session import checkpoint_root
from reelframe.sources.tables import read_table

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at", "ingested_at")
DAY_SECONDS = 24 * 3600


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose trimmed movie id is not in the catalogue, per missing id."""
    known = movies.select(trim_text("movie_id").alias("movie_id"))
    # One row per movie is left before the join, however popular the movie.
    per_movie = (ratings.groupBy(trim_text("movie_id").alias("movie_id"))
                 .agg(F.count(F.lit(1)).alias("rating_rows"),
                      F.count_distinct("user_id").alias("user_count")))
    return anti_join(per_movie, known, "movie_id")


def ratings_from_unknown_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings whose exact user id has no profile, per unknown id."""
    per_user = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_rows"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))
    return anti_join(per_user, users, "user_id")


def conflicting_movie_ids(movies: DataFrame) -> DataFrame:
    """Trimmed ids carrying two or more distinct trimmed titles."""
    grouped = (movies.groupBy(trim_text("movie_id").alias("movie_id"))
               .agg(F.array_sort(F.collect_set(trim_text("title"))).alias("titles"),
                    F.count(F.lit(1)).alias("row_count")))
    return grouped.where(F.size("titles") >= 2)


def shared_titles(movies: DataFrame) -> DataFrame:
    """Trimmed titles used by two or more distinct trimmed ids."""
    grouped = (movies.groupBy(trim_text("title").alias("title"))
               .agg(F.array_sort(F.collect_set(trim_text("movie_id"))).alias("movie_ids")))
    return (grouped.where(F.size("movie_ids") >= 2)
            .withColumn("id_count", F.size("movie_ids").cast("long")))


def conflicting_user_profiles(users: DataFrame) -> DataFrame:
    """User ids stored with two or more different profiles."""
    versions = (users.groupBy("user_id", *PROFILE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("version_count"), F.sum("n").alias("row_count"))
            .where(F.col("version_count") >= 2)
            .select("user_id", "version_count", F.col("row_count").cast("long")))


def out_of_range_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows with a value below one or above five stars."""
    return ratings.where((F.col("rating") < 1) | (F.col("rating") > 5)).select(*RATING_COLUMNS)


def duplicate_rating_rows(ratings: DataFrame) -> DataFrame:
    """Rating rows identical in every column that occur more than once."""
    return (ratings.groupBy(*RATING_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def late_ratings(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating: rows, rows ingested more than a day later, and
    the longest delay in whole seconds."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    return (ratings.where(F.col("rated_at").isNotNull())
            .groupBy(utc_date("rated_at").alias("rating_date"))
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count(F.when(delay > F.lit(DAY_SECONDS * 1_000_000), 1)).alias("late_rows"),
                 F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds")))


def rating_quality_summary(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """One row of defect counts for the ratings table.

    Rows are first grouped on all five columns (identical rows share every
    defect flag), which yields the exact-repeat count; the id lookups are
    left joins of the distinct rows against the distinct key sets of users and
    movies; one final aggregation adds everything up, weighting each distinct
    row by its number of copies.  The key sets are checkpointed, so that Spark
    can split the partition of a user or movie with very many ratings.
    """
    checkpoint_root(ratings.sparkSession)
    user_keys = users.select("user_id").distinct().withColumn("_user_known", F.lit(True)).checkpoint()
    movie_keys = (movies.select(trim_text("movie_id").alias("_mid")).distinct()
                  .withColumn("_movie_known", F.lit(True)).checkpoint())
    distinct_rows = (ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                     .withColumn("_mid", trim_text("movie_id")))
    flagged = (distinct_rows.join(user_keys, "user_id", "left")
               .join(movie_keys, "_mid", "left"))

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return flagged.agg(
        weighted(F.lit(True)).alias("total_rows"),
        weighted(F.col("rating").isNull()).alias("null_rating"),
        weighted((F.col("rating") < 1) | (F.col("rating") > 5)).alias("out_of_range"),
        weighted(F.col("rated_at").isNull()).alias("null_rated_at"),
        weighted(F.col("_user_known").isNull()).alias("unknown_user"),
        weighted(F.col("_movie_known").isNull()).alias("unknown_movie"),
        weighted(F.col("movie_id") != F.col("_mid")).alias("padded_movie_id"),
        (weighted(F.lit(True)) - F.count(F.lit(1))).alias("exact_repeats"))


def movies_by_title_text(movies: DataFrame, text: str | None = "the") -> DataFrame:
    """Catalogue rows whose title contains ``text`` literally, ignoring case."""
    if text is None:
        return movies.where(F.lit(False)).select("movie_id", "title", "genres")
    return movies.where(contains_ignore_case("title", text)).select("movie_id", "title", "genres")


# -- runners over a folder of parquet tables ---------------------------------

def run_orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_ratings(read_table(spark, tables_dir, "ratings"),
                          read_table(spark, tables_dir, "movies"))


def run_ratings_from_unknown_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_from_unknown_users(read_table(spark, tables_dir, "ratings"),
                                      read_table(spark, tables_dir, "users"))


def run_conflicting_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_movie_ids(read_table(spark, tables_dir, "movies"))


def run_shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_titles(read_table(spark, tables_dir, "movies"))


def run_conflicting_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflicting_user_profiles(read_table(spark, tables_dir, "users"))


def run_out_of_range_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_range_ratings(read_table(spark, tables_dir, "ratings"))


def run_duplicate_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rating_rows(read_table(spark, tables_dir, "ratings"))


def run_late_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_ratings(read_table(spark, tables_dir, "ratings"))


def run_rating_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_quality_summary(read_table(spark, tables_dir, "ratings"),
                                  read_table(spark, tables_dir, "users"),
                                  read_table(spark, tables_dir, "movies"))


def run_movies_by_title_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_by_title_text(read_table(spark, tables_dir, "movies"), "the")


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

_MID = _tr("movie_id")
_UTC = "timezone('UTC', {})"

ORPHAN_RATINGS_SQL = f"""
SELECT {_MID} AS movie_id, count(*) AS rating_rows, count(DISTINCT user_id) AS user_count
FROM ratings WHERE {_MID} NOT IN (SELECT {_MID} FROM movies) GROUP BY 1"""

RATINGS_FROM_UNKNOWN_USERS_SQL = """
SELECT user_id, count(*) AS rating_rows, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM ratings WHERE user_id NOT IN (SELECT user_id FROM users) GROUP BY 1"""

CONFLICTING_MOVIE_IDS_SQL = f"""
SELECT {_MID} AS movie_id, list_sort(list_distinct(list({_tr('title')}))) AS titles,
       count(*) AS row_count
FROM movies GROUP BY 1 HAVING count(DISTINCT {_tr('title')}) >= 2"""

SHARED_TITLES_SQL = f"""
SELECT {_tr('title')} AS title, list_sort(list_distinct(list({_MID}))) AS movie_ids,
       count(DISTINCT {_MID}) AS id_count
FROM movies GROUP BY 1 HAVING count(DISTINCT {_MID}) >= 2"""

CONFLICTING_USER_PROFILES_SQL = """
WITH v AS (
  SELECT user_id, gender, age, occupation, zip_code, count(*) AS n FROM users
  GROUP BY ALL
)
SELECT user_id, count(*) AS version_count, CAST(sum(n) AS BIGINT) AS row_count
FROM v GROUP BY user_id HAVING count(*) >= 2"""

OUT_OF_RANGE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ratings
WHERE rating < 1 OR rating > 5"""

DUPLICATE_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2"""

LATE_RATINGS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS rating_date, count(*) AS total_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(rated_at) > 86400000000)
         AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(rated_at)) / 1000000) AS BIGINT)
         AS max_delay_seconds
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1"""

RATING_QUALITY_SUMMARY_SQL = f"""
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_rating,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS out_of_range,
       count(*) FILTER (WHERE rated_at IS NULL) AS null_rated_at,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) AS unknown_user,
       count(*) FILTER (WHERE {_MID} NOT IN (SELECT {_MID} FROM movies)) AS unknown_movie,
       count(*) FILTER (WHERE movie_id <> {_MID}) AS padded_movie_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS exact_repeats
FROM ratings"""

MOVIES_BY_TITLE_TEXT_SQL = """
SELECT movie_id, title, genres FROM movies WHERE contains(lower(title), 'the')"""
