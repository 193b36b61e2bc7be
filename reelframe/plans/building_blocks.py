"""The building-block operators applied on their own to the service's tables,
with the parameters the original jobs use (female cohort, movie "11",
genre words, star thresholds).  Each runner returns what the operator
produces, so every operator can be checked and timed in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import (
    concat_fields,
    lower_text,
    number_to_text,
    parse_int,
    split_field,
    strip_carriage_return,
    trim_text,
)
from reelframe.operators.aggregates import (
    count_by,
    distinct_keys,
    keep_last_by,
    mean_by,
    truncated_mean_by,
)
from reelframe.operators.filters import (
    filter_all,
    filter_contains_ignore_case,
    filter_equals_ignore_case,
    filter_threshold,
    project_columns,
)
from reelframe.operators.joins import broadcast_semi_join, shuffle_inner_join, shuffle_semi_join
from reelframe.operators.ordering import sort_by_key, sort_by_value, top_k
from reelframe.operators.sets import union_tagged
from reelframe.plans.common import movie_titles, rated
from reelframe.plans.common import trim_sql as _tr
from reelframe.plans.core import cohort_ratings, cohort_scores
from reelframe.session import scratch_path
from reelframe.sources.delimited import drop_empty_records
from reelframe.sources.sinks import key_lines, key_value_lines, stage_ratings
from reelframe.sources.tables import read_table


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _female_users(spark: SparkSession, d: str) -> DataFrame:
    return filter_equals_ignore_case(_t(spark, d, "users"), "gender", "F")


def _scores(spark: SparkSession, d: str) -> DataFrame:
    return cohort_scores(_t(spark, d, "users"), _t(spark, d, "ratings"), _t(spark, d, "movies"))


# sinks: the lines each sink writes

def run_sink_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_lines(_t(spark, tables_dir, "movies"), "title")


def run_sink_key_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_value_lines(_t(spark, tables_dir, "users"), ["user_id"], ["gender", "age"], " ")


def run_stage_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = cohort_ratings(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"), "F")
    return stage_ratings(spark, cohort, scratch_path(spark, "staged-ratings"))


# projections and filters

def run_project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_columns(_t(spark, tables_dir, "movies"), "movie_id", "title")


def run_filter_equals_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _female_users(spark, tables_dir)


def run_filter_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_threshold(_t(spark, tables_dir, "users"), "age", at_least=4, at_most=7)


def run_filter_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_all(_t(spark, tables_dir, "ratings"), F.col("movie_id") == F.lit("11"),
                      F.col("rating") >= F.lit(4))


def run_filter_contains_ignore_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_contains_ignore_case(_t(spark, tables_dir, "movies"), "genres", "fi")


def run_drop_empty_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines (without a trailing CR) that are not empty or all-separator."""
    lines = _t(spark, tables_dir, "feed_lines").select(strip_carriage_return("line").alias("value"))
    return drop_empty_records(lines)


# joins

def run_broadcast_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broadcast_semi_join(rated(_t(spark, tables_dir, "ratings")),
                               _female_users(spark, tables_dir), "user_id")


def run_shuffle_semi_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shuffle_semi_join(rated(_t(spark, tables_dir, "ratings")),
                             _female_users(spark, tables_dir), "user_id")


def run_shuffle_inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = cohort_ratings(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"), "F")
    trimmed = cohort.select(trim_text("movie_id").alias("movie_id"), "user_id", "rating")
    return shuffle_inner_join(trimmed, movie_titles(_t(spark, tables_dir, "movies")), "movie_id")


# aggregates

def run_count_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by(_t(spark, tables_dir, "ratings"), "movie_id", "rating")


def run_mean_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_by(rated(_t(spark, tables_dir, "ratings")), "movie_id", "rating")


def run_truncated_mean_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return truncated_mean_by(rated(_t(spark, tables_dir, "ratings")), "movie_id", "rating")


def run_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_keys(_t(spark, tables_dir, "ratings").where(F.col("rating") == 5), "user_id")


def run_keep_last_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keep_last_by(_scores(spark, tables_dir).select("title", "movie_id", "avg_rating"),
                        "title", "movie_id")


# ordering

def run_sort_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_key(_t(spark, tables_dir, "users"), "user_id")


def run_sort_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_by_value(_scores(spark, tables_dir).select("movie_id", "avg_rating"), "avg_rating",
                         ascending=True, ties=["movie_id"])


def run_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k(_scores(spark, tables_dir).select("movie_id", "avg_rating"), "avg_rating", 5,
                 ties=["movie_id"])


# union

def run_union_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = cohort_ratings(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"), "F")
    movies = _t(spark, tables_dir, "movies")
    return union_tagged({
        "R": cohort.select(trim_text("movie_id").alias("key"), F.col("rating").alias("value")),
        "T": movies.select(trim_text("movie_id").alias("key"), trim_text("title").alias("value")),
    })


# scalar functions

def run_split_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "movies").select(
        "movie_id", split_field("genres", "|", 0).alias("first_genre"))


def run_trim_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "ratings").select(
        "movie_id", trim_text("movie_id").alias("trimmed"))


def run_lower_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "movies").select("movie_id", lower_text("genres").alias("genres"))


def run_concat_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "users").select(
        "user_id", concat_fields(" ", "gender", "age").alias("profile"))


def run_parse_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "users").select("user_id", parse_int("age").alias("age"))


def run_number_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scores(spark, tables_dir).select("movie_id", number_to_text("avg_rating").alias("avg_text"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

_MID = _tr("movie_id")
_COHORT = """cohort AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL
    AND user_id IN (SELECT user_id FROM users WHERE lower(gender) = 'f')
)"""
_SCORES = f"""{_COHORT}, scores AS (
  SELECT c.movie_id, t.title, avg_rating FROM (
    SELECT {_MID} AS movie_id, sum(rating) / count(*) AS avg_rating FROM cohort GROUP BY 1
  ) c JOIN (SELECT DISTINCT {_MID} AS movie_id, {_tr('title')} AS title FROM movies) t
  USING (movie_id)
)"""

SINK_KEYS_SQL = "SELECT coalesce(title, '') AS value FROM movies"
SINK_KEY_VALUE_SQL = """
SELECT user_id || chr(9) || coalesce(gender, '') || ' ' || coalesce(age, '') AS value FROM users"""
STAGE_RATINGS_SQL = f"WITH {_COHORT} SELECT {_MID} AS movie_id, rating FROM cohort"
PROJECT_COLUMNS_SQL = "SELECT movie_id, title FROM movies"
FILTER_EQUALS_IGNORE_CASE_SQL = "SELECT * FROM users WHERE lower(gender) = 'f'"
FILTER_THRESHOLD_SQL = f"SELECT * FROM users WHERE CAST({_tr('age')} AS INTEGER) BETWEEN 4 AND 7"
FILTER_ALL_SQL = "SELECT * FROM ratings WHERE movie_id = '11' AND rating >= 4"
FILTER_CONTAINS_IGNORE_CASE_SQL = "SELECT * FROM movies WHERE contains(lower(genres), 'fi')"
DROP_EMPTY_RECORDS_SQL = """
SELECT regexp_replace(line, '\\r$', '') AS value FROM feed_lines
WHERE NOT regexp_matches(regexp_replace(line, '\\r$', ''), '^(::)*$')"""
BROADCAST_SEMI_JOIN_SQL = f"WITH {_COHORT} SELECT * FROM cohort"
SHUFFLE_SEMI_JOIN_SQL = BROADCAST_SEMI_JOIN_SQL
SHUFFLE_INNER_JOIN_SQL = f"""
WITH {_COHORT}
SELECT c.movie_id, c.user_id, c.rating, t.title
FROM (SELECT {_MID} AS movie_id, user_id, rating FROM cohort) c
JOIN (SELECT DISTINCT {_MID} AS movie_id, {_tr('title')} AS title FROM movies) t USING (movie_id)"""
COUNT_BY_SQL = "SELECT movie_id, rating, count(*) AS row_count FROM ratings GROUP BY 1, 2"
MEAN_BY_SQL = """
SELECT movie_id, CAST(sum(rating) AS BIGINT) AS total, count(rating) AS row_count,
       avg(rating) AS mean
FROM ratings WHERE rating IS NOT NULL GROUP BY 1"""
TRUNCATED_MEAN_BY_SQL = """
SELECT movie_id, CAST(trunc(sum(rating)::DOUBLE / count(rating)) AS BIGINT) AS mean
FROM ratings WHERE rating IS NOT NULL GROUP BY 1"""
DISTINCT_KEYS_SQL = "SELECT DISTINCT user_id FROM ratings WHERE rating = 5"
KEEP_LAST_BY_SQL = f"""
WITH {_SCORES}
SELECT title, max(movie_id) AS movie_id, arg_max(avg_rating, movie_id) AS avg_rating
FROM scores GROUP BY title"""
SORT_BY_KEY_SQL = "SELECT * FROM users ORDER BY user_id"
SORT_BY_VALUE_SQL = f"WITH {_SCORES} SELECT movie_id, avg_rating FROM scores ORDER BY avg_rating, movie_id"
TOP_K_SQL = f"""
WITH {_SCORES} SELECT movie_id, avg_rating FROM scores ORDER BY avg_rating DESC, movie_id LIMIT 5"""
UNION_TAGGED_SQL = f"""
WITH {_COHORT}
SELECT {_MID} AS key, CAST(rating AS VARCHAR) AS value, 'R' AS tag FROM cohort
UNION ALL SELECT {_MID}, {_tr('title')}, 'T' FROM movies"""
SPLIT_FIELD_SQL = "SELECT movie_id, split_part(genres, '|', 1) AS first_genre FROM movies"
TRIM_TEXT_SQL = f"SELECT movie_id, {_MID} AS trimmed FROM ratings"
LOWER_TEXT_SQL = "SELECT movie_id, lower(genres) AS genres FROM movies"
CONCAT_FIELDS_SQL = """
SELECT user_id, coalesce(gender, '') || ' ' || coalesce(age, '') AS profile FROM users"""
PARSE_INT_SQL = f"SELECT user_id, CAST({_tr('age')} AS INTEGER) AS age FROM users"
NUMBER_TO_TEXT_SQL = None
