"""The service's original six jobs and their close variants.

* young_male_users      -- ids of users of one gender up to an age
* users_by_gender_age   -- user records counted per raw gender and age
* movies_by_genre       -- titles whose genre text contains a word
* movie_fans            -- profiles of users who rated one movie highly
* top_movies            -- best-rated movies among users of one gender
* top_movies_truncated  -- the same with each mean truncated to an integer
* top_movies_collapsed_titles, lowest_rated_movies, tagged_movie_records

Plan shape of the top-movie family, chosen for large inputs: ratings are
semi-joined to the cohort's user ids (adaptive execution splits the partition
of a user with very many ratings), aggregated per movie
with partial aggregation, and only then joined to the catalogue, so the title
join sees one row per movie instead of one per rating.  The final ordering is
a ``TakeOrderedAndProject`` that keeps k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import (
    contains_ignore_case,
    equals_ignore_case,
    number_to_text,
    parse_int,
    trim_text,
)
from reelframe.operators.aggregates import keep_last_by
from reelframe.operators.joins import semi_join
from reelframe.operators.sets import union_tagged
from reelframe.plans.common import movie_titles, rated
from reelframe.plans.common import trim_sql as _tr
from reelframe.sources.tables import read_table


def young_male_users(users: DataFrame, gender: str = "M", max_age: int = 7) -> DataFrame:
    """Ids of users whose gender equals ``gender`` ignoring case and whose age,
    read as an integer, is at most ``max_age``.

    Every non-NULL age is parsed, whatever the gender, so a malformed age
    fails the job instead of being skipped.  Repeated users rows repeat.
    """
    age = parse_int("age")
    return (users.where((age <= F.lit(max_age)) & equals_ignore_case("gender", gender))
            .select("user_id"))


def users_by_gender_age(users: DataFrame) -> DataFrame:
    """Users rows counted per raw (gender, age) text, in byte order, NULLs first."""
    return (users.groupBy("gender", "age")
            .agg(F.count(F.lit(1)).alias("user_count"))
            .orderBy(F.col("gender").asc_nulls_first(), F.col("age").asc_nulls_first()))


def movies_by_genre(movies: DataFrame, genre: str = "fantasy") -> DataFrame:
    """Titles of movies whose genres contain ``genre`` as a literal substring,
    ignoring case ("fi" matches Sci-Fi and Film-Noir)."""
    return movies.where(contains_ignore_case("genres", genre)).select("title")


def movie_fans(users: DataFrame, ratings: DataFrame, movie_id: str = "11",
               min_rating: int = 4) -> DataFrame:
    """Profiles of users who rated ``movie_id`` (matched ignoring case,
    untrimmed) at least ``min_rating``, ordered by trimmed user id.

    The qualifying ratings are reduced to distinct user ids before the
    shuffle, so a very popular movie costs one row per fan, and repeated users
    rows each appear once.
    """
    fans = ratings.where(equals_ignore_case("movie_id", movie_id)
                         & (F.col("rating") >= F.lit(min_rating)))
    return (semi_join(users, fans.select("user_id").distinct(), "user_id")
            .select(trim_text("user_id").alias("user_id"), "gender", "age")
            .orderBy("user_id"))


def cohort_ratings(users: DataFrame, ratings: DataFrame, gender: str) -> DataFrame:
    """Ratings with a value by users of one gender (matched ignoring case);
    repeated users rows don't multiply ratings."""
    cohort = users.where(equals_ignore_case("gender", gender))
    return semi_join(rated(ratings), cohort, "user_id")


def _cohort_sums(users: DataFrame, ratings: DataFrame, gender: str) -> DataFrame:
    return (cohort_ratings(users, ratings, gender)
            .groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.sum(F.col("rating").cast("long")).alias("total"),
                 F.count("rating").alias("rating_count")))


def cohort_scores(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                  gender: str = "F") -> DataFrame:
    """Per catalogue (movie_id, title) pair: the cohort's total, count and mean."""
    return (_cohort_sums(users, ratings, gender)
            .withColumn("avg_rating", F.col("total") / F.col("rating_count"))
            .join(movie_titles(movies), "movie_id")
            .select("movie_id", "title", "total", "rating_count", "avg_rating"))


def top_movies(users: DataFrame, ratings: DataFrame, movies: DataFrame,
               gender: str = "F", k: int = 5, collapse_titles: bool = False) -> DataFrame:
    """Best ``k`` movies by mean rating among users of ``gender``.

    Ties are broken by title, then movie id (byte order).  Movies missing from
    the catalogue drop out; an id with two titles yields a row per title.
    With ``collapse_titles`` movies sharing a title keep one entry (see
    :func:`top_movies_collapsed_titles`).
    """
    if collapse_titles:
        return top_movies_collapsed_titles(users, ratings, movies, gender, k)
    scored = (_cohort_sums(users, ratings, gender)
              .select("movie_id", (F.col("total") / F.col("rating_count")).alias("avg_rating"))
              .join(movie_titles(movies), "movie_id"))
    return (scored.orderBy(F.desc("avg_rating"), "title", "movie_id")
            .limit(k).select("title", "avg_rating"))


def top_movies_truncated(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                         gender: str = "F", k: int = 5, collapse_titles: bool = False) -> DataFrame:
    """As :func:`top_movies`, but each mean is the 64-bit integer quotient
    (truncated toward zero) and ranking uses it, so 4.9 ties with 4.0."""
    scored = (_cohort_sums(users, ratings, gender)
              .select("movie_id", F.expr("total div rating_count").alias("avg_rating"))
              .join(movie_titles(movies), "movie_id"))
    if collapse_titles:
        return (keep_last_by(scored, "title", "movie_id")
                .orderBy(F.desc("avg_rating"), "title").limit(k).select("title", "avg_rating"))
    return (scored.orderBy(F.desc("avg_rating"), "title", "movie_id")
            .limit(k).select("title", "avg_rating"))


def top_movies_collapsed_titles(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                                gender: str = "F", k: int = 5) -> DataFrame:
    """Title-keyed top list: of the rated movies sharing a title only the one
    with the greatest id in byte order stays, with its own mean."""
    scored = (_cohort_sums(users, ratings, gender)
              .select("movie_id", (F.col("total") / F.col("rating_count")).alias("avg_rating"))
              .join(movie_titles(movies), "movie_id"))
    kept = keep_last_by(scored, "title", "movie_id")
    return kept.orderBy(F.desc("avg_rating"), "title").limit(k).select("title", "avg_rating")


def lowest_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue movies with the lowest mean rating over all users."""
    scored = (rated(ratings)
              .groupBy(trim_text("movie_id").alias("movie_id"))
              .agg(F.avg("rating").alias("avg_rating"),
                   F.count("rating").alias("rating_count"))
              .join(movie_titles(movies), "movie_id"))
    return (scored.orderBy("avg_rating", "title", "movie_id").limit(k)
            .select("movie_id", "title", "avg_rating", "rating_count"))


def tagged_movie_records(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings and titles as one keyed record set: (trimmed movie_id, rating
    text, "R") and (trimmed movie_id, trimmed title, "T")."""
    r = rated(ratings).select(trim_text("movie_id").alias("key"),
                              number_to_text("rating").alias("value"))
    t = movies.select(trim_text("movie_id").alias("key"), trim_text("title").alias("value"))
    return union_tagged({"R": r, "T": t})


# -- runners over a folder of parquet tables ---------------------------------

def run_young_male_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return young_male_users(read_table(spark, tables_dir, "users"))


def run_users_by_gender_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_by_gender_age(read_table(spark, tables_dir, "users"))


def run_movies_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_by_genre(read_table(spark, tables_dir, "movies"), "fantasy")


def run_movie_fans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_fans(read_table(spark, tables_dir, "users"),
                      read_table(spark, tables_dir, "ratings"), "11")


def run_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies(read_table(spark, tables_dir, "users"),
                      read_table(spark, tables_dir, "ratings"),
                      read_table(spark, tables_dir, "movies"))


def run_top_movies_truncated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_truncated(read_table(spark, tables_dir, "users"),
                                read_table(spark, tables_dir, "ratings"),
                                read_table(spark, tables_dir, "movies"))


def run_top_movies_collapsed_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_collapsed_titles(read_table(spark, tables_dir, "users"),
                                       read_table(spark, tables_dir, "ratings"),
                                       read_table(spark, tables_dir, "movies"))


def run_lowest_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lowest_rated_movies(read_table(spark, tables_dir, "ratings"),
                               read_table(spark, tables_dir, "movies"))


def run_tagged_movie_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_movie_records(read_table(spark, tables_dir, "ratings"),
                                read_table(spark, tables_dir, "movies"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------
# Each statement states what the job above returns, for tests.

YOUNG_MALE_USERS_SQL = f"""
SELECT user_id FROM users
WHERE lower(gender) = 'm' AND CAST({_tr('age')} AS INTEGER) <= 7"""

USERS_BY_GENDER_AGE_SQL = """
SELECT gender, age, count(*) AS user_count FROM users
GROUP BY gender, age ORDER BY gender NULLS FIRST, age NULLS FIRST"""

MOVIES_BY_GENRE_SQL = """
SELECT title FROM movies WHERE contains(lower(genres), 'fantasy')"""

MOVIE_FANS_SQL = f"""
SELECT {_tr('user_id')} AS user_id, gender, age FROM users
WHERE user_id IN (SELECT user_id FROM ratings WHERE lower(movie_id) = '11' AND rating >= 4)
ORDER BY 1"""

_COHORT_SQL = f"""
WITH cohort AS (
  SELECT * FROM ratings WHERE rating IS NOT NULL
    AND user_id IN (SELECT user_id FROM users WHERE lower(gender) = 'f')
), sums AS (
  SELECT {_tr('movie_id')} AS movie_id, sum(rating) AS total, count(*) AS n FROM cohort GROUP BY 1
), titles AS (
  SELECT DISTINCT {_tr('movie_id')} AS movie_id, {_tr('title')} AS title FROM movies
)"""

TOP_MOVIES_SQL = _COHORT_SQL + """
SELECT title, total / n AS avg_rating FROM sums JOIN titles USING (movie_id)
ORDER BY avg_rating DESC, title, movie_id LIMIT 5"""

TOP_MOVIES_TRUNCATED_SQL = _COHORT_SQL + """
SELECT title, CAST(trunc(total::DOUBLE / n) AS BIGINT) AS avg_rating
FROM sums JOIN titles USING (movie_id)
ORDER BY avg_rating DESC, title, movie_id LIMIT 5"""

TOP_MOVIES_COLLAPSED_TITLES_SQL = _COHORT_SQL + """
, scored AS (SELECT movie_id, title, total / n AS avg_rating FROM sums JOIN titles USING (movie_id))
SELECT title, arg_max(avg_rating, movie_id) AS avg_rating FROM scored GROUP BY title
ORDER BY avg_rating DESC, title LIMIT 5"""

LOWEST_RATED_MOVIES_SQL = f"""
WITH m AS (
  SELECT {_tr('movie_id')} AS movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
  FROM ratings WHERE rating IS NOT NULL GROUP BY 1
), titles AS (
  SELECT DISTINCT {_tr('movie_id')} AS movie_id, {_tr('title')} AS title FROM movies
)
SELECT movie_id, title, avg_rating, rating_count FROM m JOIN titles USING (movie_id)
ORDER BY avg_rating, title, movie_id LIMIT 10"""

TAGGED_MOVIE_RECORDS_SQL = f"""
SELECT {_tr('movie_id')} AS key, CAST(rating AS VARCHAR) AS value, 'R' AS tag
FROM ratings WHERE rating IS NOT NULL
UNION ALL
SELECT {_tr('movie_id')}, {_tr('title')}, 'T' FROM movies"""
