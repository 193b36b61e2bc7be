"""The wide table that reports read: each current rating with its movie and
its rater."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import genre_list, release_year, trim_text
from reelframe.operators.aggregates import latest_by
from reelframe.plans import feeds
from reelframe.plans.common import GENRES_SQL, trim_sql
from reelframe.plans.profiles import USER_COLUMNS, apply_changes
from reelframe.schemas import PROFILE_COLUMNS
from reelframe.session import checkpoint_root
from reelframe.sources.snapshots import latest_version, read_snapshot, write_snapshot
from reelframe.sources.tables import read_table


def movie_facts(movies: DataFrame) -> DataFrame:
    """One row per trimmed id: its least title, that title's year, and the
    genres of all its rows in byte order."""
    genres = F.array_sort(F.array_distinct(F.flatten(F.collect_set(genre_list("genres")))))
    return (movies.groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.min(trim_text("title")).alias("title"), genres.alias("genres"))
            .withColumn("release_year", release_year("title")))


def latest_profiles(users: DataFrame, updates: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Gender and age of each user, where all of the user's rows agree.

    Lines of landed users files are changes made when they first arrived.  At
    the same moment the change feed wins, then the later file and line.
    """
    nothing = F.lit(None)
    changes = updates.select(*USER_COLUMNS, "op", "changed_at", F.lit(True).alias("by_feed"), "change_seq",
                             nothing.cast("string").alias("file_path"), nothing.cast("long").alias("line_no"))
    landed = feeds.load_users_with_arrival(feed_lines).select(
        *USER_COLUMNS, F.lit("U").alias("op"), F.col("arrived_at").alias("changed_at"), F.lit(False).alias("by_feed"),
        nothing.cast("long").alias("change_seq"), "file_path", "line_no")
    winners = latest_by(changes.unionByName(landed), "user_id", ["changed_at", "by_feed", "change_seq", "file_path", "line_no"],
                        ["op", *PROFILE_COLUMNS]).withColumn("op", F.upper("op"))
    shared = [F.when((F.count(c) == F.count("*")) & (F.min(c) == F.max(c)), F.min(c)).alias(c) for c in ("gender", "age")]
    return apply_changes(users, winners).groupBy("user_id").agg(*shared)


def rating_report_table(ratings: DataFrame, movies: DataFrame, users: DataFrame, updates: DataFrame,
                        feed_lines: DataFrame) -> DataFrame:
    """Every current rating, landed ones included, with title, release year and
    genres of its movie and gender and age of its rater.

    Movies and users have one row each before the joins, so no rating is
    multiplied; what is unknown is null, and genres are then empty.  Those
    rows are checkpointed, so that Spark can split a hot movie or user.
    """
    checkpoint_root(ratings.sparkSession)
    columns = ["movie_id", "title", "genres"]
    catalogue = movies.select(*columns).unionByName(feeds.load_movies_from_lines(feed_lines).select(*columns))
    facts = movie_facts(catalogue).checkpoint()
    profiles = latest_profiles(users, updates, feed_lines).checkpoint()
    rows = feeds.merge_new_ratings(ratings, feed_lines).checkpoint()
    return rows.join(facts, "movie_id", "left").join(profiles, "user_id", "left").select(
        "user_id", "movie_id", "rating", "rated_at", "title", "release_year",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"), "gender", "age")


def write_rating_report_table(spark: SparkSession, tables_dir: str, table_path: str) -> DataFrame:
    """Replace the report table at ``table_path``: readers switch to the new
    version once it is complete."""
    report = run_rating_report_table(spark, tables_dir)
    version = (latest_version(spark, table_path) or 0) + 1
    write_snapshot(report, table_path, version)
    return read_snapshot(spark, table_path, report.schema, version)


def run_rating_report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = "ratings", "movies", "users", "user_updates", "feed_lines"
    return rating_report_table(*(read_table(spark, tables_dir, name) for name in names))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

RATING_REPORT_TABLE_SQL = f"""
WITH current_ratings AS ({feeds.MERGE_NEW_RATINGS_SQL}), all_movies AS (
  SELECT movie_id, title, genres FROM movies
  UNION ALL SELECT movie_id, title, genres FROM ({feeds.LOAD_MOVIES_FROM_LINES_SQL})
), {GENRES_SQL.replace('FROM movies', 'FROM all_movies')}, titles AS (
  SELECT {trim_sql('movie_id')} AS movie_id, min({trim_sql('title')}) AS title FROM all_movies GROUP BY 1
), genre_lists AS (
  SELECT movie_id, list(genre ORDER BY genre) AS genres FROM movie_genres GROUP BY 1
), changes AS (
  SELECT user_id, upper(op) AS op, gender, age, changed_at, 1 AS by_feed, change_seq, '' AS file_path, 0 AS line_no FROM user_updates
  UNION ALL
  SELECT user_id, 'U', gender, age, arrived_at, 0, 0, file_path, line_no
  FROM ({feeds.LOAD_USERS_FROM_LINES_SQL}) JOIN
       (SELECT file_path, line_no, min(arrived_at) AS arrived_at FROM feed_lines GROUP BY 1, 2) USING (file_path, line_no)
), winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
    ORDER BY changed_at DESC, by_feed DESC, change_seq DESC, file_path DESC, line_no DESC) AS rn FROM changes) WHERE rn = 1
), profile_rows AS (
  SELECT user_id, gender, age FROM users WHERE user_id NOT IN (SELECT user_id FROM changes)
  UNION ALL SELECT user_id, gender, age FROM winners WHERE op <> 'D'
), profiles AS (
  SELECT user_id, CASE WHEN count(gender) = count(*) AND min(gender) = max(gender) THEN min(gender) END AS gender,
         CASE WHEN count(age) = count(*) AND min(age) = max(age) THEN min(age) END AS age
  FROM profile_rows GROUP BY 1
)
SELECT c.user_id, c.movie_id, rating, rated_at, title,
       CAST(nullif(regexp_extract(title, '\\(([0-9]{{4}})\\)$', 1), '') AS INTEGER) AS release_year,
       coalesce(genres, []) AS genres, gender, age
FROM current_ratings c LEFT JOIN titles USING (movie_id) LEFT JOIN genre_lists USING (movie_id)
     LEFT JOIN profiles ON c.user_id = profiles.user_id"""
