"""The original jobs end to end, from ``::``-delimited text files to text
output folders.

Inputs are files or folders of records; outputs are new folders of lines
(``key`` or ``key<TAB>value``), written in result order.  An existing output
folder fails the job before anything is written, and a job that fails midway
leaves no output behind (Spark commits a folder only when every task is done).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelframe.plans import core
from reelframe.sources.delimited import scan_movies, scan_ratings, scan_users
from reelframe.sources.sinks import published_together, sink_key_value, sink_keys, stage_ratings


def young_male_users_job(spark: SparkSession, users_path: str, output_path: str,
                         gender: str = "M", max_age: int = 7) -> None:
    """One user id per line."""
    users = scan_users(spark, users_path)
    sink_keys(core.young_male_users(users, gender, max_age), output_path, "user_id")


def users_by_gender_age_job(spark: SparkSession, users_path: str, output_path: str) -> None:
    """``gender<TAB>age<TAB>count`` lines in byte order of gender, then age."""
    result = core.users_by_gender_age(scan_users(spark, users_path))
    sink_key_value(result, output_path, ["gender", "age"], ["user_count"])


def movies_by_genre_job(spark: SparkSession, movies_path: str, output_path: str,
                        genre: str) -> None:
    """One title per line."""
    sink_keys(core.movies_by_genre(scan_movies(spark, movies_path), genre), output_path, "title")


def movie_fans_job(spark: SparkSession, users_path: str, ratings_path: str, output_path: str,
                   movie_id: str, min_rating: int = 4) -> None:
    """``user_id<TAB>gender age`` lines ordered by user id."""
    result = core.movie_fans(scan_users(spark, users_path), scan_ratings(spark, ratings_path),
                             movie_id, min_rating)
    sink_key_value(result, output_path, ["user_id"], ["gender", "age"], " ")


def top_movies_job(spark: SparkSession, users_path: str, ratings_path: str, movies_path: str,
                   output_path: str, gender: str = "F", k: int = 5,
                   stage_path: str | None = None) -> None:
    """``title<TAB>mean`` lines, best first.  With ``stage_path`` the cohort's
    ratings are also exported as ``movie_id<TAB>::rating`` lines."""
    users, ratings = scan_users(spark, users_path), scan_ratings(spark, ratings_path)
    result = core.top_movies(users, ratings, scan_movies(spark, movies_path), gender, k)
    if stage_path is None:
        sink_key_value(result, output_path, ["title"], ["avg_rating"])
        return
    with published_together(spark, [output_path, stage_path]) as (output, stage):
        sink_key_value(result, output, ["title"], ["avg_rating"])
        stage_ratings(spark, core.cohort_ratings(users, ratings, gender), stage)


def top_movies_truncated_job(spark: SparkSession, users_path: str, ratings_path: str,
                             movies_path: str, output_path: str, gender: str = "F",
                             k: int = 5) -> None:
    """``title<TAB>mean`` lines with integer means, best first."""
    result = core.top_movies_truncated(scan_users(spark, users_path),
                                       scan_ratings(spark, ratings_path),
                                       scan_movies(spark, movies_path), gender, k)
    sink_key_value(result, output_path, ["title"], ["avg_rating"])
