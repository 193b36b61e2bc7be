"""Building blocks shared by several jobs: normalised keys, the catalogue's
title lookup and per-movie rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelframe.functions.text import genre_list, trim_text


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings rows that carry a value."""
    return ratings.where(F.col("rating").isNotNull())


def with_trimmed_movie_id(df: DataFrame) -> DataFrame:
    """Replace movie_id by its trimmed form (the join key for movies)."""
    return df.withColumn("movie_id", trim_text("movie_id"))


def movie_titles(movies: DataFrame) -> DataFrame:
    """Distinct (trimmed movie_id, trimmed title) pairs of the catalogue.

    An id with two titles gives two pairs; identical repeated lines give one.
    """
    return movies.select(trim_text("movie_id").alias("movie_id"),
                         trim_text("title").alias("title")).distinct()


def least_title(movies: DataFrame) -> DataFrame:
    """One title per trimmed id: the least trimmed title in byte order."""
    return (movies.groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.min(trim_text("title")).alias("title")))


def movie_means(ratings: DataFrame) -> DataFrame:
    """Per trimmed movie_id over rows with a rating: 64-bit total, count and
    mean (``total``, ``rating_count``, ``avg_rating``)."""
    return (rated(ratings)
            .groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.sum(F.col("rating").cast("long")).alias("total"),
                 F.count("rating").alias("rating_count"),
                 F.avg("rating").alias("avg_rating")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (trimmed movie_id, genre) pairs; genres are lower-cased,
    trimmed parts of the ``|``-joined genre text."""
    return (movies.select(trim_text("movie_id").alias("movie_id"),
                          F.explode(genre_list("genres")).alias("genre"))
            .distinct())


# Shared SQL fragments for the expected-result queries (DuckDB dialect).  TRIM_SQL
# is the set of characters trim_text removes that occur in text data.
TRIM_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {TRIM_SQL})"


GENRES_SQL = f"""
movie_genres AS (
  SELECT DISTINCT {trim_sql('movie_id')} AS movie_id, g AS genre
  FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS raw FROM movies WHERE genres IS NOT NULL) s,
       LATERAL (SELECT lower({trim_sql('raw')}) AS g) x
  WHERE g <> '' AND g <> '(no genres listed)'
)"""
