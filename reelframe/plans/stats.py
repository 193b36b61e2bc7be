"""Rating statistics: per movie, per genre, per user and per audience group.

Design rules followed throughout, for tables of any size:

* ratings are aggregated per movie (or per user-movie) *before* they meet
  the catalogue, so joins to titles and genres see one row per movie;
* every aggregate has a partial stage, so a movie or user holding a large
  share of the ratings is pre-combined inside each task;
* per-group top-k uses a ranking window whose partial group limit runs
  before the shuffle; global ranks are computed per value range (see
  :func:`reelframe.operators.ordering.global_rank`), never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.text import age_band, equals_ignore_case, release_year, trim_text
from reelframe.operators.joins import anti_join
from reelframe.operators.ordering import global_rank, top_k_per_group
from reelframe.plans.common import (
    least_title,
    movie_genres,
    movie_means,
    movie_titles,
    rated,
)
from reelframe.plans.common import GENRES_SQL
from reelframe.plans.common import trim_sql as _tr
from reelframe.session import checkpoint_root
from reelframe.sources.tables import read_table


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per (trimmed movie_id, rating) value, out-of-range values included."""
    return (rated(ratings)
            .groupBy(trim_text("movie_id").alias("movie_id"), "rating")
            .agg(F.count(F.lit(1)).alias("row_count")))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Total, count, mean and truncated mean of the ratings of every rated movie."""
    return (movie_means(ratings)
            .select("movie_id", "total", "rating_count", F.col("avg_rating").alias("mean"),
                    F.expr("total div rating_count").alias("truncated_mean")))


def _scored_top_k(stats: DataFrame, movies: DataFrame, groups: list[str], k: int) -> DataFrame:
    scored = stats.join(movie_titles(movies), "movie_id")
    ranked = top_k_per_group(scored, groups,
                             [F.desc("avg_rating"), F.asc("title"), F.asc("movie_id")], k)
    return ranked.select(*groups, "rank", "movie_id", "title", "avg_rating", "rating_count")


def _grouped_movie_means(rows: DataFrame, group: str) -> DataFrame:
    return (rows.groupBy(group, trim_text("movie_id").alias("movie_id"))
            .agg(F.avg("rating").alias("avg_rating"),
                 F.count("rating").alias("rating_count")))


def top_movies_by_gender(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                         k: int = 5) -> DataFrame:
    """Best ``k`` movies per upper-cased gender of the rater, in one job.

    Ratings meet the distinct (user_id, gender) pairs once; a user listed
    under both genders counts in both.
    """
    genders = (users.select("user_id", F.upper("gender").alias("gender"))
               .where(F.col("gender").isNotNull() & (F.col("gender") != F.lit("")))
               .distinct())
    rows = rated(ratings).join(genders, "user_id")
    return _scored_top_k(_grouped_movie_means(rows, "gender"), movies, ["gender"], k)


def top_movies_by_age(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                      k: int = 5) -> DataFrame:
    """Best ``k`` movies per ten-year age band of the rater."""
    bands = (users.select("user_id", age_band("age").alias("age_band"))
             .where(F.col("age_band").isNotNull()).distinct())
    rows = rated(ratings).join(bands, "user_id")
    return _scored_top_k(_grouped_movie_means(rows, "age_band"), movies, ["age_band"], k)


def top_movies_min_count(ratings: DataFrame, movies: DataFrame, min_count: int = 100,
                         k: int = 10) -> DataFrame:
    """Best ``k`` catalogue movies by mean among those with ``min_count`` ratings."""
    kept = movie_means(ratings).where(F.col("rating_count") >= F.lit(min_count))
    return (kept.join(movie_titles(movies), "movie_id")
            .orderBy(F.desc("avg_rating"), "title", "movie_id").limit(k)
            .select("movie_id", "title", "avg_rating", "rating_count"))


def gender_rating_gap(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie, mean rating by female users minus mean by male users.

    Each user id is reduced to two flags first, so the big join is one row of
    users per id; both means come out of a single aggregation.  The flags are
    checkpointed: with their aggregation inside the join's stage, Spark could
    not split the partition of a user with very many ratings.
    """
    checkpoint_root(users.sparkSession)
    flags = (users.groupBy("user_id")
             .agg(F.max(equals_ignore_case("gender", "F")).alias("is_f"),
                  F.max(equals_ignore_case("gender", "M")).alias("is_m"))
             .where(F.col("is_f") | F.col("is_m")).checkpoint())
    rows = rated(ratings).join(flags, "user_id")
    female = F.when(F.col("is_f"), F.col("rating"))
    male = F.when(F.col("is_m"), F.col("rating"))
    out = (rows.groupBy(trim_text("movie_id").alias("movie_id"))
           .agg(F.avg(female).alias("female_mean"), F.count(female).alias("female_count"),
                F.avg(male).alias("male_mean"), F.count(male).alias("male_count"))
           .where((F.col("female_count") >= 1) & (F.col("male_count") >= 1)))
    return out.withColumn("gap", F.col("female_mean") - F.col("male_mean"))


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating volume and mean per genre; a rating counts once per genre of its movie."""
    per_movie = movie_means(ratings)
    joined = per_movie.join(movie_genres(movies), "movie_id")
    return (joined.groupBy("genre")
            .agg(F.sum("rating_count").alias("rating_count"),
                 (F.sum("total") / F.sum("rating_count")).alias("avg_rating"),
                 F.count(F.lit(1)).alias("movie_count")))


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Distinct catalogue ids per genre."""
    return movie_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movie_count"))


def release_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies, ratings and mean rating per release year found in the title."""
    years = (movies.select(trim_text("movie_id").alias("movie_id"),
                           release_year("title").alias("release_year"))
             .where(F.col("release_year").isNotNull()).distinct())
    joined = years.join(movie_means(ratings), "movie_id", "left")
    return (joined.groupBy("release_year")
            .agg(F.count(F.lit(1)).alias("movie_count"),
                 F.coalesce(F.sum("rating_count"), F.lit(0)).cast("long").alias("rating_count"),
                 (F.sum("total") / F.sum("rating_count")).alias("avg_rating")))


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per exact user id: rows, rated rows, distinct movies, mean and period."""
    return (ratings.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count("rating").alias("rated_count"),
                 F.count_distinct(trim_text("movie_id")).alias("movie_count"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at")))


def user_genre_affinity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): ratings, mean, and share of the user's genre-tagged ratings.

    Ratings are combined per (user, movie) and meet the movie's genres once.
    Each movie's rows are also counted under its first genre only, which
    gives the user's total without counting a movie once per genre; that
    total is summed by a window over the user's genre rows, a handful per
    user however active the user is.
    """
    per_pair = (rated(ratings)
                .groupBy("user_id", trim_text("movie_id").alias("movie_id"))
                .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("s")))
    genres = movie_genres(movies)
    # Checkpointed, so that Spark can split the rows of a hot movie in the join.
    checkpoint_root(ratings.sparkSession)
    genres = genres.withColumn(
        "_first", F.col("genre") == F.min("genre").over(Window.partitionBy("movie_id"))).checkpoint()
    per_genre = (per_pair.join(genres, "movie_id")
                 .groupBy("user_id", "genre")
                 .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("s"),
                      F.sum(F.when(F.col("_first"), F.col("n")).otherwise(0)).alias("_once")))
    user_n = F.sum("_once").over(Window.partitionBy("user_id"))
    return per_genre.select("user_id", "genre", "rating_count",
                            (F.col("s") / F.col("rating_count")).alias("avg_rating"),
                            (F.col("rating_count") / user_n).alias("share"))


def users_without_ratings(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct user ids with no ratings row at all (ids compared untrimmed)."""
    return anti_join(users.select("user_id").distinct(), ratings, "user_id")


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue (id, title) pairs that no rating with a value refers to."""
    rated_ids = rated(ratings).select(trim_text("movie_id").alias("movie_id"))
    return anti_join(movie_titles(movies), rated_ids, "movie_id")


def controversial_movies(ratings: DataFrame, movies: DataFrame, min_count: int = 50,
                         k: int = 20) -> DataFrame:
    """Movies with the widest spread of ratings (population standard deviation).

    The variance is n * sum of squares - sum * sum, divided by the squared count.
    All of these are integers, and equal fractions give equal quotients. So movies
    with the same shares of stars get equal values and rank by id, whatever
    the order in which partial sums met.
    """
    rating = F.col("rating").cast("decimal(19,0)")
    stats = (rated(ratings)
             .groupBy(trim_text("movie_id").alias("movie_id"))
             .agg(F.count("rating").alias("rating_count"), F.avg("rating").alias("avg_rating"),
                  F.sum(F.col("rating").cast("long")).alias("_sum"), F.sum(rating * rating).alias("_squares"))
             .withColumn("stddev", F.sqrt((F.col("rating_count") * F.col("_squares") - F.col("_sum") * F.col("_sum"))
                                          .cast("double") / (F.col("rating_count") * F.col("rating_count"))))
             .where(F.col("rating_count") >= F.lit(min_count)))
    top = stats.orderBy(F.desc("stddev"), "movie_id").limit(k)
    return (top.join(least_title(movies), "movie_id", "left")
            .select("movie_id", "title", "rating_count", "avg_rating", "stddev"))


def movie_percentile_rank(ratings: DataFrame, min_count: int = 20) -> DataFrame:
    """Each movie with ``min_count`` ratings placed on a 0-1 scale of mean rating:
    (rank - 1) / (n - 1), ties sharing the lowest rank; 0 when only one movie."""
    kept = (movie_means(ratings).where(F.col("rating_count") >= F.lit(min_count))
            .select("movie_id", "avg_rating", "rating_count"))
    ranked = global_rank(kept, "avg_rating", "r", total_col="n")
    pct = F.when(F.col("n") <= 1, F.lit(0.0)).otherwise(
        (F.col("r") - 1).cast("double") / (F.col("n") - 1))
    return ranked.select("movie_id", "avg_rating", "rating_count", pct.alias("percentile"))


def rating_rollup_gender_age(users: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating count and mean by (gender, age band), by gender, and in total.

    Ratings are summed per detail group first; the roll-up then runs over the
    handful of detail rows.
    """
    gender = F.upper("gender")
    profiles = (users.select("user_id",
                             F.when(gender != F.lit(""), gender).alias("gender"),
                             age_band("age").alias("age_band"))
                .distinct())
    detail = (rated(ratings).join(profiles, "user_id")
              .groupBy("gender", "age_band")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("long")).alias("s")))
    rolled = (detail.rollup("gender", "age_band")
              .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, F.lit("gender_age"))
             .when(F.col("gid") == 1, F.lit("gender")).otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "gender", "age_band",
                         F.col("n").cast("long").alias("rating_count"),
                         (F.col("s") / F.col("n")).alias("avg_rating"))


def fan_counts(ratings: DataFrame, min_rating: int = 4) -> DataFrame:
    """Distinct users per movie who rated it at least ``min_rating``."""
    return (ratings.where(F.col("rating") >= F.lit(min_rating))
            .groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.count_distinct("user_id").alias("fan_count")))


def five_star_raters(ratings: DataFrame, stars: int = 5) -> DataFrame:
    """Distinct users who ever gave exactly ``stars``."""
    return ratings.where(F.col("rating") == F.lit(stars)).select("user_id").distinct()


def top_rated_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10,
                        min_count: int = 20) -> DataFrame:
    """Best ``k`` movies per genre by mean, among movies with ``min_count`` ratings."""
    kept = movie_means(ratings).where(F.col("rating_count") >= F.lit(min_count))
    ranked = top_k_per_group(kept.join(movie_genres(movies), "movie_id"), ["genre"],
                             [F.desc("avg_rating"), F.asc("movie_id")], k)
    return (ranked.join(least_title(movies), "movie_id", "left")
            .select("genre", "rank", "movie_id", "title", "avg_rating", "rating_count"))


# -- runners over a folder of parquet tables ---------------------------------

def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def run_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram(_t(spark, tables_dir, "ratings"))


def run_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_stats(_t(spark, tables_dir, "ratings"))


def run_top_movies_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_by_gender(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"),
                                _t(spark, tables_dir, "movies"))


def run_top_movies_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_by_age(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"),
                             _t(spark, tables_dir, "movies"))


def run_top_movies_min_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_min_count(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_gender_rating_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gender_rating_gap(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"))


def run_genre_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_stats(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_genre_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_movie_counts(_t(spark, tables_dir, "movies"))


def run_release_year_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_year_stats(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_user_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_stats(_t(spark, tables_dir, "ratings"))


def run_user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_genre_affinity(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_users_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return users_without_ratings(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"))


def run_movies_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_without_ratings(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


def run_controversial_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return controversial_movies(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


def run_movie_percentile_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_percentile_rank(_t(spark, tables_dir, "ratings"))


def run_rating_rollup_gender_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_rollup_gender_age(_t(spark, tables_dir, "users"), _t(spark, tables_dir, "ratings"))


def run_fan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fan_counts(_t(spark, tables_dir, "ratings"))


def run_five_star_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return five_star_raters(_t(spark, tables_dir, "ratings"))


def run_top_rated_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_per_genre(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

_MID = _tr("movie_id")
_MEANS = f"""
means AS (
  SELECT {_MID} AS movie_id, sum(rating) AS total, count(*) AS rating_count,
         avg(rating) AS avg_rating
  FROM ratings WHERE rating IS NOT NULL GROUP BY 1
)"""
_TITLES = f"""
titles AS (SELECT DISTINCT {_MID} AS movie_id, {_tr('title')} AS title FROM movies)"""
_LEAST_TITLE = f"""
least_title AS (SELECT {_MID} AS movie_id, min({_tr('title')}) AS title FROM movies GROUP BY 1)"""

RATING_HISTOGRAM_SQL = f"""
SELECT {_MID} AS movie_id, rating, count(*) AS row_count
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2"""

MOVIE_RATING_STATS_SQL = f"""
WITH {_MEANS}
SELECT movie_id, total, rating_count, avg_rating AS mean,
       CAST(trunc(total::DOUBLE / rating_count) AS BIGINT) AS truncated_mean FROM means"""

TOP_MOVIES_BY_GENDER_SQL = f"""
WITH g AS (
  SELECT DISTINCT user_id, upper(gender) AS gender FROM users
  WHERE gender IS NOT NULL AND gender <> ''
), m AS (
  SELECT g.gender, {_tr('r.movie_id')} AS movie_id, avg(r.rating) AS avg_rating,
         count(*) AS rating_count
  FROM ratings r JOIN g USING (user_id) WHERE r.rating IS NOT NULL GROUP BY 1, 2
), {_TITLES}, ranked AS (
  SELECT gender, CAST(row_number() OVER (PARTITION BY gender
           ORDER BY avg_rating DESC, title, movie_id) AS INTEGER) AS rank,
         movie_id, title, avg_rating, rating_count
  FROM m JOIN titles USING (movie_id)
)
SELECT * FROM ranked WHERE rank <= 5"""

TOP_MOVIES_BY_AGE_SQL = f"""
WITH b AS (
  SELECT DISTINCT user_id, CAST(floor(CAST({_tr('age')} AS INTEGER) / 10) * 10 AS INTEGER) AS age_band
  FROM users WHERE age IS NOT NULL
), m AS (
  SELECT b.age_band, {_tr('r.movie_id')} AS movie_id, avg(r.rating) AS avg_rating,
         count(*) AS rating_count
  FROM ratings r JOIN b USING (user_id) WHERE r.rating IS NOT NULL GROUP BY 1, 2
), {_TITLES}, ranked AS (
  SELECT age_band, CAST(row_number() OVER (PARTITION BY age_band
           ORDER BY avg_rating DESC, title, movie_id) AS INTEGER) AS rank,
         movie_id, title, avg_rating, rating_count
  FROM m JOIN titles USING (movie_id)
)
SELECT * FROM ranked WHERE rank <= 5"""

TOP_MOVIES_MIN_COUNT_SQL = f"""
WITH {_MEANS}, {_TITLES}
SELECT movie_id, title, avg_rating, rating_count
FROM means JOIN titles USING (movie_id) WHERE rating_count >= 100
ORDER BY avg_rating DESC, title, movie_id LIMIT 10"""

GENDER_RATING_GAP_SQL = f"""
WITH f AS (
  SELECT user_id, bool_or(lower(gender) = 'f') AS is_f, bool_or(lower(gender) = 'm') AS is_m
  FROM users GROUP BY user_id
), x AS (
  SELECT {_tr('r.movie_id')} AS movie_id,
         avg(CASE WHEN is_f THEN rating END) AS female_mean,
         count(CASE WHEN is_f THEN rating END) AS female_count,
         avg(CASE WHEN is_m THEN rating END) AS male_mean,
         count(CASE WHEN is_m THEN rating END) AS male_count
  FROM ratings r JOIN f USING (user_id) WHERE r.rating IS NOT NULL GROUP BY 1
)
SELECT *, female_mean - male_mean AS gap FROM x WHERE female_count >= 1 AND male_count >= 1"""

GENRE_RATING_STATS_SQL = f"""
WITH {GENRES_SQL}, {_MEANS}
SELECT genre, CAST(sum(rating_count) AS BIGINT) AS rating_count,
       sum(total) / sum(rating_count) AS avg_rating, count(*) AS movie_count
FROM means JOIN movie_genres USING (movie_id) GROUP BY genre"""

GENRE_MOVIE_COUNTS_SQL = f"""
WITH {GENRES_SQL}
SELECT genre, count(*) AS movie_count FROM movie_genres GROUP BY genre"""

RELEASE_YEAR_STATS_SQL = f"""
WITH years AS (
  SELECT DISTINCT {_MID} AS movie_id,
         CAST(regexp_extract({_tr('title')}, '\\(([0-9]{{4}})\\)$', 1) AS INTEGER) AS release_year
  FROM movies WHERE regexp_matches({_tr('title')}, '\\([0-9]{{4}}\\)$')
), {_MEANS}
SELECT release_year, count(*) AS movie_count,
       CAST(coalesce(sum(rating_count), 0) AS BIGINT) AS rating_count,
       sum(total) / sum(rating_count) AS avg_rating
FROM years LEFT JOIN means USING (movie_id) GROUP BY release_year"""

USER_ACTIVITY_STATS_SQL = f"""
SELECT user_id, count(*) AS rating_rows, count(rating) AS rated_count,
       count(DISTINCT {_MID}) AS movie_count, avg(rating) AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id"""

USER_GENRE_AFFINITY_SQL = f"""
WITH {GENRES_SQL}, r AS (
  SELECT user_id, {_MID} AS movie_id, rating FROM ratings WHERE rating IS NOT NULL
), ug AS (
  SELECT user_id, genre, count(*) AS rating_count, avg(rating) AS avg_rating
  FROM r JOIN movie_genres USING (movie_id) GROUP BY 1, 2
), ut AS (
  SELECT user_id, count(*) AS n FROM r
  WHERE movie_id IN (SELECT movie_id FROM movie_genres) GROUP BY 1
)
SELECT user_id, genre, rating_count, avg_rating, rating_count / n AS share
FROM ug JOIN ut USING (user_id)"""

USERS_WITHOUT_RATINGS_SQL = """
SELECT DISTINCT user_id FROM users
WHERE user_id NOT IN (SELECT user_id FROM ratings)"""

MOVIES_WITHOUT_RATINGS_SQL = f"""
WITH {_TITLES}
SELECT movie_id, title FROM titles WHERE movie_id NOT IN (
  SELECT {_MID} FROM ratings WHERE rating IS NOT NULL)"""

CONTROVERSIAL_MOVIES_SQL = f"""
WITH s AS (
  SELECT {_MID} AS movie_id, count(*) AS rating_count, avg(rating) AS avg_rating,
         sqrt((count(*) * sum(rating::HUGEINT * rating) - sum(rating) * sum(rating))::DOUBLE) / count(*) AS stddev
  FROM ratings WHERE rating IS NOT NULL GROUP BY 1 HAVING count(*) >= 50
  ORDER BY stddev DESC, movie_id LIMIT 20
), {_LEAST_TITLE}
SELECT movie_id, title, rating_count, avg_rating, stddev FROM s LEFT JOIN least_title USING (movie_id)"""

MOVIE_PERCENTILE_RANK_SQL = f"""
WITH {_MEANS}, kept AS (SELECT * FROM means WHERE rating_count >= 20)
SELECT movie_id, avg_rating, rating_count,
       CASE WHEN count(*) OVER () <= 1 THEN 0.0
            ELSE (rank() OVER (ORDER BY avg_rating) - 1)::DOUBLE / (count(*) OVER () - 1) END
         AS percentile
FROM kept"""

RATING_ROLLUP_GENDER_AGE_SQL = f"""
WITH p AS (
  SELECT DISTINCT user_id, CASE WHEN gender <> '' THEN upper(gender) END AS gender,
         CAST(floor(CAST({_tr('age')} AS INTEGER) / 10) * 10 AS INTEGER) AS age_band
  FROM users
), j AS (
  SELECT p.gender, p.age_band, r.rating FROM ratings r JOIN p USING (user_id)
  WHERE r.rating IS NOT NULL
)
SELECT CASE grouping(gender, age_band) WHEN 0 THEN 'gender_age' WHEN 1 THEN 'gender' ELSE 'all' END
         AS level, gender, age_band, count(*) AS rating_count, avg(rating) AS avg_rating
FROM j GROUP BY ROLLUP (gender, age_band)"""

FAN_COUNTS_SQL = f"""
SELECT {_MID} AS movie_id, count(DISTINCT user_id) AS fan_count
FROM ratings WHERE rating >= 4 GROUP BY 1"""

FIVE_STAR_RATERS_SQL = """
SELECT DISTINCT user_id FROM ratings WHERE rating = 5"""

TOP_RATED_PER_GENRE_SQL = f"""
WITH {GENRES_SQL}, {_MEANS}, {_LEAST_TITLE}, ranked AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, movie_id)
                AS INTEGER) AS rank, movie_id, avg_rating, rating_count
  FROM means JOIN movie_genres USING (movie_id) WHERE rating_count >= 20
)
SELECT genre, rank, movie_id, title, avg_rating, rating_count
FROM ranked LEFT JOIN least_title USING (movie_id) WHERE rank <= 10"""
