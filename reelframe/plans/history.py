"""The rating history over time: current ratings, snapshots, re-ratings,
sessions and time series.

"Current rating" is the same rule everywhere: per (exact user_id, trimmed
movie_id), the row with the greatest rated_at (NULL earliest), then the
greatest ingested_at, then the greatest rating.  It is computed as a ``max``
over a struct, a sort-based aggregate with a partial stage, so even a user who
re-rates constantly is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.text import trim_text, utc_date
from reelframe.operators.aggregates import latest_by
from reelframe.operators.ordering import top_k_per_group
from reelframe.operators.sessions import session_starts
from reelframe.plans.common import rated
from reelframe.plans.common import trim_sql as _tr
from reelframe.sources.tables import read_table

SESSION_GAP_SECONDS = 30 * 60

# A fixed moment for the snapshot runner: the start of 2023, UTC.
DEFAULT_AS_OF = datetime(2023, 1, 1, tzinfo=timezone.utc)


def current_ratings(ratings: DataFrame, keep: Sequence[str] = ("rating", "rated_at")) -> DataFrame:
    """Current rating per (user_id, trimmed movie_id) among rows with a value,
    with the columns ``keep``; the arrival time breaks rated_at ties."""
    rows = rated(ratings).withColumn("movie_id", trim_text("movie_id"))
    order = [F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("ingested_at"), F.col("rating")]
    return latest_by(rows, ["user_id", "movie_id"], order, list(keep))


def ratings_latest_per_user_movie(ratings: DataFrame) -> DataFrame:
    """Each user's current rating of each movie: redeliveries and superseded
    re-ratings removed, out-of-range values kept."""
    return current_ratings(ratings)


def rating_snapshot_as_of(ratings: DataFrame, as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """The current-ratings table as it stood at ``as_of`` (rows ingested by then)."""
    moment: Column = (F.lit(as_of) if isinstance(as_of, datetime)
                      else F.to_timestamp(F.lit(as_of)))
    return current_ratings(ratings.where(F.col("ingested_at") <= moment))


def user_favorite_movies(ratings: DataFrame, k: int = 3) -> DataFrame:
    """Each user's top ``k`` current ratings: highest rating, then most recent
    (NULL last), then movie id."""
    ranked = top_k_per_group(current_ratings(ratings), ["user_id"],
                             [F.desc("rating"), F.desc_nulls_last("rated_at"), F.asc("movie_id")], k)
    return ranked.select("user_id", "rank", "movie_id", "rating", "rated_at")


def rating_change_history(ratings: DataFrame) -> DataFrame:
    """Each re-rating next to the rating it replaced.

    Exact repeats count once.  The predecessor is the previous row of the same
    (user, trimmed movie) by rated_at, ingested_at, rating.  Rows are ordered
    only within (user, movie, UTC day of rated_at); a day's first row takes
    the last row of the pair's previous day with ratings, found by a window
    over per-day summaries -- at most one row per day -- so even a pair
    re-rated constantly never becomes one task.
    """
    rows = (ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
            .distinct()
            .withColumn("movie_id", trim_text("movie_id"))
            .withColumn("_day", F.unix_date(utc_date("rated_at"))))
    key = ["user_id", "movie_id"]
    in_day = Window.partitionBy(*key, "_day").orderBy("rated_at", "ingested_at", "rating")
    rows = (rows.withColumn("_prev_rating", F.lag("rating").over(in_day))
                .withColumn("_prev_rated_at", F.lag("rated_at").over(in_day))
                .withColumn("_first", F.row_number().over(in_day) == 1))
    by_day = Window.partitionBy(*key).orderBy("_day")
    days = (rows.groupBy(*key, "_day")
            .agg(F.max(F.struct("rated_at", "ingested_at", "rating")).alias("_last"))
            .withColumn("_before", F.lag("_last").over(by_day))
            .select(*key, "_day", "_before"))
    joined = rows.join(days, [*key, "_day"])
    previous_rating = F.when(F.col("_first"), F.col("_before.rating")).otherwise(F.col("_prev_rating"))
    previous_at = F.when(F.col("_first"), F.col("_before.rated_at")).otherwise(F.col("_prev_rated_at"))
    return (joined.where(~F.col("_first") | F.col("_before").isNotNull())
            .select("user_id", "movie_id", previous_rating.alias("previous_rating"),
                    previous_at.alias("previous_rated_at"), "rating", "rated_at"))


def user_sessions(ratings: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user, bursts of ratings separated by more than ``gap_seconds`` of
    inactivity: start, end, rows and distinct movies of each session.

    Session borders depend only on each user's rating times, so they are found
    on (user_id, rated_at).  Exact repeats are removed by an aggregate that
    collapses copies before its shuffle (however many copies one row has), and
    the distinct rows then meet their sessions.
    """
    rows = ratings.where(F.col("rated_at").isNotNull())
    tagged = session_starts(rows.distinct(), "user_id", "rated_at", gap_seconds, rows.select("user_id", "rated_at"))
    return (tagged.groupBy("user_id", "session_start")
            .agg(F.max("rated_at").alias("session_end"),
                 F.count(F.lit(1)).alias("rating_rows"),
                 F.count_distinct(trim_text("movie_id")).alias("movie_count")))


def monthly_movie_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and calendar month of rating: volume and mean."""
    rows = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return (rows.groupBy(trim_text("movie_id").alias("movie_id"),
                         F.trunc(utc_date("rated_at"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rating_count"), F.avg("rating").alias("avg_rating")))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating: rows, rated rows, distinct raters and mean."""
    return (ratings.where(F.col("rated_at").isNotNull())
            .groupBy(utc_date("rated_at").alias("rating_date"))
            .agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count("rating").alias("rated_count"),
                 F.count_distinct("user_id").alias("user_count"),
                 F.avg("rating").alias("avg_rating")))


def rolling_7day_movie_counts(ratings: DataFrame, days: int = 7) -> DataFrame:
    """Per movie and day with ratings: that day's count and the count over the
    ``days`` days ending that day.  Ratings are counted per (movie, day) first,
    so the window runs over at most one row per day of a movie."""
    rows = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    daily = (rows.groupBy(trim_text("movie_id").alias("movie_id"),
                          utc_date("rated_at").alias("rating_date"))
             .agg(F.count(F.lit(1)).alias("day_count")))
    w = (Window.partitionBy("movie_id").orderBy(F.unix_date("rating_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("week_count", F.sum("day_count").over(w))


def rater_retention_by_cohort(ratings: DataFrame) -> DataFrame:
    """How many users still rate in the months after their first rating.

    A user belongs to the UTC month of the first rating and is active in
    every month with one.  ``retention`` is the share of the cohort's users who
    are active ``months_since`` later.  Each user is reduced to one row per
    active month before the first month is found.
    """
    month = F.trunc(utc_date("rated_at"), "month")
    active = ratings.where("rated_at is not null").select("user_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    counts = (active.withColumn("cohort_month", first).groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count("*").alias("active_users")))
    # All users of a cohort are active in its first month.
    size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return counts.withColumn("retention", F.col("active_users") / size)


# -- runners over a folder of parquet tables ---------------------------------

def run_ratings_latest_per_user_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_latest_per_user_movie(read_table(spark, tables_dir, "ratings"))


def run_rating_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_snapshot_as_of(read_table(spark, tables_dir, "ratings"))


def run_user_favorite_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_favorite_movies(read_table(spark, tables_dir, "ratings"))


def run_rating_change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_change_history(read_table(spark, tables_dir, "ratings"))


def run_user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(read_table(spark, tables_dir, "ratings"))


def run_monthly_movie_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_movie_trend(read_table(spark, tables_dir, "ratings"))


def run_rater_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_retention_by_cohort(read_table(spark, tables_dir, "ratings"))


def run_daily_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rating_counts(read_table(spark, tables_dir, "ratings"))


def run_rolling_7day_movie_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_7day_movie_counts(read_table(spark, tables_dir, "ratings"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

_MID = _tr("movie_id")

_CURRENT = f"""
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT user_id, {_MID} AS movie_id, rating, rated_at,
         row_number() OVER (PARTITION BY user_id, {_MID}
           ORDER BY rated_at DESC NULLS LAST, ingested_at DESC, rating DESC) AS rn
  FROM ratings WHERE rating IS NOT NULL {{extra}}
) WHERE rn = 1"""

RATINGS_LATEST_PER_USER_MOVIE_SQL = _CURRENT.format(extra="")

RATING_SNAPSHOT_AS_OF_SQL = _CURRENT.format(
    extra="AND ingested_at <= TIMESTAMPTZ '2023-01-01 00:00:00+00'")

USER_FAVORITE_MOVIES_SQL = f"""
WITH cur AS ({_CURRENT.format(extra="")})
SELECT * FROM (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
           ORDER BY rating DESC, rated_at DESC NULLS LAST, movie_id) AS INTEGER) AS rank,
         movie_id, rating, rated_at FROM cur
) WHERE rank <= 3"""

RATING_CHANGE_HISTORY_SQL = f"""
WITH d AS (
  SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
), o AS (
  SELECT user_id, {_MID} AS movie_id, rating, rated_at,
         lag(rating) OVER w AS previous_rating, lag(rated_at) OVER w AS previous_rated_at,
         row_number() OVER w AS pos
  FROM d WINDOW w AS (PARTITION BY user_id, {_MID} ORDER BY rated_at, ingested_at, rating)
)
SELECT user_id, movie_id, previous_rating, previous_rated_at, rating, rated_at
FROM o WHERE pos > 1"""

USER_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ratings WHERE rated_at IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(rated_at) OVER w IS NULL
                   OR epoch_us(rated_at) - epoch_us(lag(rated_at) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS is_start
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)
), s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY user_id ORDER BY rated_at
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       count(*) AS rating_rows, count(DISTINCT {_MID}) AS movie_count
FROM s GROUP BY user_id, sid"""

MONTHLY_MOVIE_TREND_SQL = f"""
SELECT {_MID} AS movie_id,
       CAST(date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS DATE) AS month,
       count(*) AS rating_count, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2"""

DAILY_RATING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS rating_date, count(*) AS rating_rows,
       count(rating) AS rated_count, count(DISTINCT user_id) AS user_count,
       avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1"""

ROLLING_7DAY_MOVIE_COUNTS_SQL = f"""
WITH d AS (
  SELECT {_MID} AS movie_id, CAST(timezone('UTC', rated_at) AS DATE) AS rating_date,
         count(*) AS day_count
  FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2
)
SELECT movie_id, rating_date, day_count,
       CAST(sum(day_count) OVER (PARTITION BY movie_id ORDER BY rating_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS week_count
FROM d"""

RATER_RETENTION_BY_COHORT_SQL = """
WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month
  FROM ratings WHERE rated_at IS NOT NULL
), f AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS users FROM f GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS active_users, count(*) / any_value(users) AS retention
FROM m JOIN f USING (user_id) JOIN s USING (cohort_month) GROUP BY 1, 2"""
