"""Ratings seen against those of everybody else: scores that don't depend on
who happened to rate a movie, and how far each rater follows the others.

Both use each user's current rating of each movie, with one to five stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.plans.history import RATINGS_LATEST_PER_USER_MOVIE_SQL, current_ratings
from reelframe.session import checkpoint_root
from reelframe.sources.tables import read_table

SHRINK = 10.0
# Largest error of a score, in stars.
TOLERANCE = 1e-5
MOST_ROUNDS = 500


def valid_current_ratings(ratings: DataFrame) -> DataFrame:
    """(user_id, trimmed movie_id, rating) of current ratings from 1 to 5."""
    return current_ratings(ratings, keep=["rating"]).where(F.col("rating").between(1, 5))


def rater_adjusted_movie_scores(ratings: DataFrame, shrink: float = SHRINK, tolerance: float = TOLERANCE,
                                most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Each movie's mean rating, freed from how generous its raters are.

    Every rating is explained as the overall mean plus an offset of its user
    plus one of its movie.  The offsets minimise the squared errors plus
    ``shrink`` times the squared offsets.  Given the movies' offsets b, a user's
    best offset is the sum of what is left of their ratings over (their number +
    shrink).  Putting that in leaves linear equations ``S b = c`` for the movies
    alone, which are solved by conjugate gradients.  S is never built: to
    multiply it, offsets are added up per user and handed back per movie, two
    joins over the ratings.

    S has no positive entry off its diagonal, and its rows sum to ``margin``,
    shrink * (1 + the sum of 1 / (number + shrink) over the movie's raters).
    So no offset is further from the solution than the largest
    ``|c - S b| / margin``, and rounds end when that is within ``tolerance``.

    Returns movie_id, rating_count and score (overall mean plus offset).
    """
    if shrink <= 0:
        raise ValueError("shrink must be positive")
    checkpoint_root(ratings.sparkSession)
    rows = valid_current_ratings(ratings).checkpoint()
    mean = rows.agg(F.avg("rating")).first()[0]
    if mean is None:
        return rows.select("movie_id", F.lit(0).cast("long").alias("rating_count"), F.lit(0.0).alias("score"))

    # One row per user or movie is checkpointed before it meets the ratings,
    # so that Spark can split the rows of a hot key.
    left = F.col("rating") - F.lit(mean)
    weight = 1 / (F.count("*") + F.lit(shrink))
    users = rows.groupBy("user_id").agg(weight.alias("weight"), (F.sum(left) * weight).alias("offset")).checkpoint()
    weighted = rows.join(users, "user_id").checkpoint()
    links = weighted.select("user_id", "movie_id", "weight")
    state = weighted.groupBy("movie_id").agg(
        F.count("*").alias("n"), (F.lit(shrink) * (1 + F.sum("weight"))).alias("margin"),
        F.sum(left - F.col("offset")).alias("rest"))
    state = state.withColumns({"b": F.lit(0.0), "step": F.col("rest") / (F.col("n") + shrink)}).checkpoint()

    scaled = F.col("rest") * F.col("rest") / (F.col("n") + F.lit(shrink))
    measure = F.sum(scaled).alias("size"), F.max(F.abs("rest") / F.col("margin")).alias("error")
    size, error = state.agg(*measure).first()
    for _ in range(most_rounds):
        if error <= tolerance:
            return state.select("movie_id", F.col("n").alias("rating_count"), (F.lit(mean) + F.col("b")).alias("score"))
        product = _times_equations(state, links, shrink).checkpoint()
        length = size / product.agg(F.sum(F.col("step") * F.col("product"))).first()[0]
        moved = product.withColumns({"b": F.col("b") + length * F.col("step"),
                                     "rest": F.col("rest") - length * F.col("product")})
        before, (size, error) = size, moved.agg(*measure).first()
        next_step = F.col("rest") / (F.col("n") + F.lit(shrink)) + F.lit(size / before) * F.col("step")
        state = moved.select("movie_id", "n", "margin", "b", "rest", next_step.alias("step"))
    raise RuntimeError(f"scores are still {error} from the solution after {most_rounds} rounds")


def _times_equations(state: DataFrame, links: DataFrame, shrink: float) -> DataFrame:
    """``state`` with ``product``, the equations' matrix times ``step``."""
    steps = state.select("movie_id", "step")
    by_user = links.join(steps, "movie_id").groupBy("user_id").agg(F.sum("step").alias("total")).checkpoint()
    back = links.join(by_user, "user_id").groupBy("movie_id").agg(F.sum(F.col("weight") * F.col("total")).alias("back"))
    return (state.join(back, "movie_id")
            .withColumn("product", (F.col("n") + F.lit(shrink)) * F.col("step") - F.col("back")).drop("back"))


def rater_consensus_agreement(ratings: DataFrame, min_count: int = 20) -> DataFrame:
    """How closely each user's ratings follow those of all others.

    The consensus on a rating is the mean of the other users' ratings of the
    movie, from the movie's sum less the rating itself; movies with a single
    rater have none.  ``agreement`` is the correlation of a user's ratings with
    their consensus, null if either side never varies.  Users need
    ``min_count`` ratings with a consensus.
    """
    checkpoint_root(ratings.sparkSession)
    rows = valid_current_ratings(ratings).checkpoint()
    movies = (rows.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
              .where("n > 1").checkpoint())
    consensus = (F.col("total") - F.col("rating")) / (F.col("n") - 1)
    varies = (F.min("rating") < F.max("rating")) & (F.min("consensus") < F.max("consensus"))
    return (rows.join(movies, "movie_id").withColumn("consensus", consensus)
            .groupBy("user_id").agg(F.count("*").alias("rating_count"), varies.alias("varies"),
                                    F.covar_pop("rating", "consensus").alias("common"),
                                    (F.stddev_pop("rating") * F.stddev_pop("consensus")).alias("spread"))
            .where(F.col("rating_count") >= F.lit(min_count))
            .select("user_id", "rating_count", F.when(F.col("varies"), F.col("common") / F.col("spread")).alias("agreement")))


def run_rater_adjusted_movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_adjusted_movie_scores(read_table(spark, tables_dir, "ratings"))


def run_rater_consensus_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_consensus_agreement(read_table(spark, tables_dir, "ratings"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

RATER_CONSENSUS_AGREEMENT_SQL = f"""
WITH current_ratings AS ({RATINGS_LATEST_PER_USER_MOVIE_SQL}), valid AS (
  SELECT *, count(*) OVER (PARTITION BY movie_id) AS n, sum(rating) OVER (PARTITION BY movie_id) AS total
  FROM current_ratings WHERE rating BETWEEN 1 AND 5
), c AS (SELECT user_id, rating, (total - rating) / (n - 1) AS consensus FROM valid WHERE n > 1)
SELECT user_id, count(*) AS rating_count,
       CASE WHEN min(rating) < max(rating) AND min(consensus) < max(consensus) THEN corr(rating, consensus) END AS agreement
FROM c GROUP BY user_id HAVING count(*) >= 20"""
