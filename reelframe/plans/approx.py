"""Approximate summaries and sampling.

Each of these makes one pass over ratings with a fixed-size state per task:
HyperLogLog++ sketches for distinct counts, Greenwald-Khanna summaries for
quantiles, per-partition partial counts for heavy hitters, and hash-based
selection for the stratified sample (reproducible without any shuffle of the
rows themselves beyond per-stratum ranking in bounded sub-strata).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.functions.text import trim_text
from reelframe.plans.common import rated
from reelframe.session import checkpoint_root
from reelframe.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99, 0.999)
RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at", "ingested_at")


def approx_distinct_raters(ratings: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct raters per trimmed movie id.

    A HyperLogLog sketch with 2**``log_size`` counters (a relative standard
    deviation of about 0.8 % for 14) starts as a short list, so the many movies
    with few raters take few bytes and are counted exactly."""
    return (rated(ratings)
            .groupBy(trim_text("movie_id").alias("movie_id"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).alias("approx_raters")))


def approx_user_activity_quantiles(ratings: DataFrame, quantiles=QUANTILES,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of rows per user; rank error at most 1/accuracy."""
    activity = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = activity.agg(F.percentile_approx("activity", qs, accuracy).alias("values"))
    return (summary.select(F.arrays_zip(qs.alias("q"), F.col("values").alias("activity")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.q").alias("q"), F.col("z.activity").cast("long").alias("activity")))


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    """Movies with more than ``share`` of all rating rows.

    Counting is a partial aggregate: each task keeps one counter per movie it
    meets and ships those counters, so the exchange carries (tasks x movies)
    rows however skewed the data.  The counts, and hence ``est_count``, are
    exact; the total N is the sum of the per-movie counts, which are written
    once with ``checkpoint()`` so the ratings are read a single time.
    """
    checkpoint_root(ratings.sparkSession)
    counts = (ratings.groupBy(trim_text("movie_id").alias("movie_id"))
              .agg(F.count(F.lit(1)).alias("est_count"))).checkpoint()
    total = counts.select(F.sum("est_count")).scalar()
    return counts.where(F.col("est_count") > total * F.lit(share))


def sample_ratings_per_movie(ratings: DataFrame, fraction: float = 0.01, floor: int = 10,
                             seed: int = 42, max_stratum_rows: int = 1_000_000) -> DataFrame:
    """Reproducible stratified sample: a stratum (trimmed movie id) with at most
    ``floor`` rows is kept whole; a larger one of n rows gives
    max(floor, round(fraction * n)) rows.

    Identical rows are first collapsed into one group with a copy count (an
    aggregate that combines copies before its shuffle), and every group gets
    a pseudo-random key from a hash of its columns and the seed.  Groups are
    taken in key order, as many copies of each as still fit.  A stratum is
    split into ranges of the key with about ``max_stratum_rows`` rows each,
    and the rows of earlier ranges are carried into the next, so the sample
    does not depend on the split and no task holds more than one range, even
    when one movie or one repeated row is a third of all rows.
    """
    groups = (ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
              .withColumn("_stratum", trim_text("movie_id"))
              .withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(c) for c in RATING_COLUMNS])))
    sizes = (ratings.groupBy(trim_text("movie_id").alias("_stratum"))
             .agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_parts", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(max_stratum_rows)))))
    checkpoint_root(ratings.sparkSession)
    sizes = sizes.checkpoint()  # so that Spark can split the rows of a hot movie in the join
    share = F.col("_key") / F.lit(2.0**64) + 0.5
    groups = groups.join(sizes, "_stratum").withColumn(
        "_part", F.least(F.floor(share * F.col("_parts")), F.col("_parts") - 1))
    earlier = Window.partitionBy("_stratum").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (groups.where(F.col("_parts") > 1).groupBy("_stratum", "_part").agg(F.sum("_c").alias("_pn"))
              .select("_stratum", "_part", F.sum("_pn").over(earlier).alias("_start")))
    groups = groups.join(starts, ["_stratum", "_part"], "left").repartition("_stratum", "_part")
    upto = (Window.partitionBy("_stratum", "_part").orderBy("_key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    groups = groups.withColumn(
        "_before", F.coalesce("_start", F.lit(0)) + F.sum("_c").over(upto) - F.col("_c"))
    target = F.when(F.col("_n") <= F.lit(floor), F.col("_n")).otherwise(
        F.greatest(F.lit(floor), F.round(F.col("_n") * F.lit(fraction))))
    take = F.least(F.col("_c"), target - F.col("_before")).cast("int")
    chosen = groups.withColumn("_take", take).where(F.col("_take") > 0)
    return (chosen.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_take"))))
            .select(*RATING_COLUMNS))


# -- runners over a folder of parquet tables ---------------------------------

def run_approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters(read_table(spark, tables_dir, "ratings"))


def run_approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_user_activity_quantiles(read_table(spark, tables_dir, "ratings"))


def run_heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_movies(read_table(spark, tables_dir, "ratings"))


def run_sample_ratings_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_ratings_per_movie(read_table(spark, tables_dir, "ratings"))


HEAVY_HITTER_MOVIES_SQL = """
WITH c AS (
  SELECT trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS movie_id,
         count(*) AS est_count
  FROM ratings GROUP BY 1
)
SELECT movie_id, est_count FROM c WHERE est_count > (SELECT sum(est_count) FROM c) * 0.005"""
