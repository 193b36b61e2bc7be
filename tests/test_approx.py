"""Sketch and sampling jobs checked against exact answers and their error
bounds."""

import math

from pyspark.sql import functions as F

from conftest import data_dir
from reelframe.functions.text import trim_text
from reelframe.plans import approx
from reelframe.sources.tables import read_table


def test_distinct_raters_within_bounds(spark):
    ratings = read_table(spark, data_dir("sf0.01"), "ratings")
    got = {r.movie_id: r.approx_raters for r in approx.approx_distinct_raters(ratings).collect()}
    exact = {r.movie_id: r.n for r in ratings.where(F.col("rating").isNotNull())
             .groupBy(trim_text("movie_id").alias("movie_id"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for movie, n in exact.items():
        bound = 2 if n < 40 else 0.05 * n
        assert abs(got[movie] - n) <= bound, movie


def test_activity_quantiles_rank_error(spark):
    ratings = read_table(spark, data_dir("sf0.01"), "ratings")
    got = {r.q: r.activity for r in approx.approx_user_activity_quantiles(ratings).collect()}
    values = sorted(r.n for r in ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(values)
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, value in got.items():
        assert value in values
        lo = values.index(value) + 1
        hi = n - values[::-1].index(value)
        target = q * n
        assert lo - 0.005 * n <= target <= hi + 0.005 * n


def test_heavy_hitters_requirements(spark):
    ratings = read_table(spark, data_dir("sf0.01"), "ratings")
    got = {r.movie_id: r.est_count for r in approx.heavy_hitter_movies(ratings).collect()}
    counts = {r.movie_id: r.n for r in ratings.groupBy(trim_text("movie_id").alias("movie_id"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    for movie, n in counts.items():
        if n > 0.005 * total:
            assert movie in got
        if n < 0.0025 * total:
            assert movie not in got
    assert all(abs(got[m] - counts[m]) <= 0.001 * total for m in got)
    assert "11" in got


def test_stratified_sample_bounds_and_reproducibility(spark):
    ratings = read_table(spark, data_dir("sf0.01"), "ratings")
    sample = approx.sample_ratings_per_movie(ratings, 0.05, 10, seed=7, max_stratum_rows=2000)
    again = approx.sample_ratings_per_movie(ratings, 0.05, 10, seed=7, max_stratum_rows=2000)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    # a sub-bag of the input
    assert sample.exceptAll(ratings).count() == 0
    sizes = {r.movie_id: r.n for r in ratings.groupBy(trim_text("movie_id").alias("movie_id"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    taken = {r.movie_id: r.n for r in sample.groupBy(trim_text("movie_id").alias("movie_id"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for movie, n in sizes.items():
        k = taken.get(movie, 0)
        if n <= 10:
            assert k == n
        else:
            mean = 0.05 * n
            slack = 3 * math.sqrt(mean) + 1
            assert k >= 10
            assert k <= max(10, mean + slack) and (k >= mean - slack)


def test_sample_when_one_row_is_repeated_thousands_of_times(spark):
    # Made-up ratings: one movie, 3000 copies of one row and 3000 distinct rows.
    from datetime import datetime, timedelta
    t0 = datetime(2022, 1, 1)
    copies = [("u0", "9", 5, t0, t0)] * 3000
    others = [(f"u{i}", "9", 1 + i % 5, t0 + timedelta(minutes=i), t0) for i in range(1, 3001)]
    df = spark.createDataFrame(copies + others, "user_id string, movie_id string, rating int, "
                                                "rated_at timestamp, ingested_at timestamp")
    sample = approx.sample_ratings_per_movie(df, 0.1, 10, seed=3, max_stratum_rows=500)
    n = sample.count()
    assert abs(n - 600) <= 3 * math.sqrt(600) + 1
    assert sample.exceptAll(df).count() == 0
