"""Results and plans when one key holds most rows, values tie, or a limit that
small tables never meet is passed."""

import contextlib
import io
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from reelframe.functions.text import strip_carriage_return
from reelframe.operators.graph import connected_components
from reelframe.plans import approx, core, feeds, stats, text_jobs

RATINGS = "user_id string, movie_id string, rating int, rated_at timestamp, ingested_at timestamp"
NOON = datetime(2022, 1, 1, 12)


def ratings_table(spark, rows):
    return spark.createDataFrame([(u, m, r, NOON, NOON) for u, m, r in rows], RATINGS)


@contextlib.contextmanager
def small_partitions(spark):
    """Settings under which a few megabytes for one key count as skew."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def final_plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_epoch_seconds_of_any_length(spark):
    texts = ["0001672531200", " 1672531200 ", "1672531200000", "9" * 13, "9" * 30, "1.5", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    seconds = [r[0] for r in df.select(F.unix_seconds(feeds.epoch_seconds_to_timestamp(F.col("t")))).collect()]
    assert seconds == [1672531200, 1672531200, 1672531200000, None, None, None, None, None]


def test_one_carriage_return_is_dropped(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",)], "t string")
    assert [r[0] for r in df.select(strip_carriage_return("t")).collect()] == ["a\r", "a", "a\r\n"]


@pytest.mark.parametrize("fraction", [0.001, 0.1])
def test_sample_does_not_depend_on_the_split(spark, fraction):
    ratings = ratings_table(spark, [(str(i), "1", 1 + i % 5) for i in range(3000)]).cache()
    whole = approx.sample_ratings_per_movie(ratings, fraction, floor=10)
    split = approx.sample_ratings_per_movie(ratings, fraction, floor=10, max_stratum_rows=100)
    assert sorted(whole.collect()) == sorted(split.collect())
    assert whole.count() == max(10, round(3000 * fraction))


def test_movies_with_equal_histograms_rank_by_id(spark):
    rows = [(str(u), f"{m:02d}", 1 + (u * 7 + m) % 5) for m in range(30) for u in range(60)]
    movies = spark.createDataFrame([(f"{m:02d}", "t", "g") for m in range(30)], "movie_id string, title string, genres string")
    for parts in (3, 17):
        found = stats.controversial_movies(ratings_table(spark, rows).repartition(parts), movies).collect()
        assert sorted(r.movie_id for r in found) == [f"{m:02d}" for m in range(20)]


def test_unfinished_components_are_an_error(spark):
    chain = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(60)], "src string, dst string")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)


def test_a_hot_user_is_split(spark):
    """Two thirds of the ratings are one user's; the join must spread them."""
    users = spark.range(2000).select(F.col("id").cast("string").alias("user_id"), F.lit("F").alias("gender"))
    n = 200_000
    ratings = spark.range(0, n, 1, 8).select(
        F.when(F.col("id") % 3 > 0, "7").otherwise((F.col("id") % 2000).cast("string")).alias("user_id"),
        F.sha2(F.col("id").cast("string"), 256).alias("movie_id"), F.lit(4).alias("rating"))
    with small_partitions(spark):
        means = core.cohort_ratings(users, ratings, "f").groupBy("movie_id").agg(F.sum("rating"))
        gaps = stats.gender_rating_gap(users, ratings)  # no movie has male raters
        for found, rows in ((means, n), (gaps, 0)):
            assert len(found.collect()) == rows
            assert "skew=true" in final_plan(found)


def test_a_hot_movie_is_split(spark):
    """Two thirds of the ratings are of one movie."""
    movies = spark.range(2000).select(F.col("id").cast("string").alias("movie_id"), F.lit("t").alias("title"),
                                      F.lit("Drama").alias("genres"))
    ratings = spark.range(0, 200_000, 1, 8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("user_id"),
        F.when(F.col("id") % 3 > 0, "7").otherwise((F.col("id") % 2000).cast("string")).alias("movie_id"),
        F.lit(4).alias("rating"), F.lit(NOON).alias("rated_at"), F.lit(NOON).alias("ingested_at"))
    with small_partitions(spark):
        for found in (stats.user_genre_affinity(ratings, movies), approx.sample_ratings_per_movie(ratings, 1.0)):
            assert len(found.collect()) == 200_000
            assert "skew=true" in final_plan(found)


def test_a_failed_job_leaves_no_export(spark, scratch):
    for name, line in (("users", "1::F::20"), ("ratings", "1::2::5"), ("movies", "2::T::g")):
        spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/{name}")
    spark.range(1).selectExpr("'x'").write.text(f"{scratch}/out")
    paths = [f"{scratch}/{name}" for name in ("users", "ratings", "movies", "out")]
    with pytest.raises(Exception, match="exists"):
        text_jobs.top_movies_job(spark, *paths, stage_path=f"{scratch}/stage")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.text(f"{scratch}/stage")


def test_a_failed_export_leaves_no_result(spark, scratch, monkeypatch):
    for name, line in (("users", "1::F::20"), ("ratings", "1::2::5"), ("movies", "2::T::g")):
        spark.createDataFrame([(line,)], "value string").write.text(f"{scratch}/{name}")
    paths = [f"{scratch}/{name}" for name in ("users", "ratings", "movies", "out")]
    with monkeypatch.context() as broken:
        broken.setattr(text_jobs, "stage_ratings", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            text_jobs.top_movies_job(spark, *paths, stage_path=f"{scratch}/stage")
    assert sorted(os.listdir(scratch)) == ["movies", "ratings", "users"]
    text_jobs.top_movies_job(spark, *paths, stage_path=f"{scratch}/stage")
    assert [r.value for r in spark.read.text(f"{scratch}/stage").collect()] == ["2\t::5"]


def test_spread_of_equal_shares_is_equal(spark):
    rows = [(f"{m}-{u}", m, 4 + (u % 10 > 2)) for m, n in (("b", 50), ("a", 150)) for u in range(n)]
    movies = spark.createDataFrame([("a", "t", "g")], "movie_id string, title string, genres string")
    found = stats.controversial_movies(ratings_table(spark, rows), movies).collect()
    assert [r.movie_id for r in found] == ["a", "b"] and found[0].stddev == found[1].stddev


def test_odd_lines_are_loaded_or_set_aside_once(spark):
    lines = [("landing/2022-01-01/ratings-1-1.dat", 1, "::5::4::-9223372036854775808", NOON),
             ("landing/2022-01-01/users-1-1.dat", 1, "::F::4", NOON)]
    table = spark.createDataFrame(lines, "file_path string, line_no long, line string, arrived_at timestamp")
    (loaded,) = feeds.load_ratings_from_lines(table).collect()
    assert (loaded.user_id, loaded.rating, loaded.rated_at) == ("", 4, None)
    assert [r.reason for r in feeds.quarantine_bad_lines(table).collect()] == ["empty_id"]
