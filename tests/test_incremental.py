"""Incremental statistics equal a full recompute whatever the cut-offs."""

from datetime import timedelta

from pyspark.sql import functions as F

from conftest import data_dir
from oracle import spark_rows
from reelframe.plans import incremental
from reelframe.sources.tables import read_table


def rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_runs_equal_full_recompute(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    times = sorted({r.ingested_at for r in ratings.select("ingested_at").collect()})
    # cut exactly on an ingestion time, between two, and at the end
    cutoffs = [times[len(times) // 3], times[len(times) // 2] + timedelta(microseconds=1), times[-1]]
    table = f"{scratch}/stats"
    got = incremental.incremental_movie_stats(spark, ratings, table, cutoffs)
    assert rows(got) == rows(incremental.movie_ingest_stats(ratings))


def test_repeated_and_stale_runs_do_nothing(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    last = ratings.agg(F.max("ingested_at")).first()[0]
    table = f"{scratch}/stats"
    assert incremental.refresh_movie_stats(spark, ratings, table, last)
    before = rows(incremental.read_movie_stats(spark, table))
    assert not incremental.refresh_movie_stats(spark, ratings, table, last)
    assert not incremental.refresh_movie_stats(spark, ratings, table, last - timedelta(days=1))
    assert rows(incremental.read_movie_stats(spark, table)) == before


def test_rows_sharing_the_mark_count_once(spark, scratch):
    # Made-up rows: three share one ingestion time, the cut falls on it.
    base = read_table(spark, data_dir("sf0.001"), "ratings").limit(1).collect()[0].ingested_at
    data = [("u1", "m1", 4, base, base), ("u2", "m1", 2, base, base),
            ("u3", "m1", None, base, base), ("u4", "m1", 5, base, base + timedelta(seconds=1))]
    df = spark.createDataFrame(data, "user_id string, movie_id string, rating int, "
                                     "rated_at timestamp, ingested_at timestamp")
    got = incremental.incremental_movie_stats(spark, df, f"{scratch}/s",
                                              [base, base, base + timedelta(seconds=1)])
    (row,) = got.collect()
    assert (row.rating_rows, row.rated_count, row.total) == (4, 3, 11)


def test_loading_landed_files_twice_adds_nothing(spark, scratch):
    from reelframe.plans import feeds
    lines = read_table(spark, data_dir("sf0.001"), "feed_lines")
    paths = [f"{scratch}/{t}" for t in ("ratings", "users", "movies", "quarantine")]
    feeds.load_landed_lines(lines, *paths)
    counts = [spark.read.parquet(p).count() for p in paths]
    feeds.load_landed_lines(lines, *paths)
    assert [spark.read.parquet(p).count() for p in paths] == counts
    assert rows(spark.read.parquet(paths[0])) == rows(feeds.load_ratings_from_lines(lines))


def test_merging_the_same_lines_again_changes_nothing(spark, scratch):
    from reelframe.plans import feeds
    folder = data_dir("sf0.001")
    ratings, lines = read_table(spark, folder, "ratings"), read_table(spark, folder, "feed_lines")
    first = feeds.merge_landed_ratings(spark, ratings, lines, f"{scratch}/log", f"{scratch}/bad")
    assert rows(first.drop("ingested_at")) == rows(feeds.merge_new_ratings(ratings, lines))
    bad = feeds.quarantine_bad_lines(lines.where(feeds.file_kind() == "ratings"))
    assert rows(spark.read.parquet(f"{scratch}/bad")) == rows(bad) != []
    logged = spark.read.parquet(f"{scratch}/log").count()
    again = feeds.merge_landed_ratings(spark, first, lines, f"{scratch}/log", f"{scratch}/bad")
    assert rows(again) == rows(first)
    assert spark.read.parquet(f"{scratch}/log").count() == logged


def test_users_rewrite_is_repeatable(spark, scratch):
    from reelframe.plans import profiles
    folder = data_dir("sf0.001")
    users, updates = read_table(spark, folder, "users"), read_table(spark, folder, "user_updates")
    first = profiles.write_users_with_updates(spark, users, updates, f"{scratch}/users")
    again = profiles.write_users_with_updates(spark, users, updates, f"{scratch}/users")
    assert rows(first) == rows(again) == rows(profiles.apply_user_updates(users, updates))


def test_no_ratings(spark, scratch):
    read_table(spark, data_dir("sf0.001"), "ratings").limit(0).write.parquet(f"{scratch}/ratings.parquet")
    assert incremental.run_incremental_movie_stats(spark, scratch).count() == 0
