"""Streaming jobs: stopped and resumed over data landing in several files,
they end with the same table as the batch job; replayed batches are no-ops."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from oracle import compare, spark_rows
from reelframe.plans import feeds, profiles
from reelframe.sources.tables import read_table
from reelframe.streaming import jobs, runs


def land_in_pieces(df, order_col, folder, pieces=4):
    """Write ``df`` as ``pieces`` parquet files ordered by ``order_col``."""
    df.repartitionByRange(pieces, order_col).sortWithinPartitions(order_col) \
      .write.parquet(folder)
    return sorted(Path(folder).glob("part-*.parquet"))


def run_in_two_starts(spark, files, source, start_query):
    """Copy the first half of the files, run to the end of what is there,
    stop; copy the rest and run again with the same checkpoint."""
    Path(source).mkdir()
    half = len(files) // 2
    for f in files[:half]:
        shutil.copy(f, source)
    start_query().awaitTermination()
    for f in files[half:]:
        shutil.copy(f, source)
    start_query().awaitTermination()


def same_rows(a, b):
    return sorted(spark_rows(a)[1], key=repr) == sorted(spark_rows(b)[1], key=repr)


def test_movie_counts_resume_and_equal_batch(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    files = land_in_pieces(ratings, "ingested_at", f"{scratch}/landed")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"

    def start():
        stream = jobs.parquet_stream(spark, source, jobs.RATINGS_STREAM_SCHEMA)
        return jobs.stream_movie_rating_counts(stream, table, ckpt)

    run_in_two_starts(spark, files, source, start)
    got = jobs.read_table_state(spark, table, jobs.MOVIE_COUNTS_SCHEMA, ["movie_id"])
    assert same_rows(got, jobs.movie_rating_counts(ratings))


def test_hourly_counts_append_mode_emits_closed_windows_once(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    files = land_in_pieces(ratings, "ingested_at", f"{scratch}/landed")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"

    def start():
        stream = jobs.parquet_stream(spark, source, jobs.RATINGS_STREAM_SCHEMA)
        return jobs.stream_hourly_movie_counts(stream, table, ckpt, output_mode="append")

    run_in_two_starts(spark, files, source, start)
    got = jobs.read_closed_hours(spark, table)
    full = jobs.hourly_movie_counts(ratings)
    assert got.groupBy("movie_id", "window_start").count().where("count > 1").count() == 0
    # every emitted window is final and equals the batch value
    assert got.exceptAll(full).count() == 0
    assert 0 < got.count() < full.count()
    assert same_rows(jobs.read_ended_hours(spark, table, ratings), full)


def test_rating_dated_ahead_closes_no_hour(spark, scratch):
    # Made-up ratings: the second arrives first and is dated ten days ahead.
    schema = "user_id string, movie_id string, rating int, rated_at string, ingested_at string"
    files = []
    for i, row in enumerate([("a", "1", 4, "2024-01-01 10:10:00", "2024-01-01 10:20:00"),
                             ("b", "1", 2, "2024-01-11 10:10:00", "2024-01-01 11:00:00"),
                             ("c", "1", 5, "2024-01-01 10:30:00", "2024-01-01 12:00:00"),
                             ("d", "2", None, "2024-01-01 12:30:00", "2024-01-02 12:30:00"),
                             ("e", "1", 1, "2024-01-03 09:00:00", "2024-01-03 20:00:00"),
                             ("f", "1", 1, "2024-01-03 19:00:00", "2024-01-03 21:00:00")]):
        df = spark.createDataFrame([row], schema).withColumns(
            {c: F.to_timestamp(c) for c in ("rated_at", "ingested_at")})
        df.coalesce(1).write.parquet(f"{scratch}/landed{i}")
        (part,) = Path(f"{scratch}/landed{i}").glob("part-*.parquet")
        files.append(shutil.copy(part, f"{scratch}/{i}.parquet"))
    ratings = spark.read.parquet(*map(str, files))
    for mode in ("update", "append"):
        def start():
            stream = jobs.parquet_stream(spark, f"{scratch}/{mode}", jobs.RATINGS_STREAM_SCHEMA)
            return jobs.stream_hourly_movie_counts(stream, f"{scratch}/{mode}-table", f"{scratch}/{mode}-checkpoint",
                                                   output_mode=mode)
        run_in_two_starts(spark, files, f"{scratch}/{mode}", start)
    full = jobs.hourly_movie_counts(ratings)
    assert full.count() == 5
    assert same_rows(jobs.read_all_hours(spark, f"{scratch}/update-table"), full)
    closed = jobs.read_closed_hours(spark, f"{scratch}/append-table")
    assert same_rows(closed, full.where("window_start < '2024-01-02'"))
    assert same_rows(jobs.read_ended_hours(spark, f"{scratch}/append-table", ratings), full)


def test_late_monitor_resumes_and_equals_batch(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    files = land_in_pieces(ratings, "ingested_at", f"{scratch}/landed")

    def start():
        stream = jobs.parquet_stream(spark, f"{scratch}/src", jobs.RATINGS_STREAM_SCHEMA)
        return jobs.stream_late_rating_monitor(stream, f"{scratch}/table", f"{scratch}/checkpoint")

    run_in_two_starts(spark, files, f"{scratch}/src", start)
    got = jobs.read_table_state(spark, f"{scratch}/table", jobs.LATE_MONITOR_SCHEMA, ["rating_date"])
    assert same_rows(got, jobs.late_rating_monitor(ratings))


def test_ingest_lines_resume_without_loss_or_duplicates(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "feed_lines")
    files = land_in_pieces(lines, "arrived_at", f"{scratch}/landed")
    source, ckpt = f"{scratch}/src", f"{scratch}/ckpt"
    loaded, quarantine = f"{scratch}/ratings", f"{scratch}/quarantine"

    def start():
        stream = jobs.parquet_stream(spark, source, jobs.FEED_STREAM_SCHEMA)
        return jobs.stream_ingest_ratings(stream, loaded, quarantine, ckpt)

    run_in_two_starts(spark, files, source, start)
    got = jobs.read_loaded(spark, loaded, jobs.LOADED_RATINGS_SCHEMA)
    assert same_rows(got, feeds.load_ratings_from_lines(lines))
    bad = jobs.read_loaded(spark, quarantine, jobs.QUARANTINE_SCHEMA)
    expected_bad = feeds.quarantine_bad_lines(lines.where(feeds.file_kind() == "ratings"))
    assert same_rows(bad.drop("arrived_at"), expected_bad.drop("arrived_at"))


def test_user_updates_resume_and_equal_batch_merge(spark, scratch):
    folder = data_dir("sf0.01")
    users = read_table(spark, folder, "users")
    updates = read_table(spark, folder, "user_updates")
    files = land_in_pieces(updates, "change_seq", f"{scratch}/landed")
    source, ckpt = f"{scratch}/src", f"{scratch}/ckpt"

    def start():
        stream = jobs.parquet_stream(spark, source, jobs.UPDATES_STREAM_SCHEMA)
        return jobs.stream_apply_user_updates(stream, f"{scratch}/log", ckpt)

    run_in_two_starts(spark, files, source, start)
    got = jobs.read_users(spark, users, f"{scratch}/log")
    assert same_rows(got, profiles.apply_user_updates(users, updates))


def test_replayed_batch_changes_nothing(spark, scratch):
    # Made-up per-movie rows standing in for two micro-batches.
    schema = jobs.MOVIE_COUNTS_SCHEMA
    first = spark.createDataFrame([("1", 2, 2, 9, 4.5), ("2", 1, 1, 3, 3.0)], schema)
    second = spark.createDataFrame([("2", 2, 2, 8, 4.0)], schema)
    sink = jobs.upsert_sink(f"{scratch}/t", ["movie_id"])
    sink(first, 0)
    sink(second, 1)
    sink(first, 0)
    sink(second, 1)
    got = jobs.read_table_state(spark, f"{scratch}/t", schema, ["movie_id"])
    assert sorted(map(tuple, got.collect())) == [("1", 2, 2, 9, 4.5), ("2", 2, 2, 8, 4.0)]
    assert compare(got, (list(schema.names), [("1", 2, 2, 9, 4.5), ("2", 2, 2, 8, 4.0)])) is None
    assert F is not None


def test_daily_top_list_equals_batch_when_nothing_is_late(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    on_time = ratings.where(
        (F.unix_micros("ingested_at") - F.unix_micros("rated_at")) <= F.lit(24 * 3600 * 10**6))
    files = land_in_pieces(on_time, "ingested_at", f"{scratch}/landed")
    source, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"

    def start():
        stream = jobs.parquet_stream(spark, source, jobs.RATINGS_STREAM_SCHEMA)
        return jobs.stream_windowed_top_movies(stream, table, ckpt)

    run_in_two_starts(spark, files, source, start)
    got = jobs.top_movies_per_day(
        jobs.read_table_state(spark, table, jobs.DAY_MOVIE_SCHEMA, jobs.DAY_MOVIE_KEYS))
    expected = jobs.top_movies_per_day(jobs.daily_movie_counts(on_time))
    assert same_rows(got, expected)


def test_rating_dated_ahead_closes_no_day(spark, scratch):
    # Made-up ratings: the first one is dated a month ahead of its arrival.
    schema = "user_id string, movie_id string, rating int, rated_at string, ingested_at string"
    rows = [("a", "1", 4, "2024-02-01 10:00:00", "2024-01-01 10:00:00"),
            ("b", "1", 2, "2024-01-01 11:00:00", "2024-01-01 11:00:00"),
            ("c", "2", 5, "2024-01-02 12:00:00", "2024-01-02 12:00:00"),
            ("d", "1", 3, "2024-01-02 13:00:00", "2024-01-02 13:00:00")]
    ratings = spark.createDataFrame(rows, schema).withColumns(
        {c: F.to_timestamp(c) for c in ("rated_at", "ingested_at")})
    files = land_in_pieces(ratings, "ingested_at", f"{scratch}/landed")

    def start():
        stream = jobs.parquet_stream(spark, f"{scratch}/src", jobs.RATINGS_STREAM_SCHEMA)
        return jobs.stream_windowed_top_movies(stream, f"{scratch}/table", f"{scratch}/ckpt")

    run_in_two_starts(spark, files, f"{scratch}/src", start)
    got = jobs.top_movies_per_day(
        jobs.read_table_state(spark, f"{scratch}/table", jobs.DAY_MOVIE_SCHEMA, jobs.DAY_MOVIE_KEYS))
    assert got.count() == 4
    assert same_rows(got, jobs.top_movies_per_day(jobs.daily_movie_counts(ratings)))


def test_daily_counts_add_up_without_a_state_store(spark, scratch):
    # Made-up ratings in four files; the last holds one for a day that had closed and one for a day that had not.
    schema = "user_id string, movie_id string, rating int, rated_at string, ingested_at string"
    files = [[("a", "1", 4, "2024-01-08 10:00:00", "2024-01-08 10:00:00")],
             [("b", "1", 2, "2024-01-10 12:00:00", "2024-01-10 12:00:00")],
             [("b", "2", 2, "2024-01-10 12:30:00", "2024-01-10 12:30:00")],
             [("c", "1", 5, "2024-01-07 23:00:00", "2024-01-10 13:00:00"),
              ("d", "1", 3, "2024-01-08 01:00:00", "2024-01-10 13:00:00")]]
    Path(f"{scratch}/src").mkdir()
    for i, rows in enumerate(files):
        (spark.createDataFrame(rows, schema).withColumns({c: F.to_timestamp(c) for c in ("rated_at", "ingested_at")})
         .coalesce(1).write.parquet(f"{scratch}/{i}"))
        shutil.copy(next(Path(f"{scratch}/{i}").glob("part-*.parquet")), f"{scratch}/src/{i}.parquet")
        stream = jobs.parquet_stream(spark, f"{scratch}/src", jobs.RATINGS_STREAM_SCHEMA)
        query = jobs.stream_windowed_top_movies(stream, f"{scratch}/table", f"{scratch}/ckpt")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    top = jobs.top_movies_per_day(jobs.read_daily_parts(spark, f"{scratch}/table"))
    assert sorted((str(r.rating_date), r.rating_count, r.avg_rating) for r in top.collect()) == [
        ("2024-01-08", 2, 3.5), ("2024-01-10", 1, 2.0), ("2024-01-10", 1, 2.0)]


def test_hourly_counts_report_late_rows_dropped(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    files = land_in_pieces(ratings, "ingested_at", f"{scratch}/landed")
    Path(f"{scratch}/src").mkdir()
    for f in files:
        shutil.copy(f, f"{scratch}/src")
    stream = jobs.parquet_stream(spark, f"{scratch}/src", jobs.RATINGS_STREAM_SCHEMA)
    query = jobs.stream_hourly_movie_counts(stream, f"{scratch}/t", f"{scratch}/ckpt",
                                            output_mode="update")
    query.awaitTermination()
    dropped = sum(p["observedMetrics"]["lateness"]["late_rows_dropped"]
                  for p in query.recentProgress if "lateness" in p.get("observedMetrics", {}))
    late = ratings.where(F.col("rated_at").isNotNull()
                         & ((F.unix_micros("ingested_at") - F.unix_micros("rated_at"))
                            > F.lit(24 * 3600 * 10**6))).count()
    assert dropped == late > 0


@pytest.mark.parametrize("run, table", [
    (runs.run_stream_hourly_movie_counts, "ratings"),
    (runs.run_stream_movie_rating_counts, "ratings"),
    (runs.run_stream_rating_bursts, "ratings"),
    (runs.run_stream_windowed_top_movies, "ratings"),
    (runs.run_stream_late_rating_monitor, "ratings"),
    (runs.run_stream_ingest_ratings, "feed_lines"),
])
def test_small_files_share_a_micro_batch(spark, scratch, monkeypatch, run, table):
    rows = read_table(spark, data_dir("sf0.001"), table)
    order = "ingested_at" if table == "ratings" else "arrived_at"
    assert len(land_in_pieces(rows, order, f"{scratch}/{table}.parquet")) > 1
    finish, batches = runs._finish, []
    monkeypatch.setattr(runs, "_finish", lambda query: (finish(query), batches.extend(query.recentProgress)))
    result = run(spark, scratch)
    assert [b["numInputRows"] for b in batches if b["numInputRows"]] == [rows.count()]
    assert same_rows(result, run(spark, data_dir("sf0.001")))


def test_large_files_do_not_share_a_micro_batch(spark, scratch, monkeypatch):
    # Made-up ratings with user ids of a megabyte each: two files of 70 MB.
    rows = spark.range(0, 140, 1, 2).selectExpr(
        "rpad(cast(id as string), 1 << 20, 'x') user_id", "'1' movie_id", "3 rating",
        "timestamp_seconds(id) rated_at", "timestamp_seconds(id) ingested_at")
    rows.write.option("compression", "none").parquet(f"{scratch}/ratings.parquet")
    finish, batches = runs._finish, []
    monkeypatch.setattr(runs, "_finish", lambda query: (finish(query), batches.extend(query.recentProgress)))
    result = runs.run_stream_movie_rating_counts(spark, scratch)
    assert [b["numInputRows"] for b in batches if b["numInputRows"]] == [70, 70]
    assert [tuple(r) for r in result.collect()] == [("1", 140, 140, 420, 3.0)]
