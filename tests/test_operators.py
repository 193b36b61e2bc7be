"""Column functions and operators on small hand-made inputs."""

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelframe.functions import (
    age_band,
    concat_fields,
    genre_list,
    is_int32_text,
    parse_int,
    release_year,
    split_field,
    trim_text,
)
from reelframe.operators import latest_by, union_tagged
from reelframe.operators.joins import key_set_fits_broadcast
from reelframe.operators.sessions import session_starts


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_trim_removes_controls_and_spaces_only_at_the_ends(spark):
    df = one_col(spark, [" \t11\t", "\x0011 2\r", "x", None])
    assert [r[0] for r in df.select(trim_text("v")).collect()] == ["11", "11 2", "x", None]


def test_int_text_recognition(spark):
    values = [" 4 ", "04", "-1", "+7", "4.5", "five", "", "NaN", "2147483648", None]
    got = [r[0] for r in one_col(spark, values).select(is_int32_text("v")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False]


def test_parse_int_is_strict(spark):
    assert one_col(spark, [" 07", None]).select(parse_int("v")).collect() == [(7,), (None,)]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        one_col(spark, ["abc"]).select(parse_int("v")).collect()


def test_age_band(spark):
    got = [r[0] for r in one_col(spark, ["7", " 34", "090", None]).select(age_band("v")).collect()]
    assert got == [0, 30, 90, None]


def test_genre_list(spark):
    df = one_col(spark, ["Comedy| drama |COMEDY||(no genres listed)", "(NO GENRES LISTED)", None])
    assert [r[0] for r in df.select(genre_list("v")).collect()] == [["comedy", "drama"], [], None]


def test_release_year(spark):
    df = one_col(spark, ["Quiet Harbor, The (1987) ", "Alt (Title) (2001)", "No Year", "(1999) x"])
    assert [r[0] for r in df.select(release_year("v")).collect()] == [1987, 2001, None, None]


def test_concat_keeps_positions_of_null_fields(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(concat_fields("::", "x", "y", "z")).first()[0] == "a::::c"


def test_split_field_strict_and_lenient(spark):
    df = one_col(spark, ["a::b"])
    assert df.select(split_field("v", "::", 5, strict=False)).first()[0] is None
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        df.select(split_field("v", "::", 5)).collect()


def test_latest_by_orders_nulls_first_and_breaks_ties(spark):
    t0 = datetime(2022, 1, 1)
    # Made-up rating history of one user and movie.
    rows = [("u", "m", 3, None, t0), ("u", "m", 4, t0, t0), ("u", "m", 2, t0, t0 + timedelta(1)),
            ("u", "n", 5, None, t0)]
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int, "
                                     "rated_at timestamp, ingested_at timestamp")
    got = latest_by(df, ["user_id", "movie_id"],
                    [F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("ingested_at"),
                     F.col("rating")], ["rating"])
    assert sorted(map(tuple, got.collect())) == [("u", "m", 2), ("u", "n", 5)]


def brute_force_sessions(times, gap):
    times = sorted(times)
    starts = []
    for i, t in enumerate(times):
        if i == 0 or (t - times[i - 1]).total_seconds() > gap:
            starts.append(t)
    return [max(s for s in starts if s <= t) for t in times]


def test_sessions_match_brute_force(spark):
    rnd = random.Random(5)
    t0 = datetime(2022, 3, 1)
    rows = []
    for user in ("a", "b", "c"):
        t = t0
        for _ in range(400):
            t += timedelta(seconds=rnd.choice([0, 5, 60, 600, 1799, 1800, 1801, 5000, 90000]))
            rows.append((user, t))
    df = spark.createDataFrame(rows, "user_id string, ts timestamp")
    got = session_starts(df, "user_id", "ts", 1800).collect()
    for user in ("a", "b", "c"):
        times = [t for u, t in rows if u == user]
        expected = sorted(zip(sorted(times), brute_force_sessions(times, 1800)))
        mine = sorted((r.ts, r.session_start) for r in got if r.user_id == user)
        assert mine == expected


def test_union_tagged_casts_values_to_text(spark):
    a = spark.createDataFrame([("1", 4)], "key string, value int")
    b = spark.createDataFrame([("1", "Title")], "key string, value string")
    got = union_tagged({"R": a, "T": b}).collect()
    assert sorted(map(tuple, got)) == [("1", "4", "R"), ("1", "Title", "T")]


def test_broadcast_size_check(spark):
    keys = spark.range(100).select(F.col("id").cast("string").alias("k"))
    assert key_set_fits_broadcast(keys, "k", max_rows=100)
    assert not key_set_fits_broadcast(keys, "k", max_rows=99)
    assert not key_set_fits_broadcast(keys, "k", max_rows=1000, max_bytes=100)


def test_number_to_text_renders_unrounded(spark):
    from reelframe.functions import number_to_text
    df = spark.createDataFrame([(4.333333333333333, 5.0, 4)], "a double, b double, c long")
    assert tuple(df.select(number_to_text("a"), number_to_text("b"), number_to_text("c")).first()) == (
        "4.333333333333333", "5.0", "4")


def test_utc_date_ignores_the_session_time_zone(spark):
    from datetime import date, timezone

    from reelframe.functions import utc_date
    moment = datetime(2022, 3, 1, 2, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(moment,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("ts")).first()[0] == date(2022, 3, 1)
        assert df.select(F.to_date("ts")).first()[0] == date(2022, 2, 28)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_change_history_across_days_matches_brute_force(spark):
    from reelframe.plans.history import rating_change_history
    rnd = random.Random(9)
    t0 = datetime(2022, 5, 1, 23, 0)
    # Made-up re-ratings of two movies by one user, spread over days with gaps.
    rows, t = [], t0
    for i in range(120):
        t += timedelta(hours=rnd.choice([0, 1, 5, 30, 80]))
        rows.append(("u", rnd.choice(["1", " 1", "2"]), rnd.randint(1, 5), t, t + timedelta(minutes=i)))
    df = spark.createDataFrame(rows, "user_id string, movie_id string, rating int, "
                                     "rated_at timestamp, ingested_at timestamp")
    got = sorted(tuple(r) for r in rating_change_history(df).collect())
    expected = []
    for movie in ("1", "2"):
        seq = sorted({r for r in rows if r[1].strip() == movie}, key=lambda r: (r[3], r[4], r[2]))
        for before, after in zip(seq, seq[1:]):
            expected.append(("u", movie, before[2], before[3], after[2], after[3]))
    assert got == sorted(expected)
