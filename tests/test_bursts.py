"""Rating bursts against a plain scan of each user's ratings, and over a stream
that is stopped and resumed."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from reelframe.sources.tables import read_table
from reelframe.streaming import bursts, jobs
from test_streaming import land_in_pieces, run_in_two_starts, same_rows


def scan(rows, min_count, span):
    """Bursts of (user, microsecond, count) rows, one moment after another."""
    found = []
    for user in {r[0] for r in rows}:
        times = sorted(t for u, t, n in rows for _ in range(n) if u == user)
        run = []
        for moment in [*sorted(set(times)), None]:
            load = sum(moment - span < t <= moment for t in times) if moment is not None else 0
            if load >= min_count:
                run.append((moment, load))
            elif run:
                found.append((user, run[0][0], run[-1][0], max(load for _, load in run)))
                run = []
    return sorted(found)


@pytest.mark.parametrize("minutes", [1, 10, 600])
def test_bursts_equal_a_scan(spark, minutes):
    # Made-up moments around the limits of periods, on both sides of 1970.
    pick, span = random.Random(minutes), minutes * bursts.MINUTE_US
    rows = []
    for user in ("a", "b", "c"):
        at = -2 * bursts.PERIOD_US
        for _ in range(250):
            at += pick.choice([1, span // 5, span // 3, span - 1, span, bursts.PERIOD_US // 40])
            rows.append((user, at, pick.randint(1, 2)))
    rows += [("edge", bursts.PERIOD_US - 1, 2), ("edge", bursts.PERIOD_US, 2), ("edge", 9 * bursts.PERIOD_US, 4),
             ("quiet", 0, 1)]
    moments = spark.createDataFrame(rows, bursts.MOMENTS_SCHEMA)
    got = bursts.find_bursts(moments, 4, minutes).select(
        "user_id", F.unix_micros("burst_start"), F.unix_micros("burst_end"), "peak_count").collect()
    wanted = scan(rows, 4, span)
    assert sorted(map(tuple, got)) == wanted
    assert len(wanted) > 2


def test_stream_resumes_and_reports_while_it_runs(spark, scratch):
    ratings = read_table(spark, data_dir("sf0.001"), "ratings")
    users = ratings.groupBy("user_id").count().orderBy(F.desc("count")).limit(3).select("user_id")
    # Made-up haste: the busiest users' ratings, a second apart, each delivered twice.
    fast = ratings.join(users, "user_id").withColumn(
        "rated_at", F.timestamp_micros(F.pmod(F.xxhash64("movie_id", "rated_at"), F.lit(900)) * 1_000_000))
    fast = fast.withColumn("ingested_at", F.col("rated_at") + F.expr("interval 1 minute"))
    both = ratings.unionByName(fast).unionByName(fast)
    files = land_in_pieces(both, "ingested_at", f"{scratch}/landed")
    table, seen = f"{scratch}/table", []

    def start():
        seen.append(bursts.read_bursts(spark, table).count())
        stream = jobs.parquet_stream(spark, f"{scratch}/src", jobs.RATINGS_STREAM_SCHEMA)
        return bursts.stream_rating_bursts(stream, table, f"{scratch}/checkpoint")

    run_in_two_starts(spark, files, f"{scratch}/src", start)
    wanted = bursts.find_bursts(bursts.count_moments(bursts.timely_ratings(both)))
    assert wanted.count() >= 3 and seen[0] == 0 and seen[1] > 0
    assert same_rows(bursts.read_bursts(spark, table), wanted)
