"""Physical plan shapes: pushed filters, pruned columns, shuffles only where
needed, partial aggregation and group limits before shuffles, no Python in
the jobs' plans."""

import contextlib
import io

import pytest

from conftest import data_dir
from reelframe.catalog import JOBS
from reelframe.plans import building_blocks, core, history


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_filters_need_no_shuffle(spark, folder):
    for run in (core.run_young_male_users, core.run_movies_by_genre, building_blocks.run_filter_all):
        assert "Exchange" not in plan(run(spark, folder))


def test_filters_reach_the_scan(spark, folder):
    p = plan(building_blocks.run_filter_all(spark, folder))
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating), EqualTo(movie_id,11)" in p


def test_top_movies_prunes_columns_and_takes_k(spark, folder):
    p = plan(core.run_top_movies(spark, folder))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<user_id:string,movie_id:string,rating:int>" in p
    assert "partial_sum" in p


def test_join_strategies(spark, folder):
    assert "BroadcastHashJoin" in plan(building_blocks.run_broadcast_semi_join(spark, folder))
    assert "SortMergeJoin" in plan(building_blocks.run_shuffle_semi_join(spark, folder))
    assert "SortMergeJoin" in plan(building_blocks.run_shuffle_inner_join(spark, folder))


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    p = plan(history.run_user_favorite_movies(spark, folder))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize("name", sorted(n for n, j in JOBS.items() if j.sql))
def test_no_python_in_sql_jobs(spark, folder, name):
    if name.startswith("stream_") or name == "incremental_movie_stats":
        pytest.skip("runs a stream or writes a table before returning")
    p = plan(JOBS[name].run(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_sessions_read_the_full_rows_once(spark, folder):
    p = plan(history.run_user_sessions(spark, folder))
    full = "ReadSchema: struct<user_id:string,movie_id:string,rating:int,rated_at:timestamp,ingested_at:timestamp>"
    assert p.count(full) == 1


def test_global_rank_windows_per_value_range(spark, folder):
    from reelframe.plans import stats
    p = plan(stats.run_movie_percentile_rank(spark, folder))
    # the only single-partition step is the running count over the ranges
    assert p.count("Exchange SinglePartition") == 1
    assert "windowspecdefinition(_bucket" in p
