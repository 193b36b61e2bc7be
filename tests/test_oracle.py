"""Every job with expected-result SQL returns exactly what the SQL returns, on the
sf0.01 tables and on the small tables full of nulls and repeats."""

import os

import pytest

from conftest import data_dir
from oracle import compare, duckdb_result
from reelframe.catalog import JOBS

WITH_SQL = sorted(name for name, job in JOBS.items() if job.sql)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_at_sf001(spark, name):
    job = JOBS[name]
    folder = data_dir("sf0.01")
    assert compare(job.run(spark, folder), duckdb_result(folder, job.sql), job.ordered) is None


ODD = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"


@pytest.mark.skipif(not os.path.isdir(ODD), reason="no odd-rows tables next to the scales")
@pytest.mark.parametrize("name", [n for n in WITH_SQL if not n.startswith("stream_")])
def test_matches_sql_on_odd_rows(spark, name):
    job = JOBS[name]
    assert compare(job.run(spark, ODD), duckdb_result(ODD, job.sql), job.ordered) is None
