"""Releases of ratings and the erasure of deleted accounts."""

import os
from datetime import datetime

import pytest

from conftest import data_dir
from oracle import compare, duckdb_result
from reelframe.plans import privacy
from reelframe.plans.history import current_ratings
from reelframe.sources.tables import read_table

NOON = datetime(2022, 1, 1, 12)
ODD = f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/odd"


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), ODD])
def test_release_matches_sql(spark, folder):
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scales")
    found = privacy.run_publish_anonymous_ratings(spark, folder)
    assert compare(found.drop("rater"), duckdb_result(folder, privacy.ANONYMOUS_RATINGS_SQL)) is None


def test_pseudonyms_follow_the_users_and_the_secret(spark):
    users, ratings = (read_table(spark, data_dir("sf0.001"), t) for t in ("users", "ratings"))
    sizes = sorted(r["count"] for r in current_ratings(ratings).groupBy("user_id").count().collect())
    first, second = (privacy.publish_anonymous_ratings(users, ratings, secret) for secret in ("one", "two"))
    assert sorted(r["count"] for r in first.groupBy("rater").count().collect()) == sizes
    assert first.join(second, "rater").isEmpty() and first.join(ratings, first.rater == ratings.user_id).isEmpty()


def test_a_rare_profile_stops_the_release(spark, scratch, monkeypatch):
    users, ratings = (read_table(spark, data_dir("sf0.001"), t) for t in ("users", "ratings"))
    written = privacy.write_anonymous_ratings(spark, users, ratings, "s", f"{scratch}/release")
    assert written.count() == current_ratings(ratings).count()
    careless = privacy.publish_anonymous_ratings
    monkeypatch.setattr(privacy, "publish_anonymous_ratings", lambda u, r, s, _: careless(u, r, s, 1))
    with pytest.raises(ValueError, match="fewer than 5"):
        privacy.write_anonymous_ratings(spark, users, ratings, "s", f"{scratch}/release")


def test_readers_see_both_tables_erased_or_none(spark, scratch, monkeypatch):
    users, ratings, updates = (read_table(spark, data_dir("sf0.001"), t) for t in ("users", "ratings", "user_updates"))
    paths = f"{scratch}/ratings", f"{scratch}/users"
    schemas = ratings.schema, users.schema
    write = privacy.write_snapshot
    with monkeypatch.context() as broken:
        broken.setattr(privacy, "write_snapshot", lambda df, path, n: 1 / 0 if path == paths[1] else write(df, path, n))
        with pytest.raises(ZeroDivisionError):
            privacy.erase_deleted_users(spark, ratings, users, updates, *paths)
    assert privacy.read_erased(spark, *paths, *schemas) is None
    for source in ((ratings, users), None):  # the second run changes nothing
        source = source or privacy.read_erased(spark, *paths, *schemas)
        privacy.erase_deleted_users(spark, *source, updates, *paths)
        kept = privacy.read_erased(spark, *paths, *schemas)
        assert [df.count() for df in kept] == [privacy.without_deleted_users(df, updates).count() for df in (ratings, users)]


def test_restored_accounts_stay(spark):
    rows = spark.createDataFrame([("1",), ("2",), ("2",), ("3",)], "user_id string")
    changes = [("1", "d", 1), ("1", "I", 2), ("2", "I", 2), ("2", "d", 3)]
    updates = spark.createDataFrame([(u, op, None, None, None, None, NOON, n) for u, op, n in changes],
                                    "user_id string, op string, gender string, age string, occupation string, "
                                    "zip_code string, changed_at timestamp, change_seq long")
    assert sorted(r.user_id for r in privacy.without_deleted_users(rows, updates).collect()) == ["1", "3"]
