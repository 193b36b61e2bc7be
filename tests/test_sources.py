"""Readers and writers: delimited text, versioned snapshots and change logs."""

from pathlib import Path

import pytest
from pyspark.sql import types as T

from reelframe.sources import changelog, commits, snapshots
from reelframe.sources.delimited import read_delimited
from reelframe.sources.sinks import parse_staged_ratings, staged_rating_lines

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def test_snapshot_versions_and_empty_versions(spark, scratch):
    path = f"{scratch}/snap"
    assert snapshots.latest_version(spark, path) is None
    snapshots.write_snapshot(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), path, 5)
    snapshots.write_snapshot(spark.createDataFrame([], SCHEMA), path, 9)
    assert snapshots.latest_version(spark, path) == 9
    assert snapshots.read_snapshot(spark, path, SCHEMA).count() == 0
    assert sorted(map(tuple, snapshots.read_snapshot(spark, path, SCHEMA, 5).collect())) == [
        ("a", 1), ("b", 2)]


def test_change_log_keeps_newest_per_key_and_skips_replays(spark, scratch):
    path = f"{scratch}/log"
    assert changelog.append_changes(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), path, 1)
    assert changelog.append_changes(spark.createDataFrame([("b", 3)], SCHEMA), path, 2)
    assert not changelog.append_changes(spark.createDataFrame([("b", 99)], SCHEMA), path, 2)
    assert not changelog.append_changes(spark.createDataFrame([("a", 99)], SCHEMA), path, 1)
    got = changelog.read_latest(spark, path, SCHEMA, ["k"])
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("b", 3)]


def test_half_written_versions_are_not_read_and_are_written_again(spark, scratch):
    batch = spark.range(100).selectExpr("cast(id as string) AS k", "id AS v")
    for write, read in ((snapshots.write_snapshot, snapshots.read_snapshot),
                        (changelog.append_changes, changelog.read_changes)):
        path = f"{scratch}/{write.__name__}"
        commits.write_rows(batch.where("v < 50"), path)  # a writer that died before it was done
        assert snapshots.latest_version(spark, path) is None
        assert write(batch, path, 1)
        assert not write(batch, path, 1)
        assert sorted(r.v for r in read(spark, path, SCHEMA).collect()) == list(range(100))


def test_delimited_reader_on_a_folder_with_extra_and_empty_lines(spark, scratch):
    folder = Path(scratch) / "ratings"
    folder.mkdir()
    # Made-up rating lines over two files, with a blank line, a separator-only
    # line, an extra field and a padded rating.
    (folder / "a.dat").write_text("1::10::4::x\n\n::::\n")
    (folder / "b.dat").write_text("2::11:: 5 \n3::12::\n")
    df = read_delimited(spark, str(folder), ("user_id", "movie_id", "rating"), ("rating",))
    assert sorted(map(tuple, df.collect()), key=repr) == [
        ("1", "10", 4), ("2", "11", 5), ("3", "12", None)]


def test_staged_ratings_round_trip_ids_ending_in_a_tab(spark):
    df = spark.createDataFrame([("11\t", 4), (" 7", 5)], "movie_id string, rating int")
    back = parse_staged_ratings(staged_rating_lines(df))
    assert sorted(map(tuple, back.collect())) == [("11", 4), ("7", 5)]


def test_reader_fails_on_a_missing_field(spark, scratch):
    path = Path(scratch) / "users.dat"
    path.write_text("12::M\n")
    with pytest.raises(Exception, match="INVALID_ARRAY_INDEX"):
        read_delimited(spark, str(path), ("user_id", "gender", "age")).collect()
