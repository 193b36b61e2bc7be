"""Versioned snapshot tables.

Jobs that refresh a result in place (incremental statistics, change-feed
merges) write each new state of their table whole, as one more version.
Readers take the greatest version.  A failed run leaves the previous version
in force, since a version counts only once it is complete
(:mod:`reelframe.sources.commits`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelframe.sources.commits import commit_version, latest_version, read_version

__all__ = ["latest_version", "read_snapshot", "write_snapshot"]


def write_snapshot(df: DataFrame, path: str, version: int) -> bool:
    """Write ``df`` as version ``version`` of the table at ``path``; returns
    False, and writes nothing, if the table has that version."""
    return commit_version(df, path, version)


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType,
                  version: int | None = None) -> DataFrame | None:
    """The rows of one version (the latest by default); None when the table
    has no such version."""
    if version is None:
        version = latest_version(spark, path)
    return None if version is None else read_version(spark, path, schema, version)
