"""Append-only change logs for results updated by micro-batches.

Each micro-batch appends the new values of the keys it touched as one version
(batch id + 1).  Writing costs the size of the batch, not of the table.
Readers take, per key, the row of the greatest version -- a grouped ``max``
with a partial stage -- so the log reads as a table that was upserted batch by
batch.  A version counts only once it is complete: a batch replayed after a
failure is written whole, and one that had been completed writes nothing
(:mod:`reelframe.sources.commits`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelframe.operators.aggregates import latest_by
from reelframe.sources.commits import VERSION, commit_version, read_all_versions


def append_changes(df: DataFrame, path: str, version: int) -> bool:
    """Append ``df`` as version ``version`` unless it is already complete."""
    return commit_version(df, path, version)


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every appended row."""
    return read_all_versions(spark, path, schema).drop(VERSION)


def read_latest(spark: SparkSession, path: str, schema: T.StructType,
                keys: Sequence[str]) -> DataFrame:
    """The table the log describes: per key, the row of the greatest version."""
    rows = read_all_versions(spark, path, schema)
    others = [c for c in schema.names if c not in keys]
    return latest_by(rows, list(keys), [VERSION], others).select(*schema.names)
