"""Grouped aggregates.  Every one runs as a partial aggregate before the
shuffle and a final one after it, so a hot key costs one row per task in the
exchange, not one row per input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Row count per composite key (``row_count`` BIGINT)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Sum (64-bit), count and floating-point mean of non-NULL ``value`` per key."""
    v = F.col(value)
    return df.groupBy(*_list(keys)).agg(
        F.sum(v.cast("long")).alias("total"),
        F.count(v).alias("row_count"),
        F.avg(v).alias("mean"))


def truncated_mean_by(df: DataFrame, keys: str | Sequence[str], value: str) -> DataFrame:
    """Integer sum divided by count, truncated toward zero, in 64 bits."""
    return df.groupBy(*_list(keys)).agg(
        F.expr(f"sum(cast(`{value}` as bigint)) div count(`{value}`)").alias("mean"))


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """The set of key values (one row each)."""
    return df.select(*keys).distinct()


def latest_by(df: DataFrame, keys: str | Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that is greatest by ``order`` (NULL sorts
    lowest), remaining ties broken by the other columns.

    Implemented as ``max`` over a struct, a sort-based aggregate with
    partial aggregation, so even a key holding a third of all rows is reduced inside
    each task before the shuffle.
    """
    keys = _list(keys)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c) for c in cols])
    return (df.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols]))


def keep_last_by(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value wins
    (e.g. of movies sharing a title, the greatest id in byte order)."""
    return latest_by(df, key, [order])
