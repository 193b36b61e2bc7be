"""Equi-joins.

The jobs use :func:`semi_join`, which leaves the strategy to Spark: adaptive
execution turns a shuffle join into a broadcast only when the measured size of
the built side is under the broadcast threshold, and splits skewed partitions
(one user or movie can hold a large share of all ratings).  The other three
pin a strategy for callers who know their data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bounds for an explicit broadcast: the key set is shipped to every
# executor, so both its row count and its byte size must be known to be small.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``.

    Repeated keys on the right never multiply left rows.  They are not removed
    first: with an aggregate between its shuffle and the join, Spark could no
    longer split the partition of a key that holds many left rows.  A caller
    whose right side repeats few keys often reduces it before.
    """
    keys = _keys(on)
    return left.join(right.select(*keys), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (NULL keys never match)."""
    keys = _keys(on)
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def key_set_fits_broadcast(right: DataFrame, on: str | Sequence[str],
                           max_rows: int = BROADCAST_MAX_ROWS,
                           max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Check, with one bounded job, that ``right``'s keys are small enough to
    broadcast.  At most ``max_rows + 1`` rows are read past the filters."""
    keys = _keys(on)
    width = sum((F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) + 16 for k in keys),
                F.lit(0))
    probe = (right.select(*keys).limit(max_rows + 1)
             .agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes")).first())
    n, size = probe["n"], probe["bytes"] or 0
    return n <= max_rows and size <= max_bytes


def broadcast_semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                        max_rows: int = BROADCAST_MAX_ROWS,
                        max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Map-side semi-join: ``right``'s key set is broadcast to every task of
    ``left`` so ``left`` is never shuffled.  The key set is measured first;
    past the limits the join falls back to a shuffle semi-join."""
    keys = _keys(on)
    if key_set_fits_broadcast(right, keys, max_rows, max_bytes):
        return left.join(F.broadcast(right.select(*keys).distinct()), keys, "left_semi")
    return shuffle_semi_join(left, right, keys)


def shuffle_semi_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Reduce-side semi-join: both sides are hash-partitioned on the key and
    merged; each left row appears once however often its key repeats."""
    keys = _keys(on)
    return left.join(right.select(*keys).hint("merge"), keys, "left_semi")


def shuffle_inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Reduce-side inner join (sort-merge); unmatched rows on either side drop out."""
    return left.join(right.hint("merge"), _keys(on), "inner")
