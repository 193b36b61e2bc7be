"""Reusable DataFrame operators.  Each takes and returns DataFrames; none
collects data to the driver."""

from reelframe.operators.aggregates import (
    count_by,
    distinct_keys,
    keep_last_by,
    latest_by,
    mean_by,
    truncated_mean_by,
)
from reelframe.operators.filters import (
    filter_all,
    filter_contains_ignore_case,
    filter_equals_ignore_case,
    filter_threshold,
    project_columns,
)
from reelframe.operators.joins import (
    broadcast_semi_join,
    semi_join,
    shuffle_inner_join,
    shuffle_semi_join,
)
from reelframe.operators.sets import union_tagged

__all__ = [
    "count_by", "distinct_keys", "keep_last_by", "latest_by", "mean_by",
    "truncated_mean_by", "filter_all", "filter_contains_ignore_case",
    "filter_equals_ignore_case", "filter_threshold", "project_columns",
    "broadcast_semi_join", "semi_join", "shuffle_inner_join", "shuffle_semi_join",
     "union_tagged",
]
