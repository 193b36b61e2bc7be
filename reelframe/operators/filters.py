"""Projections and row filters.  All are plain Catalyst expressions, so
conjuncts on stored columns are pushed into the parquet scan."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelframe.functions.text import contains_ignore_case, equals_ignore_case, parse_int


def project_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Keep the chosen columns; rows are not deduplicated."""
    return df.select(*cols)


def filter_equals_ignore_case(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` ignoring case, untrimmed."""
    return df.filter(equals_ignore_case(col, value))


def filter_threshold(df: DataFrame, col: str, at_least: int | None = None,
                     at_most: int | None = None) -> DataFrame:
    """Inclusive integer bounds on ``col``; text is parsed strictly, so a
    malformed value fails the job rather than being skipped."""
    value = parse_int(col) if dict(df.dtypes)[col] == "string" else F.col(col)
    cond = F.lit(True)
    if at_least is not None:
        cond = cond & (value >= F.lit(at_least))
    if at_most is not None:
        cond = cond & (value <= F.lit(at_most))
    return df.filter(cond)


def filter_all(df: DataFrame, *predicates: Column) -> DataFrame:
    """Conjunction of predicates (constants or run-time arguments as ``lit``)."""
    return df.filter(reduce(lambda a, b: a & b, predicates, F.lit(True)))


def filter_contains_ignore_case(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose ``col`` contains ``text`` literally, ignoring case."""
    return df.filter(contains_ignore_case(col, text))
