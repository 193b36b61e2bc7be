"""``::``-delimited text records.

Each line is one record; fields are separated by ``::`` with no header,
quoting or escaping, so quotes, commas and single colons inside a title are
data.  Fields past the schema are ignored.  The CSV source is deliberately not
used: it strips quotes and mangles short rows.  Lines are read with the text
source and split by a built-in expression, so parsing stays in generated code
and a large file is split across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import parse_int, trim_text
from reelframe.schemas import MOVIES_TEXT_FIELDS, RATINGS_TEXT_FIELDS, USERS_TEXT_FIELDS

SEPARATOR = "::"


def is_empty_record(line_col: str, sep: str = SEPARATOR) -> Column:
    """True for empty lines and lines made only of separators (``::::``)."""
    return F.col(line_col).rlike(f"^(?:{re.escape(sep)})*$")


def drop_empty_records(lines: DataFrame, line_col: str = "value", sep: str = SEPARATOR) -> DataFrame:
    """Skip empty lines and lines made only of separators (``::::``)."""
    return lines.filter(~is_empty_record(line_col, sep))


def parse_delimited(lines: DataFrame, names: Iterable[str], int_fields: Iterable[str] = (),
                    line_col: str = "value", sep: str = SEPARATOR) -> DataFrame:
    """Split each kept line into the named fields.

    A line with fewer fields than ``names`` fails the job (ANSI index check).
    ``int_fields`` are parsed as 32-bit integers after trimming; empty text
    there reads as NULL (that is how the sinks write NULL) and any other
    malformed value fails the job.
    """
    ints = set(int_fields)
    parts = F.split(F.col(line_col), re.escape(sep))
    cols = []
    for i, name in enumerate(names):
        field = parts.getItem(i)
        if name in ints:
            field = F.when(trim_text(field) != F.lit(""), parse_int(field))
        cols.append(field.alias(name))
    return drop_empty_records(lines, line_col, sep).select(*cols)


def read_delimited(spark: SparkSession, path: str, names: Iterable[str],
                   int_fields: Iterable[str] = (), sep: str = SEPARATOR) -> DataFrame:
    """Read a file or a folder of delimited records with the given field names."""
    return parse_delimited(spark.read.text(path), names, int_fields, "value", sep)


def parse_users(lines: DataFrame, line_col: str = "value") -> DataFrame:
    return parse_delimited(lines, USERS_TEXT_FIELDS, (), line_col)


def parse_movies(lines: DataFrame, line_col: str = "value") -> DataFrame:
    return parse_delimited(lines, MOVIES_TEXT_FIELDS, (), line_col)


def parse_ratings(lines: DataFrame, line_col: str = "value") -> DataFrame:
    return parse_delimited(lines, RATINGS_TEXT_FIELDS, ("rating",), line_col)


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """users records: user_id, gender, age (all text)."""
    return parse_users(spark.read.text(path))


def scan_movies(spark: SparkSession, path: str) -> DataFrame:
    """movies records: movie_id, title, genres (all text)."""
    return parse_movies(spark.read.text(path))


def scan_ratings(spark: SparkSession, path: str) -> DataFrame:
    """ratings records: user_id, movie_id (text) and rating (INT)."""
    return parse_ratings(spark.read.text(path))
