"""Readers and writers: ::-delimited text, the parquet tables and
versioned snapshot tables for jobs that update a result in place."""

from reelframe.sources.delimited import (
    drop_empty_records,
    parse_delimited,
    parse_movies,
    parse_ratings,
    parse_users,
    read_delimited,
    scan_movies,
    scan_ratings,
    scan_users,
)
from reelframe.sources.sinks import (
    key_lines,
    key_value_lines,
    parse_staged_ratings,
    sink_key_value,
    sink_keys,
    stage_ratings,
    staged_rating_lines,
)
from reelframe.sources.tables import read_table

__all__ = [
    "drop_empty_records", "parse_delimited", "parse_movies", "parse_ratings",
    "parse_users", "read_delimited", "scan_movies", "scan_ratings", "scan_users",
    "key_lines", "key_value_lines", "parse_staged_ratings", "sink_key_value",
    "sink_keys", "stage_ratings", "staged_rating_lines", "read_table",
]
