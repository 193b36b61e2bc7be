"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from reelframe.functions.text import (
    age_band,
    concat_fields,
    contains_ignore_case,
    equals_ignore_case,
    genre_list,
    is_int32_text,
    lower_text,
    number_to_text,
    parse_int,
    release_year,
    split_field,
    strip_carriage_return,
    trim_text,
    utc_date,
)

__all__ = [
    "age_band", "concat_fields", "contains_ignore_case", "equals_ignore_case",
    "genre_list", "is_int32_text", "lower_text", "number_to_text", "parse_int",
    "release_year", "split_field", "strip_carriage_return", "trim_text", "utc_date",
]
