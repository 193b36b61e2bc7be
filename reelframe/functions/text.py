"""Scalar column functions.

Ids, genders and ages are stored as text, so most of the logic here is about
text: Java-style trimming, literal case-insensitive matching, strict integer
parsing and pulling structure (genres, release year) out of free text.
Everything is a built-in Spark expression; nothing calls back into Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_text: every code point from U+0000 to U+0020,
# i.e. the ASCII control characters and the space (tabs and carriage returns
# included), the set Java's String.trim() removes.
TRIM_CHARACTERS = "".join(chr(code) for code in range(0x00, 0x21))

# The placeholder a movie without genres carries in its genre list.
NO_GENRES = "(no genres listed)"

_INT_TEXT = r"^[+-]?[0-9]+$"
_YEAR_SUFFIX = r"\(([0-9]{4})\)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip characters up to U+0020 (spaces, tabs, CR, controls) from both ends."""
    return F.btrim(_col(c), F.lit(TRIM_CHARACTERS))


def lower_text(c: Column | str) -> Column:
    """Lower-case text."""
    return F.lower(_col(c))


def split_field(c: Column | str, sep: str, index: int, strict: bool = True) -> Column:
    """Zero-based field ``index`` of ``c`` split on the literal ``sep``.

    With ``strict`` a missing field raises (ANSI array index check); otherwise
    it is NULL.
    """
    parts = F.split(_col(c), re.escape(sep))
    return parts.getItem(index) if strict else F.get(parts, index)


def concat_fields(sep: str, *cols: Column | str) -> Column:
    """Join fields with a separator; NULL fields are written as empty text
    so that later fields keep their positions."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def parse_int(c: Column | str) -> Column:
    """Text to a 32-bit integer after trimming; NULL stays NULL.

    Malformed or out-of-range text fails the job (ANSI cast), as bad input
    should.
    """
    return trim_text(c).cast("int")


def is_int32_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign and decimal digits that
    fit a signed 32-bit integer ("04", " 4 ", "-1"); False otherwise, NULL
    included.  Never raises."""
    t = trim_text(c)
    return F.coalesce(t.rlike(_INT_TEXT) & t.try_cast("int").isNotNull(), F.lit(False))


def number_to_text(c: Column | str) -> Column:
    """Render a number unrounded: 4, 5.0, 4.333333333333333, 1.0E20."""
    return _col(c).cast("string")


def equals_ignore_case(c: Column | str, value: str | Column) -> Column:
    """Case-insensitive equality without trimming; NULL never matches."""
    v = value if isinstance(value, Column) else F.lit(value)
    return F.lower(_col(c)) == F.lower(v)


def contains_ignore_case(c: Column | str, text: str | Column) -> Column:
    """Literal, case-insensitive substring test (% and _ are ordinary)."""
    t = text if isinstance(text, Column) else F.lit(text)
    return F.contains(F.lower(_col(c)), F.lower(t))


def strip_carriage_return(c: Column | str) -> Column:
    """Drop one trailing carriage return, as a line reader would."""
    return F.regexp_replace(_col(c), r"\r\z", "")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def age_band(age: Column | str) -> Column:
    """Age text read as an integer, rounded down to a multiple of ten."""
    return (F.floor(parse_int(age) / F.lit(10)) * 10).cast("int")


def genre_list(genres: Column | str) -> Column:
    """Distinct genre names of a ``|``-joined genre string: lower-cased and
    trimmed, with empty parts and the no-genres placeholder dropped.  NULL
    genres give NULL (no genres)."""
    parts = F.transform(F.split(_col(genres), r"\|"), lambda g: F.lower(trim_text(g)))
    kept = F.filter(parts, lambda g: (g != F.lit("")) & (g != F.lit(NO_GENRES)))
    return F.array_distinct(kept)


def release_year(title: Column | str) -> Column:
    """The four digits of a final "(YYYY)" in the trimmed title, else NULL."""
    t = trim_text(title)
    return F.when(t.rlike(_YEAR_SUFFIX), F.regexp_extract(t, _YEAR_SUFFIX, 1).cast("int"))
