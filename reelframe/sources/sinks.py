"""Text sinks.

Results are written as plain lines with the text source, never as CSV (which
would trim and quote values).  Writes use ``errorifexists``: an existing output
folder fails the job, and Spark's commit protocol leaves no partial output
behind a failed one.  A sorted result keeps its order across part files,
because sorting range-partitions it and the parts are numbered in range order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.functions.text import concat_fields, parse_int, trim_text


def key_lines(df: DataFrame, key: str) -> DataFrame:
    """One field per line, NULL written as empty text."""
    return df.select(concat_fields("", key).alias("value"))


def key_value_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                    value_sep: str = " ") -> DataFrame:
    """``key<TAB>value`` lines.  Several key fields are joined by tabs and
    several value fields by ``value_sep``."""
    value = concat_fields(value_sep, *values)
    return df.select(F.concat_ws("\t", concat_fields("\t", *keys), value).alias("value"))


def sink_keys(df: DataFrame, path: str, key: str) -> None:
    key_lines(df, key).write.mode("errorifexists").text(path)


def sink_key_value(df: DataFrame, path: str, keys: Sequence[str], values: Sequence[str],
                   value_sep: str = " ") -> None:
    key_value_lines(df, keys, values, value_sep).write.mode("errorifexists").text(path)


def staged_rating_lines(ratings: DataFrame) -> DataFrame:
    """Cohort ratings in the staging layout ``movie_id<TAB>::rating``."""
    return ratings.select(F.concat(concat_fields("", "movie_id"), F.lit("\t::"),
                                   concat_fields("", "rating")).alias("value"))


def parse_staged_ratings(lines: DataFrame) -> DataFrame:
    """Read staging lines back as (movie_id trimmed, rating INT).

    The id is everything before the last ``<TAB>::``, so an id that itself
    ends in a tab still reads back (and trims) correctly.
    """
    layout = r"^(.*)\t::(.*)$"
    movie_id = trim_text(F.regexp_extract("value", layout, 1))
    rating_text = F.regexp_extract("value", layout, 2)
    return (lines.filter(F.col("value") != F.lit(""))
            .select(movie_id.alias("movie_id"),
                    F.when(trim_text(rating_text) != F.lit(""), parse_int(rating_text)).alias("rating")))


def stage_ratings(spark: SparkSession, ratings: DataFrame, path: str) -> DataFrame:
    """Export (movie_id, rating) rows as staging text and return them read back."""
    staged_rating_lines(ratings).write.mode("errorifexists").text(path)
    return parse_staged_ratings(spark.read.text(path))


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, which may be any that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


@contextmanager
def published_together(spark: SparkSession, paths: Sequence[str]) -> Iterator[list[str]]:
    """Folders to write instead of ``paths``, which get their names only when
    all of them are complete.  If anything fails, none of ``paths`` is left and
    the folders written here are removed.  A path that exists is an error."""
    targets = [_hadoop_path(spark, path) for path in paths]
    for path, (target, files) in zip(paths, targets):
        if files.exists(target):
            raise FileExistsError(f"{path} already exists")
    written = [f"{path.rstrip('/')}.writing-{uuid.uuid4().hex}" for path in paths]
    made = [_hadoop_path(spark, path)[0] for path in written]
    named = []
    try:
        yield written
        for path, folder, (target, files) in zip(paths, made, targets):
            if files.exists(target) or not files.rename(folder, target):
                raise FileExistsError(f"{path} appeared meanwhile")
            named.append((folder, target, files))
    except BaseException:
        for folder, target, files in named:
            files.rename(target, folder)
        for folder, (_, files) in zip(made, targets):
            files.delete(folder, True)
        raise
