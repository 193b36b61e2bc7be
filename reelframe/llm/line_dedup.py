"""Removal of repeated passages of lines.

Every three consecutive lines of a document form a window; windows overlap.  A
window that occurred before, in this or another document, is removed: all the
positions that such windows cover are merged, so a long repeated passage goes
as a whole, whatever stands around it.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.texts import own_prefix, text_key
from reelframe.session import checkpoint_root
from reelframe.sources import read_table

WINDOW_LINES = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: doc_id, text_key, at (number of its first line
    among the document's lines with text), lines (their places) and hash."""
    numbered = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line, place: F.struct(
        place.alias("place"), F.btrim(line, F.lit(" \t\r")).alias("line")))
    solid = F.transform(F.filter(numbered, lambda x: x["line"] != ""),
                        lambda x: F.struct(x["place"].alias("place"), F.xxhash64(x["line"]).alias("hash")))
    lines = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), solid.alias("solid"))
    lines = lines.filter(F.size("solid") >= WINDOW_LINES)
    starts = F.sequence(F.lit(1), F.size("solid") - (WINDOW_LINES - 1))
    windows = lines.select("doc_id", "text_key", F.posexplode(F.transform(
        starts, lambda at: F.slice("solid", at, WINDOW_LINES))).alias("at", "window"))
    return windows.select("doc_id", "text_key", "at", F.col("window.place").alias("lines"),
                          F.xxhash64("window.hash").alias("hash"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove later occurrences of repeated three-line windows.

    ``docs`` needs doc_id and text.  Lines are compared without outer white
    space; blank lines belong to no window and stay.  The first occurrence is
    the one with the smallest doc_id (null first), then the smallest place;
    rows that repeat both id and text count as one document and get the same
    result.  A null text stays null.

    Returns the columns of ``docs`` with the remaining text, n_lines and
    n_removed; columns already named so are replaced.
    """
    checkpoint_root(docs.sparkSession)
    own = own_prefix(docs)
    windows = line_windows(docs.select(F.col("doc_id"), F.col("text")))
    place = F.struct("doc_id", "text_key", "at")
    repeated = (windows.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .filter("first != last").select("hash", "first").checkpoint())
    later = windows.join(repeated, "hash").filter(place != F.col("first"))
    removed = (later.select("doc_id", "text_key", F.explode("lines").alias("line"))
               .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias(f"{own}removed"))
               .select(F.col("doc_id").alias(f"{own}id"), F.col("text_key").alias(f"{own}key"), f"{own}removed"))
    keyed = docs.withColumn(f"{own}text_key", text_key(F.col("text")))
    found = keyed.join(removed, F.col("doc_id").eqNullSafe(F.col(f"{own}id"))
                       & (F.col(f"{own}text_key") == F.col(f"{own}key")), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(f"{own}removed", at))
    return (found.withColumn("n_lines", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long"))
            .withColumn("n_removed", F.coalesce(F.size(f"{own}removed"), F.lit(0)).cast("long"))
            .withColumn("text", F.when(F.col(f"{own}removed").isNull(), F.col("text"))
                        .otherwise(F.array_join(kept, "\n")))
            .drop(*[f"{own}{name}" for name in ("id", "key", "text_key", "removed")]))


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the line passages that occurred before."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
