"""Loading the raw landing files.

Landed files arrive as rows of ``feed_lines`` (file_path, line_no, line,
arrived_at).  A file may be delivered twice; a (file_path, line_no) counts
once, with its earliest arrival.  Each line is one ``::``-delimited record of
the kind named by the file name (``ratings-*``, ``users-*``, ``movies-*``).
Lines that cannot be loaded are set aside with a reason instead of failing the
load, so one bad line never blocks a day's data.

Every step is a column expression or a grouped aggregate; the de-duplication
of redelivered lines is a ``min`` over a struct with a partial stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.functions.text import is_int32_text, strip_carriage_return, trim_text
from reelframe.plans.common import rated
from reelframe.plans.history import current_ratings
from reelframe.sources.delimited import SEPARATOR, drop_empty_records, is_empty_record
from reelframe.sources.tables import append_new_rows, read_table

KINDS = ("ratings", "users", "movies")
LINE_KEY = ["file_path", "line_no"]


def file_kind(file_path: str = "file_path"):
    """The leading word of the file name (the last path part)."""
    name = F.element_at(F.split(F.col(file_path), "/"), -1)
    return F.regexp_extract(name, r"^([A-Za-z]+)-", 1)


def unique_lines(feed_lines: DataFrame) -> DataFrame:
    """One row per (file_path, line_no): the earliest delivery, with ``kind``,
    the stored ``line`` and ``text`` (the line without a trailing CR)."""
    first = (feed_lines.groupBy("file_path", "line_no")
             .agg(F.min(F.struct("arrived_at", "line")).alias("_first")))
    return with_kind_and_text(first.select("file_path", "line_no",
                                           F.col("_first.line").alias("line"),
                                           F.col("_first.arrived_at").alias("arrived_at")))


def with_kind_and_text(lines: DataFrame) -> DataFrame:
    """Add the file ``kind`` and the line ``text`` without a trailing CR."""
    return (lines.withColumn("kind", file_kind())
            .withColumn("text", strip_carriage_return(F.col("line"))))


def classify(lines: DataFrame) -> DataFrame:
    """Row-level classification of already de-duplicated lines (with kind
    and text): empty lines dropped, fields split, ``reason`` NULL when the
    line can be loaded as its kind."""
    return _with_fields(lines).withColumn("reason", _reason())


def rating_rows(classified: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Typed rating rows of the loadable lines of ratings files (plus the
    line's ``arrived_at`` when asked)."""
    ok = ((F.col("kind") == F.lit("ratings")) & (F.size("_f") >= 3) & is_int32_text(_field(2)))
    return classified.where(ok).select(
        "file_path", "line_no",
        _field(0).alias("user_id"), _field(1).alias("movie_id"),
        trim_text(_field(2)).cast("int").alias("rating"),
        epoch_seconds_to_timestamp(_field(3)).alias("rated_at"),
        *(["arrived_at"] if with_arrival else []))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Lines that cannot be loaded, with their reason."""
    return (classified.where(F.col("reason").isNotNull())
            .select("file_path", "line_no", "kind", "line", "reason", "arrived_at"))


def _with_fields(lines: DataFrame) -> DataFrame:
    return (drop_empty_records(lines, "text", SEPARATOR)
            .withColumn("_f", F.split(F.col("text"), "::")))


def _field(i: int):
    return F.get(F.col("_f"), i)


def _reason():
    """A rating needs no user id, the other kinds need their id."""
    is_rating = F.col("kind") == F.lit("ratings")
    return (F.when(F.size("_f") < 3, F.lit("too_few_fields"))
            .when(~is_rating & (_field(0) == F.lit("")), F.lit("empty_id"))
            .when(is_rating & ~is_int32_text(_field(2)), F.lit("bad_rating")))


def classified_lines(feed_lines: DataFrame) -> DataFrame:
    """Non-empty unique lines split into fields, with ``reason`` NULL for the
    loadable ones."""
    return _with_fields(unique_lines(feed_lines)).withColumn("reason", _reason())


def _valid(feed_lines: DataFrame, kind: str) -> DataFrame:
    """Loadable lines of users or movies files: three fields and a non-empty id."""
    lines = classified_lines(feed_lines.where(file_kind() == F.lit(kind)))
    return lines.where(F.col("reason").isNull())


# Timestamps count microseconds in 64 bits.
LAST_TIMESTAMP_SECONDS = (2**63 - 1) // 1_000_000


def epoch_seconds_to_timestamp(text):
    """Whole epoch seconds (trimmed text) to a timestamp; NULL if not an
    integer, or if no timestamp is that far away."""
    t = trim_text(text)
    seconds = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("long"))
    in_range = seconds.between(-LAST_TIMESTAMP_SECONDS, LAST_TIMESTAMP_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))


def load_ratings_from_lines(feed_lines: DataFrame) -> DataFrame:
    """Typed rating rows from the valid lines of ratings files."""
    return rating_rows(classified_lines(feed_lines.where(file_kind() == F.lit("ratings"))))


def load_ratings_with_arrival(feed_lines: DataFrame) -> DataFrame:
    """As :func:`load_ratings_from_lines`, plus the line's first ``arrived_at``."""
    lines = classified_lines(feed_lines.where(file_kind() == F.lit("ratings")))
    return rating_rows(lines, with_arrival=True)


def load_users_from_lines(feed_lines: DataFrame) -> DataFrame:
    """Profile rows from the valid lines of users files; nothing deduplicated."""
    return load_users_with_arrival(feed_lines).drop("arrived_at")


def load_users_with_arrival(feed_lines: DataFrame) -> DataFrame:
    """As :func:`load_users_from_lines`, plus the line's first ``arrived_at``."""
    names = "user_id", "gender", "age", "occupation", "zip_code"
    return _valid(feed_lines, "users").select(
        "file_path", "line_no", *[_field(i).alias(name) for i, name in enumerate(names)], "arrived_at")


def load_movies_from_lines(feed_lines: DataFrame) -> DataFrame:
    """Catalogue rows from the valid lines of movies files."""
    return _valid(feed_lines, "movies").select(
        "file_path", "line_no", *[_field(i).alias(name) for i, name in
                                  enumerate(("movie_id", "title", "genres"))])


def quarantine_bad_lines(feed_lines: DataFrame) -> DataFrame:
    """Every unique, non-empty landed line that cannot be loaded, with why."""
    return quarantine_rows(classified_lines(feed_lines))


def landing_file_report(feed_lines: DataFrame) -> DataFrame:
    """Per landed file: whether lines are missing, what became of those that
    arrived, and how often and when the file came.

    Lines are numbered from 1, so the greatest number tells how many there
    should be.  ``deliveries`` is the largest number of times one line came.
    Lines are loaded or set aside by the rules of the load jobs.
    """
    known = feed_lines.where(file_kind().isin(*KINDS))
    arrivals = known.groupBy(*LINE_KEY).agg(
        F.min(F.struct("arrived_at", "line")).alias("first"), F.count_distinct("arrived_at").alias("deliveries"),
        F.max("arrived_at").alias("last_arrived_at"))
    lines = with_kind_and_text(arrivals.select(*LINE_KEY, "first.line", "first.arrived_at", "deliveries", "last_arrived_at"))
    skipped = is_empty_record("text", SEPARATOR)
    lines = lines.withColumn("_f", F.split("text", SEPARATOR)).withColumn("reason", _reason())
    return (lines.groupBy("file_path", "kind")
            .agg(F.count("*").alias("line_count"), (F.max("line_no") - F.count("*")).alias("missing_lines"),
                 F.count_if(~skipped & F.col("reason").isNull()).alias("loaded_lines"),
                 F.count_if(skipped).alias("skipped_lines"),
                 F.count_if(~skipped & F.col("reason").isNotNull()).alias("bad_lines"),
                 F.max("deliveries").alias("deliveries"), F.min("arrived_at").alias("first_arrived_at"),
                 F.max("last_arrived_at").alias("last_arrived_at")))


def _merge(ratings: DataFrame, landed: DataFrame) -> DataFrame:
    """Current ratings, with their arrival, over a ratings table and landed rows."""
    columns = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
    landed = landed.withColumnRenamed("arrived_at", "ingested_at").select(*columns)
    return current_ratings(rated(ratings).select(*columns).unionByName(landed), keep=columns[2:])


def merge_new_ratings(ratings: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Current rating per (user_id, trimmed movie_id) over the rating table and
    newly landed lines together; the arrival time (ingested_at, or the line's
    first arrived_at) breaks rated_at ties."""
    return _merge(ratings, load_ratings_with_arrival(feed_lines)).drop("ingested_at")


# -- jobs that write their tables ----------------------------------------------


def load_landed_lines(feed_lines: DataFrame, ratings_path: str, users_path: str,
                      movies_path: str, quarantine_path: str) -> None:
    """Append the loadable lines of newly landed files to the ratings, users
    and movies tables and the others to the quarantine table.  Every table
    is keyed by (file_path, line_no), so loading files already loaded (or
    delivered twice) adds no rows."""
    append_new_rows(load_ratings_from_lines(feed_lines), ratings_path, LINE_KEY)
    append_new_rows(load_users_from_lines(feed_lines), users_path, LINE_KEY)
    append_new_rows(load_movies_from_lines(feed_lines), movies_path, LINE_KEY)
    append_new_rows(quarantine_bad_lines(feed_lines), quarantine_path, LINE_KEY)


LANDED_RATINGS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("movie_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])


def merge_landed_ratings(spark: SparkSession, ratings: DataFrame, feed_lines: DataFrame,
                         log_path: str, quarantine_path: str) -> DataFrame:
    """Upsert landed rating lines and return the current-ratings table.

    The lines' rating rows (with their first arrival) are appended to a log
    at ``log_path`` keyed by (file_path, line_no), so a merge writes only
    lines it has not seen and merging the same files again adds nothing.
    Lines of ratings files that cannot be loaded go to the quarantine table.
    The current table is read as the newest row per (user, trimmed movie)
    over ``ratings`` and the whole log; the write costs the size of the new
    lines, not of the table.  It keeps the arrival (ingested_at), so it can
    take the place of ``ratings`` in the next merge.
    """
    append_new_rows(load_ratings_with_arrival(feed_lines).select(*LANDED_RATINGS_SCHEMA.names),
                    log_path, LINE_KEY)
    append_new_rows(quarantine_bad_lines(feed_lines.where(file_kind() == F.lit("ratings"))),
                    quarantine_path, LINE_KEY)
    return _merge(ratings, spark.read.schema(LANDED_RATINGS_SCHEMA).parquet(log_path))


# -- runners over a folder of parquet tables ---------------------------------

def run_load_ratings_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_ratings_from_lines(read_table(spark, tables_dir, "feed_lines"))


def run_load_users_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_users_from_lines(read_table(spark, tables_dir, "feed_lines"))


def run_load_movies_from_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_movies_from_lines(read_table(spark, tables_dir, "feed_lines"))


def run_quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_bad_lines(read_table(spark, tables_dir, "feed_lines"))


def run_landing_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_file_report(read_table(spark, tables_dir, "feed_lines"))


def run_merge_new_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_new_ratings(read_table(spark, tables_dir, "ratings"),
                             read_table(spark, tables_dir, "feed_lines"))


# -- expected-result SQL (DuckDB, over views named after the tables) ---------

_UNIQUE_LINES = """
u AS (
  SELECT file_path, line_no, arg_min(line, arrived_at) AS line, min(arrived_at) AS arrived_at
  FROM feed_lines GROUP BY 1, 2
), c AS (
  SELECT *, regexp_extract(regexp_extract(file_path, '[^/]*$'), '^([A-Za-z]+)-', 1) AS kind,
         string_split(regexp_replace(line, '\r$', ''), '::') AS f,
         regexp_replace(line, '\r$', '') AS text
  FROM u
), k AS (
  SELECT *, len(f) AS n, trim(f[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS r
  FROM c WHERE NOT regexp_matches(text, '^(::)*$')
), v AS (
  SELECT *, coalesce(regexp_matches(r, '^[+-]?[0-9]+$') AND TRY_CAST(r AS INTEGER) IS NOT NULL, false)
           AS int_ok
  FROM k
)"""

_RATED_AT = """CASE WHEN regexp_matches(trim(f[4], ' ' || chr(9) || chr(10) || chr(13)), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT) BETWEEN -9223372036854 AND 9223372036854
  THEN to_timestamp(CAST(trim(f[4], ' ' || chr(9) || chr(10) || chr(13)) AS BIGINT)) END"""

LOAD_RATINGS_FROM_LINES_SQL = f"""
WITH {_UNIQUE_LINES}
SELECT file_path, line_no, f[1] AS user_id, f[2] AS movie_id, CAST(r AS INTEGER) AS rating,
       {_RATED_AT} AS rated_at
FROM v WHERE kind = 'ratings' AND n >= 3 AND int_ok"""

LOAD_USERS_FROM_LINES_SQL = f"""
WITH {_UNIQUE_LINES}
SELECT file_path, line_no, f[1] AS user_id, f[2] AS gender, f[3] AS age, f[4] AS occupation,
       f[5] AS zip_code
FROM v WHERE kind = 'users' AND n >= 3 AND f[1] <> ''"""

LOAD_MOVIES_FROM_LINES_SQL = f"""
WITH {_UNIQUE_LINES}
SELECT file_path, line_no, f[1] AS movie_id, f[2] AS title, f[3] AS genres
FROM v WHERE kind = 'movies' AND n >= 3 AND f[1] <> ''"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {_UNIQUE_LINES}, q AS (
  SELECT *, CASE WHEN n < 3 THEN 'too_few_fields' WHEN kind <> 'ratings' AND f[1] = '' THEN 'empty_id'
                 WHEN kind = 'ratings' AND NOT int_ok THEN 'bad_rating' END AS reason
  FROM v
)
SELECT file_path, line_no, kind, line, reason, arrived_at FROM q WHERE reason IS NOT NULL"""

LANDING_FILE_REPORT_SQL = f"""
WITH {_UNIQUE_LINES}, q AS ({QUARANTINE_BAD_LINES_SQL}), d AS (
  SELECT file_path, line_no, count(DISTINCT arrived_at) AS deliveries, max(arrived_at) AS last FROM feed_lines GROUP BY 1, 2
)
SELECT file_path, c.kind, count(*) AS line_count, max(line_no) - count(*) AS missing_lines,
       count(v.line_no) - count(q.line_no) AS loaded_lines, count(*) - count(v.line_no) AS skipped_lines,
       count(q.line_no) AS bad_lines, max(deliveries) AS deliveries, min(c.arrived_at) AS first_arrived_at,
       max(last) AS last_arrived_at
FROM c JOIN d USING (file_path, line_no) LEFT JOIN v USING (file_path, line_no) LEFT JOIN q USING (file_path, line_no)
WHERE c.kind IN ('ratings', 'users', 'movies') GROUP BY 1, 2"""

MERGE_NEW_RATINGS_SQL = f"""
WITH {_UNIQUE_LINES}, cand AS (
  SELECT user_id, movie_id, rating, rated_at, ingested_at AS arrival FROM ratings
  WHERE rating IS NOT NULL
  UNION ALL
  SELECT f[1], f[2], CAST(r AS INTEGER), {_RATED_AT}, arrived_at
  FROM v WHERE kind = 'ratings' AND n >= 3 AND int_ok
)
SELECT user_id, movie_id, rating, rated_at FROM (
  SELECT user_id, trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS movie_id,
         rating, rated_at,
         row_number() OVER (PARTITION BY user_id,
                              trim(movie_id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                            ORDER BY rated_at DESC NULLS LAST, arrival DESC, rating DESC) AS rn
  FROM cand
) WHERE rn = 1"""
