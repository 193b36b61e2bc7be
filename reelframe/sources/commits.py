"""Tables that grow by whole versions, safe against failed and repeated writes.

Every write goes to a folder of its own, ``rows/write_id=<id>``.  Once all its
files are in place, one row in ``commits`` (a single file, which appears at
once or not at all) names it as a version of the table.  Readers see named
writes only.  So a write that failed half-way is never read, and repeating it
writes all its rows again; a version that has been named is not written twice.
If two writers race for a version, readers agree on the lesser id.

Nothing is deleted: unnamed folders and old versions are left to the table's
owner.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
WRITE_ID = "write_id"

COMMITS = T.StructType([T.StructField(VERSION, T.LongType()), T.StructField(WRITE_ID, T.StringType())])


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A parquet folder, empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def committed_writes(spark: SparkSession, path: str) -> DataFrame:
    """The version and write_id of every version."""
    return _read(spark, f"{path}/commits", COMMITS).groupBy(VERSION).agg(F.min(WRITE_ID).alias(WRITE_ID))


def latest_version(spark: SparkSession, path: str) -> int | None:
    """The greatest version, or None before the first."""
    return committed_writes(spark, path).agg(F.max(VERSION)).first()[0]


def write_rows(df: DataFrame, path: str) -> str:
    """Write ``df`` without naming it; returns its write_id."""
    write_id = f"w{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/rows/{WRITE_ID}={write_id}")
    return write_id


def commit_version(df: DataFrame, path: str, version: int) -> bool:
    """Write ``df`` as a version of the table unless it has that version."""
    spark = df.sparkSession
    if not committed_writes(spark, path).where(F.col(VERSION) == F.lit(version)).isEmpty():
        return False
    write_id = write_rows(df, path)
    (spark.range(0, 1, 1, 1).select(F.lit(version).cast("long").alias(VERSION), F.lit(write_id).alias(WRITE_ID))
     .write.mode("append").parquet(f"{path}/commits"))
    return True


def read_version(spark: SparkSession, path: str, schema: T.StructType, version: int) -> DataFrame | None:
    """The rows of one version, or None if the table lacks it."""
    found = committed_writes(spark, path).where(F.col(VERSION) == F.lit(version)).first()
    return None if found is None else spark.read.schema(schema).parquet(f"{path}/rows/{WRITE_ID}={found[WRITE_ID]}")


def read_all_versions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of all versions, with their ``version``."""
    rows = _read(spark, f"{path}/rows", T.StructType([*schema.fields, T.StructField(WRITE_ID, T.StringType())]))
    return rows.join(committed_writes(spark, path), WRITE_ID).select(*schema.names, VERSION)
