"""The service's parquet tables, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("users", "movies", "ratings", "feed_lines", "user_updates")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table lazily; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def append_new_rows(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` are not in the parquet table at
    ``path`` yet (the table is created by the first call), so loading the
    same input again adds nothing."""
    spark = df.sparkSession
    try:
        existing = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
    except Exception as exc:  # first load into a new table
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        existing = None
    fresh = df if existing is None else df.join(existing, keys, "left_anti")
    fresh.write.mode("append").parquet(path)
