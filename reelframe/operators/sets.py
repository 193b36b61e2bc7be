"""Bag union of differently shaped inputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tagged(parts: Mapping[str, DataFrame]) -> DataFrame:
    """Union of (key, value) DataFrames, each row marked with its part's tag.

    Values are cast to text so parts of different value types line up.
    """
    tagged = [df.select(F.col("key").cast("string").alias("key"),
                        F.col("value").cast("string").alias("value"),
                        F.lit(tag).alias("tag"))
              for tag, df in parts.items()]
    return reduce(DataFrame.unionByName, tagged)
