"""Read the raw feeds with declared schemas.

Each table lives at ``<base>/<name>.parquet``.  Reads are lazy, so filters and
column selections of later steps reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hirestar import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table by name with its declared schema."""
    return spark.read.schema(schemas.RAW[name]).parquet(os.path.join(base, f"{name}.parquet"))


class Feeds:
    """The raw inputs of one load, read on first use."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.RAW:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]
