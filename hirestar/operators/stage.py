"""Written intermediate tables that cut lineage.

A long load joins the same inputs many times.  Writing a step's result to
Parquet under the cluster's shared checkpoint folder and reading it back keeps
every later plan short, lets a lost executor recompute only from the last
written step, and never holds data in one task or on the driver.  Each
``Stager`` writes into its own new folder.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from hirestar.session import scratch_path


class Stager:
    """Write-and-read-back helper; ``Stager.none()`` passes frames through."""

    def __init__(self, spark: SparkSession | None, root: str | None = None,
                 enabled: bool = True):
        self.spark = spark
        self.enabled = enabled and spark is not None
        self.root = root if (root or not self.enabled) else scratch_path(spark, "stage")
        self.count = 0
        self._lock = threading.Lock()

    @classmethod
    def none(cls) -> "Stager":
        return cls(None, enabled=False)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        if not self.enabled:
            return df
        with self._lock:
            self.count += 1
            path = os.path.join(self.root, f"{self.count:03d}-{name}")
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)
