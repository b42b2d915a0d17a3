"""Writers that lay tables out for selective reads.

* The fact is written partitioned by posting month (a date-range lookup
  prunes whole folders) and, inside each month, range-partitioned and sorted
  by ``job_id`` so that Parquet min/max statistics and a bloom filter on
  ``job_id`` let a lookup of a few ids skip almost every row group.
* The change log is partitioned by the date of ``changed_at``.

The folder must be new: writers never replace existing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar import schemas

ROWS_PER_FILE = 1_000_000


def write_fact_clustered(fact: DataFrame, dim_date: DataFrame, path: str,
                         files_per_month: int | None = None) -> None:
    """Write the fact partitioned by posting month and sorted by job_id."""
    dated = (fact.join(dim_date.select("date_id", "full_date"), "date_id", "left")
             .withColumn("posting_month", F.coalesce(F.date_format("full_date", "yyyy-MM"),
                                                     F.lit("none")))
             .drop("full_date"))
    n = files_per_month or max(1, int(fact.rdd.getNumPartitions()))
    (dated.repartitionByRange(n, "posting_month", "job_id")
     .sortWithinPartitions("posting_month", "job_id")
     .write.mode("errorifexists")
     .option("parquet.bloom.filter.enabled#job_id", "true")
     .option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy("posting_month")
     .parquet(path))


def write_audit_partitioned(audit: DataFrame, path: str) -> None:
    """Write the change log partitioned by the UTC date of ``changed_at``."""
    (audit.withColumn("change_date", F.to_date("changed_at"))
     .repartitionByRange(F.col("change_date"), F.col("log_id")).sortWithinPartitions("log_id")
     .write.mode("errorifexists").partitionBy("change_date").parquet(path))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(list(schemas.FACT_JOB.fields) + [StructField("posting_month",
                                                                     StringType())])
    return spark.read.schema(schema).parquet(path)
