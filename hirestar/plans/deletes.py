"""Delete requests: remove postings with their links, phrases and entities.

Dimensions are kept.  Each removed posting writes one DELETE change-log row
naming the title it had.  Unknown ids and NULL ids change nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar.plans.load import Warehouse, assign_log_ids
from hirestar import schemas


def apply_deletes(spark: SparkSession, wh: Warehouse, requests: DataFrame,
                  changed_by: str = "loader", changed_at: _dt.datetime | None = None,
                  stage=None) -> tuple[Warehouse, DataFrame]:
    """Returns the warehouse without the requested postings and one report row
    per distinct requested id: whether it existed and how many child rows
    each table lost."""
    changed_at = changed_at or _dt.datetime.now(_dt.timezone.utc)
    stage = stage or (lambda df, name: df)
    ids = stage(requests.where(F.col("job_id").isNotNull()).select("job_id").distinct(),
                "delete-ids")

    def removed(table: str, alias: str) -> DataFrame:
        return (wh[table].join(ids, "job_id", "left_semi").groupBy("job_id")
                .agg(F.count(F.lit(1)).alias(alias)))

    fact = wh["fact_job"]
    gone = fact.join(ids, "job_id", "left_semi")
    report = (ids.join(gone.select("job_id", F.lit(True).alias("existed")), "job_id", "left")
              .join(removed("job_skill", "removed_skill_links"), "job_id", "left")
              .join(removed("job_phrase", "removed_phrases"), "job_id", "left")
              .join(removed("job_entity", "removed_entities"), "job_id", "left")
              .select("job_id", F.coalesce("existed", F.lit(False)).alias("existed"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("removed_skill_links", "removed_phrases", "removed_entities")]))
    report = stage(report, "delete-report")
    rows = gone.select(F.lit(None).cast("bigint").alias("seq"), F.lit(0).alias("_t"),
                       F.lit(0).alias("_pos"),
                       F.lit(schemas.AUDIT_TABLE_NAMES["fact_job"]).alias("table_name"),
                       F.lit("DELETE").alias("operation"), F.col("job_id").alias("record_id"),
                       F.concat_ws("", F.lit("Job Deleted: "), F.substring("job_title", 1, 50))
                       .alias("details"))
    audit, n = assign_log_ids(rows, wh.counters.get("audit_log", 0), changed_by, changed_at)
    counters = dict(wh.counters)
    counters["audit_log"] = counters.get("audit_log", 0) + n
    tables = dict(wh.tables)
    for name in ("fact_job", "job_skill", "job_phrase", "job_entity"):
        tables[name] = stage(wh[name].join(ids, "job_id", "left_anti"), f"after-delete-{name}")
    tables["audit_log"] = wh["audit_log"].unionByName(stage(audit, "delete-audit"))
    return Warehouse(tables, counters, wh.last_seq), report


def classify_changes(before: DataFrame, after: DataFrame, key: str = "job_id") -> DataFrame:
    """INSERT (only after), DELETE (only before) or UPDATE (both) per key;
    values are not compared."""
    b = before.select(key).withColumn("_b", F.lit(True))
    a = after.select(key).withColumn("_a", F.lit(True))
    return (b.join(a, key, "full")
            .select(key, F.when(F.col("_b").isNull(), "INSERT")
                    .when(F.col("_a").isNull(), "DELETE").otherwise("UPDATE").alias("operation")))
