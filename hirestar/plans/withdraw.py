"""Take a stretch of the feed back out of a loaded warehouse.

Only postings with a version in the stretch are rebuilt, from their other versions,
and only dimension rows that such a version named are derived again.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar import schemas
from hirestar.functions.text import norm_key
from hirestar.operators.stage import Stager
from hirestar.operators.upsert import DimensionSpec, upsert_dimension
from hirestar.plans.load import (
    BatchResult, Warehouse, apply_batch, assign_log_ids, dimension_inputs, posting_summary,
)

CHILDREN = {"job_skill": "job_skill_id", "job_phrase": "phrase_id", "job_entity": "entity_id"}


def _keyed(rows: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, list[str]]:
    keys = {f"_k{i}": norm_key(c) if spec.normalize else F.col(c) for i, c in enumerate(spec.name_cols)}
    return rows.withColumns(keys), list(keys)


def _derived_again(current: DataFrame, spec: DimensionSpec, gone: DataFrame, left: DataFrame,
                   order: list[str], stage: Stager) -> DataFrame:
    """The dimension with names and attributes from the occurrences ``left``, for the keys
    among those ``gone``.  Ids stay, and so do rows without any occurrence left."""
    (gone, keys), (left, _), (rows, _) = _keyed(gone, spec), _keyed(left, spec), _keyed(current, spec)
    again = left.join(gone.select(*keys).distinct(), keys, "left_semi").drop(*keys)
    fresh, _ = _keyed(upsert_dimension(current.limit(0), again, spec, 0, order, stage)[0], spec)
    values = [*spec.name_cols, *spec.attr_cols]
    fresh = fresh.select(*keys, F.struct(*values).alias("fresh"))
    joined = rows.join(fresh, keys, "left")
    known = F.col("fresh").isNotNull()
    return stage(joined.select(*[F.when(known, F.col("fresh")[c]).otherwise(F.col(c)).alias(c) if c in values else c
                                 for c in current.columns]), "derived-again")


def _own_ids(rows: DataFrame, part: DataFrame, whole: DataFrame, spec: DimensionSpec) -> DataFrame:
    """``rows`` with the ids of ``whole`` in place of those of ``part`` for the same names."""
    (part, keys), (whole, _) = _keyed(part, spec), _keyed(whole, spec)
    ids = part.select(*keys, F.col(spec.id_col)).join(whole.select(*keys, F.col(spec.id_col).alias("_own")), keys)
    return (rows.join(ids.select(spec.id_col, "_own"), spec.id_col, "left")
            .withColumn(spec.id_col, F.col("_own")).select(*rows.columns))


def withdraw_delivery(spark: SparkSession, loaded: BatchResult, postings: DataFrame, replies: list[DataFrame],
                      start: _dt.datetime, end: _dt.datetime, changed_by: str = "loader",
                      changed_at: _dt.datetime | None = None) -> tuple[BatchResult, DataFrame]:
    """Withdraw the versions extracted from ``start`` until before ``end``.

    ``postings`` and the sentiment, phrase and entity ``replies`` are the feeds that were
    loaded.  Returns the load without those versions, and ``job_id, outcome`` for each
    posting that was there: ``removed`` if no version is left, ``restored`` if some are,
    else ``kept``.  Each removed or restored posting writes a row to the change log.
    Withdrawing the same stretch from the result again changes nothing.
    """
    changed_at = changed_at or _dt.datetime.now(_dt.timezone.utc)
    stage = Stager(spark)
    wh = loaded.warehouse
    within = (F.col("extracted_at") >= F.lit(start)) & (F.col("extracted_at") < F.lit(end))
    gone, left = loaded.accepted.where(within), loaded.accepted.where(~within)
    touched = stage(gone.select("job_id").distinct(), "touched")
    if touched.isEmpty():
        return loaded, wh["fact_job"].select("job_id", F.lit("kept").alias("outcome"))
    rest = stage(left.select("job_id", "seq").join(touched, "job_id", "left_semi"), "rest")
    outcomes = stage(touched.join(rest.select("job_id", F.lit("restored").alias("outcome")).distinct(), "job_id", "left")
                     .fillna("removed", ["outcome"]), "outcomes")

    part = apply_batch(spark, Warehouse.empty(spark), postings.join(rest.select("seq"), "seq", "left_semi"), *replies,
                       changed_by, changed_at).warehouse
    tables, counters = dict(wh.tables), dict(wh.counters)
    before, after = dimension_inputs(gone), dimension_inputs(left)
    for name, (spec, occurrences, order) in before.items():
        tables[name] = _derived_again(wh[name], spec, occurrences, after[name][1], order, stage)
    specs = {name: spec for name, (spec, _, _) in before.items()}
    facts = reduce(lambda rows, name: _own_ids(rows, part[name], wh[name], specs[name]),
                   [name for name in specs if name != "dim_skill"], part["fact_job"])
    rebuilt = {"fact_job": facts, "job_phrase": part["job_phrase"], "job_entity": part["job_entity"],
               "job_skill": _own_ids(part["job_skill"], part["dim_skill"], wh["dim_skill"], specs["dim_skill"])}
    for name, rows in rebuilt.items():
        if name in CHILDREN:
            rows = rows.withColumn(CHILDREN[name], F.col(CHILDREN[name]) + counters.get(name, 0))
            counters[name] = counters.get(name, 0) + part.counters.get(name, 0)
        tables[name] = stage(wh[name].join(touched, "job_id", "left_anti").unionByName(rows), f"without-{name}")

    removed = F.col("outcome") == "removed"
    changes = wh["fact_job"].join(outcomes, "job_id").select(
        F.lit(None).cast("bigint").alias("seq"), F.lit(0).alias("_t"), F.lit(0).alias("_pos"),
        F.lit(schemas.AUDIT_TABLE_NAMES["fact_job"]).alias("table_name"),
        F.when(removed, "DELETE").otherwise("UPDATE").alias("operation"), F.col("job_id").alias("record_id"),
        F.concat_ws("", F.when(removed, "Job Deleted: ").otherwise("Job Restored: "), F.substring("job_title", 1, 50))
        .alias("details"))
    log, written = assign_log_ids(changes, counters.get("audit_log", 0), changed_by, changed_at)
    counters["audit_log"] = counters.get("audit_log", 0) + written
    tables["audit_log"] = wh["audit_log"].unionByName(stage(log, "withdrawal-log"))
    report = wh["fact_job"].select("job_id").join(outcomes, "job_id", "left").fillna("kept", ["outcome"])
    return BatchResult(Warehouse(tables, counters, wh.last_seq), left, loaded.rejected, {}), report


def withdrawal_summary(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """The outcome for each posting, and what it shows after the withdrawal."""
    shown = posting_summary(warehouse)
    return report.join(shown, "job_id", "left").select("job_id", "outcome", *[c for c in shown.columns if c != "job_id"])
