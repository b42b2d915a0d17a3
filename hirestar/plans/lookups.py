"""Selective lookups over the loaded warehouse: the access paths that the
clustered layout (:mod:`hirestar.sources.sinks`) is written for."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar.functions.text import norm_key
from hirestar.plans import views
from hirestar.plans.load import Warehouse


def _match(col: str, value: str) -> F.Column:
    return norm_key(col) == norm_key(F.lit(value))


def filter_jobs(wh: Warehouse, company: str | None = None, city: str | None = None,
                country: str | None = None, role: str | None = None,
                portal: str | None = None, sentiment_label: str | None = None,
                work_type: str | None = None) -> DataFrame:
    """Postings matching every given parameter.  Names ignore case and
    trailing spaces; label and work type match exactly."""
    fact = wh["fact_job"]
    if company is not None:
        fact = fact.join(wh["dim_company"].where(_match("company_name", company))
                         .select("company_id"), "company_id", "left_semi")
    if city is not None or country is not None:
        loc = wh["dim_location"]
        if city is not None:
            loc = loc.where(_match("city", city))
        if country is not None:
            loc = loc.where(_match("country", country))
        fact = fact.join(loc.select("location_id"), "location_id", "left_semi")
    if role is not None:
        fact = fact.join(wh["dim_role"].where(_match("role_name", role)).select("role_id"),
                         "role_id", "left_semi")
    if portal is not None:
        fact = fact.join(wh["dim_portal"].where(_match("portal_name", portal))
                         .select("portal_id"), "portal_id", "left_semi")
    if sentiment_label is not None:
        fact = fact.where(F.col("sentiment_label") == sentiment_label)
    if work_type is not None:
        fact = fact.where(F.col("work_type") == work_type)
    sub = Warehouse(dict(wh.tables, fact_job=fact), wh.counters, wh.last_seq)
    return views.job_details(sub).select(
        "job_id", "job_title", "company_name", "city", "country", "role_name", "salary_min",
        "salary_max", "work_type", "sentiment_label")


def jobs_in_period(wh: Warehouse, start: _dt.date | None = None, end: _dt.date | None = None,
                   year: int | None = None, month: int | None = None) -> DataFrame:
    """Postings whose date lies in [start, end] or in the given year and month."""
    if year is not None and month is not None:
        start = _dt.date(year, month, 1)
        end = (_dt.date(year + (month == 12), month % 12 + 1, 1) - _dt.timedelta(days=1))
    dates = wh["dim_date"].where(F.col("full_date").between(F.lit(start), F.lit(end)))
    return (wh["fact_job"].join(dates.select("date_id", "full_date"), "date_id")
            .join(wh["dim_company"].select("company_id", "company_name"), "company_id", "left")
            .select("job_id", "full_date", "job_title", "company_name"))


def jobs_with_skill(wh: Warehouse, skill: str) -> DataFrame:
    """Postings linked to a skill, with how many links they have to it."""
    skills = wh["dim_skill"].where(_match("skill_name", skill)).select("skill_id")
    links = (wh["job_skill"].join(skills, "skill_id", "left_semi")
             .groupBy("job_id").agg(F.count(F.lit(1)).alias("link_count")))
    return (links.join(wh["fact_job"].select("job_id", "job_title"), "job_id")
            .select("job_id", "job_title", "link_count"))


def jobs_with_phrase(wh: Warehouse, phrase: str) -> DataFrame:
    """Phrase rows equal to ``phrase`` (ignoring case and trailing spaces)."""
    return views.job_key_phrases(wh).where(_match("phrase", phrase))


def entities_of_type(wh: Warehouse, entity_type: str = "Organization") -> DataFrame:
    """Entity mentions of one type (exact) with their posting titles."""
    return (views.job_entities(wh).where(F.col("entity_type") == entity_type)
            .select("entity_id", "job_id", "job_title", "entity_name", "confidence"))


def job_annotations(spark: SparkSession, wh: Warehouse, job_ids: list[int] | DataFrame) -> DataFrame:
    """Skills, phrases and entities of the given postings in one result."""
    ids = (job_ids if isinstance(job_ids, DataFrame)
           else spark.createDataFrame([(int(j),) for j in job_ids], "job_id bigint"))
    ids = ids.select("job_id").distinct()
    skills = (wh["job_skill"].join(ids, "job_id", "left_semi")
              .join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id")
              .select(F.lit("skill").alias("kind"), F.col("job_skill_id").alias("row_id"),
                      "job_id", F.col("skill_name").alias("name"),
                      F.lit(None).cast("string").alias("detail")))
    phrases = (wh["job_phrase"].join(ids, "job_id", "left_semi")
               .select(F.lit("phrase"), "phrase_id", "job_id", "phrase", "source_field"))
    entities = (wh["job_entity"].join(ids, "job_id", "left_semi")
                .select(F.lit("entity"), "entity_id", "job_id", "entity_name", "entity_type"))
    return skills.unionByName(phrases.toDF(*skills.columns)).unionByName(
        entities.toDF(*skills.columns))


def audit_history(wh: Warehouse, table_name: str, start: _dt.datetime,
                  end: _dt.datetime) -> DataFrame:
    """Change-log rows of one table with ``changed_at`` in [start, end)."""
    log = wh["audit_log"]
    return (log.where((F.col("table_name") == table_name)
                      & (F.col("changed_at") >= F.lit(start))
                      & (F.col("changed_at") < F.lit(end)))
            .select("table_name", "operation", "record_id", "details", "changed_at"))


def skill_count(wh: Warehouse) -> DataFrame:
    """Bridge rows per loaded posting, 0 when it has none."""
    per_job = wh["job_skill"].groupBy("job_id").agg(F.count(F.lit(1)).alias("n"))
    return (wh["fact_job"].select("job_id").join(per_job, "job_id", "left")
            .select("job_id", F.coalesce("n", F.lit(0)).cast("int").alias("skill_count")))


def nest_phrases(wh: Warehouse) -> DataFrame:
    """Each posting's phrases as a JSON array text, in phrase-table order."""
    per_job = wh["job_phrase"].groupBy("job_id").agg(F.array_sort(F.collect_list(
        F.struct("phrase_id", F.struct(F.col("phrase").alias("phrase"),
                                       F.col("source_field").alias("source")).alias("o"))))
        .alias("_l"))
    return (wh["fact_job"].select("job_id").join(per_job, "job_id", "left")
            .select("job_id", F.coalesce(F.to_json(F.transform("_l", lambda x: x["o"]),
                                                   {"ignoreNullFields": "false"}),
                                         F.lit("[]")).alias("phrases_json")))


def nest_entities(wh: Warehouse) -> DataFrame:
    """Each posting's entities as a JSON array text, in entity-table order."""
    per_job = wh["job_entity"].groupBy("job_id").agg(F.array_sort(F.collect_list(
        F.struct("entity_id", F.struct(F.col("entity_name").alias("entity"),
                                       F.col("entity_type").alias("type"),
                                       F.col("confidence").cast("double").alias("confidence"))
                 .alias("o")))).alias("_l"))
    return (wh["fact_job"].select("job_id").join(per_job, "job_id", "left")
            .select("job_id", F.coalesce(F.to_json(F.transform("_l", lambda x: x["o"]),
                                                   {"ignoreNullFields": "false"}),
                                         F.lit("[]")).alias("entities_json")))
