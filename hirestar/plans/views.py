"""Reporting views over the loaded warehouse.

Aggregations run on the fact's foreign keys first and join the dimension
names afterwards, so a shuffle carries ids and measures, not long text.
Averages are over non-NULL values and returned as double; ``job_count``
counts every posting, NULL measures included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.operators.keys import ordered_row_number
from hirestar.plans.load import Warehouse


def _avg(col: str) -> F.Column:
    return F.avg(F.col(col).cast("double"))


def job_details(wh: Warehouse) -> DataFrame:
    """Every posting with its company, location, role, portal and date joined in."""
    return (wh["fact_job"]
            .join(wh["dim_company"], "company_id", "left")
            .join(wh["dim_location"], "location_id", "left")
            .join(wh["dim_role"], "role_id", "left")
            .join(wh["dim_portal"], "portal_id", "left")
            .join(wh["dim_date"], "date_id", "left")
            .select("job_id", "job_title", "company_name", "company_size", "city", "country",
                    "role_name", "portal_name", "full_date", "experience", "qualifications",
                    "salary_min", "salary_max", "work_type", "preference", "benefits",
                    "responsibilities", "sentiment_score", "sentiment_label"))


def linked_skills(wh: Warehouse) -> DataFrame:
    """Bridge rows of loaded postings with the stored skill names."""
    return (wh["job_skill"].join(wh["fact_job"].select("job_id"), "job_id", "left_semi")
            .join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id"))


def job_with_skills(wh: Warehouse) -> DataFrame:
    """Postings with their skills as one sorted ``', '``-joined list and a count."""
    links = linked_skills(wh)
    per_job = links.groupBy("job_id").agg(
        F.array_sort(F.collect_list(F.struct(F.lower("skill_name").alias("l"),
                                             F.col("skill_name").alias("n")))).alias("_s"),
        F.count(F.lit(1)).alias("skill_count"))
    return (per_job.join(wh["fact_job"].select("job_id", "job_title"), "job_id")
            .select("job_id", "job_title",
                    F.array_join(F.transform("_s", lambda x: x["n"]), ", ").alias("skills_list"),
                    "skill_count"))


def skill_demand(wh: Warehouse) -> DataFrame:
    """Skills ranked by bridge rows (a skill listed twice counts twice)."""
    # One row per skill; the ranking is numbered in parallel when the
    # skills outgrow one task.
    ranked = ordered_row_number(skill_counts(wh), skill_demand_order(), "demand_rank")
    return ranked.select("skill_id", "skill_name", "job_count", "demand_rank")


def skill_demand_order() -> list[F.Column]:
    """Most bridge rows first; the skill key breaks ties."""
    return [F.desc("job_count"), F.asc("skill_id")]


def skill_counts(wh: Warehouse) -> DataFrame:
    """Bridge rows per named skill: ``skill_id, skill_name, job_count``."""
    counts = wh["job_skill"].groupBy("skill_id").agg(F.count(F.lit(1)).alias("job_count"))
    return counts.join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id")


def _salary_measures() -> list[F.Column]:
    return [_avg("salary_min").alias("avg_salary_min"), _avg("salary_max").alias("avg_salary_max"),
            F.min("salary_min").alias("min_salary"), F.max("salary_max").alias("max_salary"),
            F.count(F.lit(1)).alias("job_count")]


def salary_by_role(wh: Warehouse) -> DataFrame:
    """Salary bounds per role."""
    agg = wh["fact_job"].groupBy("role_id").agg(*_salary_measures())
    return agg.join(wh["dim_role"], "role_id").select(
        "role_id", "role_name", "avg_salary_min", "avg_salary_max", "min_salary", "max_salary",
        "job_count")


def salary_by_location(wh: Warehouse) -> DataFrame:
    """Salary bounds per location."""
    agg = wh["fact_job"].groupBy("location_id").agg(*_salary_measures())
    return agg.join(wh["dim_location"], "location_id").select(
        "location_id", "city", "country", "avg_salary_min", "avg_salary_max", "min_salary",
        "max_salary", "job_count")


def _sentiment_measures() -> list[F.Column]:
    label = F.col("sentiment_label")
    return [_avg("sentiment_score").alias("avg_sentiment_score"),
            F.count(F.when(label == "Positive", 1)).alias("positive_count"),
            F.count(F.when(label == "Neutral", 1)).alias("neutral_count"),
            F.count(F.when(label == "Negative", 1)).alias("negative_count"),
            F.count(F.lit(1)).alias("job_count")]


def sentiment_by_company(wh: Warehouse) -> DataFrame:
    """Sentiment per company; a NULL label counts only in ``job_count``."""
    agg = wh["fact_job"].groupBy("company_id").agg(*_sentiment_measures())
    return agg.join(wh["dim_company"].select("company_id", "company_name"), "company_id").select(
        "company_id", "company_name", "avg_sentiment_score", "positive_count", "neutral_count",
        "negative_count", "job_count")


def sentiment_by_role(wh: Warehouse) -> DataFrame:
    """Sentiment per role."""
    agg = wh["fact_job"].groupBy("role_id").agg(*_sentiment_measures())
    return agg.join(wh["dim_role"], "role_id").select(
        "role_id", "role_name", "avg_sentiment_score", "positive_count", "neutral_count",
        "negative_count", "job_count")


def jobs_by_location(wh: Warehouse) -> DataFrame:
    """Postings per location with its coordinates."""
    agg = wh["fact_job"].groupBy("location_id").agg(F.count(F.lit(1)).alias("job_count"))
    return agg.join(wh["dim_location"], "location_id").select(
        "location_id", "city", "country", "latitude", "longitude", "job_count")


def jobs_by_portal(wh: Warehouse) -> DataFrame:
    """Postings and average salary bounds per portal."""
    agg = wh["fact_job"].groupBy("portal_id").agg(
        F.count(F.lit(1)).alias("job_count"), _avg("salary_min").alias("avg_salary_min"),
        _avg("salary_max").alias("avg_salary_max"))
    return agg.join(wh["dim_portal"], "portal_id").select(
        "portal_id", "portal_name", "job_count", "avg_salary_min", "avg_salary_max")


def posting_trend(wh: Warehouse) -> DataFrame:
    """Postings per posting date; no gap filling, NULL dates left out."""
    agg = (wh["fact_job"].where(F.col("date_id").isNotNull())
           .groupBy("date_id").agg(F.count(F.lit(1)).alias("job_count")))
    return agg.join(wh["dim_date"], "date_id").select(
        "date_id", "full_date", "year", "month", "day_of_week",
        F.month("full_date").cast("int").alias("month_number"), "job_count")


def job_key_phrases(wh: Warehouse) -> DataFrame:
    """Phrase rows of loaded postings with the posting title."""
    return (wh["job_phrase"].join(wh["fact_job"].select("job_id", "job_title"), "job_id")
            .select("phrase_id", "job_id", "job_title", "phrase", "source_field"))


def job_entities(wh: Warehouse) -> DataFrame:
    """Entity rows of loaded postings with the posting title."""
    return (wh["job_entity"].join(wh["fact_job"].select("job_id", "job_title"), "job_id")
            .select("entity_id", "job_id", "job_title", "entity_name", "entity_type",
                    "confidence"))


VIEWS = {
    "vw_JobDetails": job_details, "vw_JobWithSkills": job_with_skills,
    "vw_SkillDemand": skill_demand, "vw_SalaryByRole": salary_by_role,
    "vw_SalaryByLocation": salary_by_location, "vw_SentimentByCompany": sentiment_by_company,
    "vw_SentimentByRole": sentiment_by_role, "vw_JobsByLocation": jobs_by_location,
    "vw_JobsByPortal": jobs_by_portal, "vw_JobPostingTrend": posting_trend,
    "vw_JobKeyPhrases": job_key_phrases, "vw_JobEntities": job_entities,
}
