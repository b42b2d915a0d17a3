"""Trend, mix and co-occurrence reports over the loaded warehouse.

Per-skill and per-role counts are aggregated on ids (with partial, map-side
aggregation) before names are joined.  Skill pairs are generated per posting
from its distinct skills only, which is bounded by one posting's skill list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from hirestar.plans.load import Warehouse


def _links_with_dates(wh: Warehouse) -> DataFrame:
    return (wh["job_skill"].join(wh["fact_job"].where(F.col("date_id").isNotNull())
                                 .select("job_id", "date_id", "location_id"), "job_id")
            .join(wh["dim_date"].select("date_id", "full_date"), "date_id")
            .withColumns({"year": F.year("full_date").cast("int"),
                          "month_number": F.month("full_date").cast("int")}))


def skill_demand_by_country_month(wh: Warehouse) -> DataFrame:
    """Skill links per (stored country, year, month of posting date, skill)."""
    links = _links_with_dates(wh).join(wh["dim_location"].select("location_id", "country"),
                                       "location_id")
    agg = links.groupBy("country", "year", "month_number", "skill_id").agg(
        F.count(F.lit(1)).alias("job_count"))
    return agg.join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id").select(
        "country", "year", "month_number", "skill_id", "skill_name", "job_count")


def salary_by_skill(wh: Warehouse) -> DataFrame:
    """Distinct postings per skill and their average salary bounds."""
    pairs = wh["job_skill"].select("job_id", "skill_id").distinct()
    agg = (pairs.join(wh["fact_job"].select("job_id", "salary_min", "salary_max"), "job_id")
           .groupBy("skill_id").agg(
               F.count(F.lit(1)).alias("job_count"),
               F.avg(F.col("salary_min").cast("double")).alias("avg_salary_min"),
               F.avg(F.col("salary_max").cast("double")).alias("avg_salary_max")))
    return agg.join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id").select(
        "skill_id", "skill_name", "job_count", "avg_salary_min", "avg_salary_max")


def role_top_skills(wh: Warehouse, k: int = 5) -> DataFrame:
    """The ``k`` most linked skills of every role (ties by skill id)."""
    counts = (wh["job_skill"].join(wh["fact_job"].select("job_id", "role_id"), "job_id")
              .groupBy("role_id", "skill_id").agg(F.count(F.lit(1)).alias("job_count")))
    # The window runs over (role, skill) counts, one row per pair.
    rank = F.row_number().over(Window.partitionBy("role_id")
                               .orderBy(F.desc("job_count"), "skill_id"))
    top = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return (top.join(wh["dim_role"], "role_id")
            .join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id")
            .select("role_id", "role_name", "rank", "skill_id", "skill_name", "job_count"))


def sentiment_trend_monthly(wh: Warehouse) -> DataFrame:
    """Postings and sentiment per (year, month) of the posting date."""
    label = F.col("sentiment_label")
    return (wh["fact_job"].join(wh["dim_date"].select("date_id", "full_date"), "date_id")
            .groupBy(F.year("full_date").cast("int").alias("year"),
                     F.month("full_date").cast("int").alias("month_number"))
            .agg(F.count(F.lit(1)).alias("job_count"),
                 F.avg(F.col("sentiment_score").cast("double")).alias("avg_sentiment_score"),
                 F.count(F.when(label == "Positive", 1)).alias("positive_count"),
                 F.count(F.when(label == "Neutral", 1)).alias("neutral_count"),
                 F.count(F.when(label == "Negative", 1)).alias("negative_count")))


def skill_trend_growth(wh: Warehouse) -> DataFrame:
    """Monthly links per skill and the change from the previous calendar month."""
    monthly = (_links_with_dates(wh).groupBy("skill_id", "year", "month_number")
               .agg(F.count(F.lit(1)).alias("job_count"))
               .withColumn("_m", F.col("year") * 12 + F.col("month_number") - 1))
    prev = monthly.select("skill_id", (F.col("_m") + 1).alias("_m"),
                          F.col("job_count").alias("_prev"))
    return (monthly.join(prev, ["skill_id", "_m"], "left")
            .select("skill_id", "year", "month_number", "job_count",
                    F.coalesce("_prev", F.lit(0)).cast("bigint").alias("prev_count"),
                    F.when(F.col("_prev") > 0,
                           (F.col("job_count") - F.col("_prev")) / F.col("_prev"))
                    .cast("double").alias("growth")))


def company_hiring_profile(wh: Warehouse) -> DataFrame:
    """Per company: postings, distinct roles and countries, main role, pay."""
    fact = wh["fact_job"].join(wh["dim_location"].select("location_id", "country"),
                               "location_id")
    per_role = fact.groupBy("company_id", "role_id").agg(F.count(F.lit(1)).alias("n"))
    top_role = (per_role.groupBy("company_id")
                .agg(F.max(F.struct(F.col("n"), (-F.col("role_id")).alias("neg"))).alias("_t"))
                .select("company_id", (-F.col("_t.neg")).alias("top_role_id")))
    agg = fact.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count_distinct("role_id").alias("role_count"),
        F.count_distinct("country").alias("country_count"),
        F.avg(F.col("salary_max").cast("double")).alias("avg_salary_max"))
    return (agg.join(top_role, "company_id")
            .join(wh["dim_role"].select(F.col("role_id").alias("top_role_id"),
                                        F.col("role_name").alias("top_role_name")), "top_role_id")
            .join(wh["dim_company"].select("company_id", "company_name"), "company_id")
            .select("company_id", "company_name", "job_count", "role_count", "country_count",
                    "top_role_name", "avg_salary_max"))


def skill_pair_counts(wh: Warehouse, min_postings: int = 1) -> DataFrame:
    """``(skill_a_id < skill_b_id, job_count)`` over postings linking both."""
    per_job = (wh["job_skill"].join(wh["fact_job"].select("job_id"), "job_id", "left_semi")
               .groupBy("job_id").agg(F.array_sort(F.collect_set("skill_id")).alias("s")))
    # Pairs come from one posting's own distinct skills: i < j over its sorted list.
    pairs = per_job.select(F.explode(F.flatten(F.transform(
        "s", lambda a, i: F.transform(F.slice("s", i + 2, F.size("s")),
                                      lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("skill_a_id"), F.col("p.b").alias("skill_b_id"))
            .agg(F.count(F.lit(1)).alias("job_count"))
            .where(F.col("job_count") >= min_postings))


def skill_pairs(wh: Warehouse, k: int = 20) -> DataFrame:
    """The ``k`` skill pairs most often requested together."""
    top = skill_pair_counts(wh).orderBy(F.desc("job_count"), "skill_a_id", "skill_b_id").limit(k)
    names = wh["dim_skill"].select("skill_id", "skill_name")
    order = Window.orderBy(F.desc("job_count"), "skill_a_id", "skill_b_id")
    return (top.join(names.toDF("skill_a_id", "skill_a_name"), "skill_a_id")
            .join(names.toDF("skill_b_id", "skill_b_name"), "skill_b_id")
            .select(F.row_number().over(order).cast("int").alias("position"), "skill_a_id",
                    "skill_b_id", "skill_a_name", "skill_b_name", "job_count"))
