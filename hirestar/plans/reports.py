"""Answers to the chat front end's questions and other reports.

Every limited result is an ordered top-k (``orderBy(...).limit(k)``), which
Spark plans as a distributed top-k: each task keeps at most ``k`` rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hirestar.functions.text import norm_key
from hirestar.operators.keys import ordered_row_number
from hirestar.plans import views
from hirestar.plans.load import Warehouse
from hirestar.plans.replies import latest_payload, latest_sentiment


def load_summary(wh: Warehouse) -> DataFrame:
    """Row counts of the fact, bridge, phrase and entity tables."""
    parts = [("Jobs", "fact_job"), ("Skills", "job_skill"), ("Key Phrases", "job_phrase"),
             ("Entities", "job_entity")]
    out = None
    for label, table in parts:
        row = wh[table].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


def warehouse_stats(wh: Warehouse) -> DataFrame:
    """One row: postings, companies, skills (dimension rows) and locations."""
    def n(table: str, alias: str) -> DataFrame:
        return wh[table].agg(F.count(F.lit(1)).alias(alias)).withColumn("_one", F.lit(1))
    return (n("fact_job", "total_jobs").join(n("dim_company", "total_companies"), "_one")
            .join(n("dim_skill", "total_skills"), "_one")
            .join(n("dim_location", "total_locations"), "_one").drop("_one"))


def roles_by_salary(wh: Warehouse) -> DataFrame:
    """All roles' salary summaries, highest average upper salary first."""
    roles = views.salary_by_role(wh)
    ranked = ordered_row_number(roles, role_salary_order(), "position")
    return ranked.select("position", *roles.columns)


def role_salary_order() -> list[F.Column]:
    """Highest average upper salary first, roles without one last; the role
    key breaks ties."""
    return [F.desc_nulls_last("avg_salary_max"), F.asc("role_id")]


def _top_k(df: DataFrame, order: list, k: int, col: str) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k in ``col``.

    Each partition keeps its own first ``k`` before the final sort, so only
    ``k`` rows per partition are shuffled.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_skills(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` most demanded skills."""
    return (_top_k(views.skill_counts(wh), views.skill_demand_order(), k, "demand_rank")
            .select("demand_rank", "skill_id", "skill_name", "job_count"))


def avg_salary_by_role(wh: Warehouse, k: int = 10) -> DataFrame:
    """Average salary bounds of the first ``k`` roles by name (code point order)."""
    return (views.salary_by_role(wh).orderBy("role_name", "role_id").limit(k)
            .select("role_name", "avg_salary_min", "avg_salary_max"))


def top_companies(wh: Warehouse, k: int = 10) -> DataFrame:
    """The ``k`` companies with the most postings."""
    top = views.sentiment_by_company(wh).orderBy(F.desc("job_count"), "company_id").limit(k)
    order = Window.orderBy(F.desc("job_count"), "company_id")
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "company_id", "company_name", "job_count")


def jobs_by_country(wh: Warehouse, k: int = 10) -> DataFrame:
    """Posting counts rolled up from locations to the stored country text."""
    per_country = (views.jobs_by_location(wh).groupBy("country")
                   .agg(F.sum("job_count").cast("bigint").alias("job_count")))
    top = per_country.orderBy(F.desc("job_count"), "country").limit(k)
    order = Window.orderBy(F.desc("job_count"), "country")
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "country", "job_count")


def top_paying_roles(wh: Warehouse, k: int = 10) -> DataFrame:
    """The first ``k`` rows of :func:`roles_by_salary`."""
    return (_top_k(views.salary_by_role(wh), role_salary_order(), k, "position")
            .select("position", "role_id", "role_name", "avg_salary_max"))


def skills_for_role_location(wh: Warehouse, role: str = "Data Engineer",
                             country: str = "United States", city: str | None = None,
                             k: int = 10) -> DataFrame:
    """Skill demand among postings of one role in one country (and city)."""
    roles = wh["dim_role"].where(norm_key("role_name") == norm_key(F.lit(role)))
    places = wh["dim_location"].where(norm_key("country") == norm_key(F.lit(country)))
    if city is not None:
        places = places.where(norm_key("city") == norm_key(F.lit(city)))
    jobs = (wh["fact_job"].join(roles.select("role_id"), "role_id", "left_semi")
            .join(places.select("location_id"), "location_id", "left_semi").select("job_id"))
    counts = (wh["job_skill"].join(jobs, "job_id", "left_semi")
              .groupBy("skill_id").agg(F.count(F.lit(1)).alias("job_count")))
    top = counts.orderBy(F.desc("job_count"), "skill_id").limit(k)
    order = Window.orderBy(F.desc("job_count"), "skill_id")
    return (top.join(wh["dim_skill"].select("skill_id", "skill_name"), "skill_id")
            .select(F.row_number().over(order).cast("int").alias("position"),
                    "skill_id", "skill_name", "job_count"))


def register_views(spark: SparkSession, wh: Warehouse) -> list[str]:
    """Register the warehouse tables and views as temporary views."""
    names = []
    for name, df in wh.tables.items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, build in views.VIEWS.items():
        build(wh).createOrReplaceTempView(name)
        names.append(name)
    return names


def sql_over_views(spark: SparkSession, wh: Warehouse, query: str,
                   args: dict | None = None, k: int = 10) -> DataFrame:
    """Run a user's (or a language model's) Spark SQL over the warehouse,
    returning at most ``k`` rows.  Only a single SELECT (or WITH) is accepted."""
    text = query.strip().rstrip(";").strip()
    head = text.split(None, 1)[0].lower() if text else ""
    if head not in ("select", "with") or ";" in text:
        raise ValueError("only a single SELECT statement is accepted")
    register_views(spark, wh)
    return spark.sql(text, args=args or None).limit(k)


def preview_enrichment(sentiment_results: DataFrame, phrase_results: DataFrame,
                       entity_results: DataFrame) -> DataFrame:
    """Five sentiment scores, ten key phrases and ten entities, first by
    (job_id, seq, position), from each version's latest reply."""
    from hirestar.plans.feed import unnest_entities, unnest_phrases

    s = (latest_sentiment(sentiment_results).orderBy("job_id", "seq").limit(5)
         .select(F.lit("sentiment").alias("section"), "job_id", "seq",
                 F.lit(None).cast("int").alias("position"), F.col("service_label").alias("value"),
                 F.lit(None).cast("string").alias("detail"),
                 F.greatest("positive", "neutral", "negative").alias("score")))
    latest_p = latest_payload(phrase_results).withColumn("received_at", F.lit(None).cast("timestamp"))
    latest_e = latest_payload(entity_results).withColumn("received_at", F.lit(None).cast("timestamp"))
    p = (unnest_phrases(latest_p).orderBy("job_id", "seq", "position").limit(10)
         .select(F.lit("phrase").alias("section"), "job_id", "seq", "position",
                 F.col("phrase").alias("value"), F.col("source_field").alias("detail"),
                 F.lit(None).cast("double").alias("score")))
    e = (unnest_entities(latest_e).orderBy("job_id", "seq", "position").limit(10)
         .select(F.lit("entity").alias("section"), "job_id", "seq", "position",
                 F.col("entity_name").alias("value"), F.col("entity_type").alias("detail"),
                 F.col("confidence").cast("double").alias("score")))
    return s.unionByName(p).unionByName(e)


def audit_window(changed_at: _dt.datetime) -> tuple[_dt.datetime, _dt.datetime]:
    """The UTC day holding ``changed_at`` as a half-open range."""
    day = changed_at.astimezone(_dt.timezone.utc)  # Spark returns local times without a zone
    start = _dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc)
    return start, start + _dt.timedelta(days=1)
