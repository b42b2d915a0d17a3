"""Prose answers to job-market questions, grounded in warehouse reports.

A question is routed by its words to one report (the chat front end's
sample questions map onto these), the report runs as a Spark query, and its
top rows are phrased as one sentence inside the same query.  A role, city,
region or country that the question names narrows the report to its postings.  Nothing is
generated beyond what the rows say.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window, functions as F

from hirestar.plans import reports
from hirestar.plans.load import Warehouse
from hirestar.plans.places import Named, names_in, narrowed


def _fmt_int(col: str) -> F.Column:
    return F.format_number(F.col(col).cast("double"), 0)


def _route(question: str):
    q = question.lower()
    if re.search(r"\b(pay|paid|paying|salar\w*|earn\w*)\b", q):
        if re.search(r"\b(most|highest|top|best)\b", q):
            return "top_paying_roles"
        return "avg_salary_by_role"
    if re.search(r"\bcompan\w*|\bemployer\w*", q):
        return "top_companies"
    if re.search(r"\bcountr\w*|\bwhere\b", q):
        return "jobs_by_country"
    if re.search(r"\bskill\w*|\bdemand\w*", q):
        return "top_skills"
    return "warehouse_stats"


#: What follows one of these words is a place, unless it is one of the others.
PLACE = re.compile(r"\b(?:in|near|from|within|at) (?:the )?([^\W\d_][\w'.-]*\w)")
NO_PLACES = set("""all any average companies company demand each every general high home it least most order
                   our particular short terms that these this those total what which your""".split())


def _unknown_place(question: str, named: Named) -> str | None:
    """A place that the question asks for and no posting names."""
    if named.places:
        return None
    for found in PLACE.finditer(named.rest):
        if found[1] not in NO_PLACES:
            start, end = found.span(1)
            if len(question) != len(named.rest):
                return found[1]
            capitals = re.match(r"(?: [A-Z][\w'.-]*\w)*", question[end:]) if question[start].isupper() else None
            return question[start:end] + (capitals[0] if capitals else "")
    return None


def answer_question(wh: Warehouse, question: str, city_regions: DataFrame, k: int = 10) -> DataFrame:
    """One row: ``question, source, answer``."""
    source, scope = _route(question), ""
    named = names_in(wh, city_regions, question)
    unknown = _unknown_place(question, named)
    if unknown:
        return wh["fact_job"].sparkSession.range(1).select(
            F.lit(question).alias("question"), F.lit(source).alias("source"),
            F.lit(f"No posting names the place {unknown}.").alias("answer"))
    if named.roles or named.places:
        wh = narrowed(wh, city_regions, named)
        roles, places = (", ".join(named.spelled[n] for n in sorted(names)) for names in (named.roles, named.places))
        scope = " ".join(filter(None, ("For", roles or "postings", places and f"in {places}"))) + ": "
    if source == "warehouse_stats" and scope:
        return wh["fact_job"].agg(F.count("job_id").alias("n")).select(
            F.lit(question).alias("question"), F.lit(source).alias("source"),
            F.concat(F.lit(scope), _fmt_int("n"), F.lit(" postings.")).alias("answer"))
    if source == "top_skills":
        rows = reports.top_skills(wh, k).orderBy("demand_rank")
        item = F.concat(F.col("skill_name"), F.lit(" ("), _fmt_int("job_count"), F.lit(" links)"))
        prefix, order = "The most in-demand skills are ", "demand_rank"
    elif source == "top_paying_roles":
        rows = reports.top_paying_roles(wh, k)
        item = F.concat(F.col("role_name"), F.lit(" (average upper bound $"),
                        _fmt_int("avg_salary_max"), F.lit(")"))
        prefix, order = "The best-paying roles are ", "position"
    elif source == "avg_salary_by_role":
        rows = reports.avg_salary_by_role(wh, k).withColumn(
            "position", F.row_number().over(Window.orderBy("role_name")))
        item = F.concat(F.col("role_name"), F.lit(": $"), _fmt_int("avg_salary_min"),
                        F.lit(" to $"), _fmt_int("avg_salary_max"))
        prefix, order = "Average salary ranges by role: ", "position"
    elif source == "top_companies":
        rows = reports.top_companies(wh, k)
        item = F.concat(F.col("company_name"), F.lit(" ("), _fmt_int("job_count"),
                        F.lit(" postings)"))
        prefix, order = "The companies posting the most jobs are ", "position"
    elif source == "jobs_by_country":
        rows = reports.jobs_by_country(wh, k)
        item = F.concat(F.col("country"), F.lit(" ("), _fmt_int("job_count"), F.lit(")"))
        prefix, order = "Postings by country: ", "position"
    else:
        stats = reports.warehouse_stats(wh)
        return stats.select(
            F.lit(question).alias("question"), F.lit(source).alias("source"),
            F.concat(F.lit("The warehouse holds "), _fmt_int("total_jobs"),
                     F.lit(" postings from "), _fmt_int("total_companies"),
                     F.lit(" companies in "), _fmt_int("total_locations"),
                     F.lit(" locations, asking for "), _fmt_int("total_skills"),
                     F.lit(" distinct skills.")).alias("answer"))
    listed = rows.agg(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"),
                                                           item.alias("t")))).alias("_l"))
    return listed.select(
        F.lit(question).alias("question"), F.lit(source).alias("source"),
        F.when(F.size("_l") == 0, F.lit("No postings match this question."))
        .otherwise(F.concat(F.lit(scope + prefix), F.array_join(F.transform("_l", lambda x: x["t"]), ", "),
                            F.lit("."))).alias("answer"))
