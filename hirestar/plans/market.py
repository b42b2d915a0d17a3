"""The job market over the loaded warehouse: sectors, pay that can't be right, and a
cube for dashboards.

Medians are exact.  Equal salaries are counted before they meet, so a role or sector
with most of all postings costs as many rows as it has different salaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hirestar.functions.payloads import is_valid
from hirestar.plans.load import Warehouse

#: Attributes of the cube, in the order in which ``grouped_by`` names them.
CUBE_ATTRIBUTES = ["role_id", "country", "work_type", "month"]


def _median(value: str, count: str) -> Column:
    return F.percentile(F.col(value), F.lit(0.5), F.col(count))


def suspect_salaries(wh: Warehouse, factor: int = 20) -> DataFrame:
    """Postings whose upper salary is over ``factor`` times the median of their role, or
    below a ``factor``-th of it: ``job_id, role_name, salary_max, role_median``.

    Suspect salaries count in the median.  The bounds are compared in decimals, so a
    salary of exactly ``factor`` times the median is not suspect.
    """
    paid = wh["fact_job"].where(F.col("salary_max").isNotNull()).select("job_id", "role_id", "salary_max")
    medians = (paid.groupBy("role_id", "salary_max").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("role_id").agg(_median("salary_max", "n").alias("role_median")))
    middle = F.col("role_median").cast("decimal(21,3)")  # halfway between two amounts in cents
    suspect = (F.col("salary_max") > middle * factor) | (F.col("salary_max") * factor < middle)
    return (paid.join(medians, "role_id").where(suspect).join(wh["dim_role"], "role_id")
            .select("job_id", "role_name", "salary_max", "role_median"))


def profile_text(profile: str, key: str) -> Column:
    """The string under ``key`` of a JSON object; NULL if the text as a whole isn't
    valid JSON or an object, or the value isn't a string."""
    # As an array's only element, so that text after the object makes it invalid.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col(profile), F.lit("]")))
    value = F.try_variant_get(parsed, f"$[0].{key}", "variant")
    return F.when(is_valid(profile) & (F.schema_of_variant(value) == "STRING"),
                  F.try_variant_get(parsed, f"$[0].{key}", "string"))


def sector_hiring(wh: Warehouse) -> DataFrame:
    """Companies with postings, their postings and median upper salary per business
    sector: ``sector, company_count, job_count, median_salary_max``.  Companies whose
    profile names no sector share a row with a NULL sector."""
    pay = wh["fact_job"].groupBy("company_id", "salary_max").agg(F.count(F.lit(1)).alias("n"))
    sectors = wh["dim_company"].select("company_id", profile_text("company_profile", "Sector").alias("sector"))
    hiring = pay.join(sectors, "company_id")
    companies = hiring.select("sector", "company_id").distinct().groupBy("sector").agg(
        F.count(F.lit(1)).alias("company_count"))
    postings = (hiring.groupBy("sector", "salary_max").agg(F.sum("n").alias("n"))
                .groupBy("sector").agg(F.sum("n").alias("job_count"),
                                       _median("salary_max", "n").alias("median_salary_max")))
    return (companies.join(postings.withColumnRenamed("sector", "_s"), F.col("sector").eqNullSafe(F.col("_s")))
            .select("sector", "company_count", "job_count", "median_salary_max"))


def market_cube(wh: Warehouse) -> DataFrame:
    """Postings, hiring companies and median upper salary for every combination of role,
    country, work type and month, with all subtotals.

    ``grouped_by`` names the attributes of a row's grouping, joined by commas; those
    outside it are NULL, as are missing values within it.
    """
    cells = (wh["fact_job"].join(wh["dim_location"].select("location_id", "country"), "location_id", "left")
             .join(wh["dim_date"].select("date_id", F.trunc("full_date", "month").alias("month")), "date_id", "left")
             .groupBy(*CUBE_ATTRIBUTES, "company_id", "salary_max").agg(F.count(F.lit(1)).alias("n")))
    cube = cells.cube(*CUBE_ATTRIBUTES).agg(
        F.grouping_id().alias("left_out"), F.sum("n").alias("job_count"),
        F.count_distinct("company_id").alias("company_count"), _median("salary_max", "n").alias("median_salary_max"))
    last = len(CUBE_ATTRIBUTES) - 1
    named = [F.when(F.col("left_out").bitwiseAND(1 << (last - i)) == 0, name) for i, name in enumerate(CUBE_ATTRIBUTES)]
    return (cube.join(wh["dim_role"], "role_id", "left")
            .select(F.concat_ws(",", *named).alias("grouped_by"), "role_id", "role_name", "country", "work_type",
                    "month", "job_count", "company_count", "median_salary_max"))
