"""The warehouse's rules as SQL functions for ad hoc statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirestar.functions.sentiment import NEGATIVE_BELOW, POSITIVE_ABOVE
from hirestar.plans.load import Warehouse
from hirestar.plans.reports import register_views


def _amount(part: str) -> str:
    """One side of a salary range without its signs, as an amount."""
    return rf"""CASE WHEN instr(plain, '-') > 0 AND {part} RLIKE r'^([0-9]+\.?[0-9]*|\.[0-9]+)\z'
        THEN try_cast(round(try_cast({part} AS DECIMAL(38,18)), 2) * 1000 AS DECIMAL(18,2)) END
        FROM (SELECT translate(upper(salary), '$K ', '') AS plain)"""


#: Signatures and bodies; each gives what the column function of the same rule gives.
FUNCTIONS = {
    "fn_ParseSalaryMin(salary STRING) RETURNS DECIMAL(18,2)":
        f"(SELECT {_amount('substr(plain, 1, instr(plain, chr(45)) - 1)')})",
    "fn_ParseSalaryMax(salary STRING) RETURNS DECIMAL(18,2)":
        f"(SELECT {_amount('substr(plain, instr(plain, chr(45)) + 1)')})",
    "fn_ClassifySentiment(score DECIMAL(5,4)) RETURNS STRING":
        f"CASE WHEN score < {NEGATIVE_BELOW} THEN 'Negative' WHEN score > {POSITIVE_ABOVE} THEN 'Positive' "
        "WHEN score IS NOT NULL THEN 'Neutral' END",
    "fn_CleanBenefits(benefits STRING) RETURNS STRING": r"""translate(benefits, "{}'", '')""",
    "fn_GetSkillCount(id BIGINT) RETURNS INT":
        "(SELECT CAST(count(*) AS INT) FROM job_skill WHERE job_skill.job_id = id)",
    "fn_SplitSkills(skills STRING) RETURNS TABLE(skill_name STRING)":
        "SELECT * FROM explode(filter(transform(split(skills, ',', -1), part -> trim(part)), part -> part <> ''))",
}

#: A statement that calls all six over the distinct delivered versions of loaded postings.
SKILLS_WITH_TERMS = """
SELECT v.job_id, v.seq, s.skill_name,
       fn_ParseSalaryMin(v.salary_range) AS salary_min, fn_ParseSalaryMax(v.salary_range) AS salary_max,
       fn_CleanBenefits(v.benefits) AS benefits_clean, fn_ClassifySentiment(f.sentiment_score) AS sentiment_label,
       fn_GetSkillCount(v.job_id) AS skill_count
FROM posting_versions v JOIN fact_job f ON f.job_id = v.job_id, LATERAL fn_SplitSkills(v.skills) s
"""


def register_functions(spark: SparkSession) -> None:
    """Make the rules callable in the session's SQL.  The table ``job_skill`` must be registered."""
    for signature, body in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def sql_with_functions(spark: SparkSession, wh: Warehouse, postings: DataFrame,
                       query: str = SKILLS_WITH_TERMS) -> DataFrame:
    """Run a statement over the warehouse's tables and views and ``posting_versions``,
    the distinct delivered versions, with the rules as functions."""
    register_views(spark, wh)
    postings.dropDuplicates(["seq"]).createOrReplaceTempView("posting_versions")
    register_functions(spark)
    return spark.sql(query)
