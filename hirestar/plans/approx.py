"""Quick estimates with bounded memory: distinct counts, quantiles and
frequent items.  Each uses a mergeable sketch aggregated partially on every
task, so no group ever has to be held whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.functions.skills import skill_tokens
from hirestar.functions.text import norm_key
from hirestar.plans.load import Warehouse


def approx_distinct_companies(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies (ignoring case and trailing spaces) per
    portal text, with a HyperLogLog++ sketch of relative error ``rsd``."""
    rows = postings.where(F.col("job_portal").isNotNull() & F.col("company").isNotNull())
    return rows.groupBy("job_portal").agg(
        F.approx_count_distinct(norm_key("company"), rsd).alias("companies"))


def approx_salary_quantiles(wh: Warehouse, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of the upper salary bound per role (rank error about
    1/accuracy of the role's postings) and the exact count."""
    fact = wh["fact_job"].where(F.col("salary_max").isNotNull())
    q = fact.groupBy("role_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("salary_max").cast("double"), [0.25, 0.5, 0.75], accuracy)
        .alias("_q"))
    return q.join(wh["dim_role"], "role_id").select(
        "role_id", "role_name", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"))


def approx_top_skills(postings: DataFrame, share: float = 0.01,
                      max_items_tracked: int = 10_000) -> DataFrame:
    """Skill tokens holding at least ``share`` of all tokens, with estimated
    counts from a frequent-items sketch.

    The sketch's count error is a few ten-thousandths of the total, so
    reporting estimates of at least three quarters of ``share`` returns every
    token at ``share`` and none far below it.
    """
    tokens = (postings.dropDuplicates(["seq"])
              .select(F.explode(skill_tokens("skills")).alias("t"))
              .select(norm_key("t").alias("skill_key")))
    k = int(2 / share)
    summary = tokens.agg(F.count(F.lit(1)).alias("total"),
                         F.expr(f"approx_top_k(skill_key, {k}, {max_items_tracked})").alias("top"))
    return (summary.select("total", F.explode("top").alias("e"))
            .select(F.col("e.item").alias("skill_key"), F.col("e.count").cast("bigint")
                    .alias("token_count"), "total")
            .where(F.col("token_count") >= F.lit(0.75 * share) * F.col("total"))
            .select("skill_key", "token_count"))
