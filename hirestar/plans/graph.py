"""The skill co-request graph: clusters and centrality."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, functions as F

from hirestar.operators.graph import Ranking, connected_components, weighted_pagerank
from hirestar.plans.analytics import skill_pair_counts
from hirestar.plans.load import Warehouse

LOG = logging.getLogger(__name__)


def _linked_skills(wh: Warehouse) -> DataFrame:
    return (wh["job_skill"].join(wh["fact_job"].select("job_id"), "job_id", "left_semi")
            .select(F.col("skill_id").alias("node")).distinct())


def skill_graph_components(wh: Warehouse, min_postings: int = 2, stage=None) -> DataFrame:
    """Connected clusters of skills joined when ``min_postings`` postings ask
    for both: ``skill_id, component_id, component_size``."""
    edges = skill_pair_counts(wh, min_postings).select(
        F.col("skill_a_id").alias("src"), F.col("skill_b_id").alias("dst"))
    comps = connected_components(_linked_skills(wh), edges, stage)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("skill_id"), F.col("component").alias("component_id"),
        "component_size")


def rank_skills(wh: Warehouse, damping: float = 0.85, bound: float | None = None, stage=None) -> Ranking:
    """Damped random-walk centrality over co-request counts; ``node`` is the skill's id.

    Applying the score's equation once more changes the scores by at most ``bound``
    in all; the change and the number of rounds come with them and are logged.
    """
    pairs = skill_pair_counts(wh, 1)
    edges = (pairs.select(F.col("skill_a_id").alias("src"), F.col("skill_b_id").alias("dst"),
                          F.col("job_count").cast("double").alias("weight"))
             .unionByName(pairs.select(F.col("skill_b_id").alias("src"),
                                       F.col("skill_a_id").alias("dst"),
                                       F.col("job_count").cast("double").alias("weight"))))
    ranking = weighted_pagerank(_linked_skills(wh), edges, damping, bound, stage=stage)
    LOG.info("skill scores change by %.3g after %d rounds", ranking.change, ranking.rounds)
    return ranking


def skill_rank(wh: Warehouse, damping: float = 0.85, bound: float | None = None, stage=None) -> DataFrame:
    """The scores of :func:`rank_skills`: ``skill_id, score``."""
    return rank_skills(wh, damping, bound, stage).scores.select(F.col("node").alias("skill_id"), "score")
