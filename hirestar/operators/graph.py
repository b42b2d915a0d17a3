"""Iterative graph algorithms on edge DataFrames.

Both run as a loop of joins and aggregations on the executors; the driver
only reads one convergence number per round.  Every few rounds the current
values are written out (``stage``) so the plan and lineage stay short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from hirestar.operators.stage import Stager


def connected_components(nodes: DataFrame, edges: DataFrame, stage=None,
                         max_rounds: int = 1000) -> DataFrame:
    """``(node, component)`` where component is the smallest node id reachable.

    ``nodes(node)``, ``edges(src, dst)`` (undirected).  Minimum-label
    propagation with pointer jumping: each round every node takes the
    smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the remaining distance per round.
    """
    stage = stage or Stager(nodes.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = stage(both, "cc-edges")
    labels = nodes.select("node", F.col("node").alias("label"))
    for i in range(max_rounds):
        neigh = (both.join(labels.withColumnRenamed("node", "src"), "src")
                 .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        step = (labels.join(neigh, "node", "left")
                .select("node", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jumped = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        # Written every round: the round refers to its input three times, so
        # an unwritten chain of rounds would grow the plan geometrically.
        jumped = stage(jumped, f"cc-{i}")
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components have not converged in {max_rounds} rounds")


@dataclass(frozen=True)
class Ranking:
    """``scores(node, score)``, the summed change that one more application of the
    equation makes to them, and the number of applications it took."""

    scores: DataFrame
    change: float
    rounds: int


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                      bound: float | None = None, max_rounds: int = 2000, steps_per_write: int = 10,
                      stage=None) -> Ranking:
    """The fixed point of
    score(v) = (1-d)/N + d * (sum_u score(u) w(u,v)/W(u) + D/N),
    with ``edges(src, dst, weight)`` listing both directions of each
    undirected edge, W(u) the total weight of u and D the summed score of
    nodes without edges.

    In an undirected graph a node without edges also receives nothing, so at
    the fixed point every such node scores s0 = ((1-d)/N) / (1 - d*k/N) for k
    of them and D = k*s0 is a constant.  The remaining nodes then iterate
    score = c + d * flow(score), a contraction whose plan refers to the
    previous scores once; ``steps_per_write`` steps are chained per written
    result.  The equation is then applied once more to the written scores, and they
    are returned if that changes them by at most ``bound`` in all.  Without a bound
    every score is within a millionth of its exact value.  Scores that miss the
    bound are never returned: after ``max_rounds`` the job fails.
    """
    stage = stage or Stager(nodes.sparkSession)
    n = nodes.count()
    if n == 0:
        return Ranking(nodes.select("node", F.lit(None).cast("double").alias("score")), 0.0, 0)
    # No score is below (1-d)/N, and the error is at most change/(1-d).
    bound = bound if bound is not None else 0.5e-6 * (1.0 - damping) ** 2 / n
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = stage(edges.join(out_w, "src")
                  .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")), "pr-edges")
    linked = stage(nodes.select("node").join(out_w.select(F.col("src").alias("node")), "node",
                                             "left_semi"), "pr-linked")
    isolated = nodes.select("node").join(linked, "node", "left_anti")
    k = isolated.count()
    s0 = ((1.0 - damping) / n) / (1.0 - damping * k / n)
    const = (1.0 - damping) / n + damping * k * s0 / n

    def step(scores: DataFrame) -> DataFrame:
        flow = (trans.join(scores.withColumnRenamed("node", "src"), "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        return (linked.join(flow, "node", "left")
                .select("node", (F.lit(const) + F.lit(damping)
                                 * F.coalesce("_in", F.lit(0.0))).alias("score")))

    scores = linked.select("node", F.lit((1.0 - k * s0) / max(n - k, 1)).alias("score"))
    for rounds in range(steps_per_write, max_rounds + 1, steps_per_write):
        for _ in range(steps_per_write):
            scores = step(scores)
        scores = stage(scores, f"pr-{rounds}")
        change = (step(scores).withColumnRenamed("score", "next").join(scores, "node")
                  .agg(F.coalesce(F.sum(F.abs(F.col("next") - F.col("score"))), F.lit(0.0))).first()[0])
        if change <= bound:
            return Ranking(scores.unionByName(isolated.select("node", F.lit(s0).alias("score"))), change, rounds)
    raise RuntimeError(f"scores still change by {change} after {max_rounds} rounds")
