"""Nearest neighbours by few random projections, a kd-tree and a stopping test.

Gaussian projections are stable: the squared distance of two vectors after
projection to m dimensions, divided by their squared distance before, follows the
chi-square distribution with m degrees of freedom.  So projected neighbours are
looked up nearest first in a kd-tree and verified on the original vectors, until
the distribution says that a better one would have turned up by now.

The tree has two parts.  Its top, fitted on a bounded sample, cuts all vectors
into cells that lie on different machines; each cell has its own tree.  A query
first searches its own cell, and then those that the test cannot rule out.

The largest inner product is a smallest distance once every vector gets one more
coordinate that brings all of them to the same length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from hirestar.llm.chunks import small_batches
from hirestar.operators.stage import Stager

PROJECTED = 8
_CELL, _LEAF, _QUERIES = 8192, 64, 20_000


def chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a chi-square variable of an even ``freedom`` stays below
    with probability ``share``."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))

    low, high = 0.0, 1000.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < share else (low, middle)
    return high


def kd_boxes(points: np.ndarray, size: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Cut points at medians of the widest dimension until at most ``size`` are
    left: the members of each leaf, and the corners of the space it owns."""
    leaves, lows, highs = [], [], []
    free = np.full(points.shape[1], np.inf)
    waiting = [(np.arange(len(points)), -free, free)]
    while waiting:
        own, low, high = waiting.pop()
        spread = np.ptp(points[own], axis=0) if len(own) else np.zeros(points.shape[1])
        axis = int(spread.argmax())
        if len(own) <= size or spread[axis] == 0:
            leaves.append(own)
            lows.append(low)
            highs.append(high)
            continue
        values = points[own, axis]
        cut = float(np.partition(values, len(own) // 2)[len(own) // 2])
        left = values < cut
        if not left.any():  # the median is the smallest value
            cut = float(values[values > cut].min())
            left = values < cut
        upper, lower = high.copy(), low.copy()
        upper[axis] = lower[axis] = cut
        waiting += [(own[left], low, upper), (own[~left], lower, high)]
    return leaves, np.array(lows), np.array(highs)


def _gaps(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distances of each point to each box."""
    out = np.zeros((len(points), len(lows)))
    for axis in range(points.shape[1]):
        x = points[:, axis, None]
        out += np.maximum(0, np.maximum(lows[:, axis] - x, x - highs[:, axis])) ** 2
    return out


class _Space:
    """The projection, the longest vector, the cells and the stopping limit."""

    def __init__(self, width: int, longest: float, share: float):
        self.directions = np.random.default_rng(3).standard_normal((width + 1, PROJECTED))
        self.longest, self.limit = longest, chi_square_quantile(share, PROJECTED)

    def place(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        norms = np.linalg.norm(vectors, axis=1)
        if query:
            unit, rest = vectors / norms[:, None], np.zeros(len(vectors))
        else:
            unit = vectors / self.longest
            rest = np.sqrt(np.maximum(0, 1 - (norms / self.longest) ** 2))
        return np.column_stack([unit, rest]) @ self.directions

    def reach(self, scores, norms):
        """How far, squared and projected, a neighbour better than ``scores`` may be."""
        return self.limit * np.maximum(0, 2 - 2 * scores / (norms * self.longest)) + 1e-9


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(space: _Space, k: int):
    """Search one cell for its queries: ``query_id, vec_id, score``."""
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            ids, points = vectors.column("id").to_numpy(), _matrix(vectors.column("vector"))
            leaves, lows, highs = kd_boxes(space.place(points), _LEAF)
            # Vectors of a leaf lie side by side, so that verifying them copies nothing.
            cuts = np.cumsum([0] + [len(own) for own in leaves])
            ids, points = ids[np.concatenate(leaves)], points[np.concatenate(leaves)]
            asked, bounds = _matrix(queries.column("vector")), queries.column("bound").to_numpy()
            gaps = _gaps(space.place(asked, query=True), lows, highs)
            norms = np.linalg.norm(asked, axis=1)
            for i, key in enumerate(queries.column("id").to_pylist()):
                order, at, step = np.argsort(gaps[i]), 0, 4
                best, scores, worst = np.empty(0, np.int64), np.empty(0), bounds[i]
                while at < len(order) and gaps[i, order[at]] <= space.reach(worst, norms[i]):
                    some = [slice(cuts[j], cuts[j + 1]) for j in order[at:at + step]]
                    # Row by row, so equal vectors get equal scores.
                    own = np.concatenate([np.einsum("ij,j->i", points[s], asked[i]) for s in some])
                    found = np.concatenate([ids[s] for s in some])
                    good = (own >= worst) & (found != key)
                    best = np.concatenate([best, found[good]])
                    scores = np.concatenate([scores, own[good]])
                    top = np.lexsort((best, -scores))[:k]
                    best, scores = best[top], scores[top]
                    if len(top) == k:
                        worst = max(worst, scores[-1])
                    at, step = at + step, step * 2
                out["query_id"].append(np.full(len(best), key))
                out["vec_id"].append(best)
                out["score"].append(scores)
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate(v).astype(kinds[c]) if v else np.empty(0, kinds[c])
                         for c, v in out.items()})
    return run


def nearest_by_projection(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.97,
                          sample: int = 50_000, id_col: str = "vec_id",
                          vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors of the largest inner product with each query.

    ``share`` is the chance that the stopping test grants each true neighbour to
    be found.  The cells are fitted on at most ``sample`` vectors; every vector is
    indexed.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller id, and a query is
    not its own neighbour.  Vectors that are null, zero, of another length than
    most, or hold null or non-finite components take no part.  Rows that repeat an
    id count as one vector, the last in the order of arrays.
    """
    stage = Stager(vectors.sparkSession)

    def valid(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                & (F.abs(x) < float("inf")))
                       & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
                .groupBy("id").agg(F.max("vector").alias("vector")))

    every, asked = stage(valid(small_batches(vectors, 10_000)), "vectors"), stage(valid(queries), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    sizes = (every.groupBy(F.size("vector").alias("width"))
             .agg(F.count("id").alias("n"), F.max(F.sqrt(squares)).alias("longest"))
             .orderBy(F.desc("n"), "width").first())
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width, n, longest = sizes
    every, asked = (df.where(F.size("vector") == width) for df in (every, asked))
    space = _Space(width, longest, share)
    drawn = every.orderBy(F.xxhash64("id")).limit(sample) if n > sample else every
    fitted = np.array([r["vector"] for r in drawn.select("vector").collect()])
    _, lows, highs = kd_boxes(space.place(fitted), max(_LEAF, _CELL * len(fitted) // n))

    def cell_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = space.place(_matrix(batch.column(1)))
                inside = np.ones((len(points), len(lows)), bool)
                for axis in range(PROJECTED):
                    inside &= ((points[:, axis, None] >= lows[:, axis])
                               & (points[:, axis, None] < highs[:, axis]))
                yield batch.append_column("cell", pa.array(inside.argmax(1)))

    placed = stage(every.mapInArrow(cell_of, "id long, vector array<double>, cell long"), "cells")
    parts = {r["cell"]: math.ceil(r["count"] / (2 * _CELL)) for r in placed.groupBy("cell").count().collect()}
    keys = ["cell", "part", "block"]

    def by_cell(numbers: dict[int, int]) -> Column:
        return F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair])[F.col("cell")].cast("long")

    def route(first: bool):
        """Send queries to the cell nearest to them, or to all others in reach."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    asked = _matrix(batch.column(1))
                    gaps = _gaps(space.place(asked, query=True), lows, highs)
                    near = np.arange(len(lows)) == gaps.argmin(1)[:, None]
                    reach = space.reach(batch.column(2).to_numpy(), np.linalg.norm(asked, axis=1))
                    row, cell = np.nonzero(near if first else ~near & (gaps <= reach[:, None]))
                    yield batch.take(pa.array(row)).append_column("cell", pa.array(cell))
        return run

    def search(queries: DataFrame, first: bool) -> DataFrame:
        """Search the cells that queries are sent to.  Only a cell with more queries than
        one task should hold is copied, once for each block of them."""
        routed = (queries.mapInArrow(route(first), "id long, vector array<double>, bound double, cell long")
                  .where(F.col("cell").isin([*parts])))
        blocks = {r["cell"]: math.ceil(r["count"] / _QUERIES) for r in routed.groupBy("cell").count().collect()}
        if not blocks:
            return queries.sparkSession.createDataFrame([], "query_id long, vec_id long, score double")

        def each(number: Column) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), number - 1))

        indexed = placed.where(F.col("cell").isin([*blocks])).select(
            "id", "vector", "cell", F.pmod(F.xxhash64("id"), by_cell(parts)).alias("part"),
            each(by_cell(blocks)).alias("block"))
        asking = routed.select("*", F.pmod(F.xxhash64("id"), by_cell(blocks)).alias("block"),
                               each(by_cell(parts)).alias("part"))
        return (indexed.groupBy(*keys).cogroup(asking.groupBy(*keys))
                .applyInArrow(_search(space, k), "query_id long, vec_id long, score double"))

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    nothing = F.lit(float("-inf"))
    near = stage(ranked(search(asked.withColumn("bound", nothing), True)), "near")
    bounds = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    again = asked.join(bounds, "id", "left").select("id", "vector", F.coalesce("bound", nothing).alias("bound"))
    return ranked(near.drop("rank").unionByName(search(again, False))).select(
        "query_id", "rank", "vec_id", "score")
