"""Ranked lexical search, exact, with sparse ball trees.

A document is a vector: for each term, the weight of the term times its damped
frequency.  A query counts its terms, so the score is the inner product of both.
Every task builds a ball tree over its documents.  No document of a ball scores
more than the query's product with the centre plus the length of the query times
the radius.  The search takes balls by this bound, the highest first, and ends
when the bound is below the last of the best documents found.  Bounds are rounded
upwards; scores are whole numbers, computed exactly at the leaves.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from hirestar.llm.chunks import small_batches
from hirestar.llm.identity import with_own_ids
from hirestar.operators.stage import Stager

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z is folded.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
LEAF_DOCS = 128
TREE_ENTRIES = 2_000_000
QUERIES_AT_ONCE = 500


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; none if it is null."""
    return (text or b"").translate(_FOLD).split()


class BallTree:
    """Documents as sparse rows (``starts``, ``columns``, ``values``), in nested balls."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.width = width
        self.leaves: dict[int, tuple] = {}
        self.children: dict[int, tuple[int, int]] = {}
        centres, radii = [], []
        todo = [(None, np.arange(len(starts) - 1), starts, columns, values)]
        while todo:
            parent, rows, starts, columns, values = todo.pop()
            node = len(centres)
            if parent is not None:
                self.children[parent] += (node,)
            n, real = len(rows), values.astype(float)
            norms = np.add.reduceat(real * real, starts[:-1])
            centre = np.bincount(columns, real, width) / n
            distance = self._distances(starts, columns, real, norms, centre)
            centres.append(centre)
            radii.append(math.sqrt(distance.max()))
            if n <= LEAF_DOCS:
                self.leaves[node] = rows, starts, columns, values
                continue
            self.children[node] = ()
            one = self._distances(starts, columns, real, norms, self._row(starts, columns, real, distance.argmax()))
            other = self._distances(starts, columns, real, norms, self._row(starts, columns, real, one.argmax()))
            order = np.argsort(one - other, kind="stable")
            for half in (np.sort(order[:n // 2]), np.sort(order[n // 2:])):
                sizes = np.diff(starts)[half]
                cuts = np.concatenate(([0], np.cumsum(sizes)))
                own = np.arange(cuts[-1]) + np.repeat(starts[half] - cuts[:-1], sizes)
                todo.append((node, rows[half], cuts, columns[own], values[own]))
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _row(self, starts, columns, real, i: int) -> np.ndarray:
        dense = np.zeros(self.width)
        dense[columns[starts[i]:starts[i + 1]]] = real[starts[i]:starts[i + 1]]
        return dense

    def _distances(self, starts, columns, real, norms, point) -> np.ndarray:
        """Squared distances of all rows to a point, never too small: what rounding
        may take away is a tiny part of both squared lengths."""
        length = point @ point
        products = np.add.reduceat(point[columns] * real, starts[:-1])
        return np.maximum(norms + length - 2 * products, 0) + 1e-9 * (norms + length)

    def search(self, columns: np.ndarray, counts: np.ndarray, ids: list, k: int,
               best: list[tuple]) -> list[tuple]:
        """Merge the ``k`` best ``(-score, id)`` of this tree and ``best``."""
        length = math.sqrt(counts @ counts)
        bounds = (self.centres[:, columns] @ counts + self.radii * length) * (1 + 1e-9) + 1
        query = np.zeros(self.width, np.int64)
        query[columns] = counts
        heap = [(-bounds[0], 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            least = -best[-1][0] if len(best) == k else 1
            if -bound < least:
                break
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            rows, starts, own, values = self.leaves[node]
            scores = np.add.reduceat(query[own] * values, starts[:-1])
            good = np.flatnonzero(scores >= least)
            if len(good) > k:  # all that tie with the k-th stay
                good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
            if len(good):
                best = heapq.nsmallest(k, best + [(-int(scores[i]), ids[rows[i]]) for i in good])
        return best


def _counted(docs: DataFrame, id_col: str, text_col: str, vocabulary: list[bytes]) -> DataFrame:
    """``id, length, terms, times`` of each document, for the terms of a vocabulary."""
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", kind), T.StructField("length", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("times", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {t: i for i, t in enumerate(vocabulary)}
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch.column(1):
                own = terms(text.as_py())
                counts = Counter(own)
                known = sorted((place[t], n) for t, n in counts.items() if t in place)
                lengths.append(len(own))
                found.append([i for i, _ in known])
                times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["id", "length", "terms", "times"])

    return small_batches(docs.select(id_col, F.col(text_col).cast("binary"))).mapInArrow(run, schema)


def _found(counted: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray,
           n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``query, id, score``: the best of each task for each query."""
    kind = counted.schema["id"].dataType
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("id", kind),
                           T.StructField("score", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        held, size = [], 0

        def search() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = table.column("terms").chunk(0)
            starts = lists.offsets.to_numpy().astype(np.int64)
            columns = lists.flatten().to_numpy()
            times = table.column("times").chunk(0).flatten().to_numpy()
            damping = 100 - 75 + 75 * table.column("length").to_numpy() * n_docs // n_terms
            values = weights[columns] * (1_000_000_000 * times // (
                1000 * times + 8 * np.repeat(damping, np.diff(starts))))
            tree = BallTree(starts - starts[0], columns, values, len(weights))
            ids = table.column("id").to_pylist()
            for i, (own, counts) in enumerate(queries):
                if len(own):
                    best[i] = tree.search(own, counts, ids, k, best[i])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch.column(2).flatten())
            if size > TREE_ENTRIES:
                search()
                held, size = [], 0
        if held:
            search()
        rows = [(i, key, -score) for i, found in enumerate(best) for score, key in found]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], to_arrow_type(kind)),
             pa.array([r[2] for r in rows], pa.int64())], ["query", "id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, schema)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id",
                   item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: the item's id, ``rank``, the document's id
    and ``score``.

    With N documents that have terms, L terms in all of them, df documents that hold a
    term, tf occurrences in a document of n terms, and whole-number division:
    a term weighs floor(1000 * ln((2N + 2) / (2df + 1))) and adds, for each occurrence in
    the item, its weight * (10^9 * tf / (1000 * tf + 8 * (25 + 75 * n * N / L))).  Only
    scores above 0 count; equal ones are ranked by the smaller id.

    A null text has no terms.  A repeated item is answered as often as it comes.
    Repeated documents and those without an id are treated as in
    :func:`~hirestar.llm.identity.with_own_ids`; other columns are ignored.  Items are
    taken in blocks of ``QUERIES_AT_ONCE``, one pass over the documents for each.
    """
    spark = docs.sparkSession
    stage = Stager(spark)
    docs = with_own_ids(docs.select(id_col, text_col), id_col, text_col)
    items = items.select(F.col(item_col).alias("item"), F.col(text_col).cast("binary").alias("text"))
    kinds = [items.schema["item"].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()]
    result = spark.createDataFrame([], f"item {kinds[0]}, rank int, id {kinds[1]}, score long")
    rows = items.toLocalIterator(prefetchPartitions=True)
    while block := [r for _, r in zip(range(QUERIES_AT_ONCE), rows)]:
        wanted = [Counter(terms(r.text and bytes(r.text))) for r in block]
        vocabulary = sorted(set().union(*wanted))
        place = {t: i for i, t in enumerate(vocabulary)}
        queries = [(np.array([place[t] for t in w], np.int64), np.array([*w.values()], np.int64)) for w in wanted]
        counted = stage(_counted(docs, id_col, text_col, vocabulary), "counted")
        n_docs, n_terms = counted.where("length > 0").agg(F.count("length"), F.sum("length")).first()
        if not n_docs:
            break
        # At most one row for each term of the block.
        holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1)))
                            for i in range(len(vocabulary))], np.int64)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        found = (_found(counted, queries, weights, n_docs, n_terms, k)
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        names = spark.createDataFrame([(i, r.item) for i, r in enumerate(block)], f"query long, item {kinds[0]}")
        result = result.union(found.join(names, "query").select("item", "rank", "id", "score"))
    return result.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
