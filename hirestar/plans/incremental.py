"""Incremental loading in seq-ordered batches with a durable checkpoint.

Each batch takes the next ``batch_size`` distinct versions after the last
committed seq, applies them with :func:`~hirestar.plans.load.apply_batch` to the
buckets of the warehouse that they touch, and commits these together with the new
last seq.  A stopped run resumes from the last commit; a rerun with nothing new
changes nothing.  Because every load step is exact under seq-ordered
splitting, the final tables equal a single full load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar.plans.load import apply_batch
from hirestar.sources.store import WarehouseStore


def next_boundary(postings: DataFrame, after: int | None, batch_size: int) -> int | None:
    """The seq of the ``batch_size``-th distinct version after ``after``."""
    rest = postings.select("seq")
    if after is not None:
        rest = rest.where(F.col("seq") > F.lit(after))
    # A distributed top-k: each task keeps at most batch_size seqs.
    head = rest.distinct().orderBy("seq").limit(batch_size)
    return head.agg(F.max("seq")).first()[0]


def load_batch(store: WarehouseStore, postings: DataFrame, replies: list[DataFrame],
               changed_by: str = "loader", changed_at: _dt.datetime | None = None, **extra) -> None:
    """Apply some posting versions to the store and commit the result.

    Of the sentiment, phrase and entity ``replies``, only those in the batch's range
    of seq are read.
    """
    first, last = postings.agg(F.min("seq"), F.max("seq")).first()
    touched = store.touched(postings)
    state = store.read(touched)
    own = [r.where(F.col("seq").between(first, last)) if last is not None else r.limit(0) for r in replies]
    result = apply_batch(store.spark, state, postings, *own, changed_by, changed_at).warehouse
    last_seq = max((s for s in (state.last_seq, last) if s is not None), default=None)
    store.commit(result, touched, last_seq, **extra)


def incremental_load(spark: SparkSession, store_root: str, postings: DataFrame,
                     sentiment_results: DataFrame, phrase_results: DataFrame,
                     entity_results: DataFrame, batch_size: int = 5000,
                     max_batches: int | None = None, changed_by: str = "loader",
                     changed_at: _dt.datetime | None = None) -> WarehouseStore:
    """Load batches until the feed is exhausted (or ``max_batches`` ran)."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    store = WarehouseStore(spark, store_root)
    done = 0
    while max_batches is None or done < max_batches:
        last_seq = (store.latest() or {}).get("last_seq")
        boundary = next_boundary(postings, last_seq, batch_size)
        if boundary is None:
            break
        batch = postings.where(F.col("seq") <= F.lit(boundary))
        if last_seq is not None:
            batch = batch.where(F.col("seq") > F.lit(last_seq))
        load_batch(store, batch, [sentiment_results, phrase_results, entity_results], changed_by, changed_at)
        done += 1
    return store
