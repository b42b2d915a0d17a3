"""How quality filters interact, counted while files of documents arrive.

Every document gets the set of filters that it fails.  Whether its text is a copy
depends on documents that may arrive later, so the smallest id of each text is kept
in the state of a stream.  When a smaller one arrives, the document that was first
until then is counted again: its earlier set is retracted from the counters of its
part, and the set with the copy filter takes its place.  The counters then tell what
every order of the filters removes at each step.
"""

from __future__ import annotations

import hashlib
import itertools
import pickle
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirestar.llm.chunks import small_batches
from hirestar.session import scratch_path

#: Fewer than 200 words; under half of the words distinct; over 3 % capitals; a symbol;
#: a copy of a document with a smaller id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_FOLLOWING = bytes(range(0x80, 0xC0))  # bytes of a character after its first one
_SYMBOLS = b"#$%&*|"
#: Texts in one piece of state.
TEXTS_PER_GROUP = 2000

CELL = ["part", "fails", "good", "toxic"]
_CELLS = "part string, fails int, good boolean, toxic boolean"
_ROWS = f"state_group long, digest binary, missing boolean, doc_id long, {_CELLS}, n long"


def own_failures(text: bytes) -> int:
    """The filters that a text fails by itself, as a sum of bits."""
    words = text.split()  # at the space and 0x09 to 0x0D
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text.translate(None, _FOLLOWING))) << 2
            | (len(text.translate(None, _SYMBOLS)) < len(text)) << 3)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([own_failures(t) for t in texts], pa.int32()),
             pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())],
            ["doc_id", "part", "fails", "digest"])


def _thin(groups: int):
    """Pass on the first row of each text in a batch; the others are copies for
    certain and are only counted, so a text of many copies burdens no task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, tuple] = {}
            copies: Counter = Counter()
            for digest, doc_id, *cell in zip(*(c.to_pylist() for c in batch.columns)):
                rank = doc_id is None, doc_id or 0, *cell  # missing ids come last
                if digest in first:
                    _, _, part, fails, *flags = max(rank, first[digest])
                    copies[part, fails | COPY, *flags] += 1
                first[digest] = min(rank, first.get(digest, rank))
            rows = [(int.from_bytes(d[:7]) % groups, d, *rank, 1) for d, rank in first.items()]
            rows += [(i % groups, None, False, 0, *cell, n) for i, (cell, n) in enumerate(copies.items())]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [
                    pa.int64(), pa.binary(), pa.bool_(), pa.int64(), pa.string(), pa.int32(), pa.bool_(),
                    pa.bool_(), pa.int64()])], ["state_group", "digest", "missing", "doc_id", *CELL, "n"])
    return run


def _update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the first document of each text; return changes of the counters."""
    first: dict[bytes, tuple] = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for _, digest, missing, doc_id, part, fails, good, toxic, n in frame.itertuples(index=False):
            cell = part, int(fails), bool(good), bool(toxic)
            if digest is None:
                changes[cell] += int(n)
                continue
            rank = bool(missing), int(doc_id), *cell
            known = first.get(digest)
            if known is None:
                changes[cell] += 1
            else:
                if rank < known:
                    changes[known[2:]] -= 1
                    changes[cell] += 1
                _, _, part, fails, *flags = max(rank, known)
                changes[part, fails | COPY, *flags] += 1
            first[digest] = rank if known is None else min(rank, known)
    state.update((pickle.dumps(first),))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items() if n], columns=[*CELL, "n"])


def count_failures(spark: SparkSession, path: str, labels: DataFrame, out: str, checkpoint: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """``part, fails, good, toxic, n``: documents by language, failed filters and labels.

    ``path`` is a Parquet file or folder of documents (doc_id, text, lang).  All files
    that are there now are read, ``files_per_batch`` at a time (by default, one for each
    core).  A later run with the same ``out`` and ``checkpoint`` adds the files that are
    new since then.  A null text counts as empty and a null lang as an empty one.  Of
    repeated rows and of equal texts without an id, all but one are copies.
    """
    source = spark.read.parquet(path)
    groups = max(1, source.count() // TEXTS_PER_GROUP)
    arriving = (spark.readStream.schema(source.schema)
                .option("maxFilesPerTrigger", files_per_batch or spark.sparkContext.defaultParallelism)
                .parquet(f"{path[:-1]}[{path[-1]}]"))  # as a pattern, a single file will do, too
    judged = small_batches(arriving.select(
        F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"),
        F.col("text").cast("binary"))).mapInArrow(
            _judge, "doc_id long, part string, fails int, digest binary")
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                          F.max(F.col("toxic") == 1).alias("toxic"))
    marked = judged.join(labels, "doc_id", "left").select(
        "digest", "doc_id", "part", "fails",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    changes = marked.mapInArrow(_thin(groups), _ROWS).groupBy("state_group").applyInPandasWithState(
        _update, f"{_CELLS}, n long", "texts binary", "append", GroupStateTimeout.NoTimeout)
    query = (changes.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.schema(f"{_CELLS}, n long").parquet(out)
            .groupBy(*CELL).agg(F.sum("n").alias("n")).where("n <> 0"))


def filter_outcomes(counts: DataFrame) -> DataFrame:
    """What each filter does at each step of every order, in each part.

    Returns ``part, filter_order, step`` and numbers of documents: ``kept`` after this
    step, ``removed`` here, ``redundant`` (failing the filter, but removed before),
    ``unique_fails`` (failing nothing else), ``good_lost`` and ``toxic_lost`` (removed
    here), and ``shapley``, all that the filter removes in any order.
    """
    rows = []
    for order in itertools.permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows += [("".join(order), step, name, fails, not fails & (before | bit),
                      bool(fails & bit and not fails & before), bool(fails & bit and fails & before), fails == bit)
                     for fails in range(1 << len(FILTERS))]
            before |= bit
    steps = counts.sparkSession.createDataFrame(
        rows, "filter_order string, step int, filter string, fails int, is_kept boolean, "
              "is_removed boolean, is_redundant boolean, is_unique boolean")

    def total(condition: Column | str, name: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0)).alias(name)

    found = counts.join(steps, "fails").groupBy("part", "filter_order", "step", "filter").agg(
        total("is_kept", "kept"), total("is_removed", "removed"), total("is_redundant", "redundant"),
        total("is_unique", "unique_fails"), total("is_removed and good", "good_lost"),
        total("is_removed and toxic", "toxic_lost"))
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")


def audit_filters(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """:func:`filter_outcomes` of all documents in ``path``, from an empty state."""
    root = scratch_path(spark, "filters")
    return filter_outcomes(count_failures(spark, path, labels, f"{root}/changes", f"{root}/checkpoint"))
