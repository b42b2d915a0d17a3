"""Compressed chunks of documents, and fingerprints that recur between them.

Finding repeated text needs one question answered for a whole corpus: which
fingerprints occur at more than one place?  Documents are packed once into
chunks of a few megabytes.  Every chunk sends each distinct fingerprint at most
twice to the bucket that owns it, and gets back those that recur.  So a line
that a third of all documents share costs a bucket two entries for each chunk,
not one for each document, and no bucket ever holds text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F, types as T

from hirestar.llm.hashing import U64, mix
from hirestar.operators.stage import Stager

CHUNK_BYTES = 4 << 20
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


class Chunk:
    """Texts of some documents in one buffer, each followed by a line feed."""

    def __init__(self, row: dict):
        self.number, self.ids = row["chunk"], row["ids"]
        self.text = np.frombuffer(pa.decompress(row["body"], row["size"], codec="zstd"), np.uint8)
        self.ends = np.asarray(row["ends"], np.int64)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)).astype(np.int64)


def small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Have Python workers get rows in batches that fit their memory even where
    texts are long; a smaller setting of the session stays.  Workers on this
    machine also learn where this package lies."""
    environment = df.sparkSession.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _ROOT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, _ROOT]))
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(key, "10000")) <= rows:
        conf.set(key, str(rows))
    return df


def pack(docs: DataFrame, id_col: str, text_col: str,
         chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write documents as compressed chunks and return that table.

    A null text counts as an empty one.  A text over ``chunk_bytes`` has a
    chunk of its own.
    """
    kind = docs.schema[id_col].dataType
    schema = T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("ids", T.ArrayType(kind)),
        T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("size", T.LongType()),
        T.StructField("body", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        ids, texts, size, made = [], [], 0, 0

        def flush():
            body = b"\n".join(texts) + b"\n"
            ends = np.cumsum([len(t) + 1 for t in texts]) - 1
            return pa.RecordBatch.from_arrays([
                pa.array([first + made], pa.int64()), pa.array([ids], pa.list_(id_type)),
                pa.array([ends.tolist()], pa.list_(pa.int64())), pa.array([len(body)], pa.int64()),
                pa.array([pa.compress(body, codec="zstd", asbytes=True)], pa.binary())],
                ["chunk", "ids", "ends", "size", "body"])

        for batch in batches:
            id_type = batch.column(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if ids and size + len(text) > chunk_bytes:
                    yield flush()
                    ids, texts, size, made = [], [], 0, made + 1
                ids.append(key)
                texts.append(text)
                size += len(text) + 1
        if ids:
            yield flush()

    source = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return Stager(docs.sparkSession)(small_batches(source).mapInArrow(run, schema), "chunks")


def map_chunks(chunks: DataFrame, work: Callable[[Chunk, dict], Iterator[dict]],
               schema: str) -> DataFrame:
    """Apply ``work(chunk, row)`` to every chunk; it yields rows as dictionaries
    of columns, each a list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for columns in work(Chunk(row), row):
                    yield pa.RecordBatch.from_pydict(columns, schema=target)

    from pyspark.sql.pandas.types import to_arrow_schema

    parsed = T._parse_datatype_string(schema)
    target = to_arrow_schema(parsed)
    return chunks.mapInArrow(run, parsed)


def to_buckets(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of ``keys`` by bucket, and where each bucket starts in it."""
    own = (mix(keys ^ U64(0xA5A5A5A5)) % U64(buckets)).astype(np.int64)
    return np.argsort(own, kind="stable"), np.searchsorted(np.sort(own), np.arange(buckets + 1))


def at_most_twice(keys: np.ndarray) -> np.ndarray:
    """Sorted keys without third and further copies."""
    keys = np.sort(keys)
    keep = np.ones(len(keys), bool)
    keep[2:] = keys[2:] != keys[:-2]
    return keys[keep]


def sent(chunk: int, keys: np.ndarray, buckets: int) -> dict:
    """Rows ``bucket, chunk, keys`` that carry one chunk's fingerprints."""
    order, cuts = to_buckets(keys, buckets)
    keys = keys[order]
    full = np.flatnonzero(np.diff(cuts))
    return {"bucket": full.tolist(), "chunk": [chunk] * len(full),
            "keys": [keys[cuts[b]:cuts[b + 1]].tobytes() for b in full]}


def joined(column: pa.ChunkedArray, kind=U64) -> tuple[np.ndarray, np.ndarray]:
    """Packed arrays of all rows, end to end, and the row of each element."""
    parts = [np.frombuffer(x.as_py(), kind) for x in column]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def recurring(sent_keys: DataFrame) -> DataFrame:
    """``chunk, found``: the fingerprints of each chunk that occur twice or more
    in the corpus, as a list of packed arrays.

    Fingerprints have 64 bits: with n different texts, about n * n / 2**65 pairs
    are expected to match by chance.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, owner = joined(table.column("keys"))
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        same = keys[1:] == keys[:-1]
        hit = np.zeros(len(keys), bool)
        hit[1:] |= same
        hit[:-1] |= same
        keys, owner = keys[hit], owner[hit]
        order = np.argsort(owner, kind="stable")
        keys, cuts = keys[order], np.searchsorted(owner[order], np.arange(table.num_rows + 1))
        rows = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "chunk": table.column("chunk").take(pa.array(rows, pa.int64())),
            "found": pa.array([np.unique(keys[cuts[r]:cuts[r + 1]]).tobytes() for r in rows],
                              pa.binary())})

    found = sent_keys.groupBy("bucket").applyInArrow(run, "chunk long, found binary")
    return found.groupBy("chunk").agg(F.collect_list("found").alias("found"))


def unpacked(parts: list[bytes] | None, kind=U64) -> np.ndarray:
    """The sorted elements of packed arrays."""
    return np.sort(np.concatenate([np.frombuffer(p, kind) for p in parts])) if parts \
        else np.empty(0, kind)
