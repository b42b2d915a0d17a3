"""Exact copies of documents, found with an extendible-hash index on shared files.

A text's hash is its key, and the leading bits of the key name its bucket.  The
directory of buckets doubles, one more bit at a time, until no bucket holds more
text than a task should read.  Doubling can't divide copies of one text, so a
bucket with many of them overflows into pages.  Each page has one owner task,
which compares the texts of its key range byte by byte and writes every distinct
one to the index once.  Different texts of one key stay apart as a chain.
Everything runs as DataFrame and SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from hirestar.llm.identity import with_own_ids
from hirestar.operators.stage import Stager

#: The space and the control characters 0x09 to 0x0D.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Pages beyond this number are joined in a shuffle instead of a broadcast.
BROADCAST_PAGES = 100_000


def _bucket(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth)


def directory_depth(keys: DataFrame, bucket_bytes: int) -> int:
    """How many leading bits of ``key`` name a bucket.

    ``keys`` has one row per key with the ``size`` of its text.  The depth grows
    while a bucket holds more than ``bucket_bytes`` besides its longest text.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    depth = max(1, math.ceil(math.log2(max(1, total / bucket_bytes))))
    while depth < 63:
        buckets = keys.groupBy(_bucket(depth)).agg((F.sum("size") - F.max("size")).alias("rest"))
        if buckets.where(F.col("rest") > bucket_bytes).isEmpty():
            break
        depth += 1
    return depth


def group_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       ignore: str = WHITE_SPACE, bucket_bytes: int = 8 << 20,
                       hash_text: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal after deleting what ``ignore`` matches.

    Of each group, the document of the longest original text stays, then that of
    the smallest id.  Returns a row per document: the id, ``keep_id`` (the one that
    stays), ``group_size``, ``kept`` and ``digest`` (SHA-256 of the compared text,
    lowercase hex).  A null text counts as empty, and empty texts are equal.
    Repeated rows and rows without an id are treated as in
    :func:`~hirestar.llm.identity.with_own_ids`; other columns are ignored.
    """
    stage = Stager(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.regexp_replace(text, ignore, "")
    docs = with_own_ids(docs.select(id_col, text_col), id_col, text_col)
    texts = (docs.select(F.col(id_col).alias("id"), F.length(text).alias("n_chars"), plain.alias("text"))
             .withColumn("key", hash_text(F.col("text")).cast("long")))
    entries = stage(texts.select("id", "key", F.octet_length("text").cast("long").alias("size")), "entries")
    keys = stage(entries.groupBy("key").agg(F.max("size").alias("size"), F.sum("size").alias("copies")), "keys")
    depth = directory_depth(keys, bucket_bytes)
    pages = stage(keys.groupBy(_bucket(depth).alias("bucket"))
                  .agg(F.ceil(F.sum("copies") / bucket_bytes).cast("int").alias("pages"))
                  .where("pages > 2"), "pages")
    if pages.count() <= BROADCAST_PAGES:
        pages = F.broadcast(pages)
    page = F.when(F.col("pages").isNotNull(), F.pmod(F.xxhash64("id"), F.col("pages")))
    owned = (texts.withColumn("bucket", _bucket(depth)).join(pages, "bucket", "left")
             .select("bucket", page.alias("page"), "key", "text", "n_chars", "id")
             .repartition("bucket", "page"))
    best = F.struct((-F.col("n_chars")).alias("shorter"), "id")
    index = stage(owned.groupBy("bucket", "page", "key", "text")
                  .agg(F.min(best).alias("best"), F.count(F.lit(1)).alias("copies")), "index")

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key", "text").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))

    result = [F.col("best.id").alias("keep_id"), F.col("copies").alias("group_size"),
              F.sha2("text", 256).alias("digest")]
    groups = stage(index.where("page is null").select("key", *result)
                   .union(merged(index.where("page is not null")).select("key", *result)), "groups")
    chains = stage(groups.groupBy("key").count().where("count > 1").select("key"), "chains")
    if chains.isEmpty():
        found = entries.join(groups, "key")
    else:
        own = merged(index.join(chains, "key", "left_semi")).select("key", "text", *result)
        found = (entries.join(groups.join(chains, "key", "left_anti"), "key")
                 .select("id", "keep_id", "group_size", "digest")
                 .union(texts.join(chains, "key", "left_semi").join(own, ["key", "text"])
                        .select("id", "keep_id", "group_size", "digest")))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        (F.col("id") == F.col("keep_id")).alias("kept"), "digest")
