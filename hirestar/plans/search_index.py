"""A written index of the postings' descriptions by term.

Its files hold the terms in order, so the statistics in their footers lead a reader of
one term to that term's rows.  The index answers questions as
:func:`~hirestar.plans.retrieval.similar_postings` does, without the descriptions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hirestar.operators.stage import Stager
from hirestar.operators.text import _by_document
from hirestar.plans.load import Warehouse
from hirestar.plans.retrieval import description_terms, question_terms


def _weighted_terms(described: DataFrame, stopwords: DataFrame, documents: int) -> DataFrame:
    """``term, job_id, term_count, weight`` in the order of the index."""
    # Counted where the texts lie, so only one row per term and task is exchanged.
    rarity = Stager(described.sparkSession)(
        description_terms(described, stopwords, once=True).groupBy("term")
        .agg(F.log(F.lit(documents) / F.count(F.lit(1))).alias("rarity")), "rarity")
    # The texts are dealt out instead of their terms, which take more room.
    counts = (description_terms(_by_document(described, ["job_id"], "job_description"), stopwords)
              .groupBy("job_id", "term").agg(F.count(F.lit(1)).alias("term_count")))
    raw = F.col("term_count") * F.col("rarity")
    length = F.sqrt(F.sum(raw * raw).over(Window.partitionBy("job_id")))
    # By posting too, so that a term of most postings spreads over many files.  Weights
    # differ from row to row and compress badly, so they are computed after the exchange.
    return (counts.join(rarity, "term").select("term_count", "job_id", length.alias("length"), "rarity", "term")
            .repartitionByRange("term", "job_id").sortWithinPartitions("term", "job_id")
            .select("term", "job_id", "term_count",
                    F.when(F.col("length") > 0, raw / F.col("length")).otherwise(0.0).alias("weight")))


def build_search_index(wh: Warehouse, stopwords: DataFrame, path: str) -> DataFrame:
    """Write the index to the new folder ``path`` and return it: ``term, job_id,
    term_count, weight``.

    ``weight`` is the term's TF-IDF weight over the length of the description's
    vector; a term of every description weighs 0.  ``path/documents`` holds the number
    of descriptions, those without terms included.
    """
    spark = stopwords.sparkSession
    described = wh["fact_job"].where(F.length("job_description") > 0).select("job_id", "job_description")
    described.agg(F.count(F.lit(1)).alias("documents")).write.parquet(f"{path}/documents")
    documents = spark.read.parquet(f"{path}/documents").first()[0]
    (_weighted_terms(described, stopwords, documents)
     .write.option("compression", "zstd").parquet(f"{path}/terms"))
    return spark.read.parquet(f"{path}/terms")


def search_index(spark: SparkSession, path: str, question: str, stopwords: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best postings for ``question`` from the index in ``path``: ``rank, job_id,
    score``, the cosine of both TF-IDF vectors.  Reads only the question's terms."""
    asked = {r["term"]: r["count"] for r in question_terms(spark, question, stopwords).groupBy("term").count().collect()}
    rows = spark.read.parquet(f"{path}/terms").where(F.col("term").isin(list(asked)))
    documents = spark.read.parquet(f"{path}/documents").first()[0]
    found = {r["term"]: r["count"] for r in rows.groupBy("term").count().collect()}
    weights = {t: asked[t] * math.log(documents / df) for t, df in found.items() if df < documents}
    length = math.sqrt(sum(w * w for w in weights.values()))
    if not length:
        return spark.createDataFrame([], "rank int, job_id bigint, score double")
    own = spark.createDataFrame([(t, w / length) for t, w in weights.items()], "term string, own double")
    best = (rows.join(F.broadcast(own), "term").groupBy("job_id").agg(F.sum(F.col("weight") * F.col("own")).alias("score"))
            .where(F.col("score") > 0).orderBy(F.desc("score"), "job_id").limit(k))
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "job_id")).alias("rank"), "job_id", "score")
