"""Text retrieval over loaded postings: question matching and near copies."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from hirestar.operators.stage import Stager
from hirestar.plans.load import Warehouse

TERM = r"[\p{L}\p{N}]+"


def _terms(col: str) -> F.Column:
    return F.transform(F.regexp_extract_all(F.col(col), F.lit(TERM), 0), lambda w: F.lower(w))


def _without(terms: DataFrame, stopwords: DataFrame) -> DataFrame:
    return terms.join(stopwords.select(F.lower("word").alias("term")).distinct(), "term", "left_anti")


def description_terms(described: DataFrame, stopwords: DataFrame, once: bool = False) -> DataFrame:
    """``job_id, term``: each word of each description, stop words removed; with ``once``
    without a description's repeats."""
    terms = _terms("job_description")
    return _without(described.select("job_id", F.explode(F.array_distinct(terms) if once else terms).alias("term")),
                    stopwords)


def question_terms(spark: SparkSession, question: str, stopwords: DataFrame) -> DataFrame:
    """``term``: each word of the question, stop words removed."""
    asked = spark.createDataFrame([(question,)], "q string")
    return _without(asked.select(F.explode(_terms("q")).alias("term")), stopwords)


def similar_postings(spark: SparkSession, wh: Warehouse, stopwords: DataFrame, question: str,
                     k: int = 10) -> DataFrame:
    """The ``k`` postings whose descriptions best match ``question`` by TF-IDF
    cosine (weight = count * ln(N/df), stop words removed): ``rank, job_id,
    score``.  Only postings sharing a term with the question are scored."""
    described = wh["fact_job"].where(F.length("job_description") > 0)
    docs = description_terms(described, stopwords)
    n_docs = described.count()
    tf = docs.groupBy("job_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weights = (tf.join(df, "term")
               .withColumn("w", F.col("tf") * F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))))
    q = (question_terms(spark, question, stopwords).groupBy("term").agg(F.count(F.lit(1)).alias("qtf"))
         .join(df, "term")
         .withColumn("qw", F.col("qtf") * F.log(F.lit(float(max(n_docs, 1))) / F.col("df"))))
    q_norm = q.agg(F.sqrt(F.sum(F.col("qw") * F.col("qw")))).first()[0]
    if not q_norm:
        return spark.createDataFrame([], "rank int, job_id bigint, score double")
    norms = weights.groupBy("job_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("dn"))
    # The question's terms are a handful of rows: the join below is a broadcast.
    dots = (weights.join(F.broadcast(q.select("term", "qw")), "term")
            .groupBy("job_id").agg(F.sum(F.col("w") * F.col("qw")).alias("dot")))
    scored = (dots.join(norms, "job_id")
              .select("job_id", (F.col("dot") / (F.col("dn") * F.lit(q_norm))).alias("score"))
              .where(F.col("score") > 0))
    top = scored.orderBy(F.desc("score"), "job_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("score"), "job_id"))
                      .cast("int").alias("rank"), "job_id", "score")


def _shingles(text: str) -> F.Column:
    """The distinct word 3-shingles of a text, sorted (one shingle of all words when it
    has fewer than three)."""
    def of(w: F.Column) -> F.Column:
        return F.when(F.size(w) < 3, F.array(F.array_join(w, " "))).otherwise(F.transform(
            F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.array_join(F.slice(w, i + 1, 3), " ")))

    return F.array_sort(F.array_distinct(F.element_at(F.transform(F.array(_terms(text)), of), 1)))


def _bucket_keys(bands: int, rows: int):
    """A function of a document's shingle hashes that gives its MinHash key in each band.

    Each key combines the smallest values of the hashes under ``rows`` random functions.
    """
    odd = np.random.default_rng(7).integers(0, 2 ** 63, (3, bands * rows), dtype=np.uint64) * 2 + 1
    scale, shift, mix = odd

    def keys(hashes: np.ndarray) -> np.ndarray:
        h = hashes.astype(np.int64).view(np.uint64)
        # In blocks, so that a very long text takes no more memory than others.
        low = np.min([(h[at:at + 1024, None] * scale + shift).min(axis=0) for at in range(0, len(h), 1024)], axis=0)
        return (low * mix).reshape(bands, rows).sum(axis=1, dtype=np.uint64).view(np.int64)

    @F.pandas_udf("array<bigint>")
    def bucket_keys(hashes: pd.Series) -> pd.Series:
        return hashes.map(keys)

    return bucket_keys


def near_duplicate_postings(wh: Warehouse, threshold: float = 0.7, bands: int = 20,
                            rows: int = 5, stage=None) -> DataFrame:
    """Pairs of postings (``job_id_a < job_id_b``) whose shingle sets have an
    exact Jaccard index of at least ``threshold``.

    Candidates come from MinHash banding (``bands`` x ``rows``), which finds a
    pair at similarity 0.9 with probability 1 - (1 - 0.9^rows)^bands.  Exact
    copies are grouped first, so a large group of identical descriptions
    costs one representative in the banding join; its members' pairs are the
    output itself.  Keys are made where the texts lie, and only the texts of
    candidates are exchanged, to compare their whole sets.
    """
    described = wh["fact_job"].where(F.length("job_description") > 0).select("job_id", "job_description")
    stage = stage or Stager(described.sparkSession)
    hashes = F.transform("shingles", lambda s: F.xxhash64(s))
    sketches = stage(described.select("job_id", _shingles("job_description").alias("shingles")).select(
        "job_id", F.unhex(F.sha2(F.array_join("shingles", "\u0001"), 256)).alias("digest"),
        _bucket_keys(bands, rows)(hashes).alias("buckets")), "sketches")
    # A group of copies is named by its smallest posting, which stands for it.
    groups = sketches.groupBy("digest").agg(F.min("job_id").alias("gid"))
    members = stage(sketches.select("job_id", "digest").join(groups, "digest").select("job_id", "gid"), "copies")
    first = members.where(F.col("job_id") == F.col("gid")).select("job_id")
    keyed = (sketches.join(first, "job_id", "left_semi")
             .select(F.col("job_id").alias("gid"), F.explode("buckets").alias("bucket")))
    cands = stage(keyed.toDF("ga", "bucket").join(keyed.toDF("gb", "bucket"), "bucket")
                  .where(F.col("ga") < F.col("gb")).select("ga", "gb").distinct(), "candidates")
    compared = stage(cands.select(F.explode(F.array("ga", "gb")).alias("job_id")).distinct(), "compared")
    texts = described.join(compared, "job_id", "left_semi")
    scored = (cands.join(texts.toDF("ga", "ta"), "ga").join(texts.toDF("gb", "tb"), "gb")
              .select("ga", "gb", _shingles("ta").alias("sa"), _shingles("tb").alias("sb"))
              .select("ga", "gb", F.size("sa").alias("na"), F.size("sb").alias("nb"),
                      F.size(F.array_intersect("sa", "sb")).alias("both"))
              .select("ga", "gb", (F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))).alias("similarity"))
              .where(F.col("similarity") >= threshold))
    across = (scored.join(members.toDF("x", "ga"), "ga").join(members.toDF("y", "gb"), "gb")
              .select("x", "y", "similarity"))
    within = (members.toDF("x", "gid").join(members.toDF("y", "gid"), "gid")
              .where(F.col("x") < F.col("y")).select("x", "y", F.lit(1.0).alias("similarity")))
    pairs = across.unionByName(within)
    return pairs.select(F.least("x", "y").alias("job_id_a"), F.greatest("x", "y").alias("job_id_b"),
                        F.col("similarity").cast("double").alias("similarity"))
