"""Cleaning and packing of a text corpus, stage by stage.

Each stage is a function of the session, the documents that the stage before it
kept, and the folder of the source tables.  It returns documents with the same
columns; the last one returns the pieces of training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar.llm.identity import with_own_ids
from hirestar.llm.language import UNKNOWN, learn_prototypes, predict_language
from hirestar.llm.ledger import redact, scan_versions
from hirestar.llm.near_duplicates import group_near_duplicates
from hirestar.llm.packing import pack_along_curve
from hirestar.llm.passages import remove_repeated_passages
from hirestar.operators.stage import Stager

#: Texts of fewer characters are too short to judge how clear their language is.
JUDGED_CHARS = 200
LEAST_SCORE = 0.35
#: A word, or a few characters in scripts without spaces, over and over.
REPEATS = r"(?<!\S)(\S++\s++)\1+|(\S{1,4}?)\2{3,}"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language.  Documents without letters go, and those of
    some length that resemble no language and consist mostly of repeats.

    Rich scripts resemble their own language little, so a low score alone says
    nothing against a text, and a language that is given stands.  Without any
    given language there is nothing to compare with, and documents stay as they are.
    """
    docs = with_own_ids(docs).where(F.col("text").rlike(r"\p{L}"))
    known = learn_prototypes(docs.where(F.col("lang") != UNKNOWN))
    if not known:
        return docs
    found = predict_language(docs.select(F.struct(*docs.columns).alias("row"), "text"), known, "row")
    unclear = F.col("score") < LEAST_SCORE
    text, given = F.col("row.text"), F.nullif(F.col("row.lang"), F.lit(UNKNOWN))
    rest = F.length(F.regexp_replace(text, REPEATS, ""))
    junk = F.when(unclear & (F.length(text) >= JUDGED_CHARS), rest * 2 < F.length(text)).otherwise(False)
    lang = F.when(unclear, F.coalesce(given, "lang_pred")).otherwise(F.col("lang_pred"))
    return (found.where(~junk).select("row.*", lang.alias("found"))
            .withColumn("lang", F.col("found")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near copies."""
    docs = with_own_ids(docs)
    groups = group_near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words that recur; documents that consist of them go."""
    docs = with_own_ids(docs)
    cut = (remove_repeated_passages(docs, window=35, one_space=False)
           .where("n_removed < n_words").select("doc_id", F.col("kept").alias("text")))
    return (docs.drop("text").join(cut, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets by a mark."""
    docs = with_own_ids(docs)
    findings, _ = scan_versions(docs)
    return (docs.join(findings.where(F.size("spans") > 0), "doc_id", "left")
            .withColumn("text", F.when(F.col("spans").isNotNull(), redact(F.col("text"), F.col("spans")))
                        .otherwise(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return pack_along_curve(docs, length=2048)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result before the next."""
    stage = Stager(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
