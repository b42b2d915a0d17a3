"""Corpus jobs over the tables of one folder, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar.llm.bytepairs import decode_tokens, encode_texts
from hirestar.llm.copies import group_exact_copies
from hirestar.llm.filters import audit_filters
from hirestar.llm.language import learn_prototypes, predict_language
from hirestar.llm.ledger import scan_versions
from hirestar.llm.lexical import rank_documents
from hirestar.llm.near_duplicates import group_near_duplicates
from hirestar.llm.packing import pack_along_curve
from hirestar.llm.passages import remove_repeated_passages
from hirestar.llm.projections import nearest_by_projection
from hirestar.llm.repeats import remove_repeated_strings


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in recurring strings of 200 bytes, and a
    digest of what is left."""
    out = remove_repeated_strings(_read(spark, folder, "documents"), length=200)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in recurring passages of 35 words, and
    a digest of what is left."""
    out = remove_repeated_passages(_read(spark, folder, "documents"), window=35)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to; the document of
    the smallest id stays."""
    out = group_near_duplicates(_read(spark, folder, "documents"), percent=75, shingle=5)
    return out.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys and other secrets in each document."""
    findings, _ = scan_versions(_read(spark, folder, "documents"))
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
              .alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    listed = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"],
                                                                     s["end"])), ",")
    return findings.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"),
                           listed.alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = pack_along_curve(_read(spark, folder, "documents"), length=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document.  A quarter of the documents, chosen by a
    checksum of the id, is held out from learning, to measure accuracy."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = predict_language(docs, learn_prototypes(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of each document, and the text they decode to."""
    tokens = encode_texts(_read(spark, folder, "documents"))
    return decode_tokens(tokens, keep=["doc_id", "tokens"]).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth id."""
    vectors = _read(spark, folder, "embeddings")
    return nearest_by_projection(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose texts differ in white space at most, and which of each group stays."""
    return group_exact_copies(_read(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, to find leaked items."""
    return rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove at each step of every order, by language."""
    return audit_filters(spark, f"{folder}/documents.parquet", _read(spark, folder, "labels"))
