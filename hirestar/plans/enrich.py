"""Offline analyses of posting descriptions: tone, key phrases and entities.

``enrich_postings`` reports them for every version.  ``enrich_and_load`` lets them
stand in for the replies that the text-analysis service still owes, while the
warehouse is loaded.  A model for the tone may be passed in; a document for which it
fails keeps its other analyses, and the failure is reported.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hirestar.functions.payloads import is_json_null
from hirestar.functions.sentiment import classify_sentiment, to_score
from hirestar.operators.batched import enrich_batched
from hirestar.operators.stage import Stager
from hirestar.operators.text import key_phrases, text_entities, text_sentiment
from hirestar.plans.load import REPLY_COLUMNS, BatchResult, load_warehouse

IDS = ["job_id", "seq"]


@dataclass
class Analyst:
    """What the analyses need: word lists, how many phrases to keep, and optionally a
    factory of models that turn a list of texts into ``(score,)`` tuples or raise."""

    lexicon: DataFrame
    stopwords: DataFrame
    gazetteer: DataFrame
    phrases: int = 10
    tone_model: Callable | None = None

    def tone(self, docs: DataFrame) -> DataFrame:
        """``*IDS, sentiment_score, sentiment_label, error`` of texts that are not empty."""
        if self.tone_model is None:
            return text_sentiment(docs, self.lexicon).select(
                *IDS, "sentiment_score", "sentiment_label", F.lit(None).cast("string").alias("error"))
        scored = enrich_batched(docs.where(F.length("text") > 0), "text", self.tone_model, "score double")
        score = to_score(F.col("score"))
        return scored.select(*IDS, score.alias("sentiment_score"),
                             classify_sentiment(score).alias("sentiment_label"), "error")

    def phrase_lists(self, docs: DataFrame) -> DataFrame:
        """``*IDS, phrases``, best first; texts without phrases are missing."""
        ranked = F.array_sort(F.collect_list(F.struct("rank", "phrase")))
        return (key_phrases(docs, self.stopwords, self.phrases).groupBy(*IDS)
                .agg(F.transform(ranked, lambda x: x["phrase"]).alias("phrases")))

    def entity_lists(self, docs: DataFrame) -> DataFrame:
        """``*IDS, entities`` in text order; texts without entities are missing."""
        ordered = F.array_sort(F.collect_list(F.struct("start", "entity_type", "entity_name", "confidence")))
        return text_entities(docs, self.gazetteer).groupBy(*IDS).agg(ordered.alias("entities"))


def enrich_postings(postings: DataFrame, analyst: Analyst) -> DataFrame:
    """One row per version: tone score and label, ranked key phrases and
    entity mentions in text order.  Empty descriptions get NULL tone and
    empty lists, and so does an analysis that fails; every version appears once."""
    docs = Stager(postings.sparkSession)(
        postings.select(*IDS, F.col("job_description").alias("text")).dropDuplicates(["seq"]), "descriptions")
    kind = "array<struct<entity_name:string,entity_type:string>>"
    return (docs.select(*IDS)
            .join(analyst.tone(docs).drop("error"), IDS, "left")
            .join(analyst.phrase_lists(docs), IDS, "left")
            .join(analyst.entity_lists(docs), IDS, "left")
            .select(*IDS, "sentiment_score", "sentiment_label",
                    F.coalesce("phrases", F.array().cast("array<string>")).alias("phrases"),
                    F.coalesce(F.transform("entities", lambda x: F.struct(x["entity_name"], x["entity_type"])).cast(kind),
                               F.array().cast(kind)).alias("entities")))


def _owed(payload: str) -> Column:
    """The service gave no answer, and there is a text to analyse."""
    return (F.col(payload).isNull() | is_json_null(payload)) & (F.length("text") > 0)


def fill_replies(versions: DataFrame, analyst: Analyst, stage: Stager) -> tuple[DataFrame, DataFrame]:
    """Complete the replies of accepted ``versions``.

    Returns their ``REPLY_COLUMNS`` and the failures: ``job_id, seq, error``.  Only
    texts that lack a reply are analysed, each for what it lacks.  Finding nothing
    counts as an empty reply.
    """
    docs = versions.select(*REPLY_COLUMNS, F.col("job_description").alias("text"))
    scored = stage(analyst.tone(docs.where("sentiment_score is null").select(*IDS, "text")), "tone")
    phrases = analyst.phrase_lists(docs.where(_owed("phrase_payload")).select(*IDS, "text")).select(
        *IDS, F.to_json(F.transform("phrases", lambda p: F.struct(
            p.alias("phrase"), F.lit("Job Description").alias("source")))).alias("own_phrases"))
    entities = analyst.entity_lists(docs.where(_owed("entity_payload")).select(*IDS, "text")).select(
        *IDS, F.to_json(F.transform("entities", lambda e: F.struct(
            e["entity_name"].alias("entity"), e["entity_type"].alias("type"), e["confidence"]))).alias("own_entities"))
    tone = scored.select(*IDS, F.col("sentiment_score").alias("own_score"), F.col("sentiment_label").alias("own_label"))

    def filled(payload: str, own: str) -> Column:
        return F.when(_owed(payload), F.coalesce(own, F.lit("[]"))).otherwise(F.col(payload)).alias(payload)

    replies = (docs.withColumn("text", F.substring("text", 1, 1))
               .join(tone, IDS, "left").join(phrases, IDS, "left").join(entities, IDS, "left")
               .select(*IDS, filled("phrase_payload", "own_phrases"), filled("entity_payload", "own_entities"),
                       F.coalesce("sentiment_score", "own_score").alias("sentiment_score"),
                       F.when(F.col("sentiment_score").isNull(), F.col("own_label"))
                       .otherwise(F.col("sentiment_label")).alias("sentiment_label")))
    return replies, scored.where("error is not null").select(*IDS, "error")


def enrich_and_load(spark: SparkSession, postings: DataFrame, sentiment_results: DataFrame,
                    phrase_results: DataFrame, entity_results: DataFrame, analyst: Analyst,
                    changed_by: str = "loader",
                    changed_at: _dt.datetime | None = None) -> tuple[BatchResult, DataFrame]:
    """Load the feed, with offline analyses in place of missing replies.

    Returns the load's result and the failed analyses.  A version whose analysis
    fails is loaded all the same, without that reply.  Offline results never cause
    a rejection.
    """
    failures: list[DataFrame] = []

    def fill(versions: DataFrame) -> DataFrame:
        replies, failed = fill_replies(versions, analyst, Stager(spark))
        failures.append(failed)
        return replies

    result = load_warehouse(spark, postings, sentiment_results, phrase_results, entity_results,
                            changed_by, changed_at, fill)
    return result, failures[0]


def annotation_summary(warehouse) -> DataFrame:
    """``job_id, sentiment_score, sentiment_label, phrase_count, entity_count`` of each posting."""
    def counted(table: str, name: str) -> DataFrame:
        return warehouse[table].groupBy("job_id").agg(F.count(F.lit(1)).alias(name))

    return (warehouse["fact_job"].select("job_id", "sentiment_score", "sentiment_label")
            .join(counted("job_phrase", "phrase_count"), "job_id", "left")
            .join(counted("job_entity", "entity_count"), "job_id", "left")
            .fillna(0, ["phrase_count", "entity_count"]))
