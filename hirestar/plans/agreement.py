"""How far the offline text analyses agree with the service's replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hirestar.functions import payloads
from hirestar.functions.text import norm_key
from hirestar.operators import text as offline
from hirestar.operators.stage import Stager
from hirestar.plans.enrich import Analyst

VERSION = ["job_id", "seq"]


def _latest(results: DataFrame, usable: Column, value: str) -> DataFrame:
    """``value`` of each version's latest usable reply; of several at once, the largest."""
    return (results.where(usable).groupBy(*VERSION)
            .agg(F.max(F.struct("received_at", F.col(value).alias("value"))).alias("reply"))
            .select(*VERSION, "reply.value"))


def _counted(name: str, covered: DataFrame, service: DataFrame, own: DataFrame) -> DataFrame:
    """One row comparing the findings ``job_id, seq, name, kind`` of both sides."""
    def keys(found: DataFrame, side: str) -> DataFrame:
        return (found.where(F.col("name").isNotNull() & F.col("kind").isNotNull())
                .select(*VERSION, norm_key("name").alias("name"), norm_key("kind").alias("kind"), F.lit(side).alias("side")))

    by_service, by_own = F.bool_or(F.col("side") == "service"), F.bool_or(F.col("side") == "own")
    both = (keys(service, "service").unionByName(keys(own.join(covered, VERSION, "left_semi"), "own"))
            .groupBy(*VERSION, "name", "kind").agg(by_service.alias("service"), by_own.alias("own"))
            .agg(F.count_if("service").alias("service_count"), F.count_if("own").alias("offline_count"),
                 F.count_if(F.col("service") & F.col("own")).alias("agreed_count")))
    agreed = F.col("agreed_count")
    return both.select(F.lit(name).alias("analysis"), F.lit(covered.count()).cast("bigint").alias("version_count"),
                       "service_count", "offline_count", "agreed_count",
                       F.try_divide(agreed, F.col("offline_count")).alias("precision"),
                       F.try_divide(agreed, F.col("service_count")).alias("recall"))


def evaluate_offline_analysis(postings: DataFrame, sentiment_results: DataFrame, phrase_results: DataFrame,
                              entity_results: DataFrame, analyst: Analyst) -> DataFrame:
    """Precision and recall of the offline tone, key phrases and entities against the
    service: ``analysis, version_count, service_count, offline_count, agreed_count,
    precision, recall``, always three rows.

    Each row covers the described versions with a usable reply.  Findings match
    ignoring case and trailing spaces; repeats count once, and those with a missing
    part not at all.  The offline analyses read descriptions only, so phrases that the
    service found in titles don't count.
    """
    stage = Stager(postings.sparkSession)
    texts = stage(postings.where(F.length("job_description") > 0).dropDuplicates(["seq"])
                  .select(*VERSION, F.col("job_description").alias("text")), "texts")
    one = F.lit("").alias("kind")

    def covered(results: DataFrame, usable: Column, value: str, name: str) -> DataFrame:
        return stage(_latest(results, usable, value).join(texts.select(*VERSION), VERSION, "left_semi"), name)

    tones = covered(sentiment_results, F.col("error").isNull() & F.col("label").isNotNull(), "label", "tones")
    phrases = covered(phrase_results, payloads.is_array("payload"), "payload", "phrases")
    entities = covered(entity_results, payloads.is_array("payload"), "payload", "entities")
    in_text = (phrases.select(*VERSION, F.explode(payloads.parse_phrases("value")).alias("e"))
               .where(~F.col("e.source").eqNullSafe("Job Title")))
    rows = [
        _counted("sentiment", tones, tones.select(*VERSION, F.col("value").alias("name"), one),
                 offline.text_sentiment(texts, analyst.lexicon).select(*VERSION, F.col("model_label").alias("name"), one)),
        _counted("phrases", phrases, in_text.select(*VERSION, F.col("e.phrase").alias("name"), one),
                 offline.key_phrases(texts, analyst.stopwords, analyst.phrases).select(*VERSION, F.col("phrase").alias("name"), one)),
        _counted("entities", entities,
                 entities.select(*VERSION, F.explode(payloads.parse_entities("value")).alias("e"))
                 .select(*VERSION, F.col("e.entity").alias("name"), F.col("e.type").alias("kind")),
                 offline.text_entities(texts, analyst.gazetteer)
                 .select(*VERSION, F.col("entity_name").alias("name"), F.col("entity_type").alias("kind"))),
    ]
    return stage(rows[0].unionByName(rows[1]).unionByName(rows[2]), "agreement")
