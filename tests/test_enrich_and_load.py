"""Offline analyses that stand in for missing replies during a load.

Postings and replies are those of the sample feed.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirestar import schemas
from hirestar.operators.text import key_phrases, text_entities, text_sentiment
from hirestar.plans.enrich import Analyst, annotation_summary, enrich_and_load, enrich_postings
from hirestar.plans.load import load_warehouse
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def feed(spark):
    """One version for each posting, so that what is stored comes from a single analysis."""
    f = Feeds(spark, data_dir("sf0.001"))
    first = f.postings.groupBy("job_id").agg(F.min("seq").alias("seq"))
    return f, f.postings.dropDuplicates(["seq"]).join(first, ["job_id", "seq"]).select(*schemas.POSTINGS.fieldNames())


def picky(texts: list[str]) -> list[tuple]:
    """A model that fails for some texts."""
    if any(len(t) % 5 == 0 for t in texts):
        raise ValueError("can't read this")
    return [(0.9,) for _ in texts]


def picky_model():
    return picky


def test_missing_replies_are_filled(spark, feed):
    f, postings = feed
    none = spark.createDataFrame([], schemas.PAYLOAD_RESULTS)
    result, failed = enrich_and_load(spark, postings, spark.createDataFrame([], schemas.SENTIMENT_RESULTS), none, none,
                                     Analyst(f.lexicon, f.stopwords, f.gazetteer))
    assert failed.count() == 0
    loaded = {r.job_id: tuple(r)[1:] for r in annotation_summary(result.warehouse).collect()}
    docs = postings.select("job_id", "seq", F.col("job_description").alias("text"))
    tone = {r.job_id: (r.sentiment_score, r.sentiment_label) for r in text_sentiment(docs, f.lexicon).collect()}
    phrases = Counter(r.job_id for r in key_phrases(docs, f.stopwords).collect())
    entities = Counter(r.job_id for r in text_entities(docs, f.gazetteer).collect())
    assert loaded and loaded == {j: (*tone.get(j, (None, None)), phrases[j], entities[j]) for j in loaded}


def test_replies_of_the_service_stand(spark, feed):
    """Versions with all three replies are loaded as without an analyst; '[]' is a reply."""
    f, postings = feed
    ids = postings.select("job_id", "seq", "extracted_at")
    replies = [ids.select("job_id", "seq", F.lit(payload).alias("payload"), F.col("extracted_at").alias("received_at"))
               for payload in ("[]", '[{"entity": "Acme", "type": "Organization", "confidence": 0.5}]')]
    tone = ids.select("job_id", "seq", F.lit(0.2).alias("positive"), F.lit(0.5).alias("neutral"),
                      F.lit(0.3).alias("negative"), F.lit("neutral").alias("label"), F.lit(None).cast("string").alias("error"),
                      F.col("extracted_at").alias("received_at"))
    result, _ = enrich_and_load(spark, postings, tone, *replies, Analyst(f.lexicon, f.stopwords, f.gazetteer))
    plain = load_warehouse(spark, postings, tone, *replies).warehouse
    rows = annotation_summary(result.warehouse).collect()
    assert sorted(rows) == sorted(annotation_summary(plain).collect())
    assert {(r.phrase_count, r.entity_count, r.sentiment_label) for r in rows} == {(0, 1, "Neutral")}


def test_failed_analyses_leave_the_rest_intact(spark, feed):
    f, postings = feed
    none = spark.createDataFrame([], schemas.PAYLOAD_RESULTS)
    analyst = Analyst(f.lexicon, f.stopwords, f.gazetteer, tone_model=picky_model)
    result, failed = enrich_and_load(spark, postings, spark.createDataFrame([], schemas.SENTIMENT_RESULTS), none, none, analyst)
    texts = {r.job_id: r.job_description or "" for r in result.warehouse["fact_job"].collect()}
    bad = {j for j, t in texts.items() if t and len(t) % 5 == 0}
    assert bad and {r.job_id for r in failed.collect()} == bad
    rows = annotation_summary(result.warehouse).collect()
    assert {r.job_id for r in rows} == set(texts)
    assert {r.job_id for r in rows if r.sentiment_score is None} == bad | {j for j, t in texts.items() if not t}
    assert all(r.phrase_count for r in rows if r.job_id in bad)
    enriched = {r.seq: r for r in enrich_postings(postings, analyst).collect()}
    usual = {r.seq: r for r in enrich_postings(postings, Analyst(f.lexicon, f.stopwords, f.gazetteer)).collect()}
    assert len(enriched) == postings.count()
    assert all((r.phrases, r.entities) == (usual[s].phrases, usual[s].entities) for s, r in enriched.items())
