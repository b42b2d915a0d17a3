"""The text-analysis service's replies, reduced to one per posting version.

Replies can arrive more than once per version; only the latest received one
counts (for sentiment, the latest one without an error).  Ties on the receive
time are broken by the reply's content, so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.functions.sentiment import confidence_score, classify_sentiment, capitalise


def latest_payload(results: DataFrame) -> DataFrame:
    """``(job_id, seq, payload)`` of each version's latest-received reply."""
    return (results.groupBy("job_id", "seq")
            .agg(F.max(F.struct("received_at", "payload")).alias("_r"))
            .select("job_id", "seq", F.col("_r.payload").alias("payload")))


def latest_sentiment(results: DataFrame) -> DataFrame:
    """Each version's latest error-free sentiment reply, scored and labelled.

    Columns: job_id, seq, sentiment_score decimal(5,4), sentiment_label (the
    warehouse's label from the score), service_label (the service's own label,
    capitalised) and the three class confidences.
    """
    ok = results.where(F.col("error").isNull())
    latest = (ok.groupBy("job_id", "seq")
              .agg(F.max(F.struct("received_at", "positive", "neutral", "negative", "label"))
                   .alias("_r"))
              .select("job_id", "seq", "_r.positive", "_r.neutral", "_r.negative", "_r.label"))
    score = confidence_score("positive", "neutral", "negative")
    return latest.select("job_id", "seq", score.alias("sentiment_score"),
                         classify_sentiment(score).alias("sentiment_label"),
                         capitalise("label").alias("service_label"),
                         "positive", "neutral", "negative")
