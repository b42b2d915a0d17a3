"""Sentiment score and the warehouse's three-way label.

The stored score is the largest of the three class confidences, rounded half
up to four decimals, and the stored label is derived from that score alone:
below 0.4 is Negative, above 0.6 is Positive, otherwise Neutral.  The score is
a confidence, not a polarity, so a reply that is 95% negative is stored as
Positive.  The service's own label is kept separately where it is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hirestar.schemas import SCORE

NEGATIVE_BELOW = 0.4
POSITIVE_ABOVE = 0.6


def to_score(col: Column) -> Column:
    """Round a double half up to four decimals as decimal(5,4)."""
    return F.round(col.try_cast("decimal(38,18)"), 4).try_cast(SCORE)


def confidence_score(positive: Column | str, neutral: Column | str,
                     negative: Column | str, error: Column | str | None = None) -> Column:
    """Largest class confidence; NULL on error or when any class is NULL."""
    p, u, n = (F.col(c) if isinstance(c, str) else c for c in (positive, neutral, negative))
    bad = p.isNull() | u.isNull() | n.isNull()
    if error is not None:
        e = F.col(error) if isinstance(error, str) else error
        bad = bad | e.isNotNull()
    return F.when(~bad, to_score(F.greatest(p, u, n)))


def classify_sentiment(score: Column | str) -> Column:
    """Label a decimal(5,4) score: Negative, Neutral or Positive; NULL stays NULL."""
    s = F.col(score) if isinstance(score, str) else score
    s = s.cast(SCORE)
    return (F.when(s < F.lit(NEGATIVE_BELOW).cast(SCORE), "Negative")
            .when(s > F.lit(POSITIVE_ABOVE).cast(SCORE), "Positive")
            .when(s.isNotNull(), "Neutral"))


def capitalise(col: Column | str) -> Column:
    """First letter upper case, the rest lower case: ``negative`` -> ``Negative``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
