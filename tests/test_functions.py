"""Scalar rules on hand-made values, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from hirestar.functions import payloads
from hirestar.functions.dates import date_attributes
from hirestar.functions.salary import salary_max, salary_min
from hirestar.functions.sentiment import classify_sentiment, confidence_score
from hirestar.functions.skills import skill_tokens
from hirestar.functions.text import clean_benefits, norm_key


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_salary_bounds(spark):
    cases = {
        "$59K-$99K": ("59000.00", "99000.00"),
        "$59.5k - $99k": ("59500.00", "99000.00"),
        "59000-99000": ("59000000.00", "99000000.00"),
        "$59.555K-$60K": ("59560.00", "60000.00"),
        "$59,000-$99,000": (None, None),
        "$59K": (None, None),
        "negotiable": (None, None),
        "$59K-": ("59000.00", None),
        "-$99K": (None, "99000.00"),
        "1-2-3": ("1000.00", None),
        "1e2-2e2": (None, None),
        "": (None, None),
        None: (None, None),
    }
    df = spark.createDataFrame([(t,) for t in cases], "v string")
    got = {r["v"]: (r["lo"], r["hi"]) for r in
           df.select("v", salary_min("v").alias("lo"), salary_max("v").alias("hi")).collect()}
    for text, (lo, hi) in cases.items():
        want = tuple(None if x is None else Decimal(x) for x in (lo, hi))
        assert got[text] == want, text


def test_sentiment_label_and_score(spark):
    labels = {"0.3999": "Negative", "0.4": "Neutral", "0.6": "Neutral", "0.6001": "Positive",
              "0.60004": "Neutral", None: None}
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    got = {r["v"]: r["l"] for r in df.select("v", classify_sentiment(
        F.col("v").cast("decimal(10,5)").cast("decimal(5,4)")).alias("l")).collect()}
    assert got == labels
    row = spark.createDataFrame([(0.02, 0.03, 0.95, None), (0.5, None, 0.2, None),
                                 (0.2, 0.3, 0.5, "failed")],
                                "p double, u double, n double, e string")
    scores = [r[0] for r in row.select(confidence_score("p", "u", "n", "e")).collect()]
    assert scores == [Decimal("0.9500"), None, None]
    # A reply that is 95% negative is stored as Positive: the score is a confidence.
    assert one(spark, "0.95", classify_sentiment(F.col("v").cast("decimal(5,4)"))) == "Positive"


def test_clean_benefits_and_keys(spark):
    assert one(spark, "{'Health Insurance', 'PTO'}", clean_benefits("v")) == "Health Insurance, PTO"
    assert one(spark, "{'Workers' Comp'}", clean_benefits("v")) == "Workers Comp"
    assert one(spark, "  Acme Corp  ", norm_key("v")) == "  acme corp"
    assert one(spark, "ÉCOLE\t ", norm_key("v")) == "école\t"


def test_split_skills(spark):
    assert one(spark, "a, b,,a", skill_tokens("v")) == ["a", "b", "a"]
    assert one(spark, ",", skill_tokens("v")) == []
    assert one(spark, "   ", skill_tokens("v")) == []
    assert one(spark, None, skill_tokens("v")) is None
    assert one(spark, " Machine  Learning ,SQL,", skill_tokens("v")) == ["Machine  Learning", "SQL"]


def test_date_attributes(spark):
    attrs = date_attributes("d")
    row = spark.createDataFrame([(dt.date(2023, 1, 2),)], "d date").select(
        *[c.alias(k) for k, c in attrs.items()]).first()
    assert (row["month"], row["year"], row["day_of_week"], row["month_number"]) == \
        ("January", 2023, "Monday", 1)


def test_payloads(spark):
    df = spark.createDataFrame([
        ('[{"phrase": "Data Engineering", "source": "Title"}]',), ('[{"phrase": "x"}]',),
        ("[]",), ("null",), (None,), ('[{"phrase": "a", "sou',), ('{"phrase": "a"}',)], "p string")
    rows = df.select(payloads.is_array("p").alias("a"), payloads.is_invalid("p").alias("bad"),
                     payloads.parse_phrases("p").alias("e")).collect()
    assert [r["a"] for r in rows] == [True, True, True, False, False, False, False]
    assert [r["bad"] for r in rows] == [False, False, False, False, False, True, False]
    assert rows[0]["e"][0]["phrase"] == "Data Engineering" and rows[1]["e"][0]["source"] is None
    conf = spark.createDataFrame([("0.99",), ("0.55555",), ("12",), ("abc",), (None,), ("1e-1",)],
                                 "c string").select(payloads.confidence_value(F.col("c"))).collect()
    assert [r[0] for r in conf] == [Decimal("0.9900"), Decimal("0.5556"), None, None, None,
                                    Decimal("0.1000")]
