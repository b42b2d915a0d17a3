"""Jobs over many descriptions exchange the texts seldom and never what is made of them."""

import io
from contextlib import redirect_stdout

from hirestar.operators.stage import Stager
from hirestar.plans.feed import data_quality_report
from hirestar.plans.ml import learn_sentiment_classifier
from hirestar.plans.retrieval import near_duplicate_postings
from hirestar.plans.search_index import _weighted_terms


def _plan(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _moved(df):
    """The columns that each exchange of the plan moves."""
    lines = _plan(df).splitlines()
    return [after for line, after in zip(lines, lines[1:]) if line.endswith(") Exchange")]


def _described(spark, texts):
    return spark.createDataFrame(spark.sparkContext.parallelize(list(enumerate(texts, 1))), "job_id long, job_description string")


def test_near_copies_are_found_without_moving_their_shingles(spark):
    # Descriptions made up for the test: 1 and 2 are copies, 3 differs in its last word.
    text = " ".join(f"word{i}" for i in range(60))
    described = _described(spark, [text, text.upper(), text + " more", "something else altogether", "--"])
    moved = []

    def write(df, name):
        moved.extend(_moved(df))
        return spark.createDataFrame(spark.sparkContext.parallelize(df.collect()), df.schema)

    pairs = near_duplicate_postings({"fact_job": described}, stage=write)
    assert sorted((r[0], r[1], round(r[2], 6)) for r in pairs.collect()) == [
        (1, 2, 1.0), (1, 3, round(58 / 59, 6)), (2, 3, round(58 / 59, 6))]
    moved += _moved(pairs)
    assert moved and not [m for m in moved if "shingles" in m]


def test_index_moves_texts_once_and_terms_once(spark):
    described = _described(spark, ["Bake bread, bake cakes", "Bake bread"])
    # Written, so that the planner knows how short the list is.
    stopwords = Stager(spark)(spark.createDataFrame([("and",)], "word string"), "stopwords")
    terms = _weighted_terms(described, stopwords, 2)
    # The short list of stop words is exchanged too.
    assert len([m for m in _moved(terms) if "job_id#" in m]) == 2
    assert [(r.term, r.job_id, r.term_count, round(r.weight, 6)) for r in terms.collect()] == [
        ("bake", 1, 2, 0.0), ("bake", 2, 1, 0.0), ("bread", 1, 1, 0.0), ("bread", 2, 1, 0.0), ("cakes", 1, 1, 1.0)]


def test_training_reads_the_feed_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    # Descriptions made up for the test.
    rows = [(i, i, "good kind team" if i % 2 else "rigid harsh rules") for i in range(1, 61)]
    postings = spark.createDataFrame(spark.sparkContext.parallelize(rows).map(counted),
                                     "job_id long, seq long, job_description string")
    replies = spark.createDataFrame([(i, i, None, i, "Positive" if i % 2 else "Negative") for i in range(1, 61)],
                                    "job_id long, seq long, error string, received_at long, label string")
    found = learn_sentiment_classifier(spark, postings, replies, str(tmp_path / "model")).collect()
    assert found and all(r.label == r.predicted for r in found)
    assert read.value == len(rows)


def test_profile_counts_distinct_values_without_holding_texts(spark):
    long = "x" * 500
    # Values made up for the test.
    rows = spark.createDataFrame([(1, long, 0.0, 0.0), (2, long + "y", -0.0, float("nan")), (3, " ", float("nan"), None), (3, None, None, 1.5)],
                                 "job_id long, company string, pay double, latitude double")
    report = data_quality_report(rows)
    assert {tuple(r) for r in report.collect()} == {
        ("job_id", 4, 0, 0, 3), ("company", 4, 1, 1, 3), ("pay", 4, 1, 0, 2), ("latitude", 4, 2, 0, 2)}
    assert not [m for m in _moved(report) if "company#" in m]
