"""Jobs over a loaded warehouse equal the DuckDB statements that state their results."""

import json
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from hirestar.plans import jobs
from hirestar.plans.warehouse import loaded
from hirestar.plans.warehouse_sql import WAREHOUSE_SQL
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir
from tests.test_feed_against_sql import norm


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def database(spark, base):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name, table in loaded(spark, base).warehouse.tables.items():
        con.register(name, table.toArrow())
    for name in ("postings", "delete_requests"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(base, name)}.parquet')")
    return con


def compared(column, value):
    return json.dumps(json.loads(value), sort_keys=True) if column.endswith("_json") else norm(value)


@pytest.mark.parametrize("name", sorted(WAREHOUSE_SQL))
def test_job_matches_sql(spark, base, database, name):
    found = getattr(jobs, name)(spark, base)
    columns = found.columns
    want = database.execute(f"select {', '.join(columns)} from ({WAREHOUSE_SQL[name]})").fetchall()
    got = found.collect()
    assert got, "the feed has rows for every job"
    assert Counter(tuple(map(compared, columns, r)) for r in got) == Counter(tuple(map(compared, columns, r)) for r in want)


def test_postings_with_a_phrase(spark, base):
    rows = jobs.job_key_phrases(spark, base).collect()
    phrase = Counter(r.phrase.lower() for r in rows if r.phrase).most_common(1)[0][0]
    found = jobs.jobs_with_phrase(spark, base, phrase.upper() + " ")
    want = [r for r in rows if r.phrase and r.phrase.rstrip(" ").lower() == phrase]
    assert len(want) > 1 and sorted(found.select(*rows[0].__fields__).collect()) == sorted(want)


def test_sample_is_exact_and_repeatable(spark, base):
    rows = jobs.sample_postings(spark, base, n=300).collect()
    assert len(rows) == 300 and sorted(rows) == sorted(jobs.sample_postings(spark, base, n=300).collect())
    there = Counter((r.job_id, r.seq) for r in Feeds(spark, base).postings.select("job_id", "seq").collect())
    assert not Counter((r.job_id, r.seq) for r in rows) - there
    assert sorted(rows) != sorted(jobs.sample_postings(spark, base, n=300, seed=1).collect())


def test_ingested_postings(spark, base):
    """Every delivered row, renamed and cut; other text as it was."""
    found = {}
    for r in jobs.ingest_postings(spark, base).collect():
        found.setdefault(r.seq, []).append(r)
    raw = Feeds(spark, base).postings.collect()
    assert sum(map(len, found.values())) == len(raw)
    for r in raw:
        own = found[r.seq][0]
        cut = lambda text, n=255: text and text[:n]
        assert (own.company_name, own.city, own.job_title, own.contact_number, own.skills_string, own.job_description) == (
            cut(r.company), cut(r.location), cut(r.job_title), cut(r.contact, 50), r.skills, r.job_description)
        known = r.latitude is not None and r.latitude == r.latitude
        assert (own.latitude is not None) == known
        assert not known or abs(float(own.latitude) - r.latitude) <= 5.1e-7


def test_preview_of_replies(spark, base):
    found = [tuple(r) for r in jobs.preview_enrichment(spark, base).collect()]
    f = Feeds(spark, base)
    best = {}
    for r in f.sentiment_results.where("error is null").collect():
        best[r.job_id, r.seq] = max(best.get((r.job_id, r.seq), (r.received_at,)), (r.received_at, r.label, r.positive, r.neutral, r.negative))
    want = [("sentiment", *key, None, r[1].capitalize(), None, max(r[2:])) for key, r in sorted(best.items())[:5]]
    for section, table, count in (("phrase", f.phrase_results, 10), ("entity", f.entity_results, 10)):
        last = table.groupBy("job_id", "seq").agg(F.max_by("payload", "received_at").alias("p")).collect()
        rows = []
        for r in sorted(last, key=lambda r: r[:2]):
            try:
                elements = json.loads(r.p or "null") or []
            except ValueError:
                continue
            for i, e in enumerate(elements, 1):
                rows.append((section, r.job_id, r.seq, i, e["phrase"], e.get("source") or "Description", None) if section == "phrase"
                            else (section, r.job_id, r.seq, i, e["entity"], e.get("type"), e.get("confidence") and float(e["confidence"])))
        want += rows[:count]
    assert sorted(map(str, found)) == sorted(map(str, want))


def test_batched_scores_and_the_classifier(spark, base, tmp_path):
    texts = {r.seq: r.job_description for r in Feeds(spark, base).postings.dropDuplicates(["seq"]).collect()}
    tone = {r.seq: (round(max(r.positive, r.neutral, r.negative), 9), r.model_label) for r in jobs.text_sentiment(spark, base).collect()}
    scored = jobs.enrich_batched(spark, base).collect()
    assert {r.seq for r in scored} == set(texts) and not any(r.error for r in scored)
    assert all((round(r.score, 9), r.label) == tone[r.seq] for r in scored if texts[r.seq])
    jobs.learn_sentiment_classifier(spark, base, str(tmp_path / "model")).count()
    measured = json.loads(spark.read.text(str(tmp_path / "model" / "metrics")).first()[0])
    assert measured["holdout_accuracy"] >= measured["majority_accuracy"] + 0.05
