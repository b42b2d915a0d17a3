"""The set-based load equals versions applied one at a time."""

import datetime as dt
from collections import Counter

import pytest

from hirestar.plans.load import load_warehouse, posting_summary
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir
from tests.sequential import simulate

STAMP = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark):
    base = data_dir(request.param)
    f = Feeds(spark, base)
    res = load_warehouse(spark, f.postings, f.sentiment_results, f.phrase_results,
                         f.entity_results, "tester", STAMP)
    return res, simulate(base)


def _rows(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def test_dimensions(both):
    res, sim = both
    wh = res.warehouse
    d = sim["dims"]
    assert _rows(wh["dim_company"], ["company_id", "company_name", "company_size",
                                     "company_profile"]) == {
        (v["id"], v["names"][0], v["attrs"]["size"], v["attrs"]["profile"])
        for v in d["company"].values()}
    assert _rows(wh["dim_location"], ["location_id", "city", "country", "latitude",
                                      "longitude"]) == {
        (v["id"], *v["names"], v["attrs"]["lat"], v["attrs"]["lon"])
        for v in d["location"].values()}
    assert _rows(wh["dim_role"], ["role_id", "role_name"]) == {
        (v["id"], v["names"][0]) for v in d["role"].values()}
    assert _rows(wh["dim_portal"], ["portal_id", "portal_name"]) == {
        (v["id"], v["names"][0]) for v in d["portal"].values()}
    assert _rows(wh["dim_date"], ["date_id", "full_date"]) == {
        (v["id"], v["names"][0]) for v in d["date"].values()}
    assert _rows(wh["dim_skill"], ["skill_id", "skill_name"]) == {
        (v["id"], v["names"][0]) for v in d["skill"].values()}


def test_fact(both):
    res, sim = both
    cols = ["job_id", "company_id", "location_id", "role_id", "portal_id", "date_id",
            "job_title", "job_description", "experience", "qualifications", "salary_min",
            "salary_max", "work_type", "preference", "benefits", "contact_person",
            "contact_number", "responsibilities", "sentiment_score", "sentiment_label"]
    got = _rows(res.warehouse["fact_job"], cols)
    want = {tuple([j] + [row[c] for c in cols[1:]]) for j, row in sim["fact"].items()}
    assert got == want


def test_children(both):
    res, sim = both
    wh = res.warehouse
    assert _rows(wh["job_skill"], ["job_skill_id", "job_id", "skill_id"]) == {
        (i, j, s) for i, (j, s) in sim["links"].items()}
    assert _rows(wh["job_phrase"], ["phrase_id", "job_id", "phrase", "source_field"]) == {
        (i, r["job_id"], r["phrase"], r["source_field"]) for i, r in sim["phrases"].items()}
    assert _rows(wh["job_entity"], ["entity_id", "job_id", "entity_name", "entity_type",
                                    "confidence"]) == {
        (i, r["job_id"], r["entity_name"], r["entity_type"], r["confidence"])
        for i, r in sim["entities"].items()}


def test_audit_and_rejects(both):
    res, sim = both
    wh = res.warehouse
    got = Counter(tuple(r) for r in wh["audit_log"].select(
        "seq", "table_name", "operation", "record_id", "details").collect())
    assert got == Counter(sim["audit"])
    assert {(r["seq"], tuple(r["reasons"])) for r in wh["rejects"].collect()} == {
        (s, tuple(v[1])) for s, v in sim["rejects"].items()}
    log_ids = [r[0] for r in wh["audit_log"].select("log_id").collect()]
    assert sorted(log_ids) == list(range(1, len(log_ids) + 1))


def test_summary_skill_count(both):
    res, sim = both
    got = {r["job_id"]: r["skill_count"] for r in posting_summary(res.warehouse).collect()}
    links = Counter(j for j, _ in sim["links"].values())
    assert got == {j: links[j] for j in sim["fact"]}
