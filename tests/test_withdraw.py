"""A withdrawn stretch of the feed leaves the warehouse as if it had never been delivered."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hirestar.plans.load import load_warehouse, posting_summary
from hirestar.plans.warehouse import loaded
from hirestar.plans.withdraw import withdraw_delivery, withdrawal_summary
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir

START = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
END = dt.datetime(2024, 8, 1, tzinfo=dt.timezone.utc)


def named(wh):
    """Links, phrases and entities by their names, and the companies of postings."""
    links = wh["job_skill"].join(wh["dim_skill"], "skill_id").select("job_id", "skill_name")
    companies = wh["fact_job"].join(wh["dim_company"], "company_id").select("job_id", "company_name", "company_size", "company_profile")
    tables = [links, wh["job_phrase"].drop("phrase_id"), wh["job_entity"].drop("entity_id"), companies, posting_summary(wh)]
    return [Counter(tuple(r) for r in t.collect()) for t in tables]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_as_if_never_delivered(spark, folder):
    f, before = Feeds(spark, data_dir(folder)), loaded(spark, data_dir(folder))
    replies = [f.sentiment_results, f.phrase_results, f.entity_results]
    after, report = withdraw_delivery(spark, before, f.postings, replies, START, END)
    rest = f.postings.where((F.col("extracted_at") < START) | (F.col("extracted_at") >= END))
    assert named(after.warehouse) == named(load_warehouse(spark, rest, *replies).warehouse)

    there = {r.job_id: r.outcome for r in report.collect()}
    gone = {r.job_id for r in before.accepted.where((F.col("extracted_at") >= START) & (F.col("extracted_at") < END)).collect()}
    left = {r.job_id for r in after.accepted.collect()}
    assert there == {r.job_id: "kept" if r.job_id not in gone else "restored" if r.job_id in left else "removed"
                     for r in before.warehouse["fact_job"].collect()}
    assert "removed" in there.values()
    summary = withdrawal_summary(after.warehouse, report).collect()
    assert all((r.company_name is None) == (r.outcome == "removed") for r in summary) and len(summary) == len(there)
    logged = after.warehouse["audit_log"].count() - before.warehouse["audit_log"].count()
    assert logged == sum(outcome != "kept" for outcome in there.values())

    again, report = withdraw_delivery(spark, after, f.postings, replies, START, END)
    assert {r.outcome for r in report.collect()} == {"kept"}
    assert named(again.warehouse) == named(after.warehouse)
