"""Batched loading with stops and restarts ends identical to one full load."""

import datetime as dt
import os

import pytest

from hirestar import schemas
from hirestar.plans.incremental import incremental_load, load_batch
from hirestar.plans.load import load_warehouse, posting_summary
from hirestar.session import scratch_path
from hirestar.sources.feeds import Feeds
from hirestar.sources.store import TABLES
from tests.conftest import data_dir

STAMP = dt.datetime(2025, 1, 1)


def _table(df):
    cols = sorted(c for c in df.columns if c not in ("changed_at",))
    from collections import Counter

    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                   for r in df.select(*cols).collect())


@pytest.mark.parametrize("batch_size", [450])
def test_stop_resume_equals_full_load(spark, batch_size):
    f = Feeds(spark, data_dir("odd"))
    full = load_warehouse(spark, f.postings, f.sentiment_results, f.phrase_results,
                          f.entity_results, "tester", STAMP).warehouse
    root = scratch_path(spark, "incremental-test")
    args = (f.postings, f.sentiment_results, f.phrase_results, f.entity_results)
    incremental_load(spark, root, *args, batch_size=batch_size, max_batches=2,
                     changed_by="tester", changed_at=STAMP)
    store = incremental_load(spark, root, *args, batch_size=batch_size,
                             changed_by="tester", changed_at=STAMP)
    n = store.latest()["n"]
    assert n > 2
    inc = store.read()
    for name in TABLES:
        assert _table(inc[name]) == _table(full[name]), name
    # A rerun with nothing new commits nothing.
    again = incremental_load(spark, root, *args, batch_size=batch_size,
                             changed_by="tester", changed_at=STAMP)
    assert again.latest()["n"] == n
    _one_posting_rewrites_only_its_buckets(spark, again, f)


def _one_posting_rewrites_only_its_buckets(spark, store, f):
    """Another version of a known posting leaves all other files and all logs in place."""
    last = store.latest()
    row = f.postings.where("company is not null and location is not null and country is not null "
                           "and role is not null and job_portal is not null and skills like '%, %'").first().asDict()
    row |= {"seq": last["last_seq"] + 1, "skills": "sql"}
    files = set(_files(store.root))
    summary = {r.job_id: r for r in posting_summary(store.read()).collect()}
    load_batch(store, spark.createDataFrame([tuple(row.values())], schemas.POSTINGS),
               [f.sentiment_results, f.phrase_results, f.entity_results], "tester", STAMP)
    record = store.latest()
    assert files < set(_files(store.root))
    for name, buckets in record["tables"].items():
        changed = {b for b, folder in buckets.items() if last["tables"][name].get(b) != folder}
        assert len(changed) <= 1, name
    assert all(record["logs"][name][:-1] == folders for name, folders in last["logs"].items())
    found = {r.job_id: r for r in posting_summary(store.read()).collect()}
    assert found[row["job_id"]].skill_count == 1
    assert {j: r for j, r in found.items() if j != row["job_id"]} == {
        j: r for j, r in summary.items() if j != row["job_id"]}


def _files(root):
    return [(path, os.stat(path).st_mtime_ns) for folder, _, names in os.walk(f"{root.removeprefix('file:')}/data")
            for path in (os.path.join(folder, name) for name in names)]
