"""Raw-feed jobs equal the DuckDB statements that state their results."""

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from hirestar.plans import jobs
from hirestar.plans.feed_sql import ORACLE_SQL
from tests.conftest import data_dir

TABLES = ["postings", "sentiment_results", "phrase_results", "entity_results",
          "delete_requests", "lexicon", "gazetteer", "stopwords"]


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(base, sql, columns):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(base, t)}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, folder, name):
    base = data_dir(folder)
    df = getattr(jobs, name)(spark, base)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    want = duck(base, ORACLE_SQL[name], df.columns)
    assert got == want
