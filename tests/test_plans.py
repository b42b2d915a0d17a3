"""Physical plans: no Python in the load, no cartesian products, filters and
column selections pushed to the Parquet scans."""

import pytest

from hirestar.plans import jobs, views
from hirestar.plans.warehouse import loaded
from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans(spark):
    base = data_dir("sf0.001")
    wh = loaded(spark, base).warehouse
    for df in [views.skill_demand(wh), views.job_details(wh), views.salary_by_role(wh),
               jobs.top_skills(spark, base), jobs.skill_pairs(spark, base)]:
        text = plan(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_scan_pruning_and_pushdown(spark):
    base = data_dir("sf0.001")
    text = plan(jobs.portal_freshness(spark, base))
    assert "ReadSchema: struct<job_portal:string,job_posting_date:date,seq:bigint,extracted_at" in text
    assert "PushedFilters: [IsNotNull(job_portal), IsNotNull(job_posting_date)]" in text


def test_load_plans_stay_on_the_jvm(spark):
    res = loaded(spark, data_dir("sf0.001"))
    for name, df in res.warehouse.tables.items():
        text = plan(df)
        assert "PythonUDF" not in text and "MapInPandas" not in text, name
