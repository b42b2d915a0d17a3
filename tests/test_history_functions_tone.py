"""Posting states, SQL functions, catalog tables and the tone stream, against direct versions."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hirestar.functions.salary import salary_max, salary_min
from hirestar.functions.sentiment import classify_sentiment
from hirestar.functions.skills import skill_tokens
from hirestar.functions.text import clean_benefits
from hirestar.plans.history import SHOWN, posting_history
from hirestar.plans.load import posting_summary
from hirestar.plans.sql_functions import sql_with_functions
from hirestar.plans.warehouse import loaded
from hirestar.session import scratch_path
from hirestar.sources.catalog import HEADINGS, ingest_catalog_table
from hirestar.sources.conform import conform_postings
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


def test_states_of_postings(spark, base):
    result = loaded(spark, base)
    states = defaultdict(list)
    for r in sorted(result.resolved.select("job_id", "seq", *SHOWN.values()).collect(), key=lambda r: r.seq):
        new = dict(zip(SHOWN, r[2:]))
        last = states[r.job_id][-1][1] if states[r.job_id] else {}
        for c in ("job_title", "salary_min", "salary_max", "work_type"):
            new[c] = last.get(c) if new[c] is None else new[c]
        if new != last:
            states[r.job_id].append((r.seq, new))
    want = {(j, i): (seq, own[i][0] if i < len(own) else None, *values.values())
            for j, own in states.items() for i, (seq, values) in enumerate(own, 1)}
    found = posting_history(result.resolved)
    assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == want and len(want) > len(states)
    now = found.where("to_seq is null").select("job_id", *SHOWN)
    assert sorted(map(str, now.collect())) == sorted(map(str, posting_summary(result.warehouse)
                                                         .select("job_id", *SHOWN).collect()))


def test_functions_in_sql(spark, base):
    """Each function gives what the column function of its rule gives, without Python workers."""
    wh, postings = loaded(spark, base).warehouse, Feeds(spark, base).postings
    found = sql_with_functions(spark, wh, postings)
    assert "Python" not in found._jdf.queryExecution().toString()
    links = Counter(r.job_id for r in wh["job_skill"].collect())
    facts = wh["fact_job"].select("job_id", classify_sentiment("sentiment_score").alias("label"))
    want = (postings.dropDuplicates(["seq"]).join(facts, "job_id").select(
        "job_id", "seq", F.explode(skill_tokens("skills")), salary_min("salary_range"), salary_max("salary_range"),
        clean_benefits("benefits"), "label"))
    assert Counter(map(tuple, found.collect())) == Counter((*r, links[r.job_id]) for r in want.collect())
    odd = ["$59K-$99K", "59.5-", "-$7K", "1-2\n", "1.-.5", "K", None, "$1,000-$2", "1-2-3", "9" * 30 + "-1"]
    texts = spark.createDataFrame([(t,) for t in odd], "t string")
    texts.createOrReplaceTempView("salary_texts")
    assert spark.sql("SELECT fn_ParseSalaryMin(t), fn_ParseSalaryMax(t), fn_GetSkillCount(-5) FROM salary_texts").collect() \
        == [(*r, 0) for r in texts.select(salary_min("t"), salary_max("t")).collect()]


def test_catalog_table(spark, base):
    postings = Feeds(spark, base).postings
    for name, columns in (("whole", list(HEADINGS)), ("part", ["job_id", "location", "seq"])):
        (postings.select(*[F.col(c).alias(HEADINGS[c]) for c in columns], F.lit(1).alias("job_title"))
         .write.mode("overwrite").option("path", scratch_path(spark, name)).saveAsTable(f"postings_{name}"))
    assert HEADINGS["job_posting_date"] == "Job Posting Date"
    found = ingest_catalog_table(spark, "spark_catalog.default.postings_whole")
    assert found.exceptAll(conform_postings(postings)).count() == 0 and found.count() == postings.count()
    part = ingest_catalog_table(spark, "spark_catalog.default.postings_part")
    assert part.columns == found.columns and part.where("job_title is not null or city is null").count() == \
        postings.where("location is null").count()
    with pytest.raises(AnalysisException):
        ingest_catalog_table(spark, "spark_catalog.default.no_such_table")
    with pytest.raises(ValueError):
        ingest_catalog_table(spark, "postings_part")
