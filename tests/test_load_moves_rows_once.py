"""The load exchanges long texts and child rows as seldom as its keys allow."""

import io
import re
from contextlib import redirect_stdout

import pytest

from hirestar import schemas
from hirestar.operators.stage import Stager
from hirestar.operators.sync import sync_children
from hirestar.plans.load import PHRASES, Warehouse, _checked_versions, _fact_texts, apply_batch


@pytest.fixture
def large_tables(spark):
    """Plan joins as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def _exchanges(df):
    """How many columns each exchange of the plan moves."""
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode="formatted")
    return [int(n) for n in re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", out.getvalue())]


def test_texts_of_versions_move_once(spark, large_tables):
    tables = [spark.createDataFrame([], schemas.RAW[name]) for name in
              ("postings", "sentiment_results", "phrase_results", "entity_results")]
    # An empty local table would be planned away.
    tables = [spark.createDataFrame(t.rdd, t.schema) for t in tables]
    whole = len(schemas.POSTINGS.fields)
    assert len([n for n in _exchanges(_checked_versions(*tables)) if n >= whole]) == 1


def test_texts_stay_in_place_to_leave_out_rejected_versions(spark, large_tables):
    postings = spark.createDataFrame(spark.sparkContext.emptyRDD(), schemas.POSTINGS)
    rejected = spark.createDataFrame(spark.sparkContext.parallelize([(1, 2)]), "job_id bigint, seq bigint")
    assert _exchanges(_fact_texts(postings, rejected)) == []


def test_child_rows_need_few_exchanges(spark, large_tables):
    current = spark.createDataFrame(spark.sparkContext.emptyRDD(), schemas.WAREHOUSE["job_phrase"])
    lists = spark.createDataFrame(spark.sparkContext.parallelize([(1, 1), (1, 2)]), "job_id bigint, seq bigint")
    # Phrases made up for the test.
    elements = spark.createDataFrame(spark.sparkContext.parallelize(
        [(1, 1, 1, "good pay", "Description"), (1, 2, 1, "Good Pay", "Title"), (1, 2, 2, "remote", "Title")]),
        "job_id bigint, seq bigint, position int, phrase string, source_field string")
    moved = []

    def write(df, name):
        moved.extend(_exchanges(df))
        return spark.createDataFrame(spark.sparkContext.parallelize(df.collect()), df.schema)

    table, removed, created = sync_children(current, lists, elements, PHRASES, 0, write)
    assert created == 2 and removed.count() == 0
    assert sorted(map(tuple, table.select("phrase_id", "phrase", "source_field").collect())) == [
        (1, "good pay", "Title"), (2, "remote", "Title")]
    assert len(moved) <= 10


def test_texts_are_written_only_with_the_fact(spark):
    # Two versions of a posting made up for the test; the second is rejected for its reply.
    first = dict(job_id=1, seq=1, company="Ada", location="Rome", country="Italy", role="Cook", job_portal="Web",
                 job_description="Cook well.", benefits="{'Meals'}")
    rows = [first, first | {"seq": 2, "job_description": "Not this one.", "benefits": None}]
    tables = {name: spark.createDataFrame([], schemas.RAW[name])
              for name in ("postings", "sentiment_results", "phrase_results", "entity_results")}
    names = schemas.POSTINGS.fieldNames()
    tables["postings"] = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows],
                                               ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.POSTINGS))
    reply = tables["phrase_results"].schema.fieldNames()
    tables["phrase_results"] = spark.createDataFrame(
        [tuple({"job_id": 1, "seq": 2, "payload": "not JSON"}.get(c) for c in reply)],
        ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in tables["phrase_results"].schema))
    stage, written = Stager(spark), {}

    def write(df, name):
        written[name] = df.columns
        return stage(df, name)

    fact = apply_batch(spark, Warehouse.empty(spark), *tables.values(), stage=write).warehouse["fact_job"]
    assert [tuple(r) for r in fact.select("job_id", "job_description", "benefits").collect()] == [(1, "Cook well.", "Meals")]
    assert [name for name, columns in written.items() if "job_description" in columns] == ["fact"]
