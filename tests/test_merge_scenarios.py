"""Load semantics on small made-up batches, one change at a time.

All names, ids and payloads below are invented for the tests.
"""

import datetime as dt

import pytest

from hirestar import schemas
from hirestar.plans.deletes import apply_deletes
from hirestar.plans.load import Warehouse, apply_batch

T0 = dt.datetime(2024, 1, 1)


def posting(seq, job_id=1, **kw):
    row = {f.name: None for f in schemas.POSTINGS.fields}
    row.update(job_id=job_id, job_title="Data Engineer", company="Acme", location="Paris",
               country="France", role="Engineer", job_portal="Portal A",
               job_posting_date=dt.date(2024, 1, 2), skills="a, b", seq=seq,
               extracted_at=T0 + dt.timedelta(seconds=seq))
    row.update(kw)
    return tuple(row[f.name] for f in schemas.POSTINGS.fields)


def reply(job_id, seq, payload):
    return (job_id, seq, payload, T0 + dt.timedelta(seconds=seq, minutes=1))


class Loader:
    def __init__(self, spark):
        self.spark = spark
        self.state = Warehouse.empty(spark)
        self.phrases, self.entities = [], []

    def load(self, rows, phrases=(), entities=()):
        self.phrases += list(phrases)
        self.entities += list(entities)
        sp = self.spark
        res = apply_batch(
            sp, self.state, sp.createDataFrame(rows, schemas.POSTINGS),
            sp.createDataFrame([], schemas.SENTIMENT_RESULTS),
            sp.createDataFrame(self.phrases, schemas.PAYLOAD_RESULTS),
            sp.createDataFrame(self.entities, schemas.PAYLOAD_RESULTS), "tester", T0)
        self.state = res.warehouse
        return res

    def rows(self, table, *cols):
        return sorted(tuple(r) for r in self.state[table].select(*cols).collect())


@pytest.fixture
def loader(spark):
    return Loader(spark)


def test_company_attributes_and_audit(loader):
    loader.load([posting(1, company_size=10)])
    loader.load([posting(2, company="ACME  ", company_size=20), posting(3, company_size=None)])
    assert loader.rows("dim_company", "company_id", "company_name", "company_size") == \
        [(1, "Acme", 20)]
    ops = loader.rows("audit_log", "seq", "table_name", "operation")
    assert [o for o in ops if o[1] == "Company_Dimension_Table"] == [
        (1, "Company_Dimension_Table", "INSERT"), (2, "Company_Dimension_Table", "UPDATE"),
        (3, "Company_Dimension_Table", "UPDATE")]


def test_same_city_two_countries(loader):
    loader.load([posting(1), posting(2, job_id=2, country="USA")])
    assert loader.rows("dim_location", "city", "country") == [("Paris", "France"),
                                                               ("Paris", "USA")]


def test_null_title_and_date_keep_title(loader):
    loader.load([posting(1)])
    loader.load([posting(2, job_title=None, job_posting_date=None)])
    assert loader.rows("fact_job", "job_title", "date_id") == [("Data Engineer", None)]


def test_skill_sync(loader):
    loader.load([posting(1, skills="a, b")])
    first = dict(loader.rows("job_skill", "skill_id", "job_skill_id"))
    loader.load([posting(2, skills="b, c")])
    links = loader.rows("job_skill", "job_skill_id", "skill_id")
    names = dict(loader.rows("dim_skill", "skill_id", "skill_name"))
    assert sorted(names[s] for _, s in links) == ["b", "c"]
    assert (first[2], 2) in links  # b keeps its link id
    assert sorted(names.values()) == ["a", "b", "c"]  # a stays in the dimension
    loader.load([posting(3, skills="   "), posting(4, skills=None)])
    assert loader.rows("job_skill", "job_skill_id", "skill_id") == links
    loader.load([posting(5, skills=",")])
    assert loader.rows("job_skill", "job_skill_id") == []
    loader.load([posting(6, job_id=2, skills="a, a")])
    assert len(loader.rows("job_skill", "job_skill_id")) == 2


def test_phrase_and_entity_sync(loader):
    loader.load([posting(1), posting(2, job_id=2)],
                phrases=[reply(1, 1, '[{"phrase": "Data", "source": "Job Title"}, {"phrase": "ETL"}]'),
                         reply(2, 2, '[{"phrase": "SQL"}]')],
                entities=[reply(1, 1, '[{"entity": "Acme", "type": "Org", "confidence": 0.99}]')])
    assert loader.rows("job_phrase", "job_id", "phrase", "source_field") == [
        (1, "Data", "Job Title"), (1, "ETL", "Description"), (2, "SQL", "Description")]
    loader.load([posting(3)], phrases=[reply(1, 3, "[]")],
                entities=[reply(1, 3, '[{"entity": "ACME", "type": "org", "confidence": "0.5"}]')])
    assert loader.rows("job_phrase", "job_id", "phrase") == [(2, "SQL")]
    assert loader.rows("job_entity", "entity_id", "entity_name", "confidence") == [
        (1, "Acme", __import__("decimal").Decimal("0.5000"))]


def test_reject_changes_nothing(loader):
    res = loader.load([posting(1, role=None)])
    assert [tuple(r) for r in res.rejected.select("seq", "reasons").collect()] == \
        [(1, ["missing_role"])]
    assert loader.rows("dim_company", "company_id") == []
    assert loader.rows("audit_log", "log_id") == []


def test_first_load_audit_rows(loader):
    loader.load([posting(1, skills="x, y, z")])
    assert len(loader.rows("audit_log", "log_id")) == 9


def test_delete(spark, loader):
    loader.load([posting(1), posting(2, job_id=2)],
                phrases=[reply(1, 1, '[{"phrase": "Data"}]')])
    requests = spark.createDataFrame([(1, 1, T0, "ops"), (2, -1, T0, "ops"), (3, None, T0, "ops")],
                                     schemas.DELETE_REQUESTS)
    wh, report = apply_deletes(spark, loader.state, requests, "tester", T0)
    assert sorted(tuple(r) for r in report.collect()) == [(-1, False, 0, 0, 0), (1, True, 2, 1, 0)]
    assert sorted(r[0] for r in wh["fact_job"].select("job_id").collect()) == [2]
    assert wh["dim_company"].count() == 1
    deletes = wh["audit_log"].where("operation = 'DELETE'").select("record_id", "details").collect()
    assert [tuple(r) for r in deletes] == [(1, "Job Deleted: Data Engineer")]


def test_skill_count_is_the_number_of_links(loader):
    """A repeated skill has two links, which a later list with that skill keeps."""
    from hirestar.plans.load import posting_summary

    loader.load([posting(1, skills="a, a"), posting(2, skills="a")])
    assert [r.skill_count for r in posting_summary(loader.state).collect()] == [2]
