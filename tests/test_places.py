"""Skill demand by region, and questions that name roles and places.

The postings here are made up for the tests.
"""

import datetime as dt
from collections import Counter

import pytest

from hirestar import schemas
from hirestar.plans.load import load_warehouse
from hirestar.plans.places import names_in, skills_by_role_and_region, skills_for_question

POSTINGS = [  # role, city, country, skills
    ("Engineer", "Springfield", "Utopia", "sql, python"),
    ("engineer ", "SPRINGFIELD", "utopia ", "python, python"),
    ("Sales Engineer", "Springfield", "Utopia", "talk"),
    ("Engineer", "New York", "United States", "sql"),
    ("Engineer", "New York City", "United States", "go"),
    ("Engineer", "Georgia", "Utopia", "rust"),
    ("Nurse", "Tbilisi", "Georgia", "care"),
    ("Nurse", "Nowhere", "Utopia", "care"),
]
REGIONS = [("springfield", "Utopia", "North"), ("Springfield ", "Utopia", "East"), ("New York", "United States", "East"),
           ("Springfield", "UTOPIA", "North"), ("Tbilisi", "Georgia", None), ("Nowhere", "Atlantis", "North")]


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame(REGIONS, schemas.CITY_REGIONS)


@pytest.fixture(scope="module")
def wh(spark):
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i, (role, city, country, skills) in enumerate(POSTINGS, 1):
        row = dict.fromkeys(schemas.POSTINGS.fieldNames())
        row |= dict(job_id=i, seq=i, role=role, location=city, country=country, skills=skills, company="A",
                    job_portal="P", extracted_at=start)
        rows.append(tuple(row.values()))
    empty = [spark.createDataFrame([], s) for s in (
        schemas.SENTIMENT_RESULTS, schemas.PAYLOAD_RESULTS, schemas.PAYLOAD_RESULTS)]
    return load_warehouse(spark, spark.createDataFrame(rows, schemas.POSTINGS), *empty).warehouse


def test_skills_of_each_region(wh, regions):
    """A city in two regions counts in both; spellings of the list stay apart."""
    found = {(r.role_name, r.country, r.region, r.rank): (r.skill_name, r.job_count)
             for r in skills_by_role_and_region(wh, regions, k=2).collect()}
    spring = {1: ("python", 3), 2: ("sql", 1)}
    want = {("Engineer", country, region, rank): one for rank, one in spring.items()
            for country, region in (("Utopia", "North"), ("Utopia", "East"), ("UTOPIA", "North"))}
    want |= {("Sales Engineer", country, region, 1): ("talk", 1)
             for country, region in (("Utopia", "North"), ("Utopia", "East"), ("UTOPIA", "North"))}
    want[("Engineer", "United States", "East", 1)] = ("sql", 1)
    assert found == want


@pytest.mark.parametrize("question, roles, places, skills", [
    ("What do ENGINEERS need in utopia?", ["engineer"], ["utopia"], {"python": 3, "sql": 1, "rust": 1}),
    ("Skills for a sales engineer", ["sales engineer"], [], {"talk": 1}),  # not the engineer inside it
    ("Engineers in New York City", ["engineer"], ["new york city"], {"go": 1}),
    ("New York and New York City", [], ["new york", "new york city"], {"sql": 1, "go": 1}),
    ("nurse jobs in georgia", ["nurse"], ["georgia"], {"care": 1}),  # a country before a city
    ("Engineer, East", ["engineer"], ["east"], {"python": 3, "sql": 2}),
    ("Engineering in Atlantis, northern Utopias!", [], ["utopia"], {"python": 3, "sql": 1, "talk": 1, "rust": 1, "care": 1}),
    ("What is in demand?", [], [], {"python": 3, "sql": 2, "care": 2, "talk": 1, "go": 1, "rust": 1}),
    ("Nurses in the North", ["nurse"], ["north"], {}),
])
def test_questions_name_roles_and_places(wh, regions, question, roles, places, skills):
    named = names_in(wh, regions, question)
    assert (sorted(named.roles), sorted(named.places)) == (roles, places)
    rows = sorted(skills_for_question(wh, regions, question).collect())
    assert {r.skill_name: r.job_count for r in rows} == skills
    assert [(r.position, -r.job_count) for r in rows] == [
        (i, -n) for i, (_, n) in enumerate(Counter(skills).most_common(), 1)]
    assert all((r.roles, r.places) == (roles, places) for r in rows)
