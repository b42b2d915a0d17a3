"""Accounts of the feed, agreement of the analyses, the search index and exact ranks."""

import dataclasses
import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hirestar.plans import graph, jobs
from hirestar.plans.accounts import open_postings_by_day, reconcile_load
from hirestar.plans.market import profile_text
from hirestar.plans.search_index import build_search_index, search_index
from hirestar.plans.warehouse import loaded
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_a_lost_version_is_noticed(spark, base):
    result, postings = loaded(spark, base), Feeds(spark, base).postings
    one = result.resolved.agg(F.min("seq")).first()[0]
    short = dataclasses.replace(result, resolved=result.resolved.where(F.col("seq") != one))
    with pytest.raises(RuntimeError, match="lost 1 version"):
        reconcile_load(postings, short)


def test_postings_open_and_close_in_order_of_time(spark):
    day = lambda n, hour=0: dt.datetime(2024, 1, n, hour, tzinfo=dt.timezone.utc)
    versions = spark.createDataFrame(
        [(1, day(2)), (1, day(2)), (1, day(3)), (2, day(2, 5)), (1, day(6)), (3, day(6, 1))], "job_id long, extracted_at timestamp")
    # The first request comes before its posting, the next at the time of a version.
    requests = spark.createDataFrame(
        [(2, day(1)), (1, day(3)), (1, day(4)), (None, day(4)), (9, day(5)), (3, day(8))], "job_id long, requested_at timestamp")
    found = [tuple(r) for r in open_postings_by_day(versions, requests).orderBy("day").collect()]
    assert found == [(dt.date(2024, 1, n), *rest) for n, *rest in [
        (2, 2, 0, 2), (3, 0, 1, 1), (4, 0, 0, 1), (5, 0, 0, 1), (6, 2, 0, 3), (7, 0, 0, 3), (8, 0, 1, 2)]]
    assert open_postings_by_day(versions.limit(0), requests).count() == 0


def test_text_of_a_profile(spark):
    cases = {'{"Sector": "Energy "}': "Energy ", '{"Sector": 5}': None, '{"Sector": null}': None, '{"sector": "Energy"}': None,
             '[{"Sector": "Energy"}]': None, '{"Sector": "Energy"} x': None, '{"Sector": "Energy"}, {}': None, '{"Sector": ""}': "",
             "{'Sector': 'Unknown', CEO: }": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in cases], "profile string").select("profile", profile_text("profile", "Sector")).collect()
    assert {r[0]: r[1] for r in rows} == cases


def test_exact_ranks_report_their_change(spark, base):
    wh = loaded(spark, base).warehouse
    ranking = graph.rank_skills(wh, bound=1e-10)
    assert 0 <= ranking.change <= 1e-10 and ranking.rounds > 0
    scores = {r.node: r.score for r in ranking.scores.collect()}
    weights, skills = defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for r in wh["job_skill"].collect():
        skills[r.job_id].add(r.skill_id)
    for together in skills.values():
        for a in together:
            for b in together - {a}:
                weights[a][b] += 1
    n, idle = len(scores), sum(s for v, s in scores.items() if v not in weights)
    after = dict.fromkeys(scores, 0.15 / n + 0.85 * idle / n)
    for u, links in weights.items():
        for v, w in links.items():
            after[v] += 0.85 * scores[u] * w / sum(links.values())
    assert set(scores) == set().union(*skills.values()) and abs(sum(scores.values()) - 1) < 1e-9
    assert sum(abs(after[v] - scores[v]) for v in scores) <= 1e-10


def test_search_index_answers_like_the_descriptions(spark, base, tmp_path):
    wh, stopwords = loaded(spark, base).warehouse, Feeds(spark, base).stopwords
    index = build_search_index(wh, stopwords, str(tmp_path / "index"))
    lengths = index.groupBy("job_id").agg(F.sum(F.col("weight") * F.col("weight"))).collect()
    assert lengths and all(abs(r[1] - 1) < 1e-9 for r in lengths)
    first = wh["fact_job"].where(F.length("job_description") > 0).orderBy("job_id").first().job_description
    for question in (first, first[:60].upper(), "the", "no-such-word", ""):
        want = jobs.similar_postings(spark, base, question).collect()
        got = search_index(spark, str(tmp_path / "index"), question, stopwords).collect()
        assert [(r.rank, round(r.score, 9)) for r in got] == [(r.rank, round(r.score, 9)) for r in want]


def test_agreement_of_offline_analyses(spark, base):
    f = Feeds(spark, base)
    described = {(r.job_id, r.seq) for r in f.postings.collect() if r.job_description}
    key = lambda text: text.rstrip(" ").lower()

    def latest(results, value):
        best = {}
        for r in results.collect():
            reply = value(r)
            if reply is not None and (r.job_id, r.seq) in described:
                best[r.job_id, r.seq] = max(best.get((r.job_id, r.seq), (r.received_at, reply)), (r.received_at, reply))
        return {version: reply for version, (_, reply) in best.items()}

    def array(r):
        try:
            return r.payload if isinstance(json.loads(r.payload or "null"), list) else None
        except ValueError:
            return None

    tones = latest(f.sentiment_results, lambda r: r.label if r.error is None else None)
    phrases, entities = latest(f.phrase_results, array), latest(f.entity_results, array)
    service = {
        "sentiment": {(v, key(label)) for v, label in tones.items()},
        "phrases": {(v, key(e["phrase"])) for v, p in phrases.items() for e in json.loads(p)
                    if e.get("phrase") and e.get("source") != "Job Title"},
        "entities": {(v, key(e["entity"]), key(e["type"])) for v, p in entities.items() for e in json.loads(p)
                     if e.get("entity") and e.get("type")}}
    own = {
        "sentiment": {((r.job_id, r.seq), key(r.model_label)) for r in jobs.text_sentiment(spark, base).collect()},
        "phrases": {((r.job_id, r.seq), key(r.phrase)) for r in jobs.text_key_phrases(spark, base).collect()},
        "entities": {((r.job_id, r.seq), key(r.entity_name), key(r.entity_type)) for r in jobs.text_entities(spark, base).collect()}}
    found = {r.analysis: r for r in jobs.evaluate_offline_analysis(spark, base).collect()}
    assert set(found) == set(service)
    for name, covered in (("sentiment", tones), ("phrases", phrases), ("entities", entities)):
        mine = {x for x in own[name] if x[0] in covered}
        both = len(mine & service[name])
        assert tuple(found[name])[1:] == (len(covered), len(service[name]), len(mine), both, both / len(mine), both / len(service[name]))
