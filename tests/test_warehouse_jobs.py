"""Reports, graph, estimates and retrieval over a loaded sample warehouse,
checked against direct Python computations on the same tables."""

import json
import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirestar.plans import analytics, approx, graph, reports, retrieval, views
from hirestar.plans.warehouse import loaded
from hirestar.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def wh(spark):
    return loaded(spark, data_dir("sf0.001")).warehouse


@pytest.fixture(scope="module")
def tables(wh):
    def rows(name):
        return [r.asDict() for r in wh[name].collect()]
    return {n: rows(n) for n in ["fact_job", "job_skill", "dim_skill", "dim_role", "dim_company"]}


def test_skill_demand_and_top(wh, tables):
    counts = Counter(r["skill_id"] for r in tables["job_skill"])
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [(r["skill_id"], r["job_count"], r["demand_rank"])
           for r in views.skill_demand(wh).orderBy("demand_rank").collect()]
    assert got == [(s, c, i + 1) for i, (s, c) in enumerate(ranked)]
    top = reports.top_skills(wh, 10).orderBy("demand_rank").collect()
    assert [r["skill_id"] for r in top] == [s for s, _ in ranked[:10]]


def test_salary_by_role(wh, tables):
    by_role = defaultdict(list)
    for r in tables["fact_job"]:
        by_role[r["role_id"]].append(r)
    for r in views.salary_by_role(wh).collect():
        rows = by_role[r["role_id"]]
        mins = [float(x["salary_min"]) for x in rows if x["salary_min"] is not None]
        assert r["job_count"] == len(rows)
        assert (r["avg_salary_min"] is None) == (not mins)
        if mins:
            assert abs(r["avg_salary_min"] - sum(mins) / len(mins)) < 1e-6
    ordered = reports.roles_by_salary(wh).orderBy("position").collect()
    keys = [(-(r["avg_salary_max"]) if r["avg_salary_max"] is not None else math.inf,
             r["role_id"]) for r in ordered]
    assert keys == sorted(keys)


def _pairs(tables, min_postings):
    jobs = {r["job_id"] for r in tables["fact_job"]}
    per_job = defaultdict(set)
    for r in tables["job_skill"]:
        if r["job_id"] in jobs:
            per_job[r["job_id"]].add(r["skill_id"])
    pairs = Counter()
    for s in per_job.values():
        pairs.update(combinations(sorted(s), 2))
    nodes = set().union(*per_job.values()) if per_job else set()
    return nodes, {p: c for p, c in pairs.items() if c >= min_postings}


def test_skill_pairs(wh, tables):
    _, pairs = _pairs(tables, 1)
    want = sorted(pairs.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [((r["skill_a_id"], r["skill_b_id"]), r["job_count"])
           for r in analytics.skill_pairs(wh, 20).orderBy("position").collect()]
    assert got == want


def test_components(wh, tables):
    nodes, edges = _pairs(tables, 2)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = Counter(comp.values())
    got = {r["skill_id"]: (r["component_id"], r["component_size"])
           for r in graph.skill_graph_components(wh).collect()}
    assert got == {n: (comp[n], sizes[comp[n]]) for n in nodes}


def test_skill_rank(wh, tables):
    nodes, pairs = _pairs(tables, 1)
    idx = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(idx)
    w = np.zeros((n, n))
    for (a, b), c in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    out = w.sum(axis=1)
    # Exact fixed point: solve the linear system instead of iterating.
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    m = 0.85 * p.T
    x = np.linalg.solve(np.eye(n) - m, np.full(n, 0.15 / n))
    x = x / x.sum()
    got = {r["skill_id"]: r["score"] for r in graph.skill_rank(wh).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - x[i]) <= 1e-6 * x[i]


def test_estimates(spark, wh, tables):
    postings = Feeds(spark, data_dir("sf0.001")).postings
    exact = defaultdict(set)
    for r in postings.collect():
        if r["job_portal"] is not None and r["company"] is not None:
            exact[r["job_portal"]].add(r["company"].rstrip(" ").lower())
    for r in approx.approx_distinct_companies(postings).collect():
        assert abs(r["companies"] - len(exact[r["job_portal"]])) <= 0.05 * len(exact[r["job_portal"]])
    for r in approx.approx_salary_quantiles(wh).collect():
        vals = sorted(float(x["salary_max"]) for x in tables["fact_job"]
                      if x["role_id"] == r["role_id"] and x["salary_max"] is not None)
        assert r["n"] == len(vals)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            lo = vals[min(max(math.floor((q - 0.01) * len(vals)), 1), len(vals)) - 1]
            hi = vals[min(max(math.ceil((q + 0.01) * len(vals)), 1), len(vals)) - 1]
            assert lo <= got <= hi


def test_approx_top_skills(spark):
    postings = Feeds(spark, data_dir("odd")).postings
    seen, counts = set(), Counter()
    for r in postings.collect():
        if r["seq"] in seen or r["skills"] is None:
            continue
        seen.add(r["seq"])
        counts.update(t.strip(" ").rstrip(" ").lower() for t in r["skills"].split(",")
                      if t.strip(" "))
    total = sum(counts.values())
    got = {r["skill_key"]: r["token_count"] for r in approx.approx_top_skills(postings).collect()}
    for key, c in counts.items():
        if c >= 0.01 * total:
            assert key in got
    for key, est in got.items():
        assert counts[key] >= 0.005 * total
        assert abs(est - counts[key]) <= 0.005 * total


def _terms(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text)]


def test_near_duplicates(wh, tables):
    sets = {}
    for r in tables["fact_job"]:
        if r["job_description"]:
            w = _terms(r["job_description"])
            sets[r["job_id"]] = ({" ".join(w)} if len(w) < 3 else
                                 {" ".join(w[i:i + 3]) for i in range(len(w) - 2)})
    want = {}
    for a, b in combinations(sorted(sets), 2):
        s = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if s >= 0.9:
            want[(a, b)] = s
    got = {(r["job_id_a"], r["job_id_b"]): r["similarity"]
           for r in retrieval.near_duplicate_postings(wh).collect()}
    assert len(set(want) & set(got)) >= 0.95 * len(want)
    for (a, b), s in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(s - exact) < 1e-12 and exact >= 0.7


def test_similar_postings(spark, wh, tables):
    stop = {r["word"] for r in Feeds(spark, data_dir("sf0.001")).stopwords.collect()}
    docs = {r["job_id"]: Counter(t for t in _terms(r["job_description"]) if t not in stop)
            for r in tables["fact_job"] if r["job_description"]}
    n = len(docs)
    df = Counter(t for c in docs.values() for t in c)
    question = " ".join(list(df)[:3]) + " the"
    q = Counter(t for t in _terms(question) if t not in stop and t in df)

    def vec(c):
        return {t: k * math.log(n / df[t]) for t, k in c.items()}
    qv = vec(q)
    scores = []
    for j, c in docs.items():
        dv = vec(c)
        dot = sum(v * dv.get(t, 0) for t, v in qv.items())
        nq, nd = math.sqrt(sum(v * v for v in qv.values())), math.sqrt(sum(v * v for v in dv.values()))
        if dot > 0 and nq > 0 and nd > 0:
            scores.append((-(dot / (nq * nd)), j))
    want = [j for _, j in sorted(scores)[:10]]
    stop_df = Feeds(spark, data_dir("sf0.001")).stopwords
    got = retrieval.similar_postings(spark, wh, stop_df, question, 10).orderBy("rank").collect()
    assert [r["job_id"] for r in got] == want


def test_default_question_is_a_whole_description(spark, wh, tables, monkeypatch):
    from hirestar.plans import jobs

    monkeypatch.setattr(jobs, "_wh", lambda *_: wh)
    first = min((r for r in tables["fact_job"] if r["job_description"]), key=lambda r: r["job_id"])
    assert len(first["job_description"]) > 200
    best = jobs.similar_postings(spark, data_dir("sf0.001")).orderBy("rank").first()
    assert best["score"] == pytest.approx(1)  # a posting is fully like itself


def test_salary_of_zero_is_learned_and_predicted(spark, wh, tmp_path):
    from hirestar.plans.ml import holdout, predict_salary

    bound = F.when(F.col("job_id") % 3 == 0, 0).otherwise(F.col("salary_max"))
    jobs = wh["fact_job"].withColumn("salary_max", bound.cast(wh["fact_job"].schema["salary_max"].dataType))
    want = {r["job_id"]: r["salary_max"] for r in jobs.where(holdout() & F.col("salary_max").isNotNull()).collect()}
    changed = replace(wh, tables={**wh.tables, "fact_job": jobs})
    got = predict_salary(spark, changed, str(tmp_path / "model")).collect()
    assert 0 in want.values() and {r["job_id"]: r["actual"] for r in got} == want
    assert all(r["predicted"] is not None for r in got)


def test_answers_keep_to_role_and_place(spark, wh, tables):
    from hirestar.plans.answer import answer_question

    regions = Feeds(spark, data_dir("sf0.001")).city_regions
    ask = lambda question: answer_question(wh, question, regions).first()["answer"]
    places = {r["location_id"]: r["country"] for r in wh["dim_location"].collect()}
    roles = {r["role_id"]: r["role_name"] for r in tables["dim_role"]}
    skills = {r["skill_id"]: r["skill_name"] for r in tables["dim_skill"]}
    common = Counter((roles.get(r["role_id"]), places.get(r["location_id"])) for r in tables["fact_job"])
    answers = set()
    for (role, country), _ in [x for x in common.most_common(6) if all(x[0])][:2]:
        jobs = {r["job_id"] for r in tables["fact_job"]
                if (roles.get(r["role_id"]), places.get(r["location_id"])) == (role, country)}
        counts = Counter(r["skill_id"] for r in tables["job_skill"] if r["job_id"] in jobs)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        answer = ask(f"Which skills do {role}s need in {country}?")
        assert answer.endswith(" are " + ", ".join(f"{skills[s]} ({n} links)" for s, n in ranked) + ".")
        answers.add(answer)
    assert len(answers) == 2
    assert ask("Which skills are in demand in Atlantis?") == "No posting names the place Atlantis."
    assert ask("which skills are in demand in atlantis") == "No posting names the place atlantis."
    assert ask("Which skills are in demand in New Atlantis?") == "No posting names the place New Atlantis."
    assert ask("What are the top 10 most in-demand skills?").startswith("The most in-demand skills are ")


def test_salary_model_beats_the_median(spark, tmp_path):
    from hirestar.plans.ml import predict_salary

    rows = predict_salary(spark, loaded(spark, data_dir("sf0.01")).warehouse, str(tmp_path / "model")).collect()
    measured = json.loads(spark.read.text(str(tmp_path / "model" / "metrics")).first()[0])
    assert measured["holdout_median_error"] <= 0.8 * measured["median_guess_error"]
    error = np.median([abs(r.predicted - r.actual) for r in rows])
    assert measured["holdout_median_error"] == pytest.approx(error, rel=0.02)
