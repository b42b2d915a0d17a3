"""Offline text jobs against direct Python versions on small documents.

The documents are made up for the tests; one mixes punctuation, digits,
accents, a stop word run, e-mail, web and IPv4 patterns and overlapping
gazetteer names.
"""

import re
from collections import defaultdict

import pytest

from hirestar.operators.text import _by_document, key_phrases, text_entities, text_sentiment

DOCS = [
    (1, 1, "Data engineering at Acme Corp: build data pipelines, data quality and ETL tooling."),
    (1, 2, "The team is flexible and rewarding; the hours are rigid.  Contact ops@acme.example "
           "or https://acme.example/jobs). Server 10.0.0.255 and 999.1.1.1 and 1.2.3.4.5"),
    (2, 3, "Équipe données: Acme Corporation Ltd, Acme Corp and Acme; acme corp lowercase. "
           "New York New York City"),
    (3, 4, ""),
    (3, 5, "of the and"),
    (4, 6, "x2 y2 z2, x2 y2"),
]
STOP = ["the", "and", "of", "at", "is", "are", "or"]
LEXICON = [("flexible", "positive", 0.8), ("rewarding", "positive", 0.9),
           ("rigid", "negative", 0.7)]
GAZ = [("Acme Corp", "Organization"), ("Acme Corporation Ltd", "Organization"),
       ("Acme", "Organization"), ("Acme", "Product"), ("New York", "Location"),
       ("New York City", "Location"), ("ETL", "Skill")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "job_id bigint, seq bigint, text string")


def rake(text, stop, k=10):
    text = text.lower()
    phrases = []
    for chunk in re.split(r"[^\w\s]|_", text):
        current = []
        for w in re.findall(r"[^\W_]+", chunk):
            if w in stop:
                if current:
                    phrases.append(current)
                current = []
            else:
                current.append(w)
        if current:
            phrases.append(current)
    freq, deg = defaultdict(int), defaultdict(int)
    for p in phrases:
        for w in p:
            freq[w] += 1
            deg[w] += len(p)
    scores = {" ".join(p): sum(deg[w] / freq[w] for w in p) for p in phrases}
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    return [(i + 1, p, s) for i, (p, s) in enumerate(ranked)]


def test_key_phrases(spark, docs):
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    got = defaultdict(list)
    for r in key_phrases(docs, stop, 3).collect():
        got[r["seq"]].append((r["rank"], r["phrase"], round(r["score"], 9)))
    for _, seq, text in DOCS:
        want = [(i, p, round(s, 9)) for i, p, s in rake(text, set(STOP), 3)] if text else []
        assert sorted(got.get(seq, [])) == want, seq


def scan(text):
    out = []
    for kind, pat in [("Email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*\.[A-Za-z]{2,}"),
                      ("URL", r"https?://\S*[^\s.,)]"),
                      ("IPAddress", r"(?<!\d)(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}"
                                    r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\d)")]:
        out += [(m.start() + 1, m.group(0), kind, "1.0000") for m in re.finditer(pat, text)]
    spans = [(s - 1, s - 1 + len(n)) for s, n, _, _ in out]
    i = 0
    while i < len(text):
        best = None
        if i == 0 or not text[i - 1].isalnum():
            for name, _ in GAZ:
                j = i + len(name)
                if text[i:j] == name and (j == len(text) or not text[j].isalnum()) \
                        and not any(i < e and s < j for s, e in spans):
                    if best is None or len(name) > len(best):
                        best = name
        if best:
            out += [(i + 1, best, t, "0.8000") for n, t in GAZ if n == best]
            i += len(best)
        else:
            i += 1
    return out


def test_entities(spark, docs):
    gaz = spark.createDataFrame(GAZ, "name string, entity_type string")
    got = sorted((r["seq"], r["start"], r["entity_name"], r["entity_type"], str(r["confidence"]))
                 for r in text_entities(docs, gaz).collect())
    want = sorted((seq, *m) for _, seq, text in DOCS if text for m in scan(text))
    assert got == want


def test_entities_from_a_long_list(spark, docs):
    many = spark.range(60_000).selectExpr("concat('Acme Branch ', id) AS name", "'Organization' AS entity_type")
    text = spark.createDataFrame([(1, 1, "Acme Branch 59999, not Acme Branch x"), (None, 2, "Acme Branch 7")],
                                 "job_id bigint, seq bigint, text string")
    found = text_entities(text, many).collect()
    assert {(r["seq"], r["start"], r["entity_name"]) for r in found} == {
        (1, 1, "Acme Branch 59999"), (2, 1, "Acme Branch 7")}


def test_sentiment_shares(spark, docs):
    lex = spark.createDataFrame(LEXICON, "term string, polarity string, weight double")
    rows = {r["seq"]: r for r in text_sentiment(docs, lex).collect()}
    assert 4 not in rows  # empty descriptions give no row
    r = rows[2]
    p, n = 0.8 + 0.9, 0.7
    assert abs(r["positive"] - p / (p + n + 1)) < 1e-12
    assert abs(r["negative"] - n / (p + n + 1)) < 1e-12
    assert r["model_label"] == "Positive"
    assert rows[1]["model_label"] == "Neutral" and str(rows[1]["sentiment_score"]) == "1.0000"


def test_long_texts_are_dealt_to_more_tasks(spark, monkeypatch):
    """The words of a task are sorted in memory, so tasks follow the length of the texts."""
    docs = spark.createDataFrame([(i, i, f"quick tests of part {i % 7} and the parser, " * 5) for i in range(60)],
                                 "job_id long, seq long, text string")
    stop = spark.createDataFrame([("the",), ("and",), ("of",)], "word string")
    names = spark.createDataFrame([("parser", "Thing")], "name string, entity_type string")
    phrases, entities = key_phrases(docs, stop).collect(), text_entities(docs, names).collect()
    monkeypatch.setattr("hirestar.operators.text.TASK_CHARS", 1000)
    assert _by_document(docs, ["job_id", "seq"], "text").rdd.getNumPartitions() >= 10
    assert sorted(key_phrases(docs, stop).collect()) == sorted(phrases)
    assert sorted(text_entities(docs, names).collect()) == sorted(entities)
