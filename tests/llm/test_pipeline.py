"""The corpus pipeline on other scripts, unlabelled corpora, repeated rows and nulls.

All texts here are made up for the tests.
"""

import random

import pytest

import corpus_pipeline
from hirestar.llm.identity import with_own_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "co", "di", "fe", "gu", "lor", "an"])
                            for _ in range(rng.randint(1, 4))) for _ in range(words))


def ideographs(seed: int, length: int = 400) -> str:
    rng = random.Random(seed)
    return "".join("。" if i % 23 == 22 else chr(0x4E00 + int(1500 * rng.random() ** 2)) for i in range(length))


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", t and len(t)) for i, t, lang in rows], SCHEMA)


def identified(spark, rows):
    found = corpus_pipeline.identify_language(spark, table(spark, rows), "").collect()
    assert len({r.doc_id for r in found}) == len(found)
    return {r.doc_id: r.lang for r in found}


def test_language_stage_keeps_rich_scripts(spark):
    rows = [(i, prose(i), "en") for i in range(20)] + [(20 + i, ideographs(i), "zh") for i in range(20)]
    junk = [(50, "Xylqua " * 60, "en"), (51, "哈" * 300, "zh"), (52, "12 !? " * 50, "en"), (53, None, "en")]
    assert identified(spark, rows + junk) == {i: lang for i, _, lang in rows}


@pytest.mark.parametrize("lang", [None, "und"])
def test_language_stage_keeps_unlabelled_documents(spark, lang):
    rows = [(i, prose(i), lang) for i in range(5)] + [(5, ideographs(1), lang), (6, "12 !?", lang)]
    assert identified(spark, rows) == {i: lang for i in range(6)}


def repeated():
    """Rows delivered twice, rows without id, and two texts under one id."""
    rows = [(i, prose(i), "en") for i in range(6)]
    return rows + rows[:3] + [(None, prose(10), "en"), (None, prose(11), None), (None, prose(11), None),
                              (None, None, None), (4, prose(12, 50), "en")]


def test_documents_get_ids_of_their_own(spark):
    found = {r.doc_id: r.text for r in with_own_ids(table(spark, repeated())).collect()}
    assert {i: found[i] for i in range(6)} == {i: prose(i) for i in range(6)}
    assert sorted(found) == list(range(10))
    assert {found[i] for i in range(6, 10)} == {prose(10), prose(11), prose(12, 50), None}


@pytest.mark.parametrize("first", range(4))
def test_stages_keep_one_of_repeated_rows(spark, first):
    docs = table(spark, repeated())
    for _, stage in corpus_pipeline.STAGES[first:4]:
        docs = stage(spark, docs, "")
    want = [prose(i) for i in [*range(6), 10, 11]] + [prose(12, 50)]
    assert sorted(r.text for r in docs.collect() if r.text) == sorted(want)
