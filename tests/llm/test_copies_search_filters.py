"""Exact copies, lexical search and the filter audit against brute force.

All texts here are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from hirestar.llm import filters, queries
from hirestar.llm.copies import directory_depth, group_exact_copies
from hirestar.llm.lexical import rank_documents

SCHEMA = "doc_id long, text string, lang string, key string, bucket string, id string"
SPACE = re.compile("[\x20\x09-\x0D]+")


def table(spark, texts, parts=3):
    rows = [(i, t, ["en", "fr", None][i % 3] if i is not None else "en", "k", None, "i") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def texts(seed=5) -> list[tuple[int, str | None]]:
    """Documents with copies, other white space, capitals, symbols, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ba", "co", "Di", "fé", "gu", "LOR", "x"]) for _ in range(rng.randint(1, 3)))
    prose = lambda n: " ".join(word() for _ in range(n))
    out = [prose(rng.choice([3, 20, 210, 260])) for _ in range(60)]
    out += [out[i % 4] for i in range(40)]
    out += [t.replace(" ", rng.choice(["  ", "\n", "\t"])) for t in out[:20]]
    out += [None, "", " \x0b\r", " ", "a b", "ab", "a b", "price $5", "w " * 300, "ab " * 4000]
    order = list(range(100, 100 + len(out)))
    rng.shuffle(order)
    return list(zip(order, out))


def grouped(rows):
    groups = collections.defaultdict(list)
    for i, t in rows:
        groups[SPACE.sub("", t or "")].append((-len(t or ""), i))
    return {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(text.encode()).hexdigest())
            for text, g in groups.items() for _, i in g}


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 300},
                                     {"hash_text": lambda t: F.length(t) % 5}])
def test_exact_copies_match_brute_force(spark, options):
    """With the usual index, with small buckets in pages, and with chains of colliding keys."""
    found = group_exact_copies(table(spark, texts()), **options).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == grouped(texts())
    assert len(found) == len(texts())


def test_copies_of_odd_tables(spark):
    assert group_exact_copies(table(spark, [(1, "a")]).limit(0)).count() == 0
    rows = [(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab"), (None, None)]
    found = {r.doc_id: r for r in group_exact_copies(table(spark, rows)).collect()}
    assert len(found) == 4 and found[1].group_size == 3
    assert [r.kept for r in sorted(found.values())] == [True, False, *[found[i].kept for i in (3, 4)]]


def test_full_buckets_double_the_directory(spark):
    keys = spark.createDataFrame([(i << 58, 10) for i in range(32)], "key long, size long")
    assert directory_depth(keys, 1000) == 1
    assert directory_depth(keys, 30) == 4  # keys start with a zero bit: four in each bucket
    assert directory_depth(keys.withColumn("size", F.lit(50)), 30) == 6


def scores(rows, items, k):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
                                re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = {i: collections.Counter(find(t)) for i, t in rows}
    n = {i: sum(c.values()) for i, c in docs.items()}
    N, L = sum(x > 0 for x in n.values()), sum(n.values())
    out = []
    for item, text in items:
        ranked = []
        for i, c in docs.items():
            score = 0
            for t in find(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * N + 2) / (2 * sum(t in d for d in docs.values()) + 1)))
                    score += w * (10**9 * c[t] // (1000 * c[t] + 8 * (25 + 75 * n[i] * N // L)))
            if score > 0:
                ranked.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(ranked)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("leaf, entries, at_once", [(128, 2_000_000, 500), (2, 300, 3)])
def test_search_matches_brute_force(spark, monkeypatch, leaf, entries, at_once):
    """With one ball a task, and with many balls, trees and blocks of items."""
    from hirestar.llm import lexical

    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", at_once)
    monkeypatch.setattr(lexical, "LEAF_DOCS", leaf)
    monkeypatch.setattr(lexical, "TREE_ENTRIES", entries)
    items = [(i, t[:80]) for i, t in texts()[:7] if t] + [(900, None), (901, "?!"), (902, "zzz"), (903, "Ba ba BA x")]
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = rank_documents(table(spark, texts()), asked, k=6)
    assert sorted(map(tuple, found.collect())) == scores(texts(), items, 6)


def test_search_of_odd_tables(spark):
    asked = spark.createDataFrame([(1, "ba"), (1, "ba"), (None, "co")], "item_id long, text string")
    rows = [(1, "ba co"), (1, "ba co"), (2, None), (None, "co co")]
    found = rank_documents(table(spark, rows), asked).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found) == [
        (0, 1, 3), (0, 2, 1), (1, 1, 1), (1, 1, 1)]
    assert rank_documents(table(spark, rows).limit(0), asked).count() == 0
    assert rank_documents(table(spark, rows), asked.limit(0)).count() == 0


def outcomes(rows, labels):
    """Apply all orders of the filters to all documents, one by one."""
    first = {}
    for i, t in rows:
        first[t or ""] = min(i, first.get(t or "", i))
    fails, part = {}, {}
    for i, t in rows:
        t, words = t or "", [w for w in SPACE.split(t or "") if w]
        fails[i] = {name for name, failed in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", t)) > 3 * len(t), re.search(r"[#$%&*|]", t), first[t] < i)) if failed}
        part[i] = ["en", "fr", ""][i % 3]
    out, shapley = {}, collections.Counter()
    for order in map("".join, itertools.permutations("ABCDE")):
        left = set(fails)
        for step, name in enumerate(order, 1):
            failing = {i for i in fails if name in fails[i]}
            gone = left & failing
            for p in set(part.values()):
                own = lambda found: sum(part[i] == p for i in found)
                out[p, order, step] = (own(left - gone), own(gone), own(failing - gone),
                                       own(i for i in failing if fails[i] == {name}),
                                       own(i for i in gone if labels.get(i, (0, 0))[0] == 1),
                                       own(i for i in gone if labels.get(i, (0, 0))[1] == 1))
                shapley[p, name] += own(gone)
            left -= gone
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_filter_audit_matches_brute_force(spark, tmp_path):
    """Smaller ids of known texts arrive in later files, so earlier counts are retracted."""
    marks = {i: (i % 2, i % 7 == 0) for i, _ in texts() if i % 5}
    labels = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in marks.items()],
                                   "doc_id long, quality int, toxic int")
    want = outcomes(texts(), marks)
    folder, out, state = (str(tmp_path / name) for name in ("documents.parquet", "out", "state"))
    rows = sorted(texts(), key=lambda r: -r[0])
    for at in (0, 60, 100):  # the second and third run add files to the same counters
        table(spark, rows[at:at + (60 if not at else 40)], 2).write.mode("append").parquet(folder)
        counts = filters.count_failures(spark, folder, labels, out, state, files_per_batch=1)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filters.filter_outcomes(counts).collect()}
    assert got == want


def test_corpus_queries_over_a_folder(spark, tmp_path):
    rows = texts()
    table(spark, rows, 1).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, "ba co")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copies = queries.exact_copies(spark, str(tmp_path))
    assert copies.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r[0]: tuple(r)[1:] for r in copies.collect()} == grouped(rows)
    ranked = queries.ranked_documents(spark, str(tmp_path))
    assert ranked.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, ranked.collect())) == scores(rows, [(7, "ba co")], 10)
    found = queries.filter_interactions(spark, str(tmp_path))
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                             "good_lost", "toxic_lost", "shapley"]
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == outcomes(rows, {})
