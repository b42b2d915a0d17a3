"""Corpus queries on repeated rows and on texts made to confuse fingerprints.

All texts and vectors here are made up for the tests.
"""

import numpy as np

from hirestar.llm import queries


def alternating(length: int) -> tuple[str, str]:
    """Two different words whose polynomials are equal modulo a power of two."""
    bits = [bin(i).count("1") % 2 for i in range(length)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_long_words_are_told_apart(spark, tmp_path):
    one, other = alternating(2048)
    rows = [(1, one), (2, other), (3, other), (4, f"{one} x " * 40), (5, f"{other} x " * 40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    groups = {r.doc_id: r.component_id for r in queries.near_duplicates(spark, str(tmp_path)).collect()}
    assert groups == {1: 1, 2: 2, 3: 2, 4: 4, 5: 5}
    first = spark.createDataFrame([(4, f"{one} " + " ".join(map(str, range(40)))),
                                   (5, f"{other} " + " ".join(map(str, range(40, 80))))], "doc_id long, text string")
    first.write.parquet(f"{tmp_path}/second/documents.parquet")
    assert {r.n_removed for r in queries.repeated_passages(spark, f"{tmp_path}/second").collect()} == {0}


def test_repeated_vectors_count_once(spark, tmp_path):
    points = np.random.default_rng(2).standard_normal((300, 16))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [rows[20], rows[20], rows[59], (20, None), (None, rows[3][1])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    found = {}
    for r in queries.nearest_vectors(spark, str(tmp_path)).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.vec_id
    assert set(found) == set(range(0, 300, 20))
    right = 0
    for i, ranks in found.items():
        assert sorted(ranks) == list(range(1, 21)) and len(set(ranks.values())) == 20 and i not in ranks.values()
        scores = points @ points[i]
        scores[i] = -np.inf
        right += len(set(np.argsort(-scores)[:20]) & set(ranks.values()))
    assert right >= 0.9 * 20 * len(found)
