"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, credentials and archives here are made up for the tests.
"""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirestar.llm import archives, bytepairs, imatch, language, ledger
from hirestar.llm.near_duplicates import group_near_duplicates
from hirestar.llm.packing import hilbert_keys, pack_along_curve
from hirestar.llm.passages import remove_repeated_passages
from hirestar.llm.projections import nearest_by_projection
from hirestar.llm.repeats import remove_repeated_strings
from hirestar.llm.stars import star_components

SCHEMA = "doc_id long, text string, id string, chunk string, n string, found string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> dict[int, str | None]:
    """Documents with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ba", "co", "di", "fé", "gu", "lor", "x"]) for _ in range(rng.randint(1, 4)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, base = prose(60), prose(200)
    out = {i: prose(rng.randint(1, 120)) for i in range(30)}
    out |= {30 + i: f"{prose(20)}\n{shared} {prose(i)}" for i in range(8)}
    out |= {40 + i: base.replace(base.split()[i * 7], f"w{i}", 1) for i in range(8)}
    out |= {50: base.upper().replace("É", "é"), 51: base, 52: base, 53: None, 54: "", 55: " \n\t ",
            56: "ab " * 300, 57: "one two", 58: "one two", 59: "x" * 900}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", None, "b", "c") for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_match_brute_force(docs, nothing):
    words = {i: WORD.findall(t or "") for i, t in texts().items()}
    seen = collections.Counter(tuple(w[k:k + 35]) for w in words.values() for k in range(len(w) - 34))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r[0]: tuple(r)[1:] for r in remove_repeated_passages(docs).collect()}
    assert got == want
    spaced = {r[0]: r for r in remove_repeated_passages(docs, one_space=False).collect()}
    assert all(r.kept == (texts()[i] or "") for i, r in spaced.items() if not r.n_removed)
    assert remove_repeated_passages(nothing).count() == 0


def test_strings_match_brute_force(docs, nothing):
    data = {i: (t or "").encode() for i, t in texts().items()}
    seen = collections.Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone = bytearray(len(b))
        for k in range(len(b) - 199):
            if seen[b[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        want[i] = (len(b), sum(gone), len(re.findall(b"\1+", gone)),
                   bytes(x for x, g in zip(b, gone) if not g))
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_strings(docs).collect()}
    assert got == want
    assert remove_repeated_strings(nothing).count() == 0


def near_groups(found: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each text, from all pairs."""
    sets = {}
    for i, t in found.items():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] & sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    first, before = {i: i for i in sets}, None
    while first != before:
        before = dict(first)
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    return {i: (len(s), first[i]) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(docs, nothing):
    got = {r[0]: tuple(r)[1:] for r in group_near_duplicates(docs).collect()}
    assert got == near_groups(texts())
    assert group_near_duplicates(nothing).count() == 0


def test_near_duplicates_outside_the_largest_component(spark):
    """Copies of one text, changed little or much; some much changed ones have
    near copies of their own, so they link with each other but not with the rest."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]

    def changed(words: list[str], places: int) -> list[str]:
        out = list(words)
        for k in rng.sample(range(len(out)), places):
            out[k] = f"x{rng.random()}"
        return out[rng.randint(0, 4):]

    many = [changed(base, rng.randint(0, 9)) for _ in range(120)]
    many += [changed(words, 2) for words in many[::6]]
    found = {i: " ".join(words) for i, words in enumerate(many)}
    want = near_groups(found)
    assert len({c for _, c in want.values()}) > 10
    rows = spark.createDataFrame(list(found.items()), "doc_id long, text string")
    assert {r[0]: tuple(r)[1:] for r in group_near_duplicates(rows).collect()} == want


def test_star_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (5, 5)]
    got = dict(star_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_secrets_and_ledger(spark, nothing):
    rows = [(1, 'é token = "abcdefgh12" x AKIA' + "A1" * 8), (2, "secret=token:abcdefgh"), (3, None),
            (4, "0a" * 16 + " password: " + "0b" * 16), (5, 'é token = "abcdefgh12" x AKIA' + "A1" * 8),
            (None, "passwd=longenough"), (4, "0a" * 16 + " password: " + "0b" * 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found, known = ledger.scan_versions(docs)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    first = [("assign", 2, 21), ("access", 25, 45)]
    assert got == {1: first, 2: [], 3: [], 5: first, None: [("assign", 0, 17)],
                   4: [("hex", 0, 32), ("assign", 33, 75), ("hex", 43, 75)]}
    again, grown = ledger.scan_versions(docs.union(spark.createDataFrame([(9, "AKIA" + "B" * 20)], docs.schema)), known)
    assert grown.count() == known.count() + len(ledger.RULES)  # only the new blob was scanned
    assert {r.doc_id: len(r.spans) for r in again.collect()} == {i: len(s) for i, s in got.items()} | {9: 1}
    clean = docs.join(found, "doc_id").select(ledger.redact(F.col("text"), F.col("spans")).alias("t"))
    assert "é [removed]\" x [removed]" in {r.t for r in clean.collect()}
    assert ledger.scan_versions(nothing)[0].count() == 0


def test_texts_with_very_many_secrets(spark):
    """Positions and redaction equal a plain scan, across the blocks in which findings are gathered."""
    # Checksums and keys made up for the test.
    word = ["%032x" % (7 ** 40), "é word", "token=ab", "secret: " + "k" * 9, "AKIA" + "Q" * 14, "token=" + "%040x" % (3 ** 90)]
    texts = [" ".join(word[i * i % 7 % 6] for i in range(n)) for n in (0, 1, 255, 256, 257, 20000)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(1, texts[1])], "doc_id long, text string")
    found, _ = ledger.scan_versions(docs)
    clean = docs.distinct().join(found.distinct(), "doc_id").select("doc_id", "spans", ledger.redact(F.col("text"), F.col("spans")).alias("t"))
    rows = {r.doc_id: r for r in clean.collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), place, rule.kind, m.end()) for place, rule in enumerate(ledger.RULES)
                      for m in re.finditer(rule.pattern, text) if len(m.group(rule.group)) >= rule.least)
        pieces, at = [], 0
        for start, _, _, end in want:
            pieces += [text[at:start], "[removed]"] if start >= at else []
            at = max(at, end)
        assert [tuple(s) for s in rows[i].spans] == want and rows[i].t == "".join(pieces) + text[at:]


def test_packing_covers_every_token_once(docs, nothing):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = collections.defaultdict(dict), collections.defaultdict(dict)
    for r in pack_along_curve(docs, length=256).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
        sequences[r.sequence_id][r.offset] = r.length
    for i, text in texts().items():
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert [t for start in sorted(pieces[i]) for t in pieces[i][start]] == want
    for own in sequences.values():
        total = sum(own.values())
        assert total & (total - 1) == 0 and total <= 256
        assert sorted(own) == np.cumsum([0] + [own[o] for o in sorted(own)])[:-1].tolist()
    assert pack_along_curve(nothing).count() == 0


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((600, 16)) * rng.uniform(0.5, 2, (600, 1))
    points[100:120] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 16), (902, [None] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    asked = vectors.where("vec_id % 20 = 0")
    got = collections.defaultdict(list)
    for r in nearest_by_projection(vectors, asked).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
        assert r["score"] == pytest.approx(points[r.query_id] @ points[r.vec_id])
    hits = 0
    for q in range(0, 600, 20):
        scores = (points * points[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        hits += len(set(order) & set(got[q]))
    assert set(got) == set(range(0, 600, 20)) and hits / 600 >= 0.9
    assert nearest_by_projection(vectors.limit(0), asked).count() == 0


def test_language_of_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    known = language.learn_prototypes(docs.where("doc_id % 4 <> 2"))
    found = language.predict_language(docs.where("doc_id % 4 = 2"), known).join(docs, "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200 and right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in language.predict_language(odd, known).collect()} == {("und", 0.0)}
    assert language.learn_prototypes(docs.limit(0)) == {}


def test_byte_pairs_match_reference_library(docs, nothing):
    import tiktoken

    ranks = bytepairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=bytepairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    vocabulary = bytepairs.Vocabulary(ranks)
    pieces = ["".join(rng.choice("aabcdinosté") for _ in range(n)) for n in [1, 2, 3, 7, 12, 40, 2000] * 40]
    pieces += ["a" * n for n in range(1, 300)]
    wanted = [plain.encode_ordinary(piece) for piece in pieces]
    for size in (1, 7, len(pieces)):
        found = [ids for at in range(0, len(pieces), size)
                 for ids in vocabulary.merge([p.encode() for p in pieces[at:at + size]])]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == wanted
    assert vocabulary.merge([]) == []
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"cd", b"abc", b"ab", b"bca", b"aa", b"abcd", b"aab", b"da"]
    for seed in range(20):  # ranks in no trained order, where a merge can call for one of a lower rank
        rng.shuffle(tokens)
        odd = {token: rank for rank, token in enumerate(tokens)}
        other = tiktoken.Encoding("odd", pat_str=r"\w+", mergeable_ranks=odd, special_tokens={})
        some = ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 30))) for _ in range(30)]
        assert [np.frombuffer(ids, np.int32).tolist() for ids in bytepairs.Vocabulary(odd).merge(
            [p.encode() for p in some])] == [other.encode_ordinary(p) for p in some]
    for r in bytepairs.decode_tokens(bytepairs.encode_texts(docs)).collect():
        text = texts()[r.doc_id] or ""
        assert r.tokens == plain.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert bytepairs.encode_texts(nothing).count() == 0


def test_fingerprints(docs, nothing):
    lexicon = imatch.learn_lexicon(docs, lowest=0.02, highest=0.9)
    marks = {r.doc_id: r.text for r in
             imatch.fingerprint_texts(docs.select("doc_id", "text", "id"), lexicon, ["text"]).collect()}
    assert marks[51] == marks[52] and marks[53] == marks[54] == ""
    assert imatch.likeness(marks[51], marks[41]) > 0.8 > 0.4 > imatch.likeness(marks[51], marks[59])
    assert not len(imatch.learn_lexicon(nothing))


def test_archives_round_trip(spark, tmp_path):
    def arc(version, *captures):
        about = f"{version} 0 Test\nURL ...\n\n".encode()
        out = f"filedesc://t 0.0.0.0 20010203 text/plain {len(about)}\n".encode() + about
        for url, body in captures:
            more = "200 - - 0 t.arc " if version == 2 else ""
            out += f"{url} 192.0.2.1 20010203040506 text/html {more}{len(body)}\n".encode() + body + b"\n"
        return out

    page = lambda body: b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(body), body)
    tricky = "é\r\n\r\nWARC/1.0\r\n".encode()
    files = spark.createDataFrame([
        ("a.arc", bytearray(arc(1, ("http://x/1", page(tricky)), ("dns:x", b"192.0.2.1")))),
        ("b.arc", bytearray(arc(2, ("http://x/2", page(tricky)), ("http://x/3", page(b"")))))],
        "path string, content binary")
    records = archives.convert_arcs(files)
    again = archives.find_revisits(records, F.col("uri")).withColumnRenamed("original", "refers_to")
    path = str(tmp_path / "warc")
    archives.write_warc(records.drop("refers_to").join(again, "record_id", "left"), path)
    got = {r.uri: r for r in archives.read_warc(spark, path).where("type <> 'warcinfo'").collect()}
    first = got["http://x/1"]
    assert (first.type, bytes(first.payload), first.date) == ("response", tricky, "2001-02-03T04:05:06Z")
    assert (got["http://x/2"].type, got["http://x/2"].refers_to) == ("revisit", first.record_id)
    assert got["http://x/2"].payload_bytes == len(tricky) and got["http://x/2"].digest == first.digest
    assert got["http://x/3"].payload_bytes == 0 and got["dns:x"].type == "resource"
    with pytest.raises(ValueError):
        list(archives.read_arc("cut", arc(1, ("http://x/1", page(tricky)))[:-9]))
