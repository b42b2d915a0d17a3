"""I-Match fingerprints: hashes of the telling words of a text.

Words that very many or very few documents hold say little about a text, so only
those within a band of inverse document frequency make up the lexicon.  A
text's distinct lexicon words, sorted and hashed, identify it.  One changed word
changes that hash; so the text is hashed under many random subsets of the
lexicon, and copies with some edits still agree on a part of the hashes.

Subsets keep a half, a quarter, an eighth ... of the lexicon.  A text uses the
three sizes that leave it about one word, so short and long texts are equally
robust, and texts of similar length always share a size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from hirestar.llm import hashing as H
from hirestar.llm.chunks import joined, small_batches, to_buckets

SUBSETS, SIZES = 28, 3
_SALTS = H.mix(np.arange(101, 101 + SUBSETS, dtype=np.uint64))


def terms(text: bytes) -> np.ndarray:
    """Sorted distinct words, with A-Z folded, as fingerprints."""
    return np.unique(H.words(np.frombuffer(text, np.uint8), lower=True)[2])


def learn_lexicon(docs: DataFrame, text_col: str = "text", lowest: float = 0.0005,
                  highest: float = 0.05, buckets: int = 64) -> np.ndarray:
    """Sorted fingerprints of the words that a share of documents between
    ``lowest`` and ``highest`` holds, counted over all documents.

    Their number is at most the average number of distinct words of a document
    divided by ``lowest``, however many documents there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush():
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            order, cuts = to_buckets(words, buckets)
            full = np.flatnonzero(np.diff(cuts))
            words, counts = words[order], counts[order].astype(np.uint32)
            return pa.RecordBatch.from_pydict({
                "bucket": full, "words": [words[cuts[b]:cuts[b + 1]].tobytes() for b in full],
                "counts": [counts[cuts[b]:cuts[b + 1]].tobytes() for b in full]})

        for batch in batches:
            for text in batch.column(0):
                held.append(terms(text.as_py() or b""))
                size += len(held[-1])
                if size > 4_000_000:
                    yield flush()
                    held, size = [], 0
        if size:
            yield flush()

    total = docs.count()

    def choose(table: pa.Table) -> pa.Table:
        words, _ = joined(table.column("words"))
        counts, _ = joined(table.column("counts"), np.uint32)
        words, which = np.unique(words, return_inverse=True)
        counts = np.bincount(which, weights=counts)
        fit = (counts >= max(2, lowest * total)) & (counts <= highest * total)
        return pa.table({"word": words[fit].astype(np.int64)})

    rows = (small_batches(docs.select(F.col(text_col).cast("binary")))
            .mapInArrow(count, "bucket long, words binary, counts binary")
            .groupBy("bucket").applyInArrow(choose, "word long").collect())
    return np.sort(np.array([r[0] for r in rows], np.int64).astype(np.uint64))


def fingerprint(text: bytes, lexicon: np.ndarray) -> str:
    """The size of the subsets and a hash for each, 0 where no word is left.

    A text without any lexicon word uses all its words; one without words has an
    empty fingerprint.
    """
    own = terms(text)
    known = own[H.contains(lexicon, own)]
    own = known if len(known) else own
    if not len(own):
        return ""
    level = int(math.log2(len(own)))
    draws = H.mix(own[None, :] ^ _SALTS[:, None])
    hashes = []
    for size in range(level, level + SIZES):
        stay = draws < H.U64((1 << 64 - size) - 1 if size else (1 << 64) - 1)
        hashes.append(H.mix((H.mix(own) * stay).sum(1, dtype=np.uint64)) >> H.U64(32))
    return f"{level}:" + "".join(f"{h:08x}" for h in np.concatenate(hashes).tolist())


def likeness(a: str, b: str) -> float:
    """The share of common subsets, among those that leave either text a word,
    whose hashes agree: 1 for equal texts, near 0 for unrelated ones."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    sides = []
    for text in (a, b):
        level, _, hashes = text.partition(":")
        width = 8 * SUBSETS
        sides.append({int(level) + i: hashes[i * width:(i + 1) * width] for i in range(SIZES)})
    same = some = 0
    for level in sides[0].keys() & sides[1].keys():
        x, y = sides[0][level], sides[1][level]
        for at in range(0, 8 * SUBSETS, 8):
            if x[at:at + 8] != _NONE or y[at:at + 8] != _NONE:
                some += 1
                same += x[at:at + 8] == y[at:at + 8]
    return same / some if some else 0.0


_NONE = f"{int(H.mix(np.zeros(1, np.uint64))[0]) >> 32:08x}"


def fingerprint_texts(docs: DataFrame, lexicon: np.ndarray, text_cols: list[str]) -> DataFrame:
    """Replace each text by its fingerprint; all other columns stay.  Null texts
    count as empty."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([
                pa.array([fingerprint(t.as_py() or b"", lexicon) for t in column], pa.string())
                if name in text_cols else column
                for name, column in zip(names, batch.columns)], names)

    source = docs.withColumns({c: F.col(c).cast("binary") for c in text_cols})
    return small_batches(source).mapInArrow(run, docs.withColumns(
        {c: F.col(c).cast("string") for c in text_cols}).schema)


def fingerprint_likeness(a: str, b: str) -> Column:
    """``likeness`` of two fingerprint columns."""
    return F.udf(likeness, T.DoubleType(), useArrow=True)(a, b)
