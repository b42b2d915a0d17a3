"""Removal of word passages that recur in a corpus, by level-wise doubling.

A passage of ``window`` words can recur only if every shorter window in it
recurs.  So windows of about half the length are looked up first, and only
those that recur are extended to twice their length, until the full length is
reached.  On the short level each full window is represented by one short
window, that of the smallest fingerprint in it: equal full windows choose equal
short ones, so nothing is missed and few fingerprints travel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from hirestar.llm import hashing as H
from hirestar.llm.chunks import (Chunk, at_most_twice, map_chunks, pack, recurring, sent,
                                 unpacked)


def lengths(window: int, first: int) -> list[int]:
    """Lengths of the levels: halves of ``window``, rounded up, down to ``first``."""
    out = [window]
    while (out[0] + 1) // 2 >= first and out[0] > 1:
        out.insert(0, (out[0] + 1) // 2)
    return out


class _Windows:
    """Full windows of one chunk, each with the fingerprint that stands for it."""

    def __init__(self, chunk: Chunk, window: int):
        self.window = window
        self.starts, self.ends, words = H.words(chunk.text)
        self.sums = H.prefix_sums(words)
        self.docs = np.searchsorted(self.starts, np.append(chunk.starts, len(chunk.text)))
        self.last = np.repeat(self.docs[1:], np.diff(self.docs))
        self.whole = self.inside(window)

    def inside(self, length: int) -> np.ndarray:
        """Whether each window of ``length`` words lies in one document."""
        n = max(0, len(self.starts) - length + 1)
        return np.arange(n) + length <= self.last[:n]

    def level(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All windows of ``length`` words, and the one chosen by each full window."""
        every = H.windows(self.sums, length)
        return every, H.sliding_min(every, self.window - length + 1)


def remove_repeated_passages(docs: DataFrame, window: int = 35, first: int = 16,
                             id_col: str = "doc_id", text_col: str = "text",
                             one_space: bool = True) -> DataFrame:
    """Remove every word that lies in a recurring window of ``window`` words.

    A window recurs if the same words, unchanged, start at any other place of
    the corpus, the same document included.  All copies go, the first one too.
    Words are separated by white space.  Returns one row per document: the id,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one
    space, or with their own white space if ``one_space`` is false.  A null or
    empty text has no words and keeps an empty text.  Other columns are ignored.
    """
    chunks = pack(docs, id_col, text_col)
    buckets = max(1, chunks.count())
    found, before = None, None
    for length in lengths(window, first):
        def keys(chunk, row, length=length, before=before):
            own = _Windows(chunk, window)
            alive = own.whole
            if before:
                alive = alive & H.contains(unpacked(row["found"]), own.level(before)[1])
            every, chosen = own.level(length)
            wanted = np.unique(chosen[alive])
            every = at_most_twice(every[own.inside(length)])
            yield sent(chunk.number, every[H.contains(wanted, every)], buckets)

        source = chunks if found is None else chunks.join(found, "chunk")
        found = recurring(map_chunks(source, keys, "bucket long, chunk long, keys binary"))
        before = length

    def cut(chunk, row):
        own = _Windows(chunk, window)
        again = own.whole & H.contains(unpacked(row["found"]), own.level(window)[1])
        gone = H.covered(np.flatnonzero(again), window, len(own.starts))
        last = b" " if one_space else b"\n"  # stands after the last word of a document
        text, keep = chunk.text, np.zeros(len(chunk.text) + 1, np.int8)
        stay = np.flatnonzero(~gone)
        if one_space:
            text = text.copy()
            text[own.ends] = 0x20
            stop = own.ends[stay] + 1
        else:
            owner = np.repeat(np.arange(len(chunk.ids)), np.diff(own.docs))
            stop = np.minimum(np.append(own.starts, len(text))[stay + 1],
                              chunk.ends[owner[stay]] + 1)
        keep[own.starts[stay]] += 1
        np.add.at(keep, stop, -1)
        keep = np.cumsum(keep[:-1], dtype=np.int8) > 0
        removed = np.concatenate(([0], np.cumsum(gone)))[own.docs]
        removed = np.diff(removed)
        if not one_space:  # untouched texts also keep white space before their first word
            for i in np.flatnonzero(removed == 0):
                keep[chunk.starts[i]:chunk.ends[i] + 1] = True
        kept = [text[a:b][keep[a:b]].tobytes() for a, b in zip(chunk.starts, chunk.ends + 1)]
        yield {"id": chunk.ids, "n_words": np.diff(own.docs).tolist(), "n_removed": removed.tolist(),
               "kept": [k[:-1] if k[-1:] == last else k for k in kept]}

    kind = docs.schema[id_col].dataType.simpleString()
    out = map_chunks(chunks.join(found, "chunk", "left"), cut,
                     f"id {kind}, n_words long, n_removed long, kept binary")
    return out.select(F.col("id").alias(id_col), "n_words", "n_removed",
                      F.col("kept").cast("string").alias("kept"))
