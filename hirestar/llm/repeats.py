"""Removal of long byte strings that recur in a corpus, by run-length indexes.

A recurring string of ``length`` bytes contains a shorter anchor that recurs:
the ``anchor``-byte window of the smallest fingerprint in it.  Neighbouring
strings mostly share their anchor, and together they form a stretch.

1. Anchors and stretches are looked up over the whole corpus.  A stretch that
   recurs as a whole is settled: everything in it recurs.
2. Of the remaining stretches whose anchor recurs, one copy of each goes to the
   index that owns the anchor, so equal strings always meet in one index.
3. Each index is a run-length compressed Burrows-Wheeler transform of its
   stretches.  Matching statistics streamed over it mark the strings that
   recur, and the marks go back to the documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from hirestar.llm import hashing as H
from hirestar.llm.chunks import Chunk, joined, map_chunks, pack, to_buckets, unpacked
from hirestar.llm.runindex import RunIndex
from hirestar.operators.stage import Stager

_BLOCK = 1 << 18
_PLACES = H.U64((1 << 20) - 1)
_END = b"\xff"  # never part of UTF-8 text


class _Stretches:
    """All stretches of a chunk: first and last string start, and fingerprints
    of the anchor and of the whole stretch."""

    def __init__(self, chunk: Chunk, length: int, anchor: int):
        parts = []
        for start, stop in _blocks(chunk, length):
            text = chunk.text[start:stop]
            sums = H.prefix_sums(H.LETTERS[text])
            grams = H.windows(sums, anchor)
            # The position in the low bits tells equal anchors of one text apart.
            places = np.arange(len(grams), dtype=H.U64)
            lowest = H.sliding_min((grams & ~_PLACES) | places, length - anchor + 1) & _PLACES
            ends = chunk.ends[np.searchsorted(chunk.ends, start):
                              np.searchsorted(chunk.ends, stop) + 1] - start
            whole = np.ones(len(lowest), bool)
            for end in ends:
                whole[max(0, end - length + 1):end + 1] = False
            cut = np.ones(len(lowest) + 1, bool)
            cut[1:-1] = (lowest[1:] != lowest[:-1]) | (whole[1:] != whole[:-1])
            edges = np.flatnonzero(cut)
            first, after = edges[:-1], edges[1:]
            first, after = first[whole[first]], after[whole[first]]
            parts.append((first + start, after + start, grams[lowest[first]],
                          H.spans(sums, first, after + length - 1)))
        none = (np.empty(0, np.int64),) * 2 + (np.empty(0, H.U64),) * 2
        self.first, self.after, self.anchors, self.wholes = (
            np.concatenate(c) for c in (zip(*parts) if parts else zip(none)))


def _blocks(chunk: Chunk, length: int):
    """Byte ranges that together start every string once."""
    n = len(chunk.text)
    for start in range(0, n - length + 1, _BLOCK):
        yield start, min(n, start + _BLOCK + length - 1)


def _lookup(table: pa.Table) -> pa.Table:
    """Stretches of one bucket of anchors: which recur as a whole, and of which
    the first copy has to be indexed as the anchor has different stretches."""
    anchors, owner = joined(table.column("anchors"))
    wholes, _ = joined(table.column("wholes"))
    order = np.lexsort((wholes, anchors))
    anchors, wholes, owner = anchors[order], wholes[order], owner[order]
    n = len(order)
    new_anchor, new_whole = np.ones(n + 1, bool), np.ones(n + 1, bool)
    new_anchor[1:-1] = anchors[1:] != anchors[:-1]
    new_whole[1:-1] = new_anchor[1:-1] | (wholes[1:] != wholes[:-1])
    settled = ~(new_whole[:-1] & new_whole[1:])
    group = np.cumsum(new_anchor[:-1]) - 1
    various = np.bincount(group, weights=new_whole[:-1])[group] > 1
    out = {"chunk": table.column("chunk")}
    for name, hit in (("settled", settled), ("wanted", various & new_whole[:-1])):
        own = np.argsort(owner[hit], kind="stable")
        cuts = np.searchsorted(owner[hit][own], np.arange(table.num_rows + 1))
        keys = wholes[hit][own]
        out[name] = pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
                             pa.binary())
    return pa.table(out)


def _match(length: int):
    def run(table: pa.Table) -> pa.Table:
        """Index all stretches of one bucket and return the recurring starts."""
        sizes, owner = joined(table.column("sizes"), np.int64)
        places, _ = joined(table.column("places"), np.int64)
        text = np.frombuffer(b"".join(x.as_py() for x in table.column("text")), np.uint8)
        longest = RunIndex(text).matching_statistics()
        starts = np.cumsum(sizes) - sizes
        count = sizes - length  # each stretch ends with one more byte
        which = np.repeat(np.arange(len(sizes)), count)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        hit = longest[starts[which] + offset] >= length
        found, by = (places[which] + offset)[hit], owner[which[hit]]
        cuts = np.searchsorted(by, np.arange(table.num_rows + 1))
        return pa.table({"chunk": table.column("chunk"), "starts": pa.array(
            [found[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])],
            pa.binary())})
    return run


def remove_repeated_strings(docs: DataFrame, length: int = 200, anchor: int = 64,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte that lies in a recurring string of ``length`` bytes.

    A string recurs if it also starts at another place, the same document
    included; it never spans documents.  Overlaps count, and all copies go.
    Returns one row per document: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes, which may cut
    a letter of several bytes.  A null text counts as empty.  Other columns are
    ignored.
    """
    chunks = pack(docs, id_col, text_col)
    buckets = max(1, chunks.count())

    def stretches(chunk, row):
        own = _Stretches(chunk, length, anchor)
        order = np.lexsort((own.wholes, own.anchors))
        anchors, wholes = own.anchors[order], own.wholes[order]
        keep = np.ones(len(order), bool)  # two copies say that it recurs here
        keep[2:] = (anchors[2:] != anchors[:-2]) | (wholes[2:] != wholes[:-2])
        anchors, wholes = anchors[keep], wholes[keep]
        order, cuts = to_buckets(anchors, buckets)
        full = np.flatnonzero(np.diff(cuts))
        yield {"bucket": full.tolist(), "chunk": [chunk.number] * len(full)} | {
            name: [keys[order[cuts[b]:cuts[b + 1]]].tobytes() for b in full]
            for name, keys in (("anchors", anchors), ("wholes", wholes))}

    known = (map_chunks(chunks, stretches, "bucket long, chunk long, anchors binary, wholes binary")
             .groupBy("bucket").applyInArrow(_lookup, "chunk long, settled binary, wanted binary"))
    known = Stager(docs.sparkSession)(
        known.groupBy("chunk").agg(F.collect_list("settled").alias("settled"),
                                   F.collect_list("wanted").alias("wanted")), "stretches")

    def send(chunk, row):
        own = _Stretches(chunk, length, anchor)
        _, one = np.unique(own.wholes, return_index=True)
        one = one[H.contains(unpacked(row["wanted"]), own.wholes[one])]
        order, cuts = to_buckets(own.anchors[one], buckets)
        one, text = one[order], chunk.text
        for b in np.flatnonzero(np.diff(cuts)):
            first, stop = own.first[one[cuts[b]:cuts[b + 1]]], own.after[one[cuts[b]:cuts[b + 1]]]
            yield {"bucket": [int(b)], "chunk": [chunk.number], "places": [first.tobytes()],
                   "sizes": [(stop - first + length).tobytes()],
                   "text": [b"".join(text[a:z + length - 1].tobytes() + _END
                                     for a, z in zip(first, stop))]}

    marks = (map_chunks(chunks.join(known.select("chunk", "wanted"), "chunk"), send,
                        "bucket long, chunk long, places binary, sizes binary, text binary")
             .groupBy("bucket").applyInArrow(_match(length), "chunk long, starts binary")
             .groupBy("chunk").agg(F.collect_list("starts").alias("starts")))

    def cut(chunk, row):
        own = _Stretches(chunk, length, anchor)
        whole = H.contains(unpacked(row["settled"]), own.wholes)
        text, n = chunk.text, len(chunk.text)
        change = np.zeros(n + 1, np.int32)
        starts = unpacked(row["starts"], np.int32)
        for first, stop in ((own.first[whole], own.after[whole] + length - 1),
                            (starts, starts + length)):
            np.add.at(change, first, 1)
            np.add.at(change, stop, -1)
        gone = np.cumsum(change[:-1]) > 0
        rows = [(text[a:b], gone[a:b]) for a, b in zip(chunk.starts, chunk.ends)]
        yield {"id": chunk.ids, "n_bytes": [len(t) for t, _ in rows],
               "n_removed": [int(g.sum()) for _, g in rows],
               "n_spans": [int(g[:1].sum() + (g[1:] & ~g[:-1]).sum()) for _, g in rows],
               "kept": [t[~g].tobytes() for t, g in rows]}

    kind = docs.schema[id_col].dataType.simpleString()
    out = map_chunks(chunks.join(known.select("chunk", "settled"), "chunk", "left")
                     .join(marks, "chunk", "left"), cut,
                     f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumnRenamed("id", id_col)
