"""Groups of near-duplicate documents by MinHash.

Documents are compared as sets of word shingles.  Equal sets are one class from
the start.  Each class gets the minima of many universal hash functions; classes
that agree on a whole band of minima share a bucket.  Pairs from a bucket are
first compared by their minima and then confirmed on their full sets, and the
confirmed links are joined into components.

A bucket never yields all its pairs.  Its most central member, the one that meets
most others in all its buckets, is compared with the rest, which joins most of a
group of near copies at one comparison for each member.  Members that stay
outside their bucket's largest component are then matched by their rarest
shingles: two sets that are similar enough must share one of these, so no link is
lost, and what a whole group has in common brings no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from hirestar.llm import hashing as H
from hirestar.llm.chunks import small_batches
from hirestar.llm.stars import star_components
from hirestar.operators.stage import Stager

ROWS, BANDS = 4, 32
_BLOCK = 1 << 15
_STEP = 1.03  # set sizes of one class differ by less than this factor


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text."""
    sets: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        stop, length = at, 0
        while stop < len(texts) and (stop == at or length + len(texts[stop]) < 1 << 20):
            length += len(texts[stop]) + 1
            stop += 1
        starts, _, words = H.words(np.frombuffer(b"\n".join(texts[at:stop]), np.uint8), lower=True)
        sums = H.prefix_sums(words)
        every = H.windows(sums, size)
        cuts = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts[at:stop]]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a >= size:
                sets.append(np.unique(every[a:b - size + 1]))
            else:
                sets.append(H.spans(sums, np.array([a]), np.array([b])) if b > a else every[:0])
        at = stop
    return sets


def _minima(sets: list[np.ndarray], seed: int = 11) -> np.ndarray:
    """The minima of all hash functions over each set, one row for each set."""
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 63, ROWS * BANDS, dtype=np.uint64) * H.U64(2) + H.U64(1)
    out = np.full((len(sets), ROWS * BANDS), np.iinfo(np.uint64).max, np.uint64)
    filled = [i for i, s in enumerate(sets) if len(s)]
    at = 0
    while at < len(filled):
        stop, count = at, 0
        while stop < len(filled) and (stop == at or count + len(sets[filled[stop]]) < _BLOCK):
            count += len(sets[filled[stop]])
            stop += 1
        group = filled[at:stop]
        starts = np.cumsum([0] + [len(sets[i]) for i in group[:-1]])
        values = np.concatenate([sets[i] for i in group])
        for k, factor in enumerate(factors):
            out[group, k] = np.minimum.reduceat(values * factor, starts)
        at = stop
    return out >> H.U64(32)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """``id, n, low, high, sketch, bands``: set size, two sums that identify the
    set, a byte of each minimum, and the bucket of each band."""
    salts = H.mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets([t.as_py() or b"" for t in batch.column(1)], size)
            minima = _minima(sets)
            mixed = H.mix(minima + H.U64(1)).reshape(len(sets), BANDS, ROWS)
            bands = salts[None, :].repeat(len(sets), 0)
            for k in range(ROWS):
                bands = H.mix(bands ^ mixed[:, :, k])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(H.mix(s).sum().astype(np.int64)) for s in sets], pa.int64()),
                pa.array([int(H.mix(s ^ H.U64(0x5BD1E995)).sum().astype(np.int64)) for s in sets],
                         pa.int64()),
                pa.array([m.tobytes() for m in minima.astype(np.uint8)], pa.binary()),
                pa.array(list(bands.astype(np.int64)), pa.list_(pa.int64()))],
                ["id", "n", "low", "high", "sketch", "bands"])

    return small_batches(docs).mapInArrow(
        run, "id long, n long, low long, high long, sketch binary, bands array<long>")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = shingle_sets([t.as_py() or b"" for t in batch.column(1)], size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["id", "shingles"])
    return docs.mapInArrow(run, "id long, shingles binary")


def _likely(percent: int):
    """Keep pairs whose sketches allow the wanted similarity: five standard
    errors of the estimate are granted."""
    share = percent / 100
    least = (share - 5 * (share * (1 - share) / (ROWS * BANDS)) ** 0.5) * ROWS * BANDS

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                        .reshape(batch.num_rows, -1) for c in ("sketch_a", "sketch_b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(1) >= least))
    return run


def _confirmed(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = int(H.contains(x, y).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _numbers(sets: DataFrame) -> DataFrame:
    """``id, n, shingle``: one row for each member of each set."""
    def run(batches):
        for batch in batches:
            values = [np.frombuffer(s.as_py(), np.int64) for s in batch.column("shingles")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(values, pa.list_(pa.int64()))], ["id", "shingles"])
    return (sets.select("id", "shingles").mapInArrow(run, "id long, shingles array<long>")
            .select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(_STEP)))


def _rare_matches(nodes: DataFrame, sets: DataFrame, percent: int, stage: Stager) -> DataFrame:
    """Pairs ``a, b`` of different components that can be similar enough, at least
    one of them an outsider.

    ``nodes`` has ``id, component, outside``.  Sets of sizes m <= n are similar
    enough if they share k = percent * (m + n) / (100 + percent) shingles.  With
    all sets in one order, rarest shingles first, they then share one among the
    first m - k + 1 of the smaller and the first n - k + 1 of the larger set.
    """
    def first(n: Column, least: Column) -> Column:
        return n - F.ceil((n + least) * percent / F.lit(100 + percent)) + 1

    numbers = _numbers(sets.join(nodes.select("id"), "id"))
    common = numbers.groupBy("shingle").agg(F.count("id").alias("owners")).where("owners > 1")
    ordered = (numbers.join(common, "shingle").groupBy("id", "n")
               .agg(F.array_sort(F.collect_list(F.struct("owners", "shingle"))).alias("ordered"))
               .join(nodes, "id"))
    placed = stage(ordered.select("id", "n", "component", "outside",
                                  (F.col("n") - F.size("ordered")).alias("unique"),
                                  F.posexplode("ordered").alias("place", "item"))
                   .select("id", "n", "component", "outside", F.col("item.shingle").alias("shingle"),
                           (F.col("unique") + F.col("place")).alias("place")), "rare")
    n, least = F.col("n"), F.ceil(F.col("n") * percent / F.lit(100))
    smaller = placed.where(F.col("place") < first(n, n)).withColumn("class", _size_class(n))
    edge = F.greatest(least, F.floor(F.pow(F.lit(_STEP), F.col("class")) * (1 - 1e-9)))
    larger = (placed.where(F.col("place") < first(n, least))
              .withColumn("class", F.explode(F.sequence(_size_class(least), _size_class(n))))
              .where(F.col("place") < first(n, edge)))
    pairs = None
    for few, many in ((smaller, larger), (larger, smaller)):
        found = (few.where("outside").select("shingle", "class", F.col("id").alias("x"), F.col("n").alias("m"),
                                             F.col("place").alias("at"), F.col("component").alias("other"))
                 .join(many, ["shingle", "class"])
                 .where((F.col("component") != F.col("other")) & (F.col("place") < first(n, F.col("m")))
                        & (F.col("at") < first(F.col("m"), n)))
                 .select(F.least("id", "x").alias("a"), F.greatest("id", "x").alias("b")))
        pairs = found if pairs is None else pairs.union(found)
    return pairs.distinct()


def group_near_duplicates(docs: DataFrame, percent: int = 75, shingle: int = 5,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose shingle sets share ``percent`` of their union.

    Words are separated by white space, with A-Z folded to lower case.  A text
    of fewer words than a shingle is one shingle as a whole.  Returns one row
    per document: the id (a whole number, unique), ``n_shingles``, and
    ``component_id``, the smallest id that links lead to.  A null or empty text
    has no shingles and links with nothing.  Other columns are ignored.
    """
    stage = Stager(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.col(text_col).cast("binary").alias("text"))
    every = stage(_describe(texts, shingle), "described")
    classes = stage(every.where("n > 0").groupBy("n", "low", "high").agg(F.min("id").alias("first")),
                    "classes")
    distinct = every.join(classes.select(F.col("first").alias("id")), "id")
    placed = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = (placed.groupBy("bucket").agg(F.count("id").alias("members")).where("members > 1"))
    members = stage(placed.join(shared, "bucket"), "members")
    near = members.groupBy("id").agg(F.sum("members").alias("met"))
    sketches = stage(distinct.join(near, "id").select("id", "n", "sketch", "met"), "sketches")
    sets = stage(_sets(texts.join(near, "id"), shingle), "sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sketches.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
                                               F.col("sketch").alias(f"sketch_{side}")), side)
        likely = stage(pairs.where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                       .select("a", "b", "sketch_a", "sketch_b")
                       .mapInArrow(_likely(percent), "a long, b long"), "likely")
        for side in "ab":
            likely = likely.join(sets.select(F.col("id").alias(side),
                                             F.col("shingles").alias(f"set_{side}")), side)
        return stage(likely.mapInArrow(_confirmed(percent), "a long, b long"), "links")

    centres = (members.join(sketches.select("id", "met"), "id").groupBy("bucket")
               .agg(F.max_by("id", F.struct("met", -F.col("id"))).alias("centre")))
    others = stage(members.join(centres, "bucket").where("id <> centre")
                   .select("bucket", "id", "centre"), "others")
    known = star_components(confirm(others.select(F.least("id", "centre").alias("a"),
                                                  F.greatest("id", "centre").alias("b")).distinct()), stage)

    others = (others.join(known.withColumnRenamed("node", "id"), "id", "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    largest = (others.groupBy("bucket", "component").agg(F.count("id").alias("size")).groupBy("bucket")
               .agg(F.count("size").alias("parts"), F.max_by("component", F.struct("size", "component"))
                    .alias("largest")).where("parts > 1"))
    nodes = stage(others.join(largest, "bucket").groupBy("id", "component")
                  .agg(F.max(F.col("component") != F.col("largest")).alias("outside")), "open")
    if not nodes.isEmpty():
        late = confirm(_rare_matches(nodes, sets, percent, stage))
        if not late.isEmpty():
            known = star_components(known.toDF("a", "b").union(late), stage)

    grouped = classes.join(known.withColumnRenamed("node", "first"), "first", "left").select(
        "n", "low", "high", F.coalesce("component", "first").alias("component"))
    return (every.select("id", "n", "low", "high").join(grouped, ["n", "low", "high"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
