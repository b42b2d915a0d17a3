"""Set-based dimension upsert with per-occurrence change events.

Applying a batch of occurrences in arrival order, one at a time, to a
dimension keyed by a normalised name gives: a new key is inserted with its
first spelling and the next id; a known key keeps its id and stored name;
each attribute takes the last non-NULL value.  The same result is computed
here in one pass: reduce the batch per key (partial aggregation, so a hot key
costs no more than a cold one), full-outer-join the current table and number
the new keys with :func:`assign_keys`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from hirestar.functions.text import norm_key
from hirestar.operators.keys import assign_keys


def last_non_null(col: str, order: Column) -> Column:
    """Value of ``col`` at the largest ``order`` among rows where it is non-NULL."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order))


@dataclass
class DimensionSpec:
    """How one dimension matches and merges.

    ``name_cols`` form the natural key (normalised unless ``normalize`` is
    False) and keep their first spelling; ``attr_cols`` take the last non-NULL
    value; ``derived`` builds columns recomputed from the stored names.
    """

    id_col: str
    name_cols: list[str]
    attr_cols: list[str]
    normalize: bool = True
    derived: object = None


def _keys(spec: DimensionSpec) -> list[Column]:
    return [(norm_key(c) if spec.normalize else F.col(c)).alias(f"_k{i}")
            for i, c in enumerate(spec.name_cols)]


def upsert_dimension(current: DataFrame, occurrences: DataFrame, spec: DimensionSpec,
                     offset: int, order_cols: list[str],
                     stage=None) -> tuple[DataFrame, DataFrame, int]:
    """Merge ``occurrences`` (name, attribute and order columns) into ``current``.

    Returns ``(dimension, lookup, created)``.  ``lookup`` has one row per key
    touched by the batch: the key columns, the id, the stored names, the first
    occurrence ``_first`` and ``_is_new`` (absent from ``current``).  Use
    :func:`resolve` to attach ids and change events to occurrences.
    ``stage`` (a :class:`~hirestar.operators.stage.Stager`) writes the merged
    keys once so both outputs read a short plan.
    """
    key_names = [f"_k{i}" for i in range(len(spec.name_cols))]
    order = F.struct(*[F.col(c) for c in order_cols])
    occ = occurrences.select(*_keys(spec), *spec.name_cols, *spec.attr_cols,
                             *order_cols).withColumn("_ord", order)
    reduced = occ.groupBy(*key_names).agg(
        F.min("_ord").alias("_first"),
        *[F.min_by(F.col(c), F.col("_ord")).alias(f"_n_{c}") for c in spec.name_cols],
        *[last_non_null(c, F.col("_ord")).alias(f"_a_{c}") for c in spec.attr_cols],
    )
    cur = current.select(*_keys(spec), *current.columns)
    merged = reduced.join(cur, key_names, "full")
    new_keys = merged.where(F.col(spec.id_col).isNull()).select(
        *key_names, *[F.col("_first")[c].alias(f"_o{i}") for i, c in enumerate(order_cols)])
    numbered, created = assign_keys(new_keys, [f"_o{i}" for i in range(len(order_cols))],
                                    "_new_id", offset)
    numbered = numbered.select(*key_names, "_new_id")
    merged = merged.join(numbered, key_names, "left")
    out_cols = [F.coalesce(F.col(spec.id_col), F.col("_new_id")).alias(spec.id_col)]
    out_cols += [F.coalesce(F.col(c), F.col(f"_n_{c}")).alias(c) for c in spec.name_cols]
    out_cols += [F.coalesce(F.col(f"_a_{c}"), F.col(c)).alias(c) for c in spec.attr_cols]
    keyed = merged.select(*key_names, *out_cols, "_first",
                          F.col("_new_id").isNotNull().alias("_is_new"))
    if spec.derived:
        keyed = keyed.withColumns(spec.derived())
    if stage is not None:
        keyed = stage(keyed, f"keyed-{spec.id_col}")
    dim = keyed.select(*current.columns)
    lookup = keyed.where(F.col("_first").isNotNull()).select(
        *key_names, spec.id_col, *spec.name_cols, "_first", "_is_new")
    return dim, lookup, created


def resolve(occurrences: DataFrame, spec: DimensionSpec, lookup: DataFrame,
            order_cols: list[str], prefix: str) -> DataFrame:
    """Attach ``<id_col>``, the stored names as ``<prefix><name>`` and
    ``<prefix>insert`` (this occurrence created the key) to each occurrence.

    Occurrences whose key columns are NULL get NULL ids.
    """
    key_names = [f"_k{i}" for i in range(len(spec.name_cols))]
    renamed = lookup.select(*key_names, spec.id_col,
                            *[F.col(c).alias(prefix + c) for c in spec.name_cols],
                            "_first", "_is_new")
    order = F.struct(*[F.col(c) for c in order_cols])
    return (occurrences.withColumns({k: c for k, c in zip(key_names, [
                (norm_key(n) if spec.normalize else F.col(n)) for n in spec.name_cols])})
            .join(renamed, key_names, "left")
            .withColumn(prefix + "insert",
                        F.coalesce(F.col("_is_new") & (order == F.col("_first")), F.lit(False)))
            .drop("_first", "_is_new", *key_names))
