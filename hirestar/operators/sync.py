"""Set-based child-table sync ("make a parent's children equal to its list").

Applied one list at a time in arrival order, a sync keeps the existing rows
whose key appears in the new list (with their ids, names and multiplicity,
taking the values of the last matching element), removes the others, and
inserts each unmatched element, repeats kept.  A NULL key never matches.

In one pass over a batch this becomes: number each parent's replacing lists
1..m in arrival order; an element is *created* when its key is absent from the
previous list (or from the current table, before the first list); a row
survives when its key is in the last list and no later list recreated it.
The current rows join in as list 0, so that one exchange by parent and key
brings together all that decides about a row.  No pairs within a parent are
ever formed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from hirestar.operators.keys import assign_keys, per_key_running


@dataclass
class ChildSpec:
    """Columns of one child table.

    ``key`` computes the match key from the table's own columns (NULL never
    matches); ``kept_cols`` keep the creating element's value; ``value_cols``
    take the last matching element's value.
    """

    id_col: str
    parent_col: str
    key: "callable"
    kept_cols: list[str]
    value_cols: list[str]


def sync_children(current: DataFrame, lists: DataFrame, elements: DataFrame, spec: ChildSpec,
                  offset: int, stage=None) -> tuple[DataFrame, DataFrame, int]:
    """Apply replacing lists to a child table.

    ``lists`` has ``(parent, seq)`` for every list that replaces a parent's
    children (an empty list included).  ``elements`` has ``(parent, seq,
    position)`` plus the kept and value columns.  Returns ``(table, removed,
    created)``: the new table, the current rows removed, and how many ids were
    issued (ids follow ``(seq, position)`` over all created rows, including
    rows removed again within the batch).  ``stage`` writes the created and
    current rows, and the result, so later plans stay short.
    """
    stage = stage or (lambda df, name: df)
    p = spec.parent_col
    values = [c for c in spec.value_cols if c not in spec.kept_cols]
    cols = spec.kept_cols + values
    # Each parent's lists numbered in arrival order, split by seq ranges so a
    # parent with most of the lists is not one task.
    ranked = per_key_running(lists.select(p, "seq"), [p], "seq", rank_col="_r")
    last_rank = ranked.groupBy(p).agg(F.max("_r").alias("_m"))
    listed = elements.select(p, "seq", "position", *cols).join(ranked.join(last_rank, p), [p, "seq"])
    # The current rows count as list 0.
    rows = (listed.unionByName(current.join(last_rank, p).withColumn("_r", F.lit(0)), allowMissingColumns=True)
            .withColumn("_key", spec.key()))
    same = Window.partitionBy(p, "_key")
    before = F.count(F.lit(1)).over(same.orderBy("_r").rangeBetween(-1, -1))
    is_null, in_last = F.col("_key").isNull(), F.col("_r") == F.col("_m")
    rows = (rows.withColumn("_created", (F.col("_r") > 0) & (is_null | (before == 0)))
            .withColumns({
                "_last_created": F.max(F.when(F.col("_created"), F.col("_r"))).over(same),
                "_in_final": F.max("_r").over(same) == F.col("_m"),
                # The values of the last element with this key in the parent's last list.
                **{f"_v_{c}": F.max_by(F.col(c), F.when(in_last, F.col("position"))).over(same) for c in values}}))
    survives = F.when(F.col("_r") == 0, ~is_null & F.col("_in_final") & F.col("_last_created").isNull()).when(
        is_null, in_last).otherwise((F.col("_r") == F.col("_last_created")) & F.col("_in_final"))
    rows = stage(rows.where(F.col("_created") | (F.col("_r") == 0)).select(
        spec.id_col, p, "seq", "position", *cols, "_created", survives.alias("_survives"),
        *[F.when(in_last, F.col(c)).otherwise(F.col(f"_v_{c}")).alias(f"_v_{c}") for c in values]),
        f"rows-{spec.id_col}")
    numbered, n_created = assign_keys(rows.where("_created").drop(spec.id_col), ["seq", "position"],
                                      spec.id_col, offset)
    old = rows.where(~F.col("_created"))
    removed = old.where(~F.col("_survives")).select(*current.columns)
    alive = (numbered.unionByName(old).where("_survives")
             .withColumns({c: F.col(f"_v_{c}") for c in values}).select(*current.columns))
    untouched = current.join(last_rank.select(p), p, "left_anti")
    table = stage(untouched.select(*current.columns).unionByName(alive), f"table-{spec.id_col}")
    return table, removed, n_created
