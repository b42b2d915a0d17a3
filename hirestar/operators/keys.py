"""Dense, deterministic surrogate keys in arrival order.

A global ``row_number()`` would sort every row in one task.  Instead rows are
cut into contiguous ranges of their whole order, each range is
numbered in parallel, and a small table of range offsets (one row per range,
so its size is bounded by ``rows / rows_per_bucket``) is broadcast to shift
the numbers.  The result equals a global row number over the order columns.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F


def assign_keys(df: DataFrame, order_cols: list[str], id_col: str, offset: int = 0,
                rows_per_bucket: int = 2_000_000) -> tuple[DataFrame, int]:
    """Add ``id_col`` = offset + 1, 2, ... in the order of ``order_cols``.

    Rows that share a value of the first column, however many, are split among
    tasks by the others.  Returns the numbered frame and the number of rows.
    """
    n = df.count()
    if n == 0:
        return df.withColumn(id_col, F.lit(None).cast("bigint")), 0
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    numbered = _numbered(df, order, id_col, n, rows_per_bucket)
    return numbered.withColumn(id_col, (F.lit(offset) + F.col(id_col)).cast("bigint")), n


def ordered_row_number(df: DataFrame, order: list, col: str,
                       max_rows_per_task: int = 2_000_000) -> DataFrame:
    """Add ``col`` = 1, 2, ... over ``order``, which must be a total order.

    A frame of at most ``max_rows_per_task`` rows is numbered by one window.
    A larger one is range-partitioned on the whole order (so a value shared
    by many rows is split by the tie-breaking columns), written once so its
    partition numbers stay fixed when tasks are retried, and numbered per
    partition; the offsets table has one row per partition and is broadcast.
    """
    return (_numbered(df, order, col, df.count(), max_rows_per_task)
            .withColumn(col, F.col(col).cast("int")))


def _numbered(df: DataFrame, order: list, col: str, n: int, max_rows_per_task: int) -> DataFrame:
    from hirestar.operators.stage import Stager

    if n <= max_rows_per_task:
        w = Window.partitionBy(F.lit(0)).orderBy(*order)
        return df.withColumn(col, F.row_number().over(w).cast("bigint"))
    parts = math.ceil(n / max_rows_per_task)
    # The id holds the partition's number above 33 bits for the row's place in it, so the
    # rows needn't be dealt out and sorted again.
    ranged = Stager(df.sparkSession)(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()), "ranged").withColumns({
            "_part": F.shiftright("_place", 33), "_row": F.col("_place").bitwiseAND(F.lit(2 ** 33 - 1))})
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(running), F.lit(0))
                           .alias("_base"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(col, (F.col("_base") + F.col("_row") + F.lit(1)).cast("bigint"))
            .drop("_part", "_base", "_place", "_row"))


def per_key_running(df: DataFrame, keys: list[str], seq: str, rank_col: str | None = None,
                    first_col: str | None = None, fill: dict[str, str] | None = None,
                    rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Per-key measures in ``seq`` order that stay parallel for a hot key.

    * ``rank_col``: 1, 2, ... within the key by ``seq``;
    * ``first_col``: the key's smallest ``seq``;
    * ``fill``: ``{out: col}``, the last non-null ``col`` up to the row.

    Up to ``rows_per_bucket`` rows these are plain windows.  Beyond that each
    key's rows are cut into ``seq`` ranges of about that many rows overall; a
    key holding most rows then spans many ranges.  A summary per (key, range)
    is aggregated with map-side combining, the carry from earlier ranges
    comes from a window over that summary (one row per range), and each range
    is finished by its own window.
    """
    fill = fill or {}
    keys = list(keys)
    stats = df.agg(F.min(seq).alias("lo"), F.max(seq).alias("hi"),
                   F.count(F.lit(1)).alias("n")).first()
    n = int(stats["n"])
    whole = Window.partitionBy(*keys)
    run = Window.partitionBy(*keys).orderBy(seq)
    if n <= rows_per_bucket:
        out = df
        if rank_col:
            out = out.withColumn(rank_col, F.row_number().over(run).cast("int"))
        if first_col:
            out = out.withColumn(first_col, F.min(seq).over(whole))
        upto = run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        for name, c in fill.items():
            out = out.withColumn(name, F.last(c, ignorenulls=True).over(upto))
        return out
    lo, hi = int(stats["lo"]), int(stats["hi"])
    width = max(1, math.ceil((hi - lo + 1) * rows_per_bucket / n))
    tagged = df.withColumn("_sb", F.floor((F.col(seq) - F.lit(lo)) / F.lit(width)).cast("bigint"))
    summary = tagged.groupBy(*keys, "_sb").agg(
        F.count(F.lit(1)).alias("_bn"), F.min(seq).alias("_bmin"),
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(seq))).alias(f"_bl_{name}")
          for name, c in fill.items()])
    earlier = Window.partitionBy(*keys).orderBy("_sb").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_sb").alias("_k_sb"),
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_base"),
        F.min("_bmin").over(whole).alias("_kmin"),
        *[F.last(f"_bl_{name}", ignorenulls=True).over(earlier).alias(f"_carry_{name}")
          for name in fill])
    # Null-safe so rows with a null key keep their group, as in a window.
    cond = [tagged[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys] + \
        [tagged["_sb"] == carry["_k_sb"]]
    out = tagged.join(carry, cond).drop(*[f"_k_{k}" for k in keys], "_k_sb")
    within = Window.partitionBy(*keys, "_sb").orderBy(seq)
    if rank_col:
        out = out.withColumn(rank_col, (F.col("_base") + F.row_number().over(within)).cast("bigint"))
    if first_col:
        out = out.withColumn(first_col, F.col("_kmin"))
    within_upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, c in fill.items():
        out = out.withColumn(name, F.coalesce(F.last(c, ignorenulls=True).over(within_upto),
                                              F.col(f"_carry_{name}")))
    return out.drop("_sb", "_base", "_kmin", *[f"_carry_{name}" for name in fill])
