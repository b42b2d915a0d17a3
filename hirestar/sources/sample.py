"""Exact, repeatable random samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def sample_exact(df: DataFrame, n: int, seed: int = 42,
                 key_cols: list[str] | None = None) -> DataFrame:
    """Exactly ``n`` rows drawn without replacement; the same input, n and seed
    always give the same rows.

    Every row gets a pseudo-random rank from a 64-bit hash of the seed and its
    columns, with a running row number breaking ties between identical rows,
    and the ``n`` smallest ranks are kept.  ``orderBy(...).limit(n)`` plans as
    a distributed top-k (each task keeps at most ``n`` rows), so nothing but
    the sample reaches the driver.  Raises ``ValueError`` when ``n`` exceeds
    the row count.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    total = df.count()
    if n > total:
        raise ValueError(f"sample of {n} rows requested from {total} rows")
    cols = key_cols or df.columns
    rank = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # Identical rows (repeated deliveries) hash alike; number them so each is
    # a separate candidate while staying independent of partitioning.
    from pyspark.sql import Window

    dup_no = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    ranked = df.withColumn("_dup", dup_no)
    rank = F.xxhash64(F.lit(seed), F.col("_dup"), *[F.col(c) for c in cols])
    return (ranked.withColumn("_rank", rank)
            .orderBy("_rank", *cols, "_dup").limit(n)
            .drop("_rank", "_dup"))
