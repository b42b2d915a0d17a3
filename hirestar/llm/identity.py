"""Ids of documents that joins can rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.operators.keys import assign_keys
from hirestar.operators.stage import Stager

_ROWS_PER_TASK = 20_000  # with their texts


def with_own_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every document an id that is not null and that no other one has.

    Rows with the same id and text become one.  Where texts differ under one id,
    the longest keeps it.  The others, and texts without an id, get new ids (whole
    numbers) after the largest one, so no text is lost.
    """
    stage = Stager(docs.sparkSession)
    counts = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("rows"))
    unclear = stage(counts.where((F.col("rows") > 1) | F.col(id_col).isNull()).select(id_col), "unclear")
    if unclear.isEmpty():
        return docs
    digest = F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest")
    rows = stage(docs.join(unclear, id_col, "left_semi").union(docs.where(F.col(id_col).isNull()))
                 .groupBy(F.col(id_col).alias("given"), digest)
                 .agg(F.max(F.struct(*docs.columns)).alias("row")), "rows")
    longest = (rows.where("given is not null").groupBy("given")
               .agg(F.max(F.struct(F.length(f"row.{text_col}").alias("n"), "digest")).alias("best"))
               .select("given", "best.digest"))
    owners = rows.join(longest, ["given", "digest"], "left_semi").select("row.*")
    last = docs.agg(F.max(id_col)).first()[0] or 0
    others, _ = assign_keys(rows.join(longest, ["given", "digest"], "left_anti"),
                            ["digest", "given"], "own", last, _ROWS_PER_TASK)
    others = others.select("own", "row.*").withColumn(id_col, F.col("own")).select(*docs.columns)
    single = docs.where(F.col(id_col).isNotNull()).join(unclear, id_col, "left_anti")
    return single.select(*docs.columns).union(owners).union(others)
