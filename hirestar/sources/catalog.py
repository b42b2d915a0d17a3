"""Postings from a catalog table with the source's own column headings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar import schemas
from hirestar.sources.conform import conform_postings

#: Columns whose heading is their own name; the others are written "Job Title", not job_title.
PLAIN = ("location", "latitude", "longitude", "skills", "seq", "extracted_at")
HEADINGS = {c: c if c in PLAIN else c.replace("_", " ").title() for c in schemas.POSTINGS.fieldNames()}


def ingest_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Conformed postings of the table ``catalog.schema.table``, one row for each of its rows.

    A heading that the table lacks gives a NULL column, and other columns are ignored.
    An unknown table raises an AnalysisException.
    """
    if len(name.split(".")) != 3:
        raise ValueError(f"not a name of the form catalog.schema.table: {name}")
    table = spark.table(name)
    return conform_postings(table.select(*[
        (F.col(f"`{HEADINGS[f.name]}`") if HEADINGS[f.name] in table.columns else F.lit(None)).cast(f.dataType)
        .alias(f.name) for f in schemas.POSTINGS]))
