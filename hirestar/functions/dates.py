"""Calendar attributes of the date dimension."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def date_attributes(col: Column | str) -> dict[str, Column]:
    """Full English month name, year, full weekday name and month number."""
    d = F.col(col) if isinstance(col, str) else col
    return {
        "month": F.date_format(d, "MMMM"),
        "year": F.year(d).cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
        "month_number": F.month(d).cast("int"),
    }
