"""Name matching, length cuts and text clean-up."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def norm_key(col: Column | str) -> Column:
    """Matching key of a name: Unicode lower case, trailing ASCII spaces removed.

    Dimension names compare ignoring case and trailing spaces but not accents.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def cut(col: Column | str, n: int) -> Column:
    """First ``n`` characters of a text; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, n)


def clean_benefits(col: Column | str) -> Column:
    """Remove every brace and apostrophe, real apostrophes included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "{}'", "")


def is_blank(col: Column | str) -> Column:
    """True for empty or white-space-only text (Unicode white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"(?U)^\s*$")
