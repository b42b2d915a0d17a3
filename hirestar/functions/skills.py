"""Comma-separated skill lists."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def skill_tokens(col: Column | str) -> Column:
    """Array of the non-empty, space-trimmed pieces between commas, in order.

    ``'a, b,,a'`` gives ``[a, b, a]``; NULL gives NULL and ``','`` an empty
    array.  Case and inner spacing are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.transform(F.split(c, ",", -1), lambda x: F.trim(x))
    return F.filter(pieces, lambda x: x != F.lit(""))


def has_skill_list(col: Column | str) -> Column:
    """True when the skill text is neither NULL nor blank (it replaces the links)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.trim(c) != F.lit(""))
