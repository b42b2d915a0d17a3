"""Salary range parsing.

``$59K-$99K`` gives 59000.00 and 99000.00.  The text is upper-cased and every
``$``, ``K`` and space removed; the part before the first ``-`` is the lower
bound and everything after it the upper bound.  A side must be a plain
unsigned decimal numeral; it is rounded half up to cents and multiplied by
1000, with or without a ``K``.  Commas are not removed, so ``$59,000`` fails.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from hirestar.schemas import SALARY

_NUMERAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _side(text: Column) -> Column:
    as_dec = text.try_cast("decimal(38,18)")
    value = (F.round(as_dec, 2) * F.lit(1000)).try_cast(SALARY)
    return F.when(text.rlike(_NUMERAL), value)


def _compact(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.upper(c), "$K ", "")


def salary_min(col: Column | str) -> Column:
    """Lower salary bound as decimal(18,2), NULL when unparseable."""
    t = _compact(col)
    pos = F.instr(t, "-")
    return F.when(pos > 0, _side(t.substr(F.lit(1), pos - 1))).cast(SALARY)


def salary_max(col: Column | str) -> Column:
    """Upper salary bound as decimal(18,2), NULL when unparseable."""
    t = _compact(col)
    pos = F.instr(t, "-")
    rest = t.substr(pos + 1, F.length(t))
    return F.when(pos > 0, _side(rest)).cast(SALARY)
