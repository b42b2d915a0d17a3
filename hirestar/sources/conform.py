"""Conform raw posting versions to the warehouse's names and types.

Columns are renamed, NaN coordinates become NULL, coordinates become
decimal(9,6) rounded half up, and over-long text is cut to its declared
length.  Nothing is trimmed or re-cased.  It is one projection, so it fuses
into the scan's whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from hirestar.functions.text import cut
from hirestar.schemas import COORD

RENAMES = {
    "company": "company_name",
    "location": "city",
    "role": "role_name",
    "job_portal": "portal_name",
    "job_posting_date": "posting_date",
    "contact": "contact_number",
    "skills": "skills_string",
}

# Declared lengths of the warehouse's bounded text columns (conformed names).
TEXT_LIMITS = {
    "job_title": 255, "company_name": 255, "city": 255, "country": 255,
    "role_name": 255, "portal_name": 255, "salary_range": 255, "preference": 255,
    "contact_person": 255, "experience": 100, "work_type": 100, "contact_number": 50,
}

CONFORMED_ORDER = [
    "job_id", "job_title", "company_name", "company_size", "company_profile", "city",
    "country", "latitude", "longitude", "role_name", "portal_name", "posting_date",
    "salary_range", "experience", "qualifications", "job_description", "benefits",
    "work_type", "preference", "contact_person", "contact_number", "responsibilities",
    "skills_string", "seq", "extracted_at",
]


def coordinate(col: Column | str) -> Column:
    """NaN or NULL to NULL, otherwise decimal(9,6) rounded half up."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), F.round(c.try_cast("decimal(38,18)"), 6).try_cast(COORD))


def conform_postings(postings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw postings (declared schema) to conformed versions, one row per input row.

    Columns named in ``keep`` stay as they are.
    """
    cols = []
    for raw in postings.columns:
        name = RENAMES.get(raw, raw)
        c = F.col(raw)
        if name in ("latitude", "longitude"):
            c = coordinate(c)
        elif name in TEXT_LIMITS:
            c = cut(c, TEXT_LIMITS[name])
        cols.append(c.alias(name))
    return postings.select(*cols).select(*CONFORMED_ORDER, *keep)
