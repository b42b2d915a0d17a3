"""JSON payloads of the key-phrase and entity replies.

A payload is a JSON array of objects.  ``NULL`` and JSON ``null`` mean "no
answer"; ``[]`` means "no annotations"; text that is not JSON is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PHRASE_ELEMENT = "struct<phrase:string,source:string>"
# Confidence is read as text so that numbers and numeric strings both parse.
ENTITY_ELEMENT = "struct<entity:string,type:string,confidence:string>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_valid(payload: Column | str) -> Column:
    """True for exactly one JSON value, strictly read; NULL counts as not valid.

    As the only element of an array, text after the value makes it invalid too.
    """
    alone = F.concat(F.lit("["), _c(payload), F.lit("]"))
    return F.coalesce(F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1),
                      F.lit(False))


def is_array(payload: Column | str) -> Column:
    """True when the payload is a well-formed JSON array."""
    return is_valid(payload) & F.regexp_like(_c(payload), F.lit(r"^\s*\["))


def is_json_null(payload: Column | str) -> Column:
    return F.trim(_c(payload)) == F.lit("null")


def is_invalid(payload: Column | str) -> Column:
    """True for non-NULL text that is not valid JSON."""
    p = _c(payload)
    return p.isNotNull() & ~is_valid(p)


def _elements(payload: Column, element: str) -> Column:
    """One struct per element, with NULL fields for elements that aren't objects."""
    texts = F.from_json(payload, "array<string>")
    return F.when(is_array(payload), F.transform(texts, lambda t: F.from_json(t, element)))


def parse_phrases(payload: Column | str) -> Column:
    """Array of (phrase, source) structs for valid arrays, else NULL."""
    return _elements(_c(payload), PHRASE_ELEMENT)


def parse_entities(payload: Column | str) -> Column:
    """Array of (entity, type, confidence text) structs for valid arrays, else NULL."""
    return _elements(_c(payload), ENTITY_ELEMENT)


def confidence_value(text: Column) -> Column:
    """Confidence as decimal(5,4), half up; NULL if absent, non-numeric or not below 10."""
    t = F.trim(text)
    num = F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                 t.try_cast("decimal(38,18)"))
    return F.when(num < 10, F.round(num, 4).try_cast("decimal(5,4)"))
