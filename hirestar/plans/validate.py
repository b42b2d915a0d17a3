"""Reasons a posting version must be rejected before any table changes.

A version is rejected, whole, when a required name is NULL (company, city,
country, role, portal; empty text is a value), when a skill token is longer
than the skill name column allows, or when its latest key-phrase or entity
reply is not valid JSON or holds a value longer than its column allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirestar.functions import payloads
from hirestar.functions.skills import skill_tokens

NAME_LIMIT = 255
TYPE_LIMIT = 100


def reasons_column(df: DataFrame) -> F.Column:
    """Array of reason codes, in a fixed order, for conformed versions that
    carry ``phrase_payload`` and ``entity_payload`` (the latest replies)."""
    phr = payloads.parse_phrases("phrase_payload")
    ent = payloads.parse_entities("entity_payload")
    long_phrase = F.exists(F.coalesce(phr, F.array()),
                           lambda e: F.length(e["phrase"]) > NAME_LIMIT)
    long_entity = F.exists(F.coalesce(ent, F.array()),
                           lambda e: (F.length(e["entity"]) > NAME_LIMIT)
                           | (F.length(e["type"]) > TYPE_LIMIT))
    long_skill = F.exists(F.coalesce(skill_tokens("skills_raw"), F.array()),
                          lambda t: F.length(t) > NAME_LIMIT)
    checks = [
        ("missing_company", F.col("company_raw").isNull()),
        ("missing_city", F.col("city_raw").isNull()),
        ("missing_country", F.col("country_raw").isNull()),
        ("missing_role", F.col("role_raw").isNull()),
        ("missing_portal", F.col("portal_raw").isNull()),
        ("skill_too_long", long_skill),
        ("bad_phrase_payload", payloads.is_invalid("phrase_payload") | long_phrase),
        ("bad_entity_payload", payloads.is_invalid("entity_payload") | long_entity),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                    lambda x: x.isNotNull())


def with_reasons(versions: DataFrame, phrase_latest: DataFrame,
                 entity_latest: DataFrame) -> DataFrame:
    """Raw distinct versions joined to their latest replies, with ``reasons``."""
    joined = (versions
              .join(phrase_latest.withColumnRenamed("payload", "phrase_payload"),
                    ["job_id", "seq"], "left")
              .join(entity_latest.withColumnRenamed("payload", "entity_payload"),
                    ["job_id", "seq"], "left"))
    aliased = joined.withColumns({
        "company_raw": F.col("company"), "city_raw": F.col("location"),
        "country_raw": F.col("country"), "role_raw": F.col("role"),
        "portal_raw": F.col("job_portal"), "skills_raw": F.col("skills"),
    })
    return aliased.withColumn("reasons", reasons_column(aliased)).drop(
        "company_raw", "city_raw", "country_raw", "role_raw", "portal_raw", "skills_raw")


def validate_postings(postings: DataFrame, phrase_results: DataFrame,
                      entity_results: DataFrame) -> DataFrame:
    """One row per distinct rejected version: ``job_id, seq, reasons``."""
    from hirestar.plans.replies import latest_payload

    versions = postings.dropDuplicates(["seq"])
    checked = with_reasons(versions, latest_payload(phrase_results),
                           latest_payload(entity_results))
    return checked.where(F.size("reasons") > 0).select("job_id", "seq", "reasons")
