"""Declared schemas of the raw feeds and of the warehouse tables.

Nothing is inferred: every reader passes one of these, so a drifting source
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

POSTINGS = _schema(
    ("job_id", L), ("job_title", S), ("company", S), ("company_size", I),
    ("company_profile", S), ("location", S), ("country", S), ("latitude", D),
    ("longitude", D), ("role", S), ("job_portal", S), ("job_posting_date", DateType()),
    ("salary_range", S), ("experience", S), ("qualifications", S), ("job_description", S),
    ("benefits", S), ("work_type", S), ("preference", S), ("contact_person", S),
    ("contact", S), ("responsibilities", S), ("skills", S), ("seq", L),
    ("extracted_at", TimestampType()),
)

SENTIMENT_RESULTS = _schema(
    ("job_id", L), ("seq", L), ("positive", D), ("neutral", D), ("negative", D),
    ("label", S), ("error", S), ("received_at", TimestampType()),
)

PAYLOAD_RESULTS = _schema(
    ("job_id", L), ("seq", L), ("payload", S), ("received_at", TimestampType()),
)

DELETE_REQUESTS = _schema(
    ("request_id", L), ("job_id", L), ("requested_at", TimestampType()), ("requested_by", S),
)

LEXICON = _schema(("term", S), ("polarity", S), ("weight", D))
GAZETTEER = _schema(("name", S), ("entity_type", S))
STOPWORDS = _schema(("word", S))
CITY_REGIONS = _schema(("city", S), ("country", S), ("region", S))

RAW = {
    "postings": POSTINGS,
    "sentiment_results": SENTIMENT_RESULTS,
    "phrase_results": PAYLOAD_RESULTS,
    "entity_results": PAYLOAD_RESULTS,
    "delete_requests": DELETE_REQUESTS,
    "lexicon": LEXICON,
    "gazetteer": GAZETTEER,
    "stopwords": STOPWORDS,
    "city_regions": CITY_REGIONS,
}

SALARY = DecimalType(18, 2)
COORD = DecimalType(9, 6)
SCORE = DecimalType(5, 4)

# Conformed posting versions: the raw columns renamed, typed and cut to length.
CONFORMED = _schema(
    ("job_id", L), ("job_title", S), ("company_name", S), ("company_size", I),
    ("company_profile", S), ("city", S), ("country", S), ("latitude", COORD),
    ("longitude", COORD), ("role_name", S), ("portal_name", S), ("posting_date", DateType()),
    ("salary_range", S), ("experience", S), ("qualifications", S), ("job_description", S),
    ("benefits", S), ("work_type", S), ("preference", S), ("contact_person", S),
    ("contact_number", S), ("responsibilities", S), ("skills_string", S), ("seq", L),
    ("extracted_at", TimestampType()),
)

# Warehouse tables.  Surrogate keys are bigint.
DIM_COMPANY = _schema(("company_id", L), ("company_name", S), ("company_size", I),
                      ("company_profile", S))
DIM_LOCATION = _schema(("location_id", L), ("city", S), ("country", S),
                       ("latitude", COORD), ("longitude", COORD))
DIM_ROLE = _schema(("role_id", L), ("role_name", S))
DIM_PORTAL = _schema(("portal_id", L), ("portal_name", S))
DIM_DATE = _schema(("date_id", L), ("full_date", DateType()), ("month", S), ("year", I),
                   ("day_of_week", S))
DIM_SKILL = _schema(("skill_id", L), ("skill_name", S), ("skill_category", S))
FACT_JOB = _schema(
    ("job_id", L), ("company_id", L), ("location_id", L), ("role_id", L), ("portal_id", L),
    ("date_id", L), ("job_title", S), ("job_description", S), ("experience", S),
    ("qualifications", S), ("salary_min", SALARY), ("salary_max", SALARY), ("work_type", S),
    ("preference", S), ("benefits", S), ("contact_person", S), ("contact_number", S),
    ("responsibilities", S), ("sentiment_score", SCORE), ("sentiment_label", S),
)
JOB_SKILL = _schema(("job_skill_id", L), ("job_id", L), ("skill_id", L))
JOB_PHRASE = _schema(("phrase_id", L), ("job_id", L), ("phrase", S), ("source_field", S))
JOB_ENTITY = _schema(("entity_id", L), ("job_id", L), ("entity_name", S), ("entity_type", S),
                     ("confidence", SCORE))
AUDIT_LOG = _schema(("log_id", L), ("table_name", S), ("operation", S), ("record_id", L),
                    ("changed_by", S), ("changed_at", TimestampType()), ("details", S),
                    ("seq", L))
REJECTS = StructType([StructField("job_id", L), StructField("seq", L),
                      StructField("reasons", ArrayType(S))])
COUNTERS = _schema(("table_name", S), ("last_id", L))
DELETE_RESULT = _schema(("job_id", L), ("existed", BooleanType()),
                        ("removed_skill_links", L), ("removed_phrases", L),
                        ("removed_entities", L))

WAREHOUSE = {
    "dim_company": DIM_COMPANY,
    "dim_location": DIM_LOCATION,
    "dim_role": DIM_ROLE,
    "dim_portal": DIM_PORTAL,
    "dim_date": DIM_DATE,
    "dim_skill": DIM_SKILL,
    "fact_job": FACT_JOB,
    "job_skill": JOB_SKILL,
    "job_phrase": JOB_PHRASE,
    "job_entity": JOB_ENTITY,
    "audit_log": AUDIT_LOG,
    "rejects": REJECTS,
    "counters": COUNTERS,
}

# Names the change log uses for each warehouse table.
AUDIT_TABLE_NAMES = {
    "dim_company": "Company_Dimension_Table",
    "dim_location": "Location_Dimension_Table",
    "dim_role": "Role_Dimension_Table",
    "dim_portal": "Portal_Dimension_Table",
    "dim_date": "Date_Dimension_Table",
    "dim_skill": "Skill_Dimension_Table",
    "fact_job": "Job_Fact_Table",
}
