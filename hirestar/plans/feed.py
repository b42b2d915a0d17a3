"""Jobs over the raw feeds, before any load rules apply."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from hirestar import schemas
from hirestar.functions import payloads
from hirestar.functions.dates import date_attributes
from hirestar.functions.salary import salary_max, salary_min
from hirestar.functions.sentiment import capitalise, classify_sentiment, confidence_score
from hirestar.functions.skills import skill_tokens
from hirestar.functions.text import clean_benefits, is_blank, norm_key
from hirestar.operators.upsert import last_non_null
from hirestar.plans.replies import latest_payload

# Columns in which NaN means that the value is missing.
COORDINATES = ("latitude", "longitude")


def dedupe_deliveries(postings: DataFrame) -> DataFrame:
    """One row per delivered version: repeated deliveries (same seq, and so
    identical rows) collapse to one."""
    return postings.dropDuplicates(["seq"])


def salary_bounds(postings: DataFrame) -> DataFrame:
    return dedupe_deliveries(postings).select(
        "job_id", "seq", "salary_range", salary_min("salary_range").alias("salary_min"),
        salary_max("salary_range").alias("salary_max"))


def clean_benefits_report(postings: DataFrame) -> DataFrame:
    return dedupe_deliveries(postings).select(
        "job_id", "seq", clean_benefits("benefits").alias("benefits_clean"))


def split_skills(postings: DataFrame) -> DataFrame:
    """One row per skill token of each version, numbered from 1."""
    return (dedupe_deliveries(postings)
            .select("job_id", "seq", F.posexplode(skill_tokens("skills")).alias("p", "skill_name"))
            .select("job_id", "seq", (F.col("p") + 1).cast("int").alias("position"),
                    "skill_name"))


def date_attributes_report(postings: DataFrame) -> DataFrame:
    """Calendar attributes of each distinct posting date."""
    dates = (postings.where(F.col("job_posting_date").isNotNull())
             .select(F.col("job_posting_date").alias("full_date")).distinct())
    attrs = date_attributes("full_date")
    return dates.select("full_date", attrs["month"].alias("month"), attrs["year"].alias("year"),
                        attrs["day_of_week"].alias("day_of_week"),
                        attrs["month_number"].alias("month_number"))


def classify_sentiment_report(sentiment_results: DataFrame) -> DataFrame:
    """Stored score and label for every sentiment reply row."""
    score = confidence_score("positive", "neutral", "negative", "error")
    return sentiment_results.select("job_id", "seq", "received_at",
                                    score.alias("sentiment_score"),
                                    classify_sentiment(score).alias("sentiment_label"))


def unnest_phrases(phrase_results: DataFrame) -> DataFrame:
    """One row per element of each valid phrase payload array."""
    return (phrase_results.where(payloads.is_array("payload"))
            .select("job_id", "seq", "received_at",
                    F.posexplode(payloads.parse_phrases("payload")).alias("p", "e"))
            .select("job_id", "seq", "received_at", (F.col("p") + 1).cast("int").alias("position"),
                    F.col("e.phrase").alias("phrase"),
                    F.coalesce(F.col("e.source"), F.lit("Description")).alias("source_field")))


def unnest_entities(entity_results: DataFrame) -> DataFrame:
    """One row per element of each valid entity payload array."""
    return (entity_results.where(payloads.is_array("payload"))
            .select("job_id", "seq", "received_at",
                    F.posexplode(payloads.parse_entities("payload")).alias("p", "e"))
            .select("job_id", "seq", "received_at", (F.col("p") + 1).cast("int").alias("position"),
                    F.col("e.entity").alias("entity_name"), F.col("e.type").alias("entity_type"),
                    payloads.confidence_value(F.col("e.confidence")).alias("confidence")))


def sentiment_distribution(sentiment_results: DataFrame) -> DataFrame:
    """Versions per service label of their latest error-free reply."""
    ok = sentiment_results.where(F.col("error").isNull())
    latest = (ok.groupBy("job_id", "seq")
              .agg(F.max(F.struct("received_at", "label")).alias("_r"))
              .select(capitalise(F.col("_r.label")).alias("label")))
    return (latest.where(F.col("label").isNotNull()).groupBy("label")
            .agg(F.count(F.lit(1)).alias("version_count"))
            .orderBy(F.desc("version_count"), "label"))


def enrichment_coverage(phrase_results: DataFrame, entity_results: DataFrame) -> DataFrame:
    """Totals, postings covered and entity types of the latest replies."""
    phrases = unnest_phrases(latest_payload(phrase_results)
                             .withColumn("received_at", F.lit(None).cast("timestamp")))
    entities = unnest_entities(latest_payload(entity_results)
                               .withColumn("received_at", F.lit(None).cast("timestamp")))
    p = phrases.agg(F.count(F.lit(1)).alias("phrase_count"),
                    F.count_distinct("job_id").alias("phrase_jobs")).withColumn("_one", F.lit(1))
    e = entities.agg(F.count(F.lit(1)).alias("entity_count"),
                     F.count_distinct("job_id").alias("entity_jobs"),
                     F.array_sort(F.collect_set("entity_type")).alias("entity_types")
                     ).withColumn("_one", F.lit(1))
    return p.join(e, "_one").select("phrase_count", "phrase_jobs", "entity_count",
                                    "entity_jobs", "entity_types")


def latest_postings(postings: DataFrame) -> DataFrame:
    """Each posting's current state: per column the last non-NULL value by seq."""
    versions = dedupe_deliveries(postings).withColumns({
        "latitude": F.when(~F.isnan("latitude"), F.col("latitude")),
        "longitude": F.when(~F.isnan("longitude"), F.col("longitude"))})
    cols = ["job_title", "company", "company_size", "location", "country", "role",
            "job_portal", "job_posting_date", "salary_range", "work_type", "skills"]
    return versions.groupBy("job_id").agg(
        *[last_non_null(c, F.col("seq")).alias(c) for c in cols],
        F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("version_count"))


def _distinct_key(name: str, kind) -> F.Column:
    """A short binary value that differs where the column's values do."""
    c = F.col(name)
    if isinstance(kind, T.DoubleType):
        c = F.when(c == 0, F.lit(0.0)).when(~F.isnan(c) | (name not in COORDINATES), c)  # -0.0 equals 0.0
    elif isinstance(kind, T.TimestampType):
        c = F.unix_micros(c)  # local times repeat when clocks are put back
    text = c.cast("string")
    return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))


def data_quality_report(postings: DataFrame) -> DataFrame:
    """Per column: rows, NULLs (NaN counts as NULL for coordinates), blank
    strings and exact distinct non-NULL values.

    Distinct values are found as rows of column and value, long texts by their
    SHA-256 digest, so that a task never holds the texts themselves.
    """
    fields = postings.schema.fields
    aggs = []
    for f in fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if f.name in COORDINATES else c.isNull()
        aggs += [F.count(F.when(missing, 1)).alias(f"{f.name}__null"),
                 (F.count(F.when(is_blank(c), 1)) if f.dataType == schemas.S else F.lit(0).cast("bigint"))
                 .alias(f"{f.name}__blank")]
    wide = postings.agg(F.count(F.lit(1)).alias("row_count"), *aggs)
    stack = ", ".join(f"'{f.name}', `{f.name}__null`, `{f.name}__blank`" for f in fields)
    counts = wide.selectExpr(f"stack({len(fields)}, {stack}) as (column_name, null_count, blank_count)", "row_count")
    values = postings.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("place"), _distinct_key(f.name, f.dataType).alias("value"))
        for i, f in enumerate(fields)])).alias("one")).select("one.*").where("value is not null")
    names = F.array(*[F.lit(f.name) for f in fields])
    distinct = (values.distinct().groupBy("place").agg(F.count(F.lit(1)).alias("distinct_count"))
                .select(F.get(names, F.col("place")).alias("column_name"), "distinct_count"))
    return counts.join(distinct, "column_name", "left").select(
        "column_name", "row_count", "null_count", "blank_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"))


def portal_freshness(postings: DataFrame, stale_days: int = 30) -> DataFrame:
    """Days from posting date to extraction per portal text."""
    # Rows sharing a seq are whole copies, so filtering before deduplication
    # is equivalent and lets the filter reach the Parquet scan.
    v = (dedupe_deliveries(postings.where(F.col("job_portal").isNotNull()
                                          & F.col("job_posting_date").isNotNull()))
         .withColumn("delay", F.datediff(F.to_date("extracted_at"), F.col("job_posting_date"))))
    return v.groupBy("job_portal").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
        (F.count(F.when(F.col("delay") > stale_days, 1)) / F.count(F.lit(1)))
        .cast("double").alias("stale_share"))


def check_unique(df: DataFrame, keys: list[str], distinct_col: str | None = "seq") -> DataFrame:
    """Key values held by more than one row (keys with a NULL part skipped)."""
    from functools import reduce

    rows = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if distinct_col:
        aggs.append(F.count_distinct(distinct_col).alias(f"distinct_{distinct_col}"))
    return rows.groupBy(*keys).agg(*aggs).where(F.col("row_count") > 1)


def check_references(postings: DataFrame, sentiment_results: DataFrame,
                     phrase_results: DataFrame, entity_results: DataFrame,
                     delete_requests: DataFrame) -> DataFrame:
    """Rows referring to a version or posting that does not exist."""
    versions = postings.select("job_id", "seq").distinct()
    jobs = postings.select("job_id").distinct()
    out = None
    for name, df in [("sentiment_results", sentiment_results),
                     ("phrase_results", phrase_results), ("entity_results", entity_results)]:
        orphans = (df.where(F.col("job_id").isNotNull() & F.col("seq").isNotNull())
                   .join(versions, ["job_id", "seq"], "left_anti")
                   .groupBy("job_id", "seq").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "job_id", "seq", "row_count"))
        out = orphans if out is None else out.unionByName(orphans)
    dels = (delete_requests.where(F.col("job_id").isNotNull())
            .join(jobs, "job_id", "left_anti")
            .groupBy("job_id").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit("delete_requests").alias("table_name"), "job_id",
                    F.lit(None).cast("bigint").alias("seq"), "row_count"))
    return out.unionByName(dels)


def company_key(col: str = "company") -> F.Column:
    return norm_key(col)
