"""Load posting versions into the audited star schema.

``apply_batch`` applies a batch of posting versions, in seq order, to a
warehouse state and returns the next state.  A full load is one batch applied
to the empty warehouse; an incremental or streaming load applies batches in
turn, and ends with the same tables because every step below is exact under
splitting a seq-ordered input into batches:

* dimensions: first spelling, last non-NULL attributes, ids by first seq;
* fact: foreign keys from the last version, attributes last non-NULL;
* bridge, phrase and entity tables: list syncs (:mod:`hirestar.operators.sync`);
* ids: identity-like counters that are carried in the state;
* change log: one row per version and table, INSERT for a new key.

Everything is joins and aggregations on the executors; the driver only sees
counts and the small counter table.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar import schemas
from hirestar.functions import payloads
from hirestar.functions.dates import date_attributes
from hirestar.functions.salary import salary_max, salary_min
from hirestar.functions.skills import has_skill_list, skill_tokens
from hirestar.functions.text import clean_benefits, norm_key
from hirestar.operators.keys import per_key_running
from hirestar.operators.stage import Stager
from hirestar.operators.sync import ChildSpec, sync_children
from hirestar.operators.upsert import DimensionSpec, resolve, upsert_dimension
from hirestar.plans.replies import latest_payload, latest_sentiment
from hirestar.plans.validate import with_reasons
from hirestar.sources.conform import conform_postings

COMPANY = DimensionSpec("company_id", ["company_name"], ["company_size", "company_profile"])
LOCATION = DimensionSpec("location_id", ["city", "country"], ["latitude", "longitude"])
ROLE = DimensionSpec("role_id", ["role_name"], [])
PORTAL = DimensionSpec("portal_id", ["portal_name"], [])
DATE = DimensionSpec("date_id", ["full_date"], [], normalize=False, derived=lambda: {
    k: v for k, v in date_attributes("full_date").items() if k != "month_number"})
SKILL = DimensionSpec("skill_id", ["skill_name"], ["skill_category"])

SKILL_LINKS = ChildSpec("job_skill_id", "job_id", lambda: F.col("skill_id"), ["skill_id"], [])
PHRASES = ChildSpec("phrase_id", "job_id", lambda: norm_key("phrase"), ["phrase"],
                    ["source_field"])
ENTITIES = ChildSpec(
    "entity_id", "job_id",
    lambda: F.when(F.col("entity_name").isNotNull() & F.col("entity_type").isNotNull(),
                   F.struct(norm_key("entity_name").alias("n"),
                            norm_key("entity_type").alias("t"))),
    ["entity_name", "entity_type"], ["confidence"])

# Columns of the fact that keep their last non-NULL value.  No other table needs the texts.
FACT_TEXTS = ["job_description", "experience", "qualifications", "preference", "benefits",
              "contact_person", "contact_number", "responsibilities"]
FACT_VALUES = ["job_title", "salary_min", "salary_max", "work_type"]
FACT_KEYS = ["company_id", "location_id", "role_id", "portal_id", "date_id"]

# Up to so many keys of rejected versions are sent to every executor, so that the texts
# needn't move to be compared with them.
KEYS_TO_SEND = 1_000_000

# Order of tables inside one version when numbering change-log rows.
AUDIT_ORDER = ["dim_company", "dim_location", "dim_role", "dim_portal", "dim_date",
               "fact_job", "dim_skill"]


@dataclass
class Warehouse:
    """All tables of the warehouse plus the identity counters and the last
    loaded seq.  Tables are DataFrames; counters are plain numbers."""

    tables: dict[str, DataFrame]
    counters: dict[str, int] = field(default_factory=dict)
    last_seq: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @classmethod
    def empty(cls, spark: SparkSession) -> "Warehouse":
        tables = {name: spark.createDataFrame([], schema)
                  for name, schema in schemas.WAREHOUSE.items() if name != "counters"}
        return cls(tables)


@dataclass
class BatchResult:
    """The next warehouse and what the batch did.

    ``accepted`` has the accepted versions without the texts that only the fact holds.
    ``resolved`` has a narrow row per accepted version: its dimension ids, the
    stored names behind them, and the values that views of a posting show.
    """

    warehouse: Warehouse
    accepted: DataFrame
    rejected: DataFrame
    removed: dict[str, DataFrame]
    resolved: DataFrame | None = None


REPLY_COLUMNS = ["job_id", "seq", "phrase_payload", "entity_payload", "sentiment_score",
                 "sentiment_label"]


def _checked_versions(postings: DataFrame, sentiment_results: DataFrame,
                      phrase_results: DataFrame, entity_results: DataFrame) -> DataFrame:
    """Distinct conformed versions with replies attached and reasons for rejection.

    Rows equal in seq are copies.  They are found by the keys that replies are joined
    on, so that the texts move once for both.
    """
    checked = with_reasons(postings.dropDuplicates(["job_id", "seq"]), latest_payload(phrase_results),
                           latest_payload(entity_results))
    sentiment = latest_sentiment(sentiment_results).select(
        "job_id", "seq", "sentiment_score", "sentiment_label")
    return (conform_postings(checked, keep=("reasons", "phrase_payload", "entity_payload"))
            .join(sentiment, ["job_id", "seq"], "left")
            .withColumns({
                "salary_min": salary_min("salary_range"),
                "salary_max": salary_max("salary_range"),
                "benefits": clean_benefits("benefits"),
                "skill_tokens": F.when(has_skill_list("skills_string"),
                                       skill_tokens("skills_string")),
            }))


def _fact_texts(postings: DataFrame, rejected: DataFrame) -> DataFrame:
    """``job_id, seq`` and ``FACT_TEXTS`` of the versions that are not rejected; copies may repeat."""
    keys = rejected.select("job_id", "seq")
    if keys.count() <= KEYS_TO_SEND:
        keys = F.broadcast(keys)
    return (conform_postings(postings).withColumn("benefits", clean_benefits("benefits"))
            .join(keys, ["job_id", "seq"], "left_anti")
            .select("job_id", "seq", *FACT_TEXTS))


def dimension_inputs(accepted: DataFrame) -> dict[str, tuple[DimensionSpec, DataFrame, list[str]]]:
    """For each dimension how it merges, its occurrences in the accepted versions, and
    the columns of their order."""
    tokens = (accepted.where(F.col("skill_tokens").isNotNull())
              .select("job_id", "seq", F.posexplode("skill_tokens").alias("pos", "skill_name"))
              .select("job_id", "seq", (F.col("pos") + 1).cast("int").alias("position"),
                      "skill_name", F.lit(None).cast("string").alias("skill_category")))
    return {
        "dim_company": (COMPANY, accepted.select("company_name", "company_size",
                                                 "company_profile", "seq"), ["seq"]),
        "dim_location": (LOCATION, accepted.select("city", "country", "latitude", "longitude",
                                                   "seq"), ["seq"]),
        "dim_role": (ROLE, accepted.select("role_name", "seq"), ["seq"]),
        "dim_portal": (PORTAL, accepted.select("portal_name", "seq"), ["seq"]),
        "dim_date": (DATE, accepted.where(F.col("posting_date").isNotNull())
                     .select(F.col("posting_date").alias("full_date"), "seq"), ["seq"]),
        "dim_skill": (SKILL, tokens, ["seq", "position"]),
    }


def apply_batch(spark: SparkSession, state: Warehouse, postings: DataFrame,
                sentiment_results: DataFrame, phrase_results: DataFrame,
                entity_results: DataFrame, changed_by: str = "loader",
                changed_at: _dt.datetime | None = None,
                stage: Stager | None = None,
                fill: Callable[[DataFrame], DataFrame] | None = None) -> BatchResult:
    """Apply the posting versions in ``postings`` (any order; applied by seq).

    Service replies are matched to versions by ``(job_id, seq)``; the reply
    tables may hold replies for other versions too.  ``fill`` may complete the
    replies: it takes the accepted versions and returns ``REPLY_COLUMNS`` for
    each.  Intermediate results are written under the session's checkpoint
    folder (see :class:`Stager`).  The texts of postings are read from the feed when
    the fact is made, so that they are moved and written only for it; ``fill`` also
    gets the descriptions.
    """
    changed_at = changed_at or _dt.datetime.now(_dt.timezone.utc)
    stage = stage or Stager(spark)
    counters = dict(state.counters)
    later = [c for c in FACT_TEXTS if fill is None or c != "job_description"]
    checked = stage(_checked_versions(postings, sentiment_results, phrase_results,
                                      entity_results).drop(*later), "versions")
    # Written on their own, so that a join knows how few they are.
    rejected = stage(checked.where(F.size("reasons") > 0).select("job_id", "seq", "reasons"), "rejected")
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    replies = accepted.select(*REPLY_COLUMNS) if fill is None else stage(fill(accepted), "replies")

    dim_inputs = dimension_inputs(accepted)
    tokens = dim_inputs["dim_skill"][1]
    phrase_lists = replies.where(payloads.is_array("phrase_payload")).select("job_id", "seq")
    phrase_elems = (replies.where(payloads.is_array("phrase_payload"))
                    .select("job_id", "seq", F.posexplode(payloads.parse_phrases("phrase_payload"))
                            .alias("pos", "e"))
                    .select("job_id", "seq", (F.col("pos") + 1).cast("int").alias("position"),
                            F.col("e.phrase").alias("phrase"),
                            F.coalesce(F.col("e.source"), F.lit("Description"))
                            .alias("source_field")))
    entity_lists = replies.where(payloads.is_array("entity_payload")).select("job_id", "seq")
    entity_elems = (replies.where(payloads.is_array("entity_payload"))
                    .select("job_id", "seq", F.posexplode(payloads.parse_entities("entity_payload"))
                            .alias("pos", "e"))
                    .select("job_id", "seq", (F.col("pos") + 1).cast("int").alias("position"),
                            F.col("e.entity").alias("entity_name"),
                            F.col("e.type").alias("entity_type"),
                            payloads.confidence_value(F.col("e.confidence")).alias("confidence")))

    # Independent steps run as concurrent Spark jobs: the six dimension
    # merges and the phrase and entity syncs only read the accepted versions.
    with ThreadPoolExecutor(max_workers=8) as pool:
        dim_jobs = {name: pool.submit(upsert_dimension, state[name], occ, spec,
                                      counters.get(name, 0), order, stage)
                    for name, (spec, occ, order) in dim_inputs.items()}
        phrase_job = pool.submit(sync_children, state["job_phrase"], phrase_lists, phrase_elems,
                                 PHRASES, counters.get("job_phrase", 0), stage)
        entity_job = pool.submit(sync_children, state["job_entity"], entity_lists, entity_elems,
                                 ENTITIES, counters.get("job_entity", 0), stage)
        dims, lookups = {}, {}
        for name, job in dim_jobs.items():
            dims[name], lookups[name], created = job.result()
            counters[name] = counters.get(name, 0) + created

        resolved = accepted.select("job_id", "seq", "company_name", "city", "country", "role_name",
                                   "portal_name", F.col("posting_date").alias("full_date"),
                                   "job_title", "salary_min", "salary_max", "work_type")
        for name, prefix in [("dim_company", "c_"), ("dim_location", "l_"), ("dim_role", "r_"),
                             ("dim_portal", "p_"), ("dim_date", "d_")]:
            resolved = resolve(resolved, dim_inputs[name][0], lookups[name], ["seq"], prefix)
        resolved_job = pool.submit(stage, resolved.drop("company_name", "city", "country", "role_name",
                                                        "portal_name", "full_date"), "resolved")
        token_ids = stage(resolve(tokens, SKILL, lookups["dim_skill"], ["seq", "position"], "s_"),
                          "tokens")
        lists = accepted.where(F.col("skill_tokens").isNotNull()).select("job_id", "seq")
        skill_job = pool.submit(sync_children, state["job_skill"], lists,
                                token_ids.select("job_id", "seq", "position", "skill_id"),
                                SKILL_LINKS, counters.get("job_skill", 0), stage)
        resolved = resolved_job.result()
        fact, fact_events = _upsert_fact(state["fact_job"], _fact_texts(postings, rejected), resolved, replies)
        fact_job = pool.submit(stage, fact, "fact")
        audit, created = _audit_rows(resolved, token_ids, fact_events,
                                     counters.get("audit_log", 0), changed_by, changed_at, stage)
        counters["audit_log"] = counters.get("audit_log", 0) + created
        fact = fact_job.result()
        for name, job in [("job_skill", skill_job), ("job_phrase", phrase_job),
                          ("job_entity", entity_job)]:
            table, removed, created = job.result()
            counters[name] = counters.get(name, 0) + created
            dims[name] = table
            dims[f"_removed_{name}"] = removed

    removed = {k[len("_removed_"):]: dims.pop(k) for k in list(dims) if k.startswith("_removed_")}
    tables = dict(state.tables)
    tables.update(dims)
    tables.update({
        "fact_job": fact,
        "audit_log": state["audit_log"].unionByName(audit),
        "rejects": state["rejects"].unionByName(rejected),
    })
    last = accepted.agg(F.max("seq")).first()[0]
    last_seq = max([s for s in (state.last_seq, last) if s is not None], default=None)
    return BatchResult(Warehouse(tables, counters, last_seq), accepted, rejected, removed,
                       resolved)


def _upsert_fact(current: DataFrame, texts: DataFrame, resolved: DataFrame,
                 replies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-1 upsert of the fact on job_id.

    Foreign keys come from the job's last version in the batch, attributes
    keep their last non-NULL value (the current row's when the batch has
    none).  Returns the table and one change event per version: ``seq,
    job_id, is_insert, job_title, work_type`` where ``work_type`` is the merged
    value after that version.
    """
    seq = F.col("seq")
    tone = ["sentiment_score", "sentiment_label"]
    attrs = FACT_TEXTS + FACT_VALUES + tone

    def last(rows: DataFrame, columns: list[str], *more) -> DataFrame:
        return rows.groupBy("job_id").agg(
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq)).alias(f"_n_{c}") for c in columns], *more)

    keys = [F.max_by(F.col(k), seq).alias(f"_n_{k}") for k in FACT_KEYS]
    reduced = (last(resolved, FACT_VALUES, F.min("seq").alias("_first_seq"), *keys)
               .join(last(texts, FACT_TEXTS), "job_id").join(last(replies, tone), "job_id"))
    merged = reduced.join(current, "job_id", "full")
    in_batch = F.col("_first_seq").isNotNull()
    fact = merged.select(
        "job_id",
        *[F.when(in_batch, F.col(f"_n_{k}")).otherwise(F.col(k)).alias(k) for k in FACT_KEYS],
        *[F.coalesce(F.col(f"_n_{c}"), F.col(c)).alias(c) for c in attrs],
    ).select(*schemas.FACT_JOB.fieldNames())

    before = current.select("job_id", F.col("work_type").alias("_wt_before"))
    # First version and running work type per posting, split by version
    # ranges so one posting with most of the versions is not one task.
    versions = per_key_running(resolved.select("job_id", "seq", "job_title", "work_type"),
                               ["job_id"], "seq", first_col="_first",
                               fill={"_wt": "work_type"})
    events = (versions
              .join(current.select("job_id").withColumn("_known", F.lit(True)), "job_id", "left")
              .join(before, "job_id", "left")
              .select("seq", "job_id",
                      ((F.col("seq") == F.col("_first")) & F.col("_known").isNull())
                      .alias("is_insert"),
                      "job_title",
                      F.coalesce(F.col("_wt"), F.col("_wt_before")).alias("work_type")))
    return fact, events


def _audit_rows(resolved: DataFrame, token_ids: DataFrame, fact_events: DataFrame,
                offset: int, changed_by: str, changed_at: _dt.datetime,
                stage: Stager) -> tuple[DataFrame, int]:
    """Change-log rows: per version one per dimension (date only when given)
    and one for the fact, and one per skill token."""
    def op(flag: str) -> F.Column:
        return F.when(F.col(flag), F.lit("INSERT")).otherwise(F.lit("UPDATE"))

    def verb(flag: str, added: str, updated: str) -> F.Column:
        return F.when(F.col(flag), F.lit(added)).otherwise(F.lit(updated))

    names = schemas.AUDIT_TABLE_NAMES
    parts = [
        resolved.select("seq", F.lit(0).alias("_t"), F.lit(0).alias("_pos"),
                        F.lit(names["dim_company"]).alias("table_name"), op("c_insert").alias("operation"),
                        F.col("company_id").alias("record_id"),
                        F.concat(verb("c_insert", "Company Added: ", "Company Updated: "),
                                 F.col("c_company_name")).alias("details")),
        resolved.select("seq", F.lit(1), F.lit(0), F.lit(names["dim_location"]),
                        op("l_insert"), F.col("location_id"),
                        F.concat(verb("l_insert", "Location Added: ", "Location Updated: "),
                                 F.col("l_city"), F.lit(", "), F.col("l_country"))),
        resolved.select("seq", F.lit(2), F.lit(0), F.lit(names["dim_role"]), op("r_insert"),
                        F.col("role_id"),
                        F.concat(verb("r_insert", "Role Added: ", "Role Updated: "),
                                 F.col("r_role_name"))),
        resolved.select("seq", F.lit(3), F.lit(0), F.lit(names["dim_portal"]), op("p_insert"),
                        F.col("portal_id"),
                        F.concat(verb("p_insert", "Portal Added: ", "Portal Updated: "),
                                 F.col("p_portal_name"))),
        resolved.where(F.col("date_id").isNotNull()).select(
            "seq", F.lit(4), F.lit(0), F.lit(names["dim_date"]), op("d_insert"), F.col("date_id"),
            F.concat(verb("d_insert", "Date Added: ", "Date Updated: "),
                     F.date_format("d_full_date", "yyyy-MM-dd"))),
        fact_events.select(
            "seq", F.lit(5), F.lit(0), F.lit(names["fact_job"]), op("is_insert"), F.col("job_id"),
            F.when(F.col("is_insert"),
                   F.concat_ws("", F.lit("New Job Created: "), F.substring("job_title", 1, 50)))
            .otherwise(F.concat_ws("", F.lit("Job Updated. Status: "), F.col("work_type")))),
        token_ids.select("seq", F.lit(6), F.col("position"), F.lit(names["dim_skill"]),
                         op("s_insert"), F.col("skill_id"),
                         F.concat(verb("s_insert", "Skill Added: ", "Skill Updated: "),
                                  F.col("s_skill_name"))),
    ]
    cols = ["seq", "_t", "_pos", "table_name", "operation", "record_id", "details"]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part.toDF(*cols))
    audit, n = assign_log_ids(rows, offset, changed_by, changed_at)
    return stage(audit, "audit"), n


def assign_log_ids(rows: DataFrame, offset: int, changed_by: str,
                   changed_at: _dt.datetime) -> tuple[DataFrame, int]:
    """Number change-log rows by (seq, table, position) and stamp user and time."""
    from hirestar.operators.keys import assign_keys

    numbered, n = assign_keys(rows.withColumn("_seq0", F.coalesce(F.col("seq"), F.lit(0))),
                              ["_seq0", "_t", "_pos", "record_id"], "log_id", offset)
    audit = numbered.select("log_id", "table_name", "operation", "record_id",
                            F.lit(changed_by).alias("changed_by"),
                            F.lit(changed_at).cast("timestamp").alias("changed_at"),
                            "details", "seq")
    return audit, n


def load_warehouse(spark: SparkSession, postings: DataFrame, sentiment_results: DataFrame,
                   phrase_results: DataFrame, entity_results: DataFrame,
                   changed_by: str = "loader", changed_at: _dt.datetime | None = None,
                   fill: Callable[[DataFrame], DataFrame] | None = None) -> BatchResult:
    """Full load from an empty warehouse."""
    return apply_batch(spark, Warehouse.empty(spark), postings, sentiment_results,
                       phrase_results, entity_results, changed_by, changed_at, fill=fill)


def posting_summary(wh: Warehouse) -> DataFrame:
    """One row per loaded posting with its resolved dimension values and the
    number of its skill links."""
    f = wh["fact_job"]
    links = wh["job_skill"].groupBy("job_id").agg(F.count("skill_id").alias("links"))
    return (f.join(wh["dim_company"], "company_id", "left")
            .join(wh["dim_location"], "location_id", "left")
            .join(wh["dim_role"], "role_id", "left")
            .join(wh["dim_portal"], "portal_id", "left")
            .join(wh["dim_date"], "date_id", "left")
            .join(links, "job_id", "left")
            .select("job_id", "job_title", "company_name", "city", "country", "role_name",
                    "portal_name", "full_date", "salary_min", "salary_max", "work_type",
                    "sentiment_score", "sentiment_label",
                    F.coalesce(F.col("links"), F.lit(0)).cast("int").alias("skill_count")))
