"""Named jobs: each takes a session and the folder holding the raw feeds and
returns a DataFrame.  These are the entry points a scheduler or a notebook
calls; the functions they wrap take DataFrames and work on any source."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from hirestar import schemas
from hirestar.plans import analytics, deletes, feed, lookups, market, reports, views
from hirestar.plans.load import posting_summary
from hirestar.plans.warehouse import loaded
from hirestar.sources.conform import conform_postings
from hirestar.sources.feeds import Feeds
from hirestar.sources.sample import sample_exact

# Version cut used to show what changed between two loads of the feed.
CHANGE_CUTOFF = _dt.datetime(2024, 7, 1, tzinfo=_dt.timezone.utc)


def _wh(spark: SparkSession, base: str):
    return loaded(spark, base).warehouse


_DELETED: dict = {}


def _after_deletes(spark: SparkSession, base: str):
    res = loaded(spark, base)
    key = id(res)
    if key not in _DELETED:
        from hirestar.operators.stage import Stager

        _DELETED[key] = deletes.apply_deletes(spark, res.warehouse,
                                              Feeds(spark, base).delete_requests,
                                              stage=Stager(spark))
    return _DELETED[key]


# ---- raw feed -------------------------------------------------------------
def ingest_postings(spark, base):
    return conform_postings(Feeds(spark, base).postings)


def dedupe_deliveries(spark, base):
    return feed.dedupe_deliveries(Feeds(spark, base).postings).select(
        "job_id", "seq", "company", "skills", "extracted_at")


def sample_postings(spark, base, n: int = 1500, seed: int = 42):
    postings = Feeds(spark, base).postings
    return sample_exact(postings, n, seed).select(
        "job_id", "seq", "extracted_at")


def validate_postings(spark, base):
    from hirestar.plans.validate import validate_postings as run

    f = Feeds(spark, base)
    return run(f.postings, f.phrase_results, f.entity_results)


def latest_postings(spark, base):
    return feed.latest_postings(Feeds(spark, base).postings)


def salary_bounds(spark, base):
    return feed.salary_bounds(Feeds(spark, base).postings)


def clean_benefits(spark, base):
    return feed.clean_benefits_report(Feeds(spark, base).postings)


def split_skills(spark, base):
    return feed.split_skills(Feeds(spark, base).postings)


def date_attributes(spark, base):
    return feed.date_attributes_report(Feeds(spark, base).postings)


def classify_sentiment(spark, base):
    return feed.classify_sentiment_report(Feeds(spark, base).sentiment_results)


def unnest_phrases(spark, base):
    return feed.unnest_phrases(Feeds(spark, base).phrase_results)


def unnest_entities(spark, base):
    return feed.unnest_entities(Feeds(spark, base).entity_results)


def sentiment_distribution(spark, base):
    return feed.sentiment_distribution(Feeds(spark, base).sentiment_results)


def enrichment_coverage(spark, base):
    f = Feeds(spark, base)
    return feed.enrichment_coverage(f.phrase_results, f.entity_results)


def data_quality_report(spark, base):
    return feed.data_quality_report(Feeds(spark, base).postings)


def portal_freshness(spark, base):
    return feed.portal_freshness(Feeds(spark, base).postings)


def check_unique(spark, base):
    return feed.check_unique(Feeds(spark, base).postings, ["job_id"], "seq")


def check_references(spark, base):
    f = Feeds(spark, base)
    return feed.check_references(f.postings, f.sentiment_results, f.phrase_results,
                                 f.entity_results, f.delete_requests)


def preview_enrichment(spark, base):
    f = Feeds(spark, base)
    return reports.preview_enrichment(f.sentiment_results, f.phrase_results, f.entity_results)


# ---- load -------------------------------------------------------------------
def load_warehouse_job(spark, base):
    return posting_summary(_wh(spark, base))


def upsert_company(spark, base):
    return _wh(spark, base)["dim_company"]


def upsert_location(spark, base):
    return _wh(spark, base)["dim_location"]


def upsert_role(spark, base):
    return _wh(spark, base)["dim_role"]


def upsert_portal(spark, base):
    return _wh(spark, base)["dim_portal"]


def upsert_date(spark, base):
    return _wh(spark, base)["dim_date"]


def upsert_skill(spark, base):
    return _wh(spark, base)["dim_skill"]


def upsert_jobs(spark, base):
    return _wh(spark, base)["fact_job"]


def resolve_keys(spark, base):
    return loaded(spark, base).resolved.select(
        "job_id", "seq", "company_id", "location_id", "role_id", "portal_id", "date_id")


def sync_skills(spark, base):
    return _wh(spark, base)["job_skill"]


def sync_phrases(spark, base):
    return _wh(spark, base)["job_phrase"]


def sync_entities(spark, base):
    return _wh(spark, base)["job_entity"]


def _audit(spark, base, table: str | None):
    log = _wh(spark, base)["audit_log"]
    if table:
        log = log.where(F.col("table_name") == schemas.AUDIT_TABLE_NAMES[table])
    return log.select("seq", "table_name", "operation", "record_id", "details")


def build_audit_log(spark, base):
    return _audit(spark, base, None)


def audit_company(spark, base):
    return _audit(spark, base, "dim_company")


def audit_location(spark, base):
    return _audit(spark, base, "dim_location")


def audit_role(spark, base):
    return _audit(spark, base, "dim_role")


def audit_portal(spark, base):
    return _audit(spark, base, "dim_portal")


def audit_skill(spark, base):
    return _audit(spark, base, "dim_skill")


def audit_date(spark, base):
    return _audit(spark, base, "dim_date")


def audit_job(spark, base):
    wh, _ = _after_deletes(spark, base)
    return (wh["audit_log"].where(F.col("table_name") == schemas.AUDIT_TABLE_NAMES["fact_job"])
            .select("seq", "table_name", "operation", "record_id", "details"))


def audit_history(spark, base, table_name: str = "Company_Dimension_Table",
                  start: _dt.datetime | None = None, end: _dt.datetime | None = None):
    wh = _wh(spark, base)
    if start is None or end is None:
        stamp = wh["audit_log"].agg(F.min("changed_at")).first()[0] or _dt.datetime.now(_dt.timezone.utc)
        start, end = reports.audit_window(stamp)
    return lookups.audit_history(wh, table_name, start, end)


def withdraw_delivery(spark, base, start: _dt.datetime = CHANGE_CUTOFF,
                      end: _dt.datetime = CHANGE_CUTOFF + _dt.timedelta(days=7)):
    """What each posting shows once the versions extracted in the period are taken back."""
    from hirestar.plans.withdraw import withdraw_delivery as run, withdrawal_summary

    f = Feeds(spark, base)
    result, report = run(spark, loaded(spark, base), f.postings,
                         [f.sentiment_results, f.phrase_results, f.entity_results], start, end)
    return withdrawal_summary(result.warehouse, report)


def analysis_backlog(spark, base, texts_per_request: int = 5):
    from hirestar.plans.accounts import analysis_backlog as run

    f = Feeds(spark, base)
    return run(f.postings, f.sentiment_results, f.phrase_results, f.entity_results, texts_per_request)


def reconcile_load(spark, base):
    from hirestar.plans.accounts import reconcile_load as run

    return run(Feeds(spark, base).postings, loaded(spark, base))


def open_postings_by_day(spark, base):
    from hirestar.plans.accounts import open_postings_by_day as run

    return run(loaded(spark, base).accepted, Feeds(spark, base).delete_requests)


def posting_history(spark, base):
    from hirestar.plans.history import posting_history as run

    return run(loaded(spark, base).resolved)


def apply_deletes(spark, base):
    return _after_deletes(spark, base)[1]


def classify_changes(spark, base):
    # A version is accepted or rejected for itself, so the early ones tell which
    # postings a load of them alone would have had.
    before = loaded(spark, base).accepted.where(F.col("extracted_at") < F.lit(CHANGE_CUTOFF)).select("job_id").distinct()
    return deletes.classify_changes(before, _after_deletes(spark, base)[0]["fact_job"])


# ---- views and reports -----------------------------------------------------
def job_details(spark, base):
    return views.job_details(_wh(spark, base))


def job_with_skills(spark, base):
    return views.job_with_skills(_wh(spark, base))


def skill_demand(spark, base):
    return views.skill_demand(_wh(spark, base))


def salary_by_role(spark, base):
    return views.salary_by_role(_wh(spark, base))


def salary_by_location(spark, base):
    return views.salary_by_location(_wh(spark, base))


def sentiment_by_company(spark, base):
    return views.sentiment_by_company(_wh(spark, base))


def sentiment_by_role(spark, base):
    return views.sentiment_by_role(_wh(spark, base))


def jobs_by_location(spark, base):
    return views.jobs_by_location(_wh(spark, base))


def jobs_by_portal(spark, base):
    return views.jobs_by_portal(_wh(spark, base))


def posting_trend(spark, base):
    return views.posting_trend(_wh(spark, base))


def job_key_phrases(spark, base):
    return views.job_key_phrases(_wh(spark, base))


def job_entities(spark, base):
    return views.job_entities(_wh(spark, base))


def load_summary(spark, base):
    return reports.load_summary(_wh(spark, base))


def warehouse_stats(spark, base):
    return reports.warehouse_stats(_wh(spark, base))


def roles_by_salary(spark, base):
    return reports.roles_by_salary(_wh(spark, base))


def top_skills(spark, base, k: int = 10):
    return reports.top_skills(_wh(spark, base), k)


def avg_salary_by_role(spark, base, k: int = 10):
    return reports.avg_salary_by_role(_wh(spark, base), k)


def top_companies(spark, base, k: int = 10):
    return reports.top_companies(_wh(spark, base), k)


def jobs_by_country(spark, base, k: int = 10):
    return reports.jobs_by_country(_wh(spark, base), k)


def top_paying_roles(spark, base, k: int = 10):
    return reports.top_paying_roles(_wh(spark, base), k)


def skills_for_role_location(spark, base, role: str = "Data Engineer",
                             country: str = "United States", city: str | None = None,
                             k: int = 10):
    return reports.skills_for_role_location(_wh(spark, base), role, country, city, k)


def sql_over_views(spark, base, query: str | None = None):
    query = query or ("SELECT skill_name, job_count, demand_rank FROM vw_SkillDemand "
                      "ORDER BY demand_rank")
    return reports.sql_over_views(spark, _wh(spark, base), query)


def sql_with_functions(spark, base):
    from hirestar.plans.sql_functions import sql_with_functions as run

    return run(spark, _wh(spark, base), Feeds(spark, base).postings)


def filter_jobs(spark, base, role: str | None = "Data Engineer",
                work_type: str | None = "Remote", **params):
    return lookups.filter_jobs(_wh(spark, base), role=role, work_type=work_type, **params)


def jobs_in_period(spark, base, start=_dt.date(2024, 3, 1), end=_dt.date(2024, 3, 31)):
    return lookups.jobs_in_period(_wh(spark, base), start, end)


def jobs_with_skill(spark, base, skill: str = "python"):
    return lookups.jobs_with_skill(_wh(spark, base), skill)


def jobs_with_phrase(spark, base, phrase: str = "python"):
    return lookups.jobs_with_phrase(_wh(spark, base), phrase)


def entities_of_type(spark, base, entity_type: str = "Organization"):
    return lookups.entities_of_type(_wh(spark, base), entity_type)


def job_annotations(spark, base, job_ids=None):
    """Annotations of the given postings; by default those named in delete requests."""
    if job_ids is None:
        job_ids = Feeds(spark, base).delete_requests.where(F.col("job_id").isNotNull())
    return lookups.job_annotations(spark, _wh(spark, base), job_ids)


def skill_count(spark, base):
    return lookups.skill_count(_wh(spark, base))


def nest_phrases(spark, base):
    return lookups.nest_phrases(_wh(spark, base))


def nest_entities(spark, base):
    return lookups.nest_entities(_wh(spark, base))


# ---- analytics -----------------------------------------------------------
def skill_demand_by_country_month(spark, base):
    return analytics.skill_demand_by_country_month(_wh(spark, base))


def salary_by_skill(spark, base):
    return analytics.salary_by_skill(_wh(spark, base))


def role_top_skills(spark, base, k: int = 5):
    return analytics.role_top_skills(_wh(spark, base), k)


def sentiment_trend_monthly(spark, base):
    return analytics.sentiment_trend_monthly(_wh(spark, base))


def skill_trend_growth(spark, base):
    return analytics.skill_trend_growth(_wh(spark, base))


def company_hiring_profile(spark, base):
    return analytics.company_hiring_profile(_wh(spark, base))


def skill_pairs(spark, base, k: int = 20):
    return analytics.skill_pairs(_wh(spark, base), k)


def suspect_salaries(spark, base, factor: int = 20):
    return market.suspect_salaries(_wh(spark, base), factor)


def sector_hiring(spark, base):
    return market.sector_hiring(_wh(spark, base))


def market_cube(spark, base):
    return market.market_cube(_wh(spark, base))


# ---- text analysis ---------------------------------------------------------
def _descriptions(spark, base):
    return (Feeds(spark, base).postings.dropDuplicates(["seq"])
            .select("job_id", "seq", F.col("job_description").alias("text")))


def text_sentiment(spark, base):
    from hirestar.operators.text import text_sentiment as run

    return run(_descriptions(spark, base), Feeds(spark, base).lexicon)


def text_key_phrases(spark, base, k: int = 10):
    from hirestar.operators.text import key_phrases

    return key_phrases(_stager(spark)(_descriptions(spark, base), "descriptions"), Feeds(spark, base).stopwords, k).withColumn(
        "source_field", F.lit("Job Description"))


def text_entities(spark, base):
    from hirestar.operators.text import text_entities as run

    return run(_stager(spark)(_descriptions(spark, base), "descriptions"), Feeds(spark, base).gazetteer)


def _analyst(spark, base, k: int):
    from hirestar.plans.enrich import Analyst

    f = Feeds(spark, base)
    return Analyst(f.lexicon, f.stopwords, f.gazetteer, k)


def enrich_postings(spark, base, k: int = 10):
    from hirestar.plans.enrich import enrich_postings as run

    return run(Feeds(spark, base).postings, _analyst(spark, base, k))


def enrich_and_load(spark, base, k: int = 10):
    """Tone and numbers of phrases and entities of each posting, after a load in which
    offline analyses stand in for missing replies."""
    from hirestar.plans.enrich import annotation_summary, enrich_and_load as run

    f = Feeds(spark, base)
    result, _ = run(spark, f.postings, f.sentiment_results, f.phrase_results, f.entity_results,
                    _analyst(spark, base, k))
    return annotation_summary(result.warehouse)


def evaluate_offline_analysis(spark, base, k: int = 10):
    from hirestar.plans.agreement import evaluate_offline_analysis as run

    f = Feeds(spark, base)
    return run(f.postings, f.sentiment_results, f.phrase_results, f.entity_results, _analyst(spark, base, k))


def enrich_batched(spark, base, batch_size: int = 5):
    from hirestar.operators.batched import LexiconScorer, enrich_batched as run

    rows = Feeds(spark, base).lexicon.collect()
    weights = {r["term"].lower(): r["weight"] * (1 if r["polarity"] == "positive" else -1)
               for r in rows}
    return run(_descriptions(spark, base), "text", lambda: LexiconScorer(weights),
               "score double, label string", batch_size, skip_all_empty=True)


# ---- incremental loading and clustered layout ------------------------------
def incremental_load(spark, base, batch_size: int = 5000, store_root: str | None = None):
    from hirestar.plans.incremental import incremental_load as run
    from hirestar.session import scratch_path

    f = Feeds(spark, base)
    store = run(spark, store_root or scratch_path(spark, "incremental"), f.postings,
                f.sentiment_results, f.phrase_results, f.entity_results, batch_size)
    return posting_summary(store.read())


def write_clustered(spark, base, out_root: str | None = None):
    from hirestar.session import scratch_path
    from hirestar.sources import sinks

    wh = _wh(spark, base)
    root = out_root or scratch_path(spark, "clustered")
    sinks.write_fact_clustered(wh["fact_job"], wh["dim_date"], f"{root}/fact_job")
    sinks.write_audit_partitioned(wh["audit_log"], f"{root}/audit_log")
    return sinks.read_fact(spark, f"{root}/fact_job").select(
        "job_id", "company_id", "location_id", "role_id", "portal_id", "date_id",
        "salary_min", "salary_max", "sentiment_score")


# ---- streaming ----------------------------------------------------------------
def _stream_dirs(spark, name):
    from hirestar.session import scratch_path

    root = scratch_path(spark, name)
    return f"{root}/out", f"{root}/checkpoint", root


def stream_dedup_deliveries(spark, base):
    from hirestar.streaming import jobs as streaming

    out, ck, _ = _stream_dirs(spark, "stream-dedup")
    return streaming.dedup_deliveries(spark, base, out, ck).select(
        "job_id", "seq", "company", "skills", "extracted_at")


def stream_hourly_intake(spark, base):
    from hirestar.streaming import jobs as streaming

    out, ck, _ = _stream_dirs(spark, "stream-intake")
    return streaming.hourly_intake(spark, base, out, ck)


def stream_skill_demand(spark, base):
    from hirestar.streaming import jobs as streaming

    out, ck, _ = _stream_dirs(spark, "stream-skills")
    return streaming.skill_demand(spark, base, base, out, ck)


def stream_sentiment_by_hour(spark, base):
    from hirestar.streaming.tone import sentiment_by_hour

    out, ck, _ = _stream_dirs(spark, "stream-tone")
    return sentiment_by_hour(spark, base, base, out, ck)


def stream_load_warehouse(spark, base):
    from hirestar.streaming import jobs as streaming

    out, ck, root = _stream_dirs(spark, "stream-load")
    store = streaming.load_warehouse_stream(spark, base, base, f"{root}/store", ck)
    return posting_summary(store.read())


# ---- graph, estimates, models and retrieval -------------------------------
def _stager(spark):
    from hirestar.operators.stage import Stager

    return Stager(spark)


def skill_graph_components(spark, base, min_postings: int = 2):
    from hirestar.plans.graph import skill_graph_components as run

    return run(_wh(spark, base), min_postings, _stager(spark))


def skill_rank(spark, base):
    from hirestar.plans.graph import skill_rank as run

    return run(_wh(spark, base), stage=_stager(spark))


def skill_rank_exact(spark, base, bound: float = 1e-10):
    """Scores that the score's own equation, applied once, changes by at most ``bound`` in all."""
    from hirestar.plans.graph import skill_rank as run

    return run(_wh(spark, base), bound=bound, stage=_stager(spark))


def approx_distinct_companies(spark, base):
    from hirestar.plans.approx import approx_distinct_companies as run

    return run(Feeds(spark, base).postings)


def approx_salary_quantiles(spark, base):
    from hirestar.plans.approx import approx_salary_quantiles as run

    return run(_wh(spark, base))


def approx_top_skills(spark, base):
    from hirestar.plans.approx import approx_top_skills as run

    return run(Feeds(spark, base).postings)


def learn_sentiment_classifier(spark, base, model_path: str | None = None):
    from hirestar.plans.ml import learn_sentiment_classifier as run
    from hirestar.session import scratch_path

    f = Feeds(spark, base)
    return run(spark, f.postings, f.sentiment_results,
               model_path or scratch_path(spark, "sentiment-model"))


def predict_salary(spark, base, model_path: str | None = None):
    from hirestar.plans.ml import predict_salary as run
    from hirestar.session import scratch_path

    return run(spark, _wh(spark, base), model_path or scratch_path(spark, "salary-model"))


def similar_postings(spark, base, question: str | None = None, k: int = 10):
    """Without a question, look for postings like the first described one."""
    from hirestar.plans.retrieval import similar_postings as run

    wh = _wh(spark, base)
    if question is None:
        first = wh["fact_job"].where(F.length("job_description") > 0).agg(
            F.min_by("job_description", "job_id")).first()[0]
        question = first or ""
    return run(spark, wh, Feeds(spark, base).stopwords, question, k)


def build_search_index(spark, base, path: str | None = None):
    """Index the descriptions by term under ``path``, by default a new scratch folder."""
    from hirestar.plans.search_index import build_search_index as run
    from hirestar.session import scratch_path

    return run(_wh(spark, base), Feeds(spark, base).stopwords, path or scratch_path(spark, "search-index"))


def near_duplicate_postings(spark, base, threshold: float = 0.7):
    from hirestar.plans.retrieval import near_duplicate_postings as run

    return run(_wh(spark, base), threshold, stage=_stager(spark))


def answer_question(spark, base, question: str = "What are the top 10 most in-demand skills?"):
    from hirestar.plans.answer import answer_question as run

    return run(_wh(spark, base), question, Feeds(spark, base).city_regions)


def skills_by_role_and_region(spark, base, k: int = 10):
    from hirestar.plans.places import skills_by_role_and_region as run

    return run(_wh(spark, base), Feeds(spark, base).city_regions, k)


def skills_for_question(spark, base, k: int = 10, question: str =
                        "What skills are most in demand for Software Engineers in Italy?"):
    from hirestar.plans.places import skills_for_question as run

    return run(_wh(spark, base), Feeds(spark, base).city_regions, question, k)
