"""DuckDB statements stating what the raw-feed jobs in :mod:`hirestar.plans.feed`
return.  Each reads the raw tables as views named after them, with the
session time zone set to UTC.  Tests compare the Spark jobs against them."""

from hirestar import schemas

DEDUPE_DELIVERIES_SQL = """
select distinct on (seq) job_id, seq, company, skills, extracted_at from postings
"""

_VERSIONS = "(select distinct on (seq) * from postings)"

SALARY_BOUNDS_SQL = f"""
with c as (
  select job_id, seq, salary_range,
         replace(replace(replace(upper(salary_range), '$', ''), 'K', ''), ' ', '') as t
  from {_VERSIONS}),
p as (select *, strpos(t, '-') as i from c),
s as (select job_id, seq, salary_range, i,
             case when i > 0 then substr(t, 1, i - 1) end as lo,
             case when i > 0 then substr(t, i + 1) end as hi from p)
select job_id, seq, salary_range,
  case when regexp_full_match(lo, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       then try_cast(round(try_cast(lo as decimal(38,18)), 2) * 1000 as decimal(18,2)) end
    as salary_min,
  case when regexp_full_match(hi, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
       then try_cast(round(try_cast(hi as decimal(38,18)), 2) * 1000 as decimal(18,2)) end
    as salary_max
from s
"""

CLEAN_BENEFITS_SQL = f"""
select job_id, seq,
       replace(replace(replace(benefits, '{{', ''), '}}', ''), chr(39), '') as benefits_clean
from {_VERSIONS}
"""

SPLIT_SKILLS_SQL = f"""
with l as (
  select job_id, seq,
         list_filter(list_transform(string_split(skills, ','), lambda x: trim(x, ' ')),
                     lambda x: x <> '') as toks
  from {_VERSIONS} where skills is not null)
select job_id, seq, cast(generate_subscripts(toks, 1) as integer) as position,
       unnest(toks) as skill_name
from l
"""

DATE_ATTRIBUTES_SQL = """
select distinct job_posting_date as full_date, strftime(job_posting_date, '%B') as month,
       cast(year(job_posting_date) as integer) as year,
       strftime(job_posting_date, '%A') as day_of_week,
       cast(month(job_posting_date) as integer) as month_number
from postings where job_posting_date is not null
"""

CLASSIFY_SENTIMENT_SQL = """
with s as (
  select job_id, seq, received_at,
         case when error is null and positive is not null and neutral is not null
                   and negative is not null
              then cast(round(cast(greatest(positive, neutral, negative) as decimal(38,18)), 4)
                        as decimal(5,4)) end as sentiment_score
  from sentiment_results)
select *, case when sentiment_score < 0.4 then 'Negative'
               when sentiment_score > 0.6 then 'Positive'
               when sentiment_score is not null then 'Neutral' end as sentiment_label
from s
"""

LATEST_POSTINGS_SQL = f"""
select job_id,
""" + ",\n".join(
    f"  arg_max({c}, seq) filter (where {c} is not null) as {c}"
    for c in ["job_title", "company", "company_size", "location", "country", "role",
              "job_portal", "job_posting_date", "salary_range", "work_type", "skills"]
) + f""",
  max(seq) as last_seq, count(*) as version_count
from {_VERSIONS} group by job_id
"""

_BLANK = "'[\\s\\p{{Z}}\\x{{85}}]*'"


def _quality_part(name: str, dtype) -> str:
    missing = f"{name} is null" + (f" or isnan({name})" if name in ("latitude", "longitude")
                                   else "")
    distinct = (f"count(distinct case when not isnan({name}) then {name} end)"
                if name in ("latitude", "longitude") else f"count(distinct {name})")
    blank = (f"count(*) filter (where regexp_full_match({name}, {_BLANK.format()}))"
             if dtype == schemas.S else "0")
    return (f"select '{name}' as column_name, count(*) as row_count, "
            f"count(*) filter (where {missing}) as null_count, {blank} as blank_count, "
            f"{distinct} as distinct_count from postings")


DATA_QUALITY_REPORT_SQL = "\nunion all\n".join(
    _quality_part(f.name, f.dataType) for f in schemas.POSTINGS.fields)

PORTAL_FRESHNESS_SQL = f"""
with v as (
  select job_portal, date_diff('day', job_posting_date, cast(extracted_at as date)) as delay
  from {_VERSIONS} where job_portal is not null and job_posting_date is not null)
select job_portal, count(*) as version_count, avg(delay) as avg_delay_days,
       cast(max(delay) as integer) as max_delay_days,
       count(*) filter (where delay > 30) / count(*) as stale_share
from v group by job_portal
"""

CHECK_UNIQUE_SQL = """
select job_id, count(*) as row_count, count(distinct seq) as distinct_seq
from postings where job_id is not null group by job_id having count(*) > 1
"""

CHECK_REFERENCES_SQL = """
with v as (select distinct job_id, seq from postings),
j as (select distinct job_id from postings)
select 'sentiment_results' as table_name, r.job_id, r.seq, count(*) as row_count
from sentiment_results r anti join v using (job_id, seq)
where r.job_id is not null and r.seq is not null group by 1, 2, 3
union all
select 'phrase_results', r.job_id, r.seq, count(*) from phrase_results r
anti join v using (job_id, seq) where r.job_id is not null and r.seq is not null group by 1, 2, 3
union all
select 'entity_results', r.job_id, r.seq, count(*) from entity_results r
anti join v using (job_id, seq) where r.job_id is not null and r.seq is not null group by 1, 2, 3
union all
select 'delete_requests', d.job_id, cast(null as bigint), count(*) from delete_requests d
anti join j using (job_id) where d.job_id is not null group by 1, 2, 3
"""

SENTIMENT_DISTRIBUTION_SQL = """
with ok as (
  select *, row_number() over (partition by job_id, seq
                               order by received_at desc, label desc nulls last) as rn
  from sentiment_results where error is null)
select upper(substr(label, 1, 1)) || lower(substr(label, 2)) as label,
       count(*) as version_count
from ok where rn = 1 and label is not null group by 1
"""

_LATEST = """
  select job_id, seq, received_at, payload,
         row_number() over (partition by job_id, seq
                            order by received_at desc, payload desc nulls last) as rn
  from {table}"""

UNNEST_PHRASES_SQL = """
with a as (
  select job_id, seq, received_at, json_extract(payload, '$[*]') as els
  from phrase_results
  where json_valid(payload) and json_type(payload) = 'ARRAY')
select job_id, seq, received_at, cast(generate_subscripts(els, 1) as integer) as position,
       json_extract_string(unnest(els), '$.phrase') as phrase,
       coalesce(json_extract_string(unnest(els), '$.source'), 'Description') as source_field
from a
"""

_CONF = """case when regexp_full_match(trim(c), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
            and try_cast(trim(c) as decimal(38,18)) < 10
       then try_cast(round(try_cast(trim(c) as decimal(38,18)), 4) as decimal(5,4)) end"""

UNNEST_ENTITIES_SQL = f"""
with a as (
  select job_id, seq, received_at, json_extract(payload, '$[*]') as els
  from entity_results
  where json_valid(payload) and json_type(payload) = 'ARRAY'),
e as (
  select job_id, seq, received_at, cast(generate_subscripts(els, 1) as integer) as position,
         unnest(els) as el from a)
select job_id, seq, received_at, position,
       json_extract_string(el, '$.entity') as entity_name,
       json_extract_string(el, '$.type') as entity_type,
       {_CONF.replace('c)', "json_extract_string(el, '$.confidence'))").replace('(c,', "(json_extract_string(el, '$.confidence'),")}
         as confidence
from e
"""

VALIDATE_POSTINGS_SQL = f"""
with p as ({_LATEST.format(table='phrase_results')}),
e as ({_LATEST.format(table='entity_results')}),
v as (
  select distinct on (seq) v.*, p.payload as pp, e.payload as ep
  from postings v
  left join (select * from p where rn = 1) p using (job_id, seq)
  left join (select * from e where rn = 1) e using (job_id, seq)),
r as (
  select job_id, seq, list_filter([
    case when company is null then 'missing_company' end,
    case when location is null then 'missing_city' end,
    case when country is null then 'missing_country' end,
    case when role is null then 'missing_role' end,
    case when job_portal is null then 'missing_portal' end,
    case when len(list_filter(list_transform(string_split(coalesce(skills, ''), ','),
                                             lambda x: trim(x, ' ')), lambda x: length(x) > 255)) > 0
         then 'skill_too_long' end,
    case when pp is not null and not json_valid(pp) then 'bad_phrase_payload'
         when json_valid(pp) and json_type(pp) = 'ARRAY' and len(list_filter(
                json_extract(pp, '$[*]'),
                lambda x: length(json_extract_string(x, '$.phrase')) > 255)) > 0
         then 'bad_phrase_payload' end,
    case when ep is not null and not json_valid(ep) then 'bad_entity_payload'
         when json_valid(ep) and json_type(ep) = 'ARRAY' and len(list_filter(
                json_extract(ep, '$[*]'),
                lambda x: length(json_extract_string(x, '$.entity')) > 255
                     or length(json_extract_string(x, '$.type')) > 100)) > 0
         then 'bad_entity_payload' end], lambda x: x is not null) as reasons
  from v)
select * from r where len(reasons) > 0
"""

ENRICHMENT_COVERAGE_SQL = f"""
with p as ({_LATEST.format(table='phrase_results')}),
e as ({_LATEST.format(table='entity_results')}),
pe as (select job_id, unnest(json_extract(payload, '$[*]')) as el from p
       where rn = 1 and json_valid(payload) and json_type(payload) = 'ARRAY'),
ee as (select job_id, unnest(json_extract(payload, '$[*]')) as el from e
       where rn = 1 and json_valid(payload) and json_type(payload) = 'ARRAY')
select (select count(*) from pe) as phrase_count,
       (select count(distinct job_id) from pe) as phrase_jobs,
       (select count(*) from ee) as entity_count,
       (select count(distinct job_id) from ee) as entity_jobs,
       (select list_sort(list(distinct json_extract_string(el, '$.type')))
        from ee where json_extract_string(el, '$.type') is not null) as entity_types
"""

TEXT_SENTIMENT_SQL = f"""
with d as (select job_id, seq, job_description as t from {_VERSIONS}
           where length(job_description) > 0),
w as (select seq, lower(unnest(regexp_extract_all(t, '\\p{{L}}+'))) as term from d),
s as (select w.seq,
             sum(case when l.polarity = 'positive' then l.weight else 0 end) as p,
             sum(case when l.polarity = 'negative' then l.weight else 0 end) as n
      from w join lexicon l on w.term = lower(l.term) group by w.seq),
c as (select d.job_id, d.seq, coalesce(p, 0) as p, coalesce(n, 0) as n
      from d left join s using (seq)),
f as (select job_id, seq, p / (p + n + 1) as positive, 1 / (p + n + 1) as neutral,
             n / (p + n + 1) as negative from c),
g as (select *, cast(round(cast(greatest(positive, neutral, negative) as decimal(38,18)), 4)
                     as decimal(5,4)) as sentiment_score from f)
select job_id, seq, positive, neutral, negative, sentiment_score,
       case when neutral >= greatest(positive, negative) then 'Neutral'
            when positive >= negative then 'Positive' else 'Negative' end as model_label,
       case when sentiment_score < 0.4 then 'Negative' when sentiment_score > 0.6 then 'Positive'
            else 'Neutral' end as sentiment_label
from g
"""

ANALYSIS_BACKLOG_SQL = f"""
with r as (
  select 'sentiment' as analysis, job_id, seq,
         error is null and positive is not null and neutral is not null and negative is not null as done
  from sentiment_results union all
  select 'phrases', job_id, seq, case when json_valid(payload) then json_type(payload) = 'ARRAY' else false end
  from phrase_results union all
  select 'entities', job_id, seq, case when json_valid(payload) then json_type(payload) = 'ARRAY' else false end
  from entity_results),
o as (
  select job_id, seq, analysis, (select count(*) from r where r.job_id = v.job_id and r.seq = v.seq and r.analysis = a.analysis)
    as attempts
  from {_VERSIONS} v, (select unnest(['sentiment', 'phrases', 'entities']) as analysis) a
  where job_description <> '' and (job_id, seq, analysis) not in (select (job_id, seq, analysis) from r where done))
select *, (row_number() over (partition by analysis order by seq) - 1) // 5 + 1 as request_no from o
"""

ORACLE_SQL = {
    "analysis_backlog": ANALYSIS_BACKLOG_SQL,
    "dedupe_deliveries": DEDUPE_DELIVERIES_SQL,
    "salary_bounds": SALARY_BOUNDS_SQL,
    "clean_benefits": CLEAN_BENEFITS_SQL,
    "split_skills": SPLIT_SKILLS_SQL,
    "date_attributes": DATE_ATTRIBUTES_SQL,
    "classify_sentiment": CLASSIFY_SENTIMENT_SQL,
    "latest_postings": LATEST_POSTINGS_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "portal_freshness": PORTAL_FRESHNESS_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_references": CHECK_REFERENCES_SQL,
    "sentiment_distribution": SENTIMENT_DISTRIBUTION_SQL,
    "unnest_phrases": UNNEST_PHRASES_SQL,
    "unnest_entities": UNNEST_ENTITIES_SQL,
    "validate_postings": VALIDATE_POSTINGS_SQL,
    "enrichment_coverage": ENRICHMENT_COVERAGE_SQL,
    "text_sentiment": TEXT_SENTIMENT_SQL,
}
