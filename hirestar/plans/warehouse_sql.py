"""DuckDB statements stating what the jobs over a loaded warehouse return.

Each reads the warehouse's tables, and the raw tables where it names them, as views.
Parameters have their default values.  Tests compare the Spark jobs against them."""

_DETAILS = """
with d as (
  select f.*, c.company_name, c.company_size, l.city, l.country, l.latitude, l.longitude, r.role_name,
         p.portal_name, t.full_date, t.month, t.year, t.day_of_week, month(t.full_date) as month_number
  from fact_job f left join dim_company c using (company_id) left join dim_location l using (location_id)
  left join dim_role r using (role_id) left join dim_portal p using (portal_id) left join dim_date t using (date_id)),
s as (select d.*, k.job_skill_id, k.skill_id, n.skill_name from d join job_skill k using (job_id) join dim_skill n using (skill_id)),
v as (select distinct on (seq) * from postings where seq not in (select seq from rejects)),
changes as (select (moment at time zone 'UTC')::date as day, kind from (
  select *, lag(kind, 1, 1) over (partition by job_id order by moment, kind) as before from (
    select job_id, extracted_at as moment, 0 as kind from v union all
    select job_id, requested_at, 1 from delete_requests where job_id is not null)) where kind <> before)
"""
_PAY = "avg(salary_min)::double as avg_salary_min, avg(salary_max)::double as avg_salary_max"
_LABELS = """avg(sentiment_score)::double as avg_sentiment_score,
  count(*) filter (sentiment_label = 'Positive') as positive_count, count(*) filter (sentiment_label = 'Neutral') as neutral_count,
  count(*) filter (sentiment_label = 'Negative') as negative_count"""
_ROLES = f"select role_id, any_value(role_name) as role_name, {_PAY} from d group by role_id"


def _same(one: str, other: str) -> str:
    """Names match ignoring case and trailing spaces."""
    return f"lower(rtrim({one}, ' ')) = lower(rtrim({other}, ' '))"


def _top(rows: str, order: str, k: int = 10, number: str = "position") -> str:
    return f"select row_number() over (order by {order}) as {number}, * from ({rows}) order by {number} limit {k}"


def _json(table: str, key: str, fields: str, name: str) -> str:
    return f"""select f.job_id, coalesce((select to_json(list({fields} order by {key})) from {table} t
               where t.job_id = f.job_id), '[]') as {name} from fact_job f"""


WAREHOUSE_SQL = {name: _DETAILS + statement for name, statement in {
    "job_details": "select * from d",
    "job_with_skills": """select job_id, any_value(job_title) as job_title, count(*) as skill_count,
        string_agg(skill_name, ', ' order by lower(skill_name), skill_name) as skills_list from s group by job_id""",
    "salary_by_location": f"""select location_id, any_value(city) as city, any_value(country) as country, {_PAY},
        min(salary_min) as min_salary, max(salary_max) as max_salary, count(*) as job_count from d group by location_id""",
    "sentiment_by_company": f"""select company_id, any_value(company_name) as company_name, {_LABELS}, count(*) as job_count
        from d group by company_id""",
    "sentiment_by_role": f"""select role_id, any_value(role_name) as role_name, {_LABELS}, count(*) as job_count
        from d group by role_id""",
    "jobs_by_location": """select location_id, city, country, latitude, longitude, count(*) as job_count from d group by all""",
    "jobs_by_portal": f"select portal_id, portal_name, count(*) as job_count, {_PAY} from d group by all",
    "posting_trend": """select date_id, full_date, year, month, day_of_week, month_number, count(*) as job_count from d
        where date_id is not null group by all""",
    "job_key_phrases": "select p.*, job_title from job_phrase p join fact_job using (job_id)",
    "job_entities": "select e.*, job_title from job_entity e join fact_job using (job_id)",
    "load_summary": """select 'Jobs' as table_name, count(*) as row_count from fact_job union all
        select 'Skills', count(*) from job_skill union all select 'Key Phrases', count(*) from job_phrase union all
        select 'Entities', count(*) from job_entity""",
    "warehouse_stats": """select (select count(*) from fact_job) as total_jobs, (select count(*) from dim_company) as total_companies,
        (select count(*) from dim_skill) as total_skills, (select count(*) from dim_location) as total_locations""",
    "avg_salary_by_role": f"select * from ({_ROLES}) order by role_name, role_id limit 10",
    "top_companies": _top("select company_id, company_name, count(*) as job_count from d group by all", "job_count desc, company_id"),
    "jobs_by_country": _top("select country, count(*) as job_count from d group by country", "job_count desc, country"),
    "top_paying_roles": _top(_ROLES, "avg_salary_max desc nulls last, role_id"),
    "skills_for_role_location": _top(f"""select skill_id, skill_name, count(*) as job_count from s
        where {_same('role_name', "'Data Engineer'")} and {_same('country', "'United States'")} group by all""",
                                     "job_count desc, skill_id"),
    "sql_over_views": _top("select skill_id, skill_name, count(*) as job_count from s group by all",
                           "job_count desc, skill_id", number="demand_rank"),
    "filter_jobs": f"select * from d where {_same('role_name', "'Data Engineer'")} and work_type = 'Remote'",
    "jobs_in_period": "select * from d where full_date between date '2024-03-01' and date '2024-03-31'",
    "jobs_with_skill": f"""select job_id, job_title, count(*) as link_count from s where {_same('skill_name', "'python'")}
        group by all""",
    "entities_of_type": "select e.*, job_title from job_entity e join fact_job using (job_id) where entity_type = 'Organization'",
    "job_annotations": """select * from (
        select 'skill' as kind, job_skill_id as row_id, job_id, skill_name as name, null as detail from s union all
        select 'phrase', phrase_id, job_id, phrase, source_field from job_phrase union all
        select 'entity', entity_id, job_id, entity_name, entity_type from job_entity)
        where job_id in (select job_id from delete_requests)""",
    "skill_count": "select job_id, (select count(*) from job_skill k where k.job_id = f.job_id) as skill_count from fact_job f",
    "nest_phrases": _json("job_phrase", "phrase_id", "{'phrase': phrase, 'source': source_field}", "phrases_json"),
    "nest_entities": _json("job_entity", "entity_id",
                           "{'entity': entity_name, 'type': entity_type, 'confidence': confidence}", "entities_json"),
    "skill_demand_by_country_month": """select country, year, month_number, skill_id, skill_name, count(*) as job_count from s
        where date_id is not null group by all""",
    "salary_by_skill": f"""select skill_id, skill_name, count(*) as job_count, {_PAY}
        from (select distinct job_id, skill_id, skill_name, salary_min, salary_max from s) group by all""",
    "role_top_skills": """select * from (select role_id, role_name, skill_id, skill_name, count(*) as job_count,
        row_number() over (partition by role_id order by count(*) desc, skill_id) as rank
        from s group by role_id, role_name, skill_id, skill_name) where rank <= 5""",
    "sentiment_trend_monthly": f"""select year, month_number, count(*) as job_count, {_LABELS} from d where date_id is not null
        group by all""",
    "skill_trend_growth": """select a.skill_id, a.year, a.month_number, a.n as job_count, coalesce(b.n, 0) as prev_count,
        (a.n - b.n) / b.n::double as growth
        from (select skill_id, year, month_number, count(*) as n from s where date_id is not null group by all) a
        left join (select skill_id, year, month_number, count(*) as n from s where date_id is not null group by all) b
        on a.skill_id = b.skill_id and a.year * 12 + a.month_number = b.year * 12 + b.month_number + 1""",
    "company_hiring_profile": """select company_id, any_value(company_name) as company_name, count(*) as job_count,
        count(distinct role_id) as role_count, count(distinct country) as country_count,
        avg(salary_max)::double as avg_salary_max, (select any_value(role_name) from d x where x.company_id = d.company_id
          group by role_id order by count(*) desc, role_id limit 1) as top_role_name from d group by company_id""",
    "write_clustered": "select * from fact_job",
    "audit_history": "select * from audit_log where table_name = 'Company_Dimension_Table'",
    "resolve_keys": f"""select v.job_id, v.seq, company_id, location_id, role_id, portal_id, date_id
        from v join dim_company on {_same('company', 'company_name')}
        join dim_location l on {_same('location', 'city')} and {_same('v.country', 'l.country')}
        join dim_role on {_same('role', 'role_name')} join dim_portal on {_same('job_portal', 'portal_name')}
        left join dim_date on job_posting_date = full_date""",
    "classify_changes": """select coalesce(a.job_id, b.job_id) as job_id,
        case when a.job_id is null then 'INSERT' when b.job_id is null then 'DELETE' else 'UPDATE' end as operation
        from (select distinct job_id from v where extracted_at < timestamptz '2024-07-01 00:00:00+00') a
        full join (select job_id from fact_job where job_id not in (
          select job_id from delete_requests where job_id is not null)) b on a.job_id = b.job_id""",
    "suspect_salaries": """select job_id, role_name, salary_max, role_median from d join (
          select role_id, median(salary_max::double) as role_median from d group by role_id) using (role_id)
        where salary_max > 20 * role_median::decimal(21,3) or salary_max * 20 < role_median::decimal(21,3)""",
    "sector_hiring": """select case when json_valid(company_profile) then case when json_type(company_profile, '$.Sector') = 'VARCHAR'
          then json_extract_string(company_profile, '$.Sector') end end as sector, count(distinct company_id) as company_count,
          count(*) as job_count, median(salary_max::double) as median_salary_max
        from d join (select company_id, company_profile from dim_company) using (company_id) group by 1""",
    "market_cube": """select concat_ws(',', case when grouping(role_id) = 0 then 'role_id' end,
          case when grouping(country) = 0 then 'country' end, case when grouping(work_type) = 0 then 'work_type' end,
          case when grouping(first_day) = 0 then 'month' end) as grouped_by, role_id,
          case when grouping(role_id) = 0 then any_value(role_name) end as role_name, country, work_type, first_day as month,
          count(*) as job_count, count(distinct company_id) as company_count, median(salary_max::double) as median_salary_max
        from (select * exclude (month), date_trunc('month', full_date)::date as first_day from d)
        group by cube (role_id, country, work_type, first_day)""",
    "reconcile_load": """select (extracted_at at time zone 'UTC')::date as extract_date, sum(copies)::bigint as delivered,
          sum(copies - 1)::bigint as repeated, count(*) filter (bad) as rejected, count(*) filter (not bad and place = 1) as inserted,
          count(*) filter (not bad and place > 1) as updated
        from (select *, row_number() over (partition by job_id, bad order by seq) as place from (
          select job_id, seq, extracted_at, count(*) as copies, seq in (select seq from rejects) as bad
          from postings group by all)) group by 1""",
    "open_postings_by_day": """select day::date as day, coalesce(opened, 0) as opened, coalesce(closed, 0) as closed,
          sum(coalesce(opened, 0) - coalesce(closed, 0)) over (order by day)::bigint as open_at_end
        from (select unnest(range(min(day), max(day) + interval 1 day, interval 1 day)) as day from changes)
        left join (select day, count(*) filter (kind = 0) as opened, count(*) filter (kind = 1) as closed from changes group by day)
        using (day)""",
}.items()}
