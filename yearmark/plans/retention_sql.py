"""DuckDB SQL equivalents of the retention reports."""

from yearmark.plans.careers_sql import JOB_HISTORY, JOBS, explode_jobs_sql
from yearmark.plans.companies_sql import SIZE_BANDS
from yearmark.plans.features_sql import JOB_FEATURES
from yearmark.plans.profiles_sql import LATEST_VALID_PROFILES
from yearmark.plans.schools_sql import FINITE_SCHOOL_STATS

_RETENTION_AGGREGATES = (
    "sum(more_than_year)::bigint as n_stayed, avg(more_than_year) as stay_rate"
)

RETENTION_BY_COMPANY_SIZE = f"""
select case when j.company_id is null then 'no_company'
            when b.company_id is null then 'unknown_company'
            else coalesce(min_employees::varchar, 'unknown_size') end as size_class,
       count(*) as n_jobs, count(distinct j.company_id) as n_companies,
       count(*) filter (years = 0 and months = 0) as n_no_length, {_RETENTION_AGGREGATES}
from ({JOBS}) j left join ({SIZE_BANDS}) b on j.company_id = b.company_id
group by all
"""

RETENTION_BY_EMPLOYER = f"""
select company_id, company_name, count(*) as n_jobs, count(distinct id) as n_people,
       avg(more_than_year) as stay_rate,
       median(job_months::double) filter (job_months > 0) as median_months
from ({JOB_HISTORY}) left join ({SIZE_BANDS}) using (company_id)
where company_id is not null
group by all
"""

RETENTION_BY_SCHOOL = f"""
with attended as (
    select distinct id, unnest([s.title for s in education]) as university
    from ({LATEST_VALID_PROFILES})),
outcomes as (
    select university, count(distinct id) as n_people, count(*) as n_jobs, {_RETENTION_AGGREGATES}
    from attended join ({JOB_HISTORY}) using (id) group by university),
figures as (
    select university, avg(avg_cost_after_aid) as avg_cost_after_aid,
           avg(graduation_rate) as graduation_rate, avg(acceptance_rate) as acceptance_rate
    from ({FINITE_SCHOOL_STATS}) group by university)
select * from outcomes join figures using (university)
"""

RETENTION_BY_FEATURE_BAND = f"""
select feature, least(greatest(floor(x / width + 1e-9), 0), 10)::int as band,
       count(*) as n_jobs, {_RETENTION_AGGREGATES}
from (select more_than_year,
             unnest(['recommendations_count', 'mean_graduation_rate', 'mean_avg_cost_after_aid'])
                 as feature,
             unnest([recommendations_count, mean_graduation_rate, mean_avg_cost_after_aid]) as x,
             unnest([1e0, 1e-1, 1e4]) as width
      from ({JOB_FEATURES}))
where x is not null
group by all
"""

RETENTION_CURVE = f"""
with jobs as (
    select years::bigint * 12 + months as stated, duration like '%Present%' as ongoing,
           if(stated = 0 and not ongoing and duration ilike '%less than a year%', 11, stated)
               as length
    from ({explode_jobs_sql(LATEST_VALID_PROFILES)})),
steps as (
    select length as months,
           (select count(*) from jobs others where others.length >= own.length) as n_at_risk,
           count(*) filter (not ongoing) as n_ended, count(*) filter (ongoing) as n_ongoing
    from jobs own where length > 0 group by length)
select *, product(1 - n_ended / n_at_risk) over (order by months) as survival,
       (select count(*) from jobs where length = 0) as n_left_out
from steps
"""
