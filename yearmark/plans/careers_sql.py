"""DuckDB reference queries for the career jobs."""

from yearmark.plans.profiles_sql import LATEST_VALID_PROFILES, VALID_PROFILES


def _duration_part_sql(column: str, unit: str) -> str:
    return (
        rf"try_cast(regexp_extract({column}, '([0-9]+)[ \t\n\v\f\r]+{unit}', 1) as int)"
    )


def duration_months_sql(column: str) -> str:
    """Return a SQL expression that parses the duration string in ``column`` into total months."""
    years = _duration_part_sql(column, "year")
    months = _duration_part_sql(column, "month")
    return f"(coalesce({years}, 0)::bigint * 12 + coalesce({months}, 0))"


def explode_jobs_sql(profiles: str) -> str:
    """Return a query that explodes ``profiles`` into job rows with all profile-derived columns."""
    return f"""
    select *, (years >= 1)::int as more_than_year, past_months / nullif(pos, 0) as avg_past_months
    from (
        select id, crawled_at, pos::int as pos, experience[:pos] as past,
               job.title, job.subtitle, job.company_id, job.duration, job.duration_short,
               coalesce({_duration_part_sql("job.duration", "year")}, 0) as years,
               coalesce({_duration_part_sql("job.duration", "month")}, 0) as months,
               {duration_months_sql("job.duration_short")} as job_months,
               coalesce(list_sum([{duration_months_sql("j.duration_short")} for j in experience[:pos]]), 0)
                   ::bigint as past_months,
               len(education)::int as num_education,
               coalesce(recommendations_count, 0) as recommendations_count
        from (select *, unnest(experience) as job, unnest(range(len(experience))) as pos
              from ({profiles})))
    """


JOBS = explode_jobs_sql(VALID_PROFILES)

CAREER_STEPS = f"""
select id, crawled_at, pos, title, subtitle, company_id, duration,
       [j.title for j in past] as past_titles, [j.duration_short for j in past] as past_durations
from ({JOBS})
"""

JOB_TENURE = (
    f"select id, crawled_at, pos, duration, years, months, more_than_year from ({JOBS})"
)

PAST_TENURE = f"select id, crawled_at, pos, past_months, avg_past_months from ({JOBS})"

DURATION_PARSE_COVERAGE = f"""
with jobs as ({JOBS}),
texts as (
    select 'duration' as field, duration as text, more_than_year from jobs
    union all select 'duration_short', duration_short, more_than_year from jobs),
found as (
    select *, {_duration_part_sql("text", "year")} is not null as has_years,
           {_duration_part_sql("text", "month")} is not null as has_months
    from texts)
select field,
       case when text is null then 'missing'
            when has_years and has_months then 'years_and_months'
            when has_years then 'years_only'
            when has_months then 'months_only'
            else 'unreadable' end as kind,
       count(*) as n_jobs, sum(more_than_year)::bigint as n_stayed
from found group by all
"""

JOB_HISTORY = f"""
select id, pos, title, company_id, more_than_year, job_months,
       (count(*) over earlier)::int as n_earlier, avg(job_months) over earlier as avg_earlier_months
from ({explode_jobs_sql(LATEST_VALID_PROFILES)})
window earlier as (partition by id order by pos rows between 1 following and unbounded following)
"""
