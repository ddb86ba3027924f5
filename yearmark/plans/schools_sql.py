"""DuckDB SQL equivalents of the school jobs."""

from yearmark.plans.profiles_sql import VALID_PROFILES

FINITE_SCHOOL_STATS = """
select university,
       if(isfinite(avg_cost_after_aid), avg_cost_after_aid, null) as avg_cost_after_aid,
       if(isfinite(graduation_rate), graduation_rate, null) as graduation_rate,
       if(isfinite(acceptance_rate), acceptance_rate, null) as acceptance_rate
from school_stats
"""

MENTIONS = (
    f"select id, unnest([s.title for s in education]) as title from ({VALID_PROFILES})"
)


def school_means_sql(people_sql: str, key: str) -> str:
    """Build a query for the school means of ``people_sql`` per ``key``, including duplicate matches."""
    return f"""
    select {key}, count(university) as n_matches,
           avg(acceptance_rate) as mean_acceptance_rate,
           avg(graduation_rate) as mean_graduation_rate,
           avg(avg_cost_after_aid) as mean_avg_cost_after_aid
    from (select {key}, unnest([s.title for s in education]) as school from ({people_sql}))
    left join ({FINITE_SCHOOL_STATS}) on school = university
    group by {key}
    """


SCHOOL_MEANS = school_means_sql(VALID_PROFILES, "id")

SCHOOL_DUPLICATES = f"""
with versions as (select *, count(*) as n from ({FINITE_SCHOOL_STATS}) group by all),
people as (select title, count(distinct id) as n_people from ({MENTIONS}) group by title)
select university, sum(n)::bigint as n_rows, count(*) as n_versions,
       coalesce(max(n_people), 0) as n_people
from versions left join people on title = university
where university is not null
group by university having sum(n) > 1
"""

SCHOOL_MATCH_COVERAGE = f"""
with stats as ({FINITE_SCHOOL_STATS}),
outcomes as (
    select id, title,
           case when coalesce(trim(title, ' '), '') = '' then 'no_name'
                when title in (
                    select university from stats
                    where coalesce(avg_cost_after_aid, graduation_rate, acceptance_rate) is not null
                ) then 'with_figures'
                when title in (select university from stats) then 'without_figures'
                when lower(trim(title, ' ')) in (select lower(trim(university, ' ')) from stats)
                    then 'near_match'
                else 'unmatched' end as outcome
    from ({MENTIONS}))
select outcome, count(*) as n_mentions, count(distinct title) as n_titles,
       count(distinct id) as n_people, count(*) / (select count(*) from outcomes) as share
from outcomes group by outcome
"""

_NUMERIC_FIELD_PATTERN = (
    r"(?:|––|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
)
_VALID_LINE_PATTERN = (
    '^("(?:[^"]|"")+"|[^",][^,]*)'
    + f',({_NUMERIC_FIELD_PATTERN}|"{_NUMERIC_FIELD_PATTERN}")' * 3
    + "$"
)
_HEADER_PATTERN = ",".join(
    f'({name}|"{name}")'
    for name in (
        "University",
        "Avg Cost After Aid",
        "Graduation Rate",
        "Acceptance Rate",
    )
)

TYPED_CSV_LINES = f"""
with matched as (
    select line_id, raw_line,
           regexp_extract(raw_line, '{_VALID_LINE_PATTERN}', ['name', 'cost', 'graduation', 'acceptance']) m
    from school_csv_lines),
typed as (
    select *, [try_cast(trim(f, '"') as double) for f in [m.cost, m.graduation, m.acceptance]] v
    from matched),
checked as (select *, m.name <> '' and len([x for x in v if isinf(x)]) = 0 as ok from typed)
select line_id,
       case when regexp_full_match(raw_line, '{_HEADER_PATTERN}') then 'header'
            when ok then 'ok' else 'bad' end as status,
       case when ok then if(m.name ^@ '"', replace(m.name[2:-2], '""', '"'), m.name) end
           as university,
       if(ok, v[1], null) as avg_cost_after_aid,
       if(ok, v[2], null) as graduation_rate,
       if(ok, v[3], null) as acceptance_rate
from checked
"""

EXPORTED_SCHOOL_STATS = f"""
select * replace (nullif(university, '') as university) from ({FINITE_SCHOOL_STATS})
"""
