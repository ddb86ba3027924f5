"""DuckDB SQL equivalents of the profiling jobs."""

from yearmark.columns import LABEL, NUMERIC_FEATURES
from yearmark.plans.careers_sql import JOBS
from yearmark.plans.features_sql import FEATURE_TABLE


def _bins_sql(group_by: str) -> str:
    """Build a query that left-joins every bin of each group to the values in that bin."""
    return f"""
    with spread as materialized (
        select *, min(x) over (partition by {group_by}) as lo, max(x) over (partition by {group_by}) as hi
        from (select more_than_year,
                     unnest(['avg_past_months', 'num_education', 'num_past_experience']) as feature,
                     unnest([avg_past_months, num_education, num_past_experience])::double as x
              from ({FEATURE_TABLE}))
        where x is not null),
    bins as (
        select *, unnest(range(30))::int as bin from (select distinct {group_by}, lo, hi from spread)),
    placed as (
        select feature, more_than_year, x,
               case when hi = lo then 0 when x = hi then 29
                    else floor((30 * (x - lo)) / (hi - lo))::int end as bin
        from spread)
    select *, lo + bin * (hi - lo) / 30 as bin_low, lo + (bin + 1) * (hi - lo) / 30 as bin_high
    from bins left join placed using ({group_by}, bin)
    """


LABEL_COUNTS = """
count(*) filter (more_than_year = 0) as n_left, count(*) filter (more_than_year = 1) as n_stayed
"""

HISTOGRAMS = f"""
select feature, more_than_year, bin, bin_low, bin_high, count(x) as n_rows
from ({_bins_sql("feature, more_than_year")}) group by all
"""

SHARED_HISTOGRAMS = f"""
select feature, bin, bin_low, bin_high, {LABEL_COUNTS}, avg(more_than_year) as stay_rate
from ({_bins_sql("feature")}) group by all
"""

TOP_TITLES = f"""
select title, (row_number() over (order by count(*) desc, title))::int as title_rank,
       count(*) as n_jobs, {LABEL_COUNTS}
from ({JOBS}) where title is not null
group by title order by title_rank limit 10
"""

_COLUMNS = [LABEL, *NUMERIC_FEATURES]
_VALUES = "[" + ", ".join(f"{name}::double" for name in _COLUMNS) + "]"

CORRELATIONS = f"""
with measured as (
    select feature_a, feature_b, count(*) as n_pairs,
           if(min(a) < max(a) and min(b) < max(b), corr(a, b), null) as correlation
    from (select feature_a, a, unnest({_COLUMNS}) as feature_b, unnest(all_values) as b
          from (select unnest({_COLUMNS}) as feature_a, unnest({_VALUES}) as a,
                       {_VALUES} as all_values
                from ({FEATURE_TABLE})))
    where a is not null and b is not null
    group by all)
select feature_a, feature_b, coalesce(n_pairs, 0) as n_pairs, correlation
from (select *, unnest({_COLUMNS}) as feature_b from (select unnest({_COLUMNS}) as feature_a))
left join measured using (feature_a, feature_b)
"""

PROFILE_REPORT = f"""
select 'histogram' as section, feature as item, more_than_year || ':' || bin as detail,
       n_rows::double as value
from ({HISTOGRAMS})
union all select 'title', title, unnest(['0', '1']), unnest([n_left, n_stayed]) from ({TOP_TITLES})
union all select 'correlation', feature_a, feature_b, correlation from ({CORRELATIONS})
"""
