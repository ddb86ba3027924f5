"""DuckDB SQL equivalents of the feature jobs."""

from yearmark.columns import IMPUTED_FEATURES, NUMERIC_FEATURES
from yearmark.plans.careers_sql import JOBS
from yearmark.plans.profiles_sql import VALID_PROFILES
from yearmark.plans.schools_sql import SCHOOL_MEANS

FEATURE_COLUMNS = """
id, crawled_at, pos, more_than_year, title, subtitle,
mean_acceptance_rate, mean_graduation_rate, mean_avg_cost_after_aid,
pos as num_past_experience, num_education, recommendations_count, avg_past_months
"""

JOB_FEATURES = (
    f"select {FEATURE_COLUMNS} from ({JOBS}) left join ({SCHOOL_MEANS}) using (id)"
)

HAS_TEXTS = "coalesce(trim(title, ' ') <> '' and trim(subtitle, ' ') <> '', false)"
IS_USABLE = " and ".join(
    [HAS_TEXTS, *[f"{name} is not null" for name in NUMERIC_FEATURES]]
)


def _in_range_sql(expr: str) -> str:
    return f"({expr} = 0 or ({expr} >= 1e-3 and {expr} < 1e7))"


def _clean_feature_sql(name: str) -> str:
    imputed = f"coalesce({name}, (select median({name}::double) from job_features))"
    return f"if({_in_range_sql(imputed)}, {imputed}, null)::float"


def impute_and_validate_sql(relation: str) -> str:
    """Build a query that imputes ``relation`` with job feature medians and nulls out-of-range values."""
    replacements = ", ".join(
        f"{_clean_feature_sql(name)} as {name}" for name in IMPUTED_FEATURES
    )
    return f"""
    with job_features as materialized ({JOB_FEATURES})
    select * replace ({replacements}) from {relation}
    """


FEATURE_TABLE = impute_and_validate_sql("job_features")

TRAINING_ROWS = f"select * from ({FEATURE_TABLE}) where {IS_USABLE}"

FEATURE_MEDIANS = f"with job_features as materialized ({JOB_FEATURES}) " + " union all ".join(
    f"""
    select '{name}' as feature, count({name}) as n_values, median({name}::double) as median
    from job_features
    """ for name in IMPUTED_FEATURES
)

MISSING_VALUE_REPORT = f"with job_features as materialized ({JOB_FEATURES}) " + " union all ".join(
    f"""
    select '{name}' as feature, more_than_year, count(*) as n_rows,
           count(*) filter ({name} is null) as n_missing,
           count(*) filter (not {_in_range_sql(name)}) as n_rejected,
           count(*) filter ({_clean_feature_sql(name)} is null) as n_null_after
    from job_features group by more_than_year
    """ for name in IMPUTED_FEATURES
)

TRAINING_ROW_FUNNEL = f"""
with jobs as materialized ({FEATURE_TABLE})
select 1 as stage_no, 'profiles' as stage, count(*) as n_rows, count(distinct id) as n_people
from profiles
union all select 2, 'valid_profiles', count(*), count(distinct id) from ({VALID_PROFILES})
union all select 3, 'jobs', count(*), count(distinct id) from jobs
union all select 4, 'jobs_with_text', count(*), count(distinct id) from jobs where {HAS_TEXTS}
union all select 5, 'training_rows', count(*), count(distinct id) from jobs where {IS_USABLE}
"""
