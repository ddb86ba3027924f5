"""DuckDB reference queries for candidate features. Jobs that need a fitted model are not covered."""

from yearmark.plans.careers_sql import duration_months_sql
from yearmark.plans.features_sql import IS_USABLE, impute_and_validate_sql
from yearmark.plans.schools_sql import school_means_sql

_APPLICATIONS = "select distinct * from candidates"

_RAW_FEATURES = f"""(
select candidate_id, company_id, title, subtitle,
       mean_acceptance_rate, mean_graduation_rate, mean_avg_cost_after_aid,
       coalesce(len(experience), 0) as num_past_experience,
       coalesce(len(education), 0) as num_education,
       coalesce(recommendations_count, 0) as recommendations_count,
       list_avg([{duration_months_sql("j.duration_short")} for j in experience]) as avg_past_months
from ({_APPLICATIONS}) left join ({school_means_sql(_APPLICATIONS, "candidate_id")}) using (candidate_id)
)"""

CANDIDATE_FEATURES = (
    f"select *, {IS_USABLE} as scorable from ({impute_and_validate_sql(_RAW_FEATURES)})"
)
