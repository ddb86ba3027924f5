"""DuckDB SQL equivalents of the profile jobs."""

VALID_PROFILES = (
    "select * from profiles where len(experience) > 0 and len(education) > 0"
)

PROFILE_STATUS = """
select id, crawled_at,
       case when experience is null then 'experience_null'
            when len(experience) = 0 then 'experience_empty'
            when education is null then 'education_null'
            when len(education) = 0 then 'education_empty'
            else 'valid' end as status,
       len(experience)::int as n_jobs, len(education)::int as n_schools
from profiles
"""

LATEST_PROFILES = """
select id, crawled_at, current_company_id, recommendations_count,
       len(experience)::int as n_jobs, len(education)::int as n_schools
from profiles
qualify row_number() over (partition by id order by crawled_at desc) = 1
"""

LATEST_VALID_PROFILES = f"""
select * from ({VALID_PROFILES})
qualify row_number() over (partition by id order by crawled_at desc) = 1
"""
