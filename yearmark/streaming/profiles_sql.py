"""DuckDB SQL for the expected output of the profile streams once all input is processed."""

from yearmark.plans.careers_sql import JOBS, explode_jobs_sql
from yearmark.plans.features_sql import FEATURE_COLUMNS
from yearmark.plans.profiles_sql import VALID_PROFILES
from yearmark.plans.profiling_sql import LABEL_COUNTS
from yearmark.plans.schools_sql import school_means_sql

_CRAWLS = f"select distinct on (id, crawled_at) * from ({VALID_PROFILES})"

CRAWL_FEATURES = f"""
select {FEATURE_COLUMNS}
from ({explode_jobs_sql(_CRAWLS)}) left join ({school_means_sql(_CRAWLS, "id, crawled_at")}) using (id, crawled_at)
"""

TITLE_RETENTION = f"""
select title, {LABEL_COUNTS}, avg(more_than_year) as stay_rate, max(crawled_at) as last_crawled_at
from ({JOBS}) where title is not null group by title
"""
