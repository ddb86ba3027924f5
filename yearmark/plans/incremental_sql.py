"""DuckDB SQL equivalent of the job features backfill with the default cutoff."""

from yearmark.plans.features_sql import JOB_FEATURES

REFRESHED_JOB_FEATURES = f"""
select *, max(epoch_us(crawled_at)) over (partition by id) >= epoch_us(timestamp '2024-12-01')
    as refreshed
from ({JOB_FEATURES})
"""
