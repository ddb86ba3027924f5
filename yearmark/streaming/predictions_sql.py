"""DuckDB SQL for the expected output of the prediction stream once all input is processed."""

from yearmark.plans.evaluation_sql import ACCURACY, F1, IS_USABLE, confusion_counts_sql

DAILY_METRICS = f"""
select *, {F1}, {ACCURACY}
from (select model_name, make_timestamp(epoch_us(scored_at))::date as score_day,
             count(*) filter (not {IS_USABLE}) as n_unusable, {confusion_counts_sql("0.5")}
      from (select distinct * from prediction_log)
      group by all)
"""
