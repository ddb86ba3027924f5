"""DuckDB SQL for the class weights. Random splits have no SQL equivalent."""

from yearmark.plans.features_sql import TRAINING_ROWS

CLASS_WEIGHTS = f"""
select more_than_year, count(*) as n_rows,
       count(*) / sum(count(*)) over () as share,
       sum(count(*)) over () / (2 * count(*)) as class_weight
from ({TRAINING_ROWS}) group by more_than_year
"""
