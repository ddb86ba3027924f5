"""DuckDB SQL equivalents of the vectorization jobs."""

from yearmark.plans.features_sql import TRAINING_ROWS
from yearmark.plans.text_sql import build_vectors_query

FEATURE_VECTORS = f"""
with usable as materialized ({TRAINING_ROWS}),
pooled as materialized ({build_vectors_query("select unnest([title, subtitle]) as text from usable")})
select id, crawled_at, pos, more_than_year,
       t.text_vector::double[] || s.text_vector::double[]
       || [mean_acceptance_rate::double, mean_graduation_rate, mean_avg_cost_after_aid,
           num_past_experience, num_education, recommendations_count, avg_past_months] as features
from usable join pooled t on t.text = title join pooled s on s.text = subtitle
"""

TITLE_VECTORS = f"""
with usable as materialized ({TRAINING_ROWS})
select id, crawled_at, pos, more_than_year,
       text_vector::double[] || [avg_past_months::double, recommendations_count] as model_input
from usable
join ({build_vectors_query("select title as text from usable", "word_vectors_300")}) on text = title
"""
