"""DuckDB SQL equivalent of the candidate drift job."""

from yearmark.columns import NUMERIC_FEATURES
from yearmark.plans.candidates_sql import CANDIDATE_FEATURES
from yearmark.plans.features_sql import TRAINING_ROWS

_VALUES = f"""unnest({list(NUMERIC_FEATURES)}) as feature,
    unnest([{", ".join(f"{name}::double" for name in NUMERIC_FEATURES)}]) as x"""

CANDIDATE_DRIFT = f"""
with training as materialized (select {_VALUES} from ({TRAINING_ROWS})),
applicants as materialized (
    select date_trunc('month', make_timestamp(epoch_us(received_at)))::date as received_month,
           {_VALUES}
    from ({CANDIDATE_FEATURES})
    join (select distinct candidate_id, received_at from candidates) using (candidate_id)
    where scorable),
ranked as (
    select feature, x, count(*) over (partition by feature order by x) as up_to,
           count(*) over (partition by feature) as n
    from training),
edges as (
    select feature, min(x) as high from ranked, range(1, 10) tenths(k)
    where 10 * up_to >= k * n group by feature, k
    union select feature, 'infinity'::double from applicants),
bins as (
    select *, lag(high, 1, '-infinity') over (partition by feature order by high) as low,
           count(*) over (partition by feature)::int as n_bins
    from edges),
expected as (
    select feature, high, avg(x) as training_mean,
           (count(x) filter (x > low and x <= high) + 5e-1) / (count(x) + n_bins / 2) as t
    from bins left join training using (feature) group by feature, high, n_bins),
observed as (
    select received_month, feature, high, n_bins, count(*) as n, avg(x) as candidate_mean,
           (count(*) filter (x > low and x <= high) + 5e-1) / (count(*) + n_bins / 2) as c
    from bins join applicants using (feature) group by received_month, feature, high, n_bins)
select received_month, feature, min(n) as n_candidates, min(candidate_mean) as candidate_mean,
       min(training_mean) as training_mean, n_bins, sum((c - t) * ln(c / t)) as stability_index
from observed join expected using (feature, high)
group by received_month, feature, n_bins
"""
