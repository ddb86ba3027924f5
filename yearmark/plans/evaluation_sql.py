"""DuckDB reference queries for the evaluation jobs."""

IS_USABLE = "coalesce(stayed in (0, 1) and score between 0 and 1, false)"
OUTCOMES = f"select distinct * from prediction_log where {IS_USABLE}"

F1 = "coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1"
ACCURACY = "(tp + tn) / nullif(tp + fp + fn + tn, 0) as accuracy"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0) as recall"


def confusion_counts_sql(threshold: str) -> str:
    """Return the four SQL aggregates for the confusion matrix of usable rows at ``threshold``."""
    return f"""
    count(*) filter ({IS_USABLE} and score > {threshold} and stayed = 1) as tp,
    count(*) filter ({IS_USABLE} and score > {threshold} and stayed = 0) as fp,
    count(*) filter ({IS_USABLE} and score <= {threshold} and stayed = 1) as fn,
    count(*) filter ({IS_USABLE} and score <= {threshold} and stayed = 0) as tn
    """


BINARY_METRICS = f"""
select *, coalesce(tp / nullif(tp + fp, 0), 0) as "precision", {_RECALL}, {F1}, {ACCURACY}
from (select model_name, {confusion_counts_sql("0.5")} from ({OUTCOMES}) group by model_name)
"""

THRESHOLD_SWEEP = f"""
select *, {_RECALL}, coalesce(fp / nullif(fp + tn, 0), 0) as false_positive_rate, {F1}
from (select model_name, threshold_pct, {confusion_counts_sql("threshold_pct::double / 100")}
      from (select *, unnest(range(101))::int as threshold_pct from ({OUTCOMES}))
      group by model_name, threshold_pct)
"""

SCORE_CALIBRATION = f"""
select model_name, least(floor(score * 10), 9)::int as band, count(*) as n_rows,
       avg(score) as mean_score, avg(stayed) as stay_rate
from ({OUTCOMES}) group by all
"""

EXACT_AUC = f"""
with ranked as (
    select *, rank() over (partition by model_name order by score)
              + (count(*) over (partition by model_name, score) - 1) / 2 as mid_rank
    from ({OUTCOMES})),
sums as (
    select model_name, count(*) filter (stayed = 1) as p, count(*) filter (stayed = 0) as n,
           sum(mid_rank * stayed) as rank_sum
    from ranked group by model_name)
select model_name, p as n_positive, n as n_negative,
       (rank_sum - p * (p + 1) / 2) / nullif(p * n, 0) as auc
from sums
"""
