"""Binary classification metrics: confusion counts, F1, accuracy and ROC AUC.

The operators take an outcomes DataFrame with a ``score`` in [0, 1] and a 0/1 ``stayed`` label.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    least,
    lit,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from yearmark.columns import LABEL
from yearmark.functions.dates import utc_day
from yearmark.functions.numbers import constant_array, zero_if_null, ratio_or_zero
from yearmark.scaling.quantiles import estimate_quantiles, aggregate_sketches_and_sums
from yearmark.scaling.running import with_running_totals

THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
CALIBRATION_BINS = 10

# With this many quantiles per label, the AUC error is at most 0.0005 plus twice the sketch
# error, or 0.0007 in total, regardless of the score distribution.
AUC_QUANTILES = 2_000


def is_usable() -> Column:
    """Return whether a logged prediction has a 0/1 outcome and a score in [0, 1]."""
    return coalesce(col("stayed").isin(0, 1) & col("score").between(0, 1), lit(False))


def logged_outcomes(prediction_log: DataFrame) -> DataFrame:
    """Return the valid rows of a prediction log, deduplicated."""
    return prediction_log.filter(is_usable()).distinct()


def as_outcomes(scored_jobs: DataFrame) -> DataFrame:
    """Rename the label and probability columns of scored jobs to match the outcomes schema."""
    return scored_jobs.withColumnsRenamed({LABEL: "stayed", "probability": "score"})


def confusion_counts(
    predicted: Column | None = None, count: Column | None = None
) -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``fn`` and ``tn``.

    By default, a score above the threshold is a positive prediction and each row counts once.
    """
    count = lit(1) if count is None else count
    conditions = _confusion_conditions(predicted).items()
    return [
        zero_if_null(F.sum(when(cond, count))).alias(name) for name, cond in conditions
    ]


def _confusion_conditions(predicted: Column | None = None) -> dict[str, Column]:
    predicted = col("score") > THRESHOLD if predicted is None else predicted
    actual = col("stayed") == 1
    conditions = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & actual,
        ~predicted & ~actual,
    )
    return dict(zip(CONFUSION_COLUMNS, conditions))


def rate_columns(*names: str) -> list[Column]:
    """Derive the named rates from confusion counts. If undefined, accuracy is null and others 0."""
    tp, fp, fn, tn = map(col, CONFUSION_COLUMNS)
    rates = {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "false_positive_rate": ratio_or_zero(fp, fp + tn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        "accuracy": try_divide(tp + tn, tp + fp + fn + tn),
    }
    return [rates[name].alias(name) for name in names]


def binary_metrics(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and accuracy per group."""
    counts = outcomes.groupBy(*group_cols).agg(*confusion_counts())
    return counts.select("*", *rate_columns("precision", "recall", "f1", "accuracy"))


def model_and_day() -> list[Column]:
    """Return the prediction log's grouping columns: ``model_name`` and the UTC ``score_day``."""
    return [col("model_name"), utc_day("scored_at").alias("score_day")]


def daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics and unusable row counts per model and UTC day from a deduplicated log."""
    return (
        predictions.groupBy(*model_and_day())
        .agg(
            count_if(~is_usable()).alias("n_unusable"),
            *confusion_counts(count=is_usable().cast("int")),
        )
        .select("*", *rate_columns("f1", "accuracy"))
    )


def threshold_sweep(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts, the ROC point and F1 per group and threshold (0 to 100 percent).

    Rows are pre-aggregated by the highest threshold they exceed, so only the counts are exploded.
    """
    nearest_pct = rint(col("score") * 100)
    exceeded_pct = (
        when(col("score") > nearest_pct / 100, nearest_pct)
        .otherwise(nearest_pct - 1)
        .cast("int")
    )
    return (
        outcomes.groupBy(*group_cols, "stayed", exceeded_pct.alias("exceeded"))
        .count()
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(*group_cols, "threshold_pct")
        .agg(*confusion_counts(col("exceeded") >= col("threshold_pct"), col("count")))
        .select("*", *rate_columns("recall", "false_positive_rate", "f1"))
    )


def calibration(
    outcomes: DataFrame, group_cols: Sequence[str], n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute mean score and observed stay rate per group and equal-width score bin (0-based)."""
    bin_index = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    return outcomes.groupBy(*group_cols, bin_index.alias("band")).agg(
        F.count("*").alias("n_rows"),
        avg("score").alias("mean_score"),
        avg("stayed").alias("stay_rate"),
    )


def _class_counts() -> list[Column]:
    labels = {"n_positive": 1, "n_negative": 0}
    return [
        count_if(col("stayed") == label).alias(name) for name, label in labels.items()
    ]


def exact_auc(outcomes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, counting tied positive-negative pairs as half.

    Uses a running count of the negatives below each distinct score to avoid a pairwise join.
    """
    counts_by_score = outcomes.groupBy(*group_cols, "score").agg(*_class_counts())
    concordant_pairs = col("n_positive") * (
        col("leavers_before") + col("n_negative") / 2
    )
    n_positive = F.sum("n_positive")
    n_negative = F.sum("n_negative")
    return (
        with_running_totals(counts_by_score, group_cols, "score", leavers="n_negative")
        .groupBy(*group_cols)
        .agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            try_divide(
                F.sum(concordant_pairs), n_positive.cast("double") * n_negative
            ).alias("auc"),
        )
    )


def evaluate_classifier(
    outcomes: DataFrame, group_cols: Sequence[str] = (), **extra_sums: Column
) -> DataFrame:
    """Compute class counts, confusion counts, F1, accuracy and approximate AUC per group.

    Runs in a single pass. AUC is estimated from evenly spaced score quantiles of each class. Rows
    with a null ``stayed`` contribute only to the ``extra_sums`` totals.
    """
    score = col("score")
    is_positive = col("stayed") == 1
    class_scores = {
        "stayers": when(is_positive, score),
        "leavers": when(~is_positive, score),
    }
    conditions = {
        "n_positive": is_positive,
        "n_negative": ~is_positive,
        **_confusion_conditions(),
    }
    indicators = {name: cond.cast("int") for name, cond in conditions.items()}
    quantile_levels = constant_array(
        (i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)
    )
    aggregated = aggregate_sketches_and_sums(
        outcomes, group_cols, class_scores, indicators | extra_sums
    ).withColumns(
        {name: estimate_quantiles(name, quantile_levels) for name in class_scores}
    )
    rank_sum_diff = _rank_sum("stayers", "leavers") - _rank_sum("leavers", "stayers")
    auc = 0.5 + rank_sum_diff / (2 * AUC_QUANTILES**2)
    summary = aggregated.select("*", auc.alias("auc"), *rate_columns("f1", "accuracy"))
    return summary.drop("stayers", "leavers")


def _rank_sum(target_col: str, other_col: str) -> Column:
    """Sum the ranks of ``target_col`` in both arrays combined; ties rank ``other_col`` higher."""

    def tag_scores(scores_col: str, is_other: bool) -> Column:
        tag = lit(is_other).alias("is_theirs")
        return transform(scores_col, lambda score: struct(score.alias("score"), tag))

    merged = sort_array(
        concat(tag_scores(target_col, False), tag_scores(other_col, True))
    )
    ranks = transform(
        merged, lambda entry, rank: when(entry.is_theirs, 0).otherwise(rank)
    )
    return aggregate(ranks, lit(0), lambda acc, rank: acc + rank)
