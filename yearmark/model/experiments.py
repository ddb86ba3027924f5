"""Feature set comparison and cross-validation over the same examples.

The fits share their passes over the data, and one additional pass scores the rows with all models.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    map_from_arrays,
    stddev,
    struct,
    try_element_at,
    when,
)

from yearmark.columns import LABEL
from yearmark.model import fitting, regression
from yearmark.model.fitting import FitSpec
from yearmark.model.metrics import as_outcomes, evaluate_classifier
from yearmark.operators.vectors import PACKED_COLUMN, FeatureLayout

HEADLINE_METRICS = ("auc", "f1", "accuracy")


class ExperimentResult(NamedTuple):
    """An experiment's output ``rows`` and the convergence of its ``fits``, by name or fold."""

    rows: DataFrame
    fits: Mapping[str | int, dict]


def compare_feature_sets(
    examples: DataFrame,
    layout: FeatureLayout,
    feature_sets: Mapping[str, Sequence[str]],
    solver: str = fitting.NEWTON,
) -> ExperimentResult:
    """Fit each named feature set and report its loss on the train split and its test metrics."""
    weights = regression.weights_by_label(regression.class_weights(examples))
    is_train = col("split") == "train"
    margin = col("margin")
    weight = when(is_train, regression.class_weight(weights))
    specs = [FitSpec(weight, features) for features in feature_sets.values()]
    models = fitting.fit(examples, layout, specs, solver)

    margin_structs = [
        struct(
            lit(name).alias("feature_set"),
            lit(len(features)).alias("n_features"),
            col("margins")[index].alias("margin"),
        )
        for index, (name, features) in enumerate(feature_sets.items())
    ]
    outcomes = (
        examples.withColumn("margins", regression.margins(models, layout))
        .select(LABEL, "split", inline(array(*margin_structs)))
        .withColumn("score", regression.probability(margin))
        .withColumn("stayed", when(~is_train, col(LABEL)))
    )
    metrics = evaluate_classifier(
        outcomes,
        ["feature_set", "n_features"],
        n_rows=lit(1),
        loss=weight * regression.log_loss(margin),
        weight=weight,
    )
    comparison = metrics.select(
        "feature_set",
        "n_features",
        "n_rows",
        (col("n_positive") + col("n_negative")).alias("n_test"),
        (col("loss") / col("weight")).alias("train_loss"),
        *HEADLINE_METRICS,
    )
    return ExperimentResult(
        comparison,
        {name: model.convergence() for name, model in zip(feature_sets, models)},
    )


def out_of_fold_scores(
    examples: DataFrame,
    layout: FeatureLayout,
    n_folds: int,
    solver: str = fitting.NEWTON,
) -> ExperimentResult:
    """Replace the packed features with the ``probability`` from a model fitted on the other folds.

    The probability is null for a ``fold`` whose training data does not contain both classes.
    """
    fold_col = col("fold")
    # Safe to collect: at most two rows per fold.
    fold_counts = examples.groupBy("fold", LABEL).count().collect()

    def build_fold_spec(held_out_fold: int) -> FitSpec:
        label_counts = Counter()
        for fold, label, count in fold_counts:
            if fold != held_out_fold:
                label_counts[label] += count
        weights = {
            label: regression.balanced_class_weight(n, label_counts.total())
            for label, n in label_counts.items()
        }
        return FitSpec(
            when(fold_col != held_out_fold, regression.class_weight(weights))
        )

    models = fitting.try_fit(
        examples, layout, [build_fold_spec(fold) for fold in range(n_folds)], solver
    )
    models_by_fold = {fold: model for fold, model in enumerate(models) if model}
    margin = lit(None).cast("double")
    if models_by_fold:
        margins = regression.margins(list(models_by_fold.values()), layout)
        margin = try_element_at(
            map_from_arrays(lit(list(models_by_fold)), margins), fold_col
        )
    scores = examples.withColumn("probability", regression.probability(margin)).drop(
        PACKED_COLUMN
    )
    return ExperimentResult(
        scores, {fold: model.convergence() for fold, model in models_by_fold.items()}
    )


def fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute AUC, F1 and accuracy for each scored fold."""
    outcomes = as_outcomes(scores.filter(col("probability").isNotNull()))
    metrics = evaluate_classifier(outcomes, ["fold"], n_rows=lit(1))
    return metrics.select("fold", "n_rows", *HEADLINE_METRICS)


def summarize_fold_metrics(metrics: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of each metric across folds."""
    return (
        metrics.unpivot("fold", list(HEADLINE_METRICS), "metric", "value")
        .groupBy("metric")
        .agg(avg("value").alias("mean"), stddev("value").alias("stddev"))
    )
