"""Jobs that evaluate models by comparing logged predictions with observed outcomes."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.functions.dates import utc_month
from yearmark.model import metrics
from yearmark.sources.tables import InputSource, read_table

MODEL_GROUP_KEY = ("model_name",)


def _read_outcomes(spark: SparkSession, data: InputSource) -> DataFrame:
    return metrics.logged_outcomes(read_table(spark, data, "prediction_log"))


def binary_metrics(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute confusion counts, precision, recall, F1 and accuracy for each model."""
    return metrics.binary_metrics(_read_outcomes(spark, data), MODEL_GROUP_KEY)


def threshold_sweep(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each model's confusion counts, ROC point and F1 in 1% steps, for threshold tuning."""
    return metrics.threshold_sweep(_read_outcomes(spark, data), MODEL_GROUP_KEY)


def score_calibration(
    spark: SparkSession, data: InputSource, bands: int = metrics.CALIBRATION_BINS
) -> DataFrame:
    """Measure each model's probability calibration. Class weights bias the scores downwards."""
    return metrics.calibration(_read_outcomes(spark, data), MODEL_GROUP_KEY, bands)


def exact_auc(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute each model's exact ROC AUC, giving half credit to tied scores."""
    return metrics.exact_auc(_read_outcomes(spark, data), MODEL_GROUP_KEY)


def monthly_auc(spark: SparkSession, data: InputSource) -> DataFrame:
    """Approximate the ROC AUC per model and UTC month, to within 0.001 and without a sort."""
    group_key = [*MODEL_GROUP_KEY, "score_month"]
    outcomes = _read_outcomes(spark, data).withColumn(
        "score_month", utc_month("scored_at")
    )
    return metrics.evaluate_classifier(outcomes, group_key).select(
        *group_key, "n_positive", "n_negative", "auc"
    )
