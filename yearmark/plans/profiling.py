"""Data profiling jobs that compute chart statistics for the feature table."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.columns import LABEL
from yearmark.operators import careers, profiling
from yearmark.operators.features import (
    career_features,
    impute_and_validate,
    compute_medians,
)
from yearmark.plans.features import build_feature_table, feature_table
from yearmark.plans.saved import load_or_run
from yearmark.plans.scoring import rank_coefficients
from yearmark.scaling.frequent import find_frequent_values
from yearmark.scaling.reuse import stage
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, read_table

# Given the sketch's error bound, this keeps every title with at least 0.5% of all jobs and none below 0.4%.
MIN_FREQUENT_FRACTION = 0.0045


def _load_histogram_columns(spark: SparkSession, data: InputSource) -> DataFrame:
    """Build only the label and histogram columns of the feature table."""
    features_df = career_features(read_table(spark, data, "profiles"))
    staged_df = stage(features_df.select(LABEL, *profiling.HISTOGRAM_FEATURES))
    return impute_and_validate(
        staged_df, compute_medians(staged_df, profiling.HISTOGRAM_FEATURES)
    )


def feature_histograms(
    spark: SparkSession, data: InputSource, bins: int = profiling.BINS
) -> DataFrame:
    """Compute histograms of past tenure, school count and past job count, binned per label."""
    return profiling.histograms(_load_histogram_columns(spark, data), bins=bins)


def shared_histograms(
    spark: SparkSession, data: InputSource, bins: int = profiling.BINS
) -> DataFrame:
    """Compute feature histograms and per-bin retention rates using the same bins for both labels."""
    return profiling.shared_histograms(_load_histogram_columns(spark, data), bins=bins)


def feature_correlations(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the correlation matrix of the label and the seven numeric features."""
    features_df, _ = feature_table(spark, data)
    return profiling.correlations(features_df)


def top_titles(
    spark: SparkSession, data: InputSource, limit: int = profiling.TOP_TITLES
) -> DataFrame:
    """Return the most common job titles with their one-year retention counts."""
    return profiling.top_titles(
        careers.explode_jobs(read_table(spark, data, "profiles"), "title"), limit
    )


def frequent_titles(
    spark: SparkSession, data: InputSource, min_share: float = MIN_FREQUENT_FRACTION
) -> DataFrame:
    """Find frequent job titles and their approximate counts without counting the long tail."""
    jobs = careers.explode_jobs(read_table(spark, data, "profiles"), "title")
    return find_frequent_values(jobs, "title", min_share)


def profile_report(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    features: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write ``histograms``, ``top_titles``, ``correlations`` and a combined ``report``.

    ``features`` is the output path of the feature job, which is run first if the path is omitted.
    If ``model`` (a training job's output path) is given, ``coefficient_rank`` is also written.
    """
    features_df = load_or_run(build_feature_table, spark, data, features).read(
        "feature_table"
    )
    with new_version(spark, output) as out:
        if model:
            out.write("coefficient_rank", rank_coefficients(spark, data, model))
        sections = [
            out.write("histograms", profiling.histograms(features_df)),
            out.write("top_titles", profiling.top_titles(features_df)),
            out.write("correlations", profiling.correlations(features_df)),
        ]
        return out.write("report", profiling.build_report(*sections))
