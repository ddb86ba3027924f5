"""Jobs that build the feature table and report on its missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearmark.columns import IMPUTED_FEATURES
from yearmark.operators import features
from yearmark.operators.features import Medians, People
from yearmark.scaling.medians import compute_approximate_medians
from yearmark.scaling.reuse import stage_if_large
from yearmark.sources.outputs import Version, new_version
from yearmark.sources.tables import InputSource, read_table, read_tables


def job_features(
    spark: SparkSession, data: InputSource, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Return each job's label, texts, school means, past tenure and counts, before imputation."""
    profiles, school_stats = read_tables(spark, data, "profiles", "school_stats")
    return features.job_features(profiles, school_stats, extra_fields)


def feature_table(
    spark: SparkSession, data: InputSource, extra_fields: Sequence[str] = ()
) -> tuple[DataFrame, Medians]:
    """Return the feature table and its imputation medians. Materialize the table before reuse."""
    profiles, school_stats = read_tables(spark, data, "profiles", "school_stats")
    return features.feature_table(profiles, school_stats, extra_fields)


def quarantine_unusable_rows(version: Version, features_df: DataFrame) -> DataFrame:
    """Write unusable rows to ``set_aside`` with a rejection reason, and return the usable rows."""
    version.write("set_aside", features.filter_unusable_rows(features_df))
    return features.filter_usable_rows(features_df)


def build_feature_table(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write ``feature_table``: one labelled row per job, median-imputed and then validated."""
    features_df, medians = feature_table(spark, data)
    with new_version(spark, output) as version:
        version.write_note("medians", medians)
        return version.write("feature_table", features_df)


def build_training_rows(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write usable feature rows to ``training_rows`` and quarantine the rest in ``set_aside``."""
    features_df, _ = feature_table(spark, data)
    with new_version(spark, output) as version:
        return version.write(
            "training_rows",
            quarantine_unusable_rows(version, stage_if_large(features_df)),
        )


def feature_medians(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the exact ``medians`` of the numeric features, for imputing new rows later."""
    medians = People.scan(
        *read_tables(spark, data, "profiles", "school_stats")
    ).medians()
    with new_version(spark, output) as version:
        return version.write("medians", medians)


def approximate_feature_medians(spark: SparkSession, data: InputSource) -> DataFrame:
    """Estimate the imputation medians from fixed-size sketches, with at most 0.01% rank error."""
    return compute_approximate_medians(job_features(spark, data), IMPUTED_FEATURES)


def feature_gap_report(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count missing values and values that failed validation, per feature and label."""
    people = People.scan(*read_tables(spark, data, "profiles", "school_stats"))
    return features.missing_value_report(
        people.job_rows(), features.collect_medians(people.medians())
    )


def training_row_funnel(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count the rows and people remaining at each stage from raw profiles to training rows."""
    features_df, _ = feature_table(spark, data)
    return features.funnel(read_table(spark, data, "profiles"), features_df)
