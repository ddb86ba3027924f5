"""One-year retention reports computed directly from the data, without a model."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.operators import careers, retention
from yearmark.plans.features import job_features
from yearmark.scaling.reuse import stage
from yearmark.sources.tables import InputSource, read_table, read_tables


def retention_by_company_size(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report retention and data quality by company size, to help choose the size filter."""
    return retention.by_company_size(*read_tables(spark, data, "profiles", "companies"))


def retention_by_employer(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report one-year retention and median tenure by employer, counting each person's history once."""
    profiles, employers = read_tables(spark, data, "profiles", "companies")
    return retention.by_employer(
        stage(careers.flat_jobs(profiles).drop("pos", "title")), employers
    )


def retention_by_school(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report job retention for each school's alumni alongside the school's statistics."""
    return retention.by_school(*read_tables(spark, data, "profiles", "school_stats"))


def retention_by_feature_band(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report retention by binned recommendation count, school graduation rate and school cost."""
    return retention.by_feature_band(job_features(spark, data))


def retention_curve(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the survival curve of job tenure in months, treating ongoing jobs as right-censored."""
    return retention.survival_curve(read_table(spark, data, "profiles"))
