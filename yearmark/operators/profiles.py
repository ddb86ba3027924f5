"""Validate profiles and identify each person's latest crawl.

Array sizes are computed from a single nested field to allow schema pruning. Taking the size of
the array itself would make Spark read every field, including the long job descriptions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrays_zip, col, when

from yearmark.columns import CRAWL_KEY

VALID = "valid"


def job_count() -> Column:
    """Return the size of ``experience``, including null elements, or null for a null array."""
    return array_size("experience.duration")


def school_count() -> Column:
    """Return the size of ``education``, including null elements, or null for a null array."""
    return array_size("education.title")


def is_valid() -> Column:
    """Return whether a profile has at least one job and one school, as the features require."""
    return (job_count() > 0) & (school_count() > 0)


def status() -> Column:
    """Return ``valid``, or the first reason a profile fails validation."""
    return (
        when(job_count().isNull(), "experience_null")
        .when(job_count() == 0, "experience_empty")
        .when(school_count().isNull(), "education_null")
        .when(school_count() == 0, "education_empty")
        .otherwise(VALID)
    )


def filter_valid_profiles(profiles: DataFrame) -> DataFrame:
    """Return the valid profiles, including duplicates and older crawls."""
    return profiles.filter(is_valid())


def drop_free_text(profiles: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select job feature inputs and ``extra_columns``, for steps that block column pruning."""

    def select_fields(column: str, *fields: str) -> Column:
        return arrays_zip(*[col(f"{column}.{name}").alias(name) for name in fields])

    return profiles.select(
        *CRAWL_KEY,
        select_fields(
            "experience", "title", "subtitle", "duration", "duration_short"
        ).alias("experience"),
        select_fields("education", "title").alias("education"),
        "recommendations_count",
        *extra_columns,
    )


def filter_newer_crawls(crawls: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep crawls missing from or newer than ``existing``. Both inputs have one row per person."""
    existing_timestamps = existing.select("id", col("crawled_at").alias("stored_at"))
    return (
        crawls.join(existing_timestamps, "id", "left")
        .filter(col("stored_at").isNull() | (col("crawled_at") > col("stored_at")))
        .drop("stored_at")
    )
