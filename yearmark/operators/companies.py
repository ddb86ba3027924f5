"""Parse employer sizes and flag jobs at employers that are too small or of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from yearmark.functions.figures import parse_headcount_range
from yearmark.scaling.joins import get_latest_per_key, join_lookup

MIN_EMPLOYEES = 11


def parse_size_bands(companies: DataFrame) -> DataFrame:
    """Return each employer's name, size text and parsed headcount bounds from its latest crawl."""
    columns = ["company_id", "company_name", "company_size"]
    lower_bound, upper_bound = parse_headcount_range(col("company_size"))
    return get_latest_per_key(
        companies.select(*columns, "crawled_at"), "company_id", "crawled_at"
    ).select(
        *columns, lower_bound.alias("min_employees"), upper_bound.alias("max_employees")
    )


def with_employer_size(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``min_employees`` to each job, with a ``reason`` when it is missing."""
    sizes = parse_size_bands(companies).select(
        "company_id", "min_employees", lit(True).alias("_known")
    )
    return (
        join_lookup(jobs, sizes, "company_id")
        .withColumn("reason", _missing_size_reason())
        .drop("_known")
    )


def _missing_size_reason() -> Column:
    return (
        when(col("company_id").isNull(), "no_company")
        .when(col("_known").isNull(), "unknown_company")
        .when(col("min_employees").isNull(), "unknown_size")
    )


def screen_by_employer_size(
    jobs: DataFrame, companies: DataFrame, min_employees: int = MIN_EMPLOYEES
) -> DataFrame:
    """Add ``min_employees`` and a rejection ``reason``, which is null for jobs to keep."""
    too_small_reason = when(col("min_employees") < min_employees, "too_small")
    return with_employer_size(jobs, companies).withColumn(
        "reason", coalesce("reason", too_small_reason)
    )


def check_headcounts(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    """Count current employees per employer from profiles and flag counts above its stated size."""
    crawls = profiles.select(
        "id", "crawled_at", col("current_company_id").alias("company_id")
    )
    headcounts = (
        get_latest_per_key(crawls, "id", "crawled_at").groupBy("company_id").count()
    )
    return (
        parse_size_bands(companies)
        .join(headcounts, "company_id", "left")
        .select(
            "company_id",
            "max_employees",
            col("count").alias("n_people"),
            (col("count") > col("max_employees")).alias("over_stated_size"),
        )
        .fillna({"n_people": 0, "over_stated_size": False})
    )
