"""Jobs that parse and check employer sizes and filter out jobs at unreliable employers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from yearmark.columns import JOB_KEY, LABEL
from yearmark.operators import careers, companies
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, read_table, read_tables


def size_bands(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse each employer's latest size string into numeric bounds."""
    return companies.parse_size_bands(read_table(spark, data, "companies"))


def headcount_check(spark: SparkSession, data: InputSource) -> DataFrame:
    """Flag employers whose headcount in the profiles exceeds their stated size."""
    return companies.check_headcounts(
        *read_tables(spark, data, "profiles", "companies")
    )


def screen_by_size(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    min_employees: int = companies.MIN_EMPLOYEES,
) -> DataFrame:
    """Keep the jobs at employers known to have at least ``min_employees``.

    Writes ``jobs/outcome=kept`` and ``jobs/outcome=dropped`` in one pass; dropped rows have a reason.
    """
    profiles, employers = read_tables(spark, data, "profiles", "companies")
    columns = [*JOB_KEY, "company_id", "min_employees", LABEL]
    screened = companies.screen_by_employer_size(
        careers.explode_jobs(profiles, "company_id"), employers, min_employees
    )
    outcome = when(col("reason").isNull(), "kept").otherwise("dropped").alias("outcome")
    with new_version(spark, output) as version:
        jobs = version.write(
            "jobs", screened.select(*columns, "reason", outcome), "outcome"
        )
    return jobs.filter("outcome = 'kept'").select(*columns)
