"""Jobs that flatten career histories and parse job durations."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.operators import careers
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, read_table


def career_steps(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return one row per job, with the titles and durations of the jobs listed before it."""
    return careers.career_steps(read_table(spark, data, "profiles"))


def job_tenure(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse each job's duration string and flag whether the job lasted at least a year."""
    return careers.job_tenure(read_table(spark, data, "profiles"))


def past_tenure(spark: SparkSession, data: InputSource) -> DataFrame:
    """For each job, compute the total and mean duration of the jobs listed before it."""
    return careers.past_tenure(read_table(spark, data, "profiles"))


def duration_readability(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report how many durations cannot be parsed and are silently treated as short jobs."""
    return careers.duration_parse_coverage(read_table(spark, data, "profiles"))


def build_job_history(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    newest_first: bool = True,
) -> DataFrame:
    """Write ``flat_jobs``: one row per job in each person's latest profile, with prior tenure.

    ``newest_first`` gives the sort order of the job arrays, which determines which jobs are earlier.
    """
    history = careers.job_history(read_table(spark, data, "profiles"), newest_first)
    with new_version(spark, output) as version:
        return version.write("flat_jobs", history)


def job_history_from_flat(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    newest_first: bool = True,
) -> DataFrame:
    """Compute prior tenure from the ``flat_jobs`` input table. Fails on duplicate keys."""
    flat_jobs = read_table(spark, data, "flat_jobs")
    with new_version(spark, output) as version:
        return version.write(
            "flat_jobs", careers.job_history_from_flat(flat_jobs, newest_first)
        )
