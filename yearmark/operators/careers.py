"""Flatten nested careers to one row per job, with its duration, label and job history.

Each career is stored in a single row, so values that depend on other jobs are computed before the
arrays are exploded, which avoids a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from yearmark.columns import CRAWL_KEY, JOB_KEY, LABEL
from yearmark.errors import InputError
from yearmark.functions import durations
from yearmark.operators.profiles import filter_valid_profiles
from yearmark.scaling.joins import get_latest_per_key, join_lookup
from yearmark.scaling.reuse import stage
from yearmark.scaling.running import totals_by_window, with_running_totals
from yearmark.scaling.sizing import repartition_for_parallelism

JOB_ARRAY_COLUMNS = ("title", "company_id", LABEL, "job_months")
FLAT_JOB_COLUMNS = ("id", "pos", *JOB_ARRAY_COLUMNS)

# Maximum number of jobs per person to sort in a single task.
CAREER_SKEW_THRESHOLD = 100_000


def job_fields(*names: str) -> list[Column]:
    """Return one array column per named job field. Only these fields are read from disk."""
    return [col(f"experience.{name}").alias(name) for name in names]


def job_labels() -> Column:
    """Return an array with the label of each listed job."""
    return transform("experience.duration", durations.lasted_a_year).alias(LABEL)


def job_durations() -> Column:
    """Return an array with the duration in months of each listed job."""
    return transform("experience.duration_short", durations.total_months).alias(
        "job_months"
    )


def explode_arrays(careers: DataFrame, *array_cols: str) -> DataFrame:
    """Zip and explode the equal-length ``array_cols``, adding the array index as ``pos``."""
    other_cols = [column for column in careers.columns if column not in array_cols]
    exploded = careers.select(
        *other_cols, posexplode_outer(arrays_zip(*array_cols)).alias("pos", "job")
    )
    return exploded.select(*other_cols, "pos", "job.*")


def explode_jobs(profiles: DataFrame, *fields: str) -> DataFrame:
    """Explode valid profiles to one row per job: its key, ``duration``, label and ``fields``."""
    array_cols = ["duration", *fields]
    careers = filter_valid_profiles(profiles).select(
        *CRAWL_KEY, *job_fields(*array_cols)
    )
    return explode_arrays(careers, *array_cols).withColumn(
        LABEL, durations.lasted_a_year(col("duration"))
    )


def job_tenure(profiles: DataFrame, *fields: str) -> DataFrame:
    """Return each job's parsed ``years`` and ``months``, and whether it lasted a year."""
    duration = col("duration")
    return explode_jobs(profiles, *fields).select(
        *JOB_KEY,
        *fields,
        "duration",
        durations.parse_unit_amount(duration, "year").alias("years"),
        durations.parse_unit_amount(duration, "month").alias("months"),
        LABEL,
    )


def career_steps(profiles: DataFrame) -> DataFrame:
    """Return each job with the titles and durations of the jobs listed before it."""
    fields = ("title", "subtitle", "company_id", "duration")
    careers = filter_valid_profiles(profiles).select(
        *CRAWL_KEY,
        *job_fields(*fields),
        col("experience.title").alias("titles"),
        col("experience.duration_short").alias("durations"),
    )
    return explode_arrays(careers, *fields).select(
        *JOB_KEY,
        *fields,
        F.slice("titles", 1, col("pos")).alias("past_titles"),
        F.slice("durations", 1, col("pos")).alias("past_durations"),
    )


def with_past_months(careers: DataFrame) -> DataFrame:
    """Add ``past_months``, the exclusive prefix sums of the ``job_months`` array."""
    return careers.withColumn(
        "past_months", durations.cumulative_months_before(col("job_months"))
    )


def avg_past_months() -> Column:
    """Return the mean duration of the jobs listed before each job, or null for the first."""
    return try_divide("past_months", "pos").alias("avg_past_months")


def past_tenure(profiles: DataFrame) -> DataFrame:
    """Compute the total and mean duration of the jobs listed before each job."""
    careers = with_past_months(
        filter_valid_profiles(profiles).select(*CRAWL_KEY, job_durations())
    )
    return explode_arrays(careers, "past_months").select(
        *JOB_KEY, "past_months", avg_past_months()
    )


def get_latest_careers(profiles: DataFrame, *columns: Column) -> DataFrame:
    """Return each person's latest valid crawl, shuffling only the crawl key and ``columns``."""
    crawls = repartition_for_parallelism(filter_valid_profiles(profiles)).select(
        *CRAWL_KEY, *columns
    )
    return get_latest_per_key(crawls, "id", "crawled_at")


def flat_jobs(profiles: DataFrame) -> DataFrame:
    """Return the jobs from each person's latest valid crawl, keyed by ``id`` and ``pos``."""
    return explode_arrays(_latest_job_arrays(profiles), *JOB_ARRAY_COLUMNS).select(
        *FLAT_JOB_COLUMNS
    )


def _latest_job_arrays(profiles: DataFrame) -> DataFrame:
    array_cols = [*job_fields("title", "company_id"), job_labels(), job_durations()]
    return get_latest_careers(profiles, *array_cols)


def with_earlier_jobs(
    careers: DataFrame, *array_cols: str, newest_first: bool = True
) -> DataFrame:
    """Explode ``job_months`` and ``array_cols``, adding ``n_earlier`` and ``earlier_months``."""
    months = col("job_months")
    pos = col("pos")
    past_months = col("past_months")
    totals = {"n_jobs": size(months), "all_months": durations.sum_months(months)}
    careers_with_totals = with_past_months(careers).withColumns(totals)
    jobs = explode_arrays(careers_with_totals, *array_cols, "job_months", "past_months")
    if not newest_first:
        return jobs.withColumns({"n_earlier": pos, "earlier_months": past_months})
    n_after = col("n_jobs") - 1 - pos
    months_after = col("all_months") - past_months - months
    return jobs.withColumns({"n_earlier": n_after, "earlier_months": months_after})


def job_history(profiles: DataFrame, newest_first: bool = True) -> DataFrame:
    """Return flattened jobs with the count and mean duration of the person's earlier jobs."""
    careers = _latest_job_arrays(profiles)
    jobs = with_earlier_jobs(
        careers, "title", "company_id", LABEL, newest_first=newest_first
    )
    return _select_history_columns(jobs, col("n_earlier"), col("earlier_months"))


def job_history_from_flat(
    jobs: DataFrame,
    newest_first: bool = True,
    ordinary_career: int = CAREER_SKEW_THRESHOLD,
) -> DataFrame:
    """Compute ``job_history`` from flattened jobs. Keys must be unique; ``pos`` may have gaps.

    Key validation also detects skewed IDs, those with more than ``ordinary_career`` jobs. These
    are processed separately, and all other IDs use a single window.
    """
    skewed_ids = _validate_keys_and_find_skewed_ids(jobs, ordinary_career)
    df = jobs.withColumn(
        "_time", -col("pos").cast("bigint") if newest_first else col("pos")
    )
    sum_exprs = {"jobs": lit(1), "months": "job_months"}
    if skewed_ids.isEmpty():
        totals = totals_by_window(df, ["id"], "_time", sum_exprs)
    else:
        non_skewed_jobs, skewed_jobs = (
            join_lookup(df, skewed_ids, "id", how) for how in ("left_anti", "left_semi")
        )
        totals = totals_by_window(
            non_skewed_jobs, ["id"], "_time", sum_exprs
        ).unionByName(with_running_totals(skewed_jobs, ["id"], "_time", **sum_exprs))
    return _select_history_columns(
        totals, col("jobs_before").cast("int"), col("months_before")
    )


def _select_history_columns(
    jobs: DataFrame, n_earlier: Column, earlier_months: Column
) -> DataFrame:
    return jobs.select(
        *FLAT_JOB_COLUMNS,
        n_earlier.alias("n_earlier"),
        try_divide(earlier_months, n_earlier).alias("avg_earlier_months"),
    )


def _validate_keys_and_find_skewed_ids(
    jobs: DataFrame, ordinary_career: int
) -> DataFrame:
    """Return IDs with more than ``ordinary_career`` jobs. Raise on null or duplicate keys."""
    key_violation = when(
        expr("count > 1 or id is null or pos is null"), struct("pos", "count")
    )
    flagged_ids = stage(
        jobs.groupBy("id", "pos")
        .count()
        .groupBy("id")
        .agg(count("*").alias("n_jobs"), F.min(key_violation).alias("fault"))
        .filter(isnotnull("fault") | (col("n_jobs") > ordinary_career))
    )
    if (
        invalid_key := flagged_ids.filter(isnotnull("fault"))
        .select("id", "fault.*")
        .first()
    ):
        raise InputError(
            f"flat jobs need a unique, non-null key, but id {invalid_key.id} with pos {invalid_key.pos} "
            f"has {invalid_key['count']} row(s)"
        )
    return flagged_ids.select("id")


def duration_parse_coverage(profiles: DataFrame) -> DataFrame:
    """Count jobs per duration field and parse result: years, months, both, missing or unreadable."""
    fields = ["duration", "duration_short"]
    text = col("text")
    has_years = durations.has_unit_amount(text, "year")
    has_months = durations.has_unit_amount(text, "month")
    parse_result = (
        when(text.isNull(), "missing")
        .when(has_years, when(has_months, "years_and_months").otherwise("years_only"))
        .otherwise(when(has_months, "months_only").otherwise("unreadable"))
    )
    # Duration strings have low cardinality, so aggregate first to avoid parsing duplicates.
    return (
        explode_arrays(
            filter_valid_profiles(profiles).select(*job_fields(*fields)), *fields
        )
        .groupBy(*fields)
        .count()
        .withColumn("stayed", durations.lasted_a_year(col("duration")) * col("count"))
        .unpivot(["count", "stayed"], fields, "field", "text")
        .groupBy("field", parse_result.alias("kind"))
        .agg(F.sum("count").alias("n_jobs"), F.sum("stayed").alias("n_stayed"))
    )
