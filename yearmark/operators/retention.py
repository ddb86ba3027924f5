"""Observed retention by employer, employer size, school, feature value and month of tenure."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    explode,
    floor,
    ln,
    size,
    when,
)

from yearmark.columns import LABEL
from yearmark.functions import durations
from yearmark.functions.numbers import clamp
from yearmark.operators import careers, companies, schools
from yearmark.scaling.medians import compute_grouped_medians
from yearmark.scaling.reuse import stage
from yearmark.scaling.running import with_running_totals

# Band width for each feature whose effect on retention is checked directly.
BAND_WIDTHS = {
    "recommendations_count": 1.0,
    "mean_graduation_rate": 0.1,
    "mean_avg_cost_after_aid": 10_000.0,
}
TOP_BAND = 10

# Keeps boundary values in the upper band despite floating-point error (0.3 / 0.1 is just under 3).
BAND_EDGE_TOLERANCE = 1e-9

# Upper bound, in months, on the tenure of an ended job listed as "less than a year".
LAST_SHORT_MONTH = 11


def _n_jobs() -> Column:
    return count("*").alias("n_jobs")


def _n_stayed() -> Column:
    return F.sum(LABEL).alias("n_stayed")


def _stay_rate() -> Column:
    return avg(LABEL).alias("stay_rate")


def by_company_size(profiles: DataFrame, employers: DataFrame) -> DataFrame:
    """Compute retention and unparseable duration counts per size band or missing-band reason."""
    n_no_duration = count_if((col("years") == 0) & (col("months") == 0)).alias(
        "n_no_length"
    )
    jobs = careers.job_tenure(profiles, "company_id")
    per_employer = jobs.groupBy("company_id").agg(_n_jobs(), n_no_duration, _n_stayed())
    size_class = coalesce("reason", col("min_employees").cast("string"))
    return (
        companies.with_employer_size(per_employer, employers)
        .withColumn("n_companies", col("company_id").isNotNull().cast("int"))
        .groupBy(size_class.alias("size_class"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_jobs", "n_companies", "n_no_length", "n_stayed")
            ]
        )
        .withColumn("stay_rate", col("n_stayed") / col("n_jobs"))
    )


def by_employer(flat_jobs: DataFrame, employers: DataFrame) -> DataFrame:
    """Compute retention and the exact median of known tenures per employer in ``flat_jobs``."""
    jobs = flat_jobs.filter(col("company_id").isNotNull())
    medians = compute_grouped_medians(
        jobs.filter("job_months > 0"), "company_id", "job_months"
    )
    return (
        jobs.groupBy("company_id")
        .agg(_n_jobs(), count_distinct("id").alias("n_people"), _stay_rate())
        .join(
            medians.withColumnRenamed("median", "median_months"), "company_id", "left"
        )
        .join(companies.parse_size_bands(employers), "company_id", "left")
        .select(
            "company_id",
            "company_name",
            "n_jobs",
            "n_people",
            "stay_rate",
            "median_months",
        )
    )


def by_school(profiles: DataFrame, school_stats: DataFrame) -> DataFrame:
    """Compute alumni retention for each school in ``school_stats``, joined to its statistics."""
    people = careers.get_latest_careers(
        profiles,
        careers.job_labels(),
        array_distinct("education.title").alias("universities"),
    )
    return (
        people.select(explode("universities").alias("university"), LABEL)
        .groupBy("university")
        .agg(
            count("*").alias("n_people"),
            F.sum(size(LABEL)).alias("n_jobs"),
            F.sum(size(array_remove(LABEL, 0))).alias("n_stayed"),
        )
        .withColumn("stay_rate", col("n_stayed") / col("n_jobs"))
        .join(schools.aggregate_by_school(school_stats), "university")
    )


def by_feature_band(job_features: DataFrame) -> DataFrame:
    """Compute retention per band of recommendation count, school graduation rate and cost."""
    scaled_features = [
        (col(name) / width).alias(name) for name, width in BAND_WIDTHS.items()
    ]
    band = floor(clamp(col("value") + BAND_EDGE_TOLERANCE, 0, TOP_BAND)).cast("int")
    return (
        job_features.select(LABEL, *scaled_features)
        .unpivot(LABEL, list(BAND_WIDTHS), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", band.alias("band"))
        .agg(_n_jobs(), _n_stayed(), _stay_rate())
    )


def survival_curve(profiles: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier estimate of job ``survival`` beyond each observed tenure.

    The label can mark an ongoing job as short. Here ongoing jobs are right-censored: at risk for
    their observed tenure, but never ended. An ended job of "less than a year" ends in month 11.
    Uses each person's latest career; ``n_left_out`` counts jobs excluded for unknown tenure.
    """
    duration = col("duration")
    n_ended = col("n_ended")
    n_at_risk = col("n_at_risk")
    reported_months = durations.total_months(duration)
    is_ongoing = durations.is_ongoing(duration)
    ended_early = (
        (reported_months == 0) & durations.is_under_a_year(duration) & ~is_ongoing
    )
    tenure_counts = stage(
        careers.get_latest_careers(profiles, *careers.job_fields("duration"))
        .select(explode("duration").alias("duration"))
        .groupBy(
            when(ended_early, LAST_SHORT_MONTH)
            .otherwise(reported_months)
            .alias("months")
        )
        .agg(
            _n_jobs(),
            count_if(~is_ongoing).alias("n_ended"),
            count_if(is_ongoing).alias("n_ongoing"),
        )
    )
    n_unknown = when(col("months") == 0, col("n_jobs"))
    risk_table = (
        with_running_totals(
            tenure_counts, [], "months", jobs="n_jobs", unknown=n_unknown
        )
        .filter(col("months") > 0)
        .withColumn("n_at_risk", col("jobs_in_group") - col("jobs_before"))
    )
    # Only the last factor can be zero, and its logarithm is never needed.
    survival_factor = 1 - n_ended / n_at_risk
    return with_running_totals(
        risk_table, [], "months", logs=ln(survival_factor)
    ).select(
        "months",
        "n_at_risk",
        "n_ended",
        "n_ongoing",
        (exp("logs_before") * survival_factor).alias("survival"),
        col("unknown_in_group").alias("n_left_out"),
    )
