"""Build candidate features consistent with training, then score and rank candidates per employer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    row_number,
    size,
    transform,
    try_divide,
    when,
    year,
)

from yearmark.columns import LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from yearmark.functions.dates import utc_day
from yearmark.functions.durations import start_year, sum_months
from yearmark.functions.numbers import zero_if_null
from yearmark.model.regression import FittedRegression
from yearmark.operators import careers, features, schools
from yearmark.operators.profiles import job_count, school_count
from yearmark.operators.vectors import Vectorizer
from yearmark.scaling.reuse import stage

APPLICATION_KEY = ("candidate_id", "received_at", "company_id")
SHORTLIST_SIZE = 5

# A job's one-year outcome is known if it began at least this many calendar years before the crawl.
YEARS_TO_OUTCOME = 2


def build_candidate_features(
    candidates: DataFrame, school_stats: DataFrame, medians: features.Medians
) -> DataFrame:
    """Build one feature row per application, with a ``scorable`` flag and a ``reason`` if false.

    All listed jobs count as past experience. Missing values are imputed with training ``medians``.
    """
    key_cols = ["candidate_id"]
    # Duplicate rows repeat all of a candidate's schools equally, so the means are unaffected.
    school_means = schools.school_means_by_key(
        schools.explode_schools(candidates, key_cols), school_stats, key_cols
    )
    base_features = candidates.select(
        *APPLICATION_KEY,
        *TEXT_FEATURES,
        zero_if_null(job_count()).alias("num_past_experience"),
        zero_if_null(school_count()).alias("num_education"),
        zero_if_null("recommendations_count").alias("recommendations_count"),
        try_divide(sum_months(careers.job_durations()), job_count()).alias(
            "avg_past_months"
        ),
    )
    features_df = base_features.dropDuplicates(key_cols).join(
        school_means, key_cols, "left"
    )
    return (
        features.impute_and_validate(features_df, medians)
        .select(*APPLICATION_KEY, *TEXT_FEATURES, *NUMERIC_FEATURES)
        .withColumn("reason", features.unusable_reason())
        .withColumn("scorable", col("reason").isNull())
    )


def build_historical_applications(
    profiles: DataFrame, school_stats: DataFrame, medians: features.Medians
) -> DataFrame:
    """Build scorable applications from jobs with a known outcome in each person's latest crawl.

    To avoid leakage, job history covers only earlier jobs (those listed after the job), which is
    what the employer could have known at the time.
    """
    latest_careers = stage(
        careers.get_latest_careers(
            profiles,
            col("education.title").alias("schools"),
            zero_if_null("recommendations_count").alias("recommendations_count"),
            *careers.job_fields(*TEXT_FEATURES),
            transform("experience.duration", start_year).alias("start_year"),
            careers.job_labels(),
            careers.job_durations(),
        )
    )
    exploded_schools = latest_careers.select(
        "id", explode("schools").alias("university")
    )
    enriched_careers = latest_careers.join(
        schools.school_means_by_key(exploded_schools, school_stats, ["id"]), "id"
    )
    features_df = (
        careers.with_earlier_jobs(enriched_careers, *TEXT_FEATURES, "start_year", LABEL)
        .filter(col("start_year") <= year(utc_day("crawled_at")) - YEARS_TO_OUTCOME)
        .withColumn("num_education", size("schools"))
        .withColumn("num_past_experience", col("n_earlier"))
        .withColumn("avg_past_months", try_divide("earlier_months", "n_earlier"))
    )
    valid_df = features.filter_usable_rows(
        features.impute_and_validate(features_df, medians)
    )
    return valid_df.select(
        "id", "pos", "start_year", LABEL, *TEXT_FEATURES, *NUMERIC_FEATURES
    )


def score(
    features_df: DataFrame, vectorizer: Vectorizer, model: FittedRegression
) -> DataFrame:
    """Return each application's ``probability`` and ``prediction``, both null if unscorable."""
    # Zero-fill unscorable rows and null out their results afterwards to avoid a second pass.
    packed = vectorizer.pack(features_df.fillna(0, list(NUMERIC_FEATURES)))
    scored = model.score(packed, vectorizer.layout)
    result_cols = [
        when(col("scorable"), col(c)).alias(c) for c in ("probability", "prediction")
    ]
    return scored.select(*APPLICATION_KEY, "scorable", *result_cols, "reason")


def build_shortlist(scores: DataFrame, top_n: int = SHORTLIST_SIZE) -> DataFrame:
    """Return each employer's top candidates by stay probability, breaking ties by lowest ID."""
    applicants = scores.filter(col("scorable") & col("company_id").isNotNull())
    applicant_counts = applicants.groupBy("company_id").agg(
        count("*").alias("n_applicants")
    )
    # Spark applies the rank limit in every task before the shuffle (a partial window group
    # limit), so each task shuffles only its top N rows per employer, even for skewed keys.
    rank_window = Window.partitionBy("company_id").orderBy(
        desc("probability"), "candidate_id"
    )
    return (
        applicants.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(applicant_counts, "company_id")
        .select("company_id", "place", "candidate_id", "probability", "n_applicants")
    )
