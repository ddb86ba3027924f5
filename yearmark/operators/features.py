"""Build the feature table: one labelled row per job, with imputed and range-validated values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from yearmark.columns import (
    CRAWL_KEY,
    IMPUTED_FEATURES,
    JOB_KEY,
    LABEL,
    NUMERIC_FEATURES,
    SCHOOL_MEANS,
    TEXT_FEATURES,
)
from yearmark.functions.numbers import is_plausible, zero_if_null
from yearmark.functions.text import has_text
from yearmark.operators import careers, schools
from yearmark.operators.profiles import is_valid, school_count, filter_valid_profiles
from yearmark.scaling.joins import find_hot_keys, join_lookup
from yearmark.scaling.medians import (
    unpivot_features,
    compute_exact_medians,
    compute_unpivoted_medians,
)
from yearmark.scaling.reuse import stage
from yearmark.scaling.sizing import is_small, repartition_for_parallelism

FEATURE_COLUMNS = (*JOB_KEY, LABEL, *TEXT_FEATURES, *NUMERIC_FEATURES)

Medians = Mapping[str, float | None]


@dataclass(frozen=True)
class People:
    """The pruned ``nested`` careers and per-person school ``means`` from one profile scan.

    Job rows and medians both derive from these two tables, so job rows are built only once.
    """

    nested: DataFrame
    means: DataFrame
    hot: Sequence[int]
    extra_fields: Sequence[str]

    @classmethod
    def scan(
        cls,
        profiles: DataFrame,
        school_stats: DataFrame,
        extra_fields: Sequence[str] = (),
    ) -> "People":
        """Scan the profiles and detect hot keys for the person and school joins in one pass."""
        nested = stage(_select_career_fields(profiles, extra_fields))
        hot_keys = find_hot_keys(nested, ["id"], col("schools"))
        mentions = nested.select(
            "*", posexplode("schools").alias("place", "university")
        ).select(
            "id", "university", when(col("place") == 0, size(LABEL)).alias("n_jobs")
        )
        means = schools.school_means_by_key(
            mentions, school_stats, ["id"], hot_keys, summed=["n_jobs"]
        )
        return cls(nested, stage(means), hot_keys, extra_fields)

    def job_rows(self) -> DataFrame:
        """Return one feature row per job, as described in ``job_features``."""
        return _build_job_rows(
            join_lookup(self.nested, self.means, "id", hot=self.hot), self.extra_fields
        )

    def medians(self) -> DataFrame:
        """Compute exact medians of the job rows, weighting each person's means by job count."""
        career_columns = [name for name in IMPUTED_FEATURES if name not in SCHOOL_MEANS]
        values = unpivot_features(self.means, SCHOOL_MEANS, col("n_jobs")).union(
            unpivot_features(
                _explode_with_history(
                    self.nested.select("num_education", "past_months")
                ),
                career_columns,
            )
        )
        return compute_unpivoted_medians(values, IMPUTED_FEATURES)


def job_features(
    profiles: DataFrame, school_stats: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Build one row per job with its label, text and numeric features, before imputation.

    School means are computed per person over all valid crawls. ``extra_fields`` lists additional
    job fields to pass through. Small inputs are read twice rather than staged.
    """
    if not is_small(profiles):
        return People.scan(profiles, school_stats, extra_fields).job_rows()
    means = schools.school_means(profiles, school_stats)
    return job_features_from_means(profiles, means, (), extra_fields)


def feature_table(
    profiles: DataFrame, school_stats: DataFrame, extra_fields: Sequence[str] = ()
) -> tuple[DataFrame, Medians]:
    """Return the imputed and validated job features, and the medians used for imputation."""
    if is_small(profiles):
        features = stage(job_features(profiles, school_stats, extra_fields))
        medians = compute_medians(features)
    else:
        people = People.scan(profiles, school_stats, extra_fields)
        features = people.job_rows()
        medians = collect_medians(people.medians())
    return impute_and_validate(features, medians), medians


def job_features_from_means(
    profiles: DataFrame,
    means: DataFrame,
    hot_keys: Sequence[int],
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Like ``job_features``, with precomputed per-person school means and hot ``id`` keys."""
    return _build_job_rows(
        join_lookup(
            _select_career_fields(profiles, extra_fields), means, "id", hot=hot_keys
        ),
        extra_fields,
    )


def career_features(profiles: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Build only the job features that need no school statistics, and therefore no shuffle."""
    return _build_job_rows(_select_career_fields(profiles, extra_fields), extra_fields)


def replace_school_means(
    features: DataFrame, means: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Replace the job rows' school means with ``means``, dropping people who have no match."""
    return join_lookup(
        features.drop(*SCHOOL_MEANS), means, "id", "inner", hot_keys
    ).select(*FEATURE_COLUMNS)


def crawl_features(crawls: DataFrame, school_stats: DataFrame) -> DataFrame:
    """Like ``job_features``, with school means per crawl. Expects deduplicated crawls."""
    means = schools.school_means_by_key(
        schools.explode_schools(crawls, CRAWL_KEY), school_stats, CRAWL_KEY
    )
    return _build_job_rows(
        _select_career_fields(crawls).join(means, list(CRAWL_KEY), "left")
    )


def _select_career_fields(
    profiles: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Select feature inputs from valid profiles, keeping them nested so joins move fewer rows."""
    pruned = repartition_for_parallelism(filter_valid_profiles(profiles)).select(
        *CRAWL_KEY,
        col("education.title").alias("schools"),
        school_count().alias("num_education"),
        zero_if_null("recommendations_count").alias("recommendations_count"),
        *careers.job_fields(*TEXT_FEATURES, *extra_fields),
        careers.job_labels(),
        careers.job_durations(),
    )
    return careers.with_past_months(pruned).drop("job_months")


def _explode_with_history(nested: DataFrame, *array_columns: str) -> DataFrame:
    jobs = careers.explode_arrays(nested, *array_columns, "past_months")
    return jobs.select(
        "*", col("pos").alias("num_past_experience"), careers.avg_past_months()
    )


def _build_job_rows(nested: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    jobs = _explode_with_history(nested, LABEL, *TEXT_FEATURES, *extra_fields)
    return jobs.select(
        *[name for name in FEATURE_COLUMNS if name in jobs.columns], *extra_fields
    )


def collect_medians(medians: DataFrame) -> Medians:
    """Collect a DataFrame with one row per feature into a feature-to-median mapping."""
    return dict(medians.select("feature", "median").collect())


def compute_medians(
    features: DataFrame, columns: Sequence[str] = IMPUTED_FEATURES
) -> Medians:
    """Compute the exact median of each column, or None for a column with no values."""
    return collect_medians(compute_exact_medians(features, columns))


def impute_median(column: str, median: float | None) -> Column:
    """Replace nulls in the column with its median."""
    return coalesce(col(column), lit(median).cast("double"))


def null_if_out_of_range(value: Column) -> Column:
    """Cast the value to a 32-bit float, or return null if it is outside the plausible range."""
    return when(is_plausible(value), value).cast("float")


def impute_and_validate(features: DataFrame, medians: Medians) -> DataFrame:
    """Impute the columns in ``medians``, then null out-of-range values without re-imputing them."""
    return features.withColumns(
        {
            column: null_if_out_of_range(impute_median(column, median))
            for column, median in medians.items()
        }
    )


def has_texts() -> Column:
    """Return whether a row has both a job title and an employer name."""
    return has_text("title") & has_text("subtitle")


def unusable_reason() -> Column:
    """Return the first reason a model cannot use a feature row, or null if the row is usable."""
    text_reasons = [when(~has_text(name), f"blank_{name}") for name in TEXT_FEATURES]
    numeric_reasons = [
        when(col(name).isNull(), f"unusable_{name}") for name in NUMERIC_FEATURES
    ]
    return coalesce(*text_reasons, *numeric_reasons)


def filter_usable_rows(features: DataFrame) -> DataFrame:
    """Return the rows of the feature table that a model can use."""
    return features.filter(unusable_reason().isNull())


def filter_unusable_rows(features: DataFrame) -> DataFrame:
    """Return the rows that a model cannot use, each with its rejection ``reason``."""
    return features.withColumn("reason", unusable_reason()).filter(
        col("reason").isNotNull()
    )


def missing_value_report(features: DataFrame, medians: Medians) -> DataFrame:
    """Count missing values, out-of-range values and nulls after cleaning, per feature and label."""
    entries = [
        struct(
            lit(name).alias("feature"),
            count_if(col(name).isNull()).alias("n_missing"),
            count_if(~is_plausible(col(name))).alias("n_rejected"),
            count_if(null_if_out_of_range(impute_median(name, median)).isNull()).alias(
                "n_null_after"
            ),
        )
        for name, median in medians.items()
    ]
    return (
        features.groupBy(LABEL)
        .agg(count("*").alias("n_rows"), array(*entries).alias("entries"))
        .select(LABEL, "n_rows", inline("entries"))
        .select("feature", LABEL, "n_rows", "n_missing", "n_rejected", "n_null_after")
    )


def funnel(profiles: DataFrame, features: DataFrame) -> DataFrame:
    """Count the rows and people remaining at each stage from raw profiles to training rows."""
    profile_stage = when(is_valid(), 2).otherwise(1)
    job_stage = when(unusable_reason().isNull(), 5).when(has_texts(), 4).otherwise(3)
    return _count_by_stage(
        profiles, profile_stage, {1: "profiles", 2: "valid_profiles"}
    ).unionByName(
        _count_by_stage(
            features, job_stage, {3: "jobs", 4: "jobs_with_text", 5: "training_rows"}
        )
    )


def _count_by_stage(
    df: DataFrame, last_stage: Column, stages: Mapping[int, str]
) -> DataFrame:
    """Count rows and people per stage, given the last stage that each row reaches."""
    per_person = (
        df.select("id", last_stage.alias("depth"))
        .groupBy("id")
        .agg(
            *[
                count_if(col("depth") >= stage_no).alias(name)
                for stage_no, name in stages.items()
            ]
        )
    )
    entries = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(name).alias("stage"),
            zero_if_null(F.sum(name)).alias("n_rows"),
            count_if(col(name) > 0).alias("n_people"),
        )
        for stage_no, name in stages.items()
    ]
    return per_person.agg(array(*entries).alias("entries")).select(inline("entries"))
