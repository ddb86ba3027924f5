"""Average school statistics per person and report on school name match coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from yearmark.columns import SCHOOL_STAT_COLUMNS, SCHOOL_MEANS
from yearmark.functions.numbers import finite_or_null, zero_if_null
from yearmark.functions.text import has_text, normalise_name
from yearmark.operators.profiles import filter_valid_profiles
from yearmark.scaling.joins import join_lookup


def explode_schools(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``education`` into one row per element, with the school name as ``university``."""
    return df.select(*keys, explode("education.title").alias("university"))


def school_mentions(profiles: DataFrame) -> DataFrame:
    """Return one (``id``, ``university``) row per school listed in a valid profile."""
    return explode_schools(filter_valid_profiles(profiles), ["id"])


def school_means_by_key(
    mentions: DataFrame,
    school_stats: DataFrame,
    keys: Sequence[str],
    hot_keys: Sequence[int] | None = None,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_matches`` and the mean of each school statistic's finite values, per key.

    Duplicate school rows each count towards the mean. They are pre-aggregated to avoid fan-out
    from a many-to-many join. Columns of ``mentions`` named in ``summed`` are also summed per key.
    """
    totals = (
        _filter_named_schools(school_stats)
        .groupBy("university")
        .agg(
            count("*").alias("n_stored"),
            *[
                F.sum(finite_or_null(col(stat))).alias(f"sum_{stat}")
                for stat in SCHOOL_STAT_COLUMNS
            ],
            *[
                count(finite_or_null(col(stat))).alias(f"n_{stat}")
                for stat in SCHOOL_STAT_COLUMNS
            ],
        )
    )
    means = [
        try_divide(F.sum(f"sum_{stat}"), F.sum(f"n_{stat}")).alias(f"mean_{stat}")
        for stat in SCHOOL_STAT_COLUMNS
    ]
    sums = [F.sum(name).alias(name) for name in summed]
    return (
        join_lookup(mentions, totals, "university", hot=hot_keys)
        .groupBy(*keys)
        .agg(zero_if_null(F.sum("n_stored")).alias("n_matches"), *means, *sums)
        .select(*keys, "n_matches", *SCHOOL_MEANS, *summed)
    )


def school_means(profiles: DataFrame, school_stats: DataFrame) -> DataFrame:
    """Compute each person's mean school statistics across all their valid crawls."""
    return school_means_by_key(school_mentions(profiles), school_stats, ["id"])


def get_affected_mentions(
    mentions: DataFrame, new_schools: DataFrame, hot_keys: Sequence[int]
) -> DataFrame:
    """Return all mentions by people who list any of ``new_schools``, adding ``n_new_schools``."""
    alumni = (
        join_lookup(
            mentions,
            new_schools.select("university"),
            "university",
            "left_semi",
            hot_keys,
        )
        .groupBy("id")
        .agg(count_distinct("university").alias("n_new_schools"))
    )
    return join_lookup(mentions, alumni, "id", "inner", hot_keys)


def compare_means(
    old_means: DataFrame, new_means: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two sets of school means on ``keys``, with columns prefixed ``old_`` and ``new_``."""

    def with_prefix(means: DataFrame, prefix: str) -> DataFrame:
        renamed_columns = [
            col(name).alias(name.replace("mean", prefix)) for name in SCHOOL_MEANS
        ]
        return means.select(*keys, *renamed_columns)

    return with_prefix(old_means, "old").join(with_prefix(new_means, "new"), list(keys))


def aggregate_by_school(school_stats: DataFrame) -> DataFrame:
    """Average the finite values of each statistic per school, excluding null school names."""
    means = [avg(finite_or_null(col(stat))).alias(stat) for stat in SCHOOL_STAT_COLUMNS]
    return _filter_named_schools(school_stats).groupBy("university").agg(*means)


def duplicate_school_report(school_stats: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the rows, distinct versions and affected people for each duplicated school."""
    version = struct(*[finite_or_null(col(stat)) for stat in SCHOOL_STAT_COLUMNS])
    duplicates = (
        _filter_named_schools(school_stats)
        .groupBy("university")
        .agg(count("*").alias("n_rows"), count_distinct(version).alias("n_versions"))
        .filter("n_rows > 1")
    )
    alumni_counts = (
        school_mentions(profiles)
        .groupBy("university")
        .agg(count_distinct("id").alias("n_people"))
    )
    return duplicates.join(alumni_counts, "university", "left").fillna(0, ["n_people"])


def match_coverage(profiles: DataFrame, school_stats: DataFrame) -> DataFrame:
    """Count mentions matched to statistics, and those unmatched due to spelling or missing data."""
    has_stats = coalesce(*SCHOOL_STAT_COLUMNS).isNotNull().alias("has_figures")
    exact_lookup = aggregate_by_school(school_stats).select("university", has_stats)
    normalised_lookup = school_stats.select(
        normalise_name("university").alias("loose_name")
    ).distinct()

    joined = join_lookup(school_mentions(profiles), exact_lookup, "university")
    joined = join_lookup(
        joined.withColumn("loose_name", normalise_name("university")),
        normalised_lookup.withColumn("is_near", lit(True)),
        "loose_name",
    )
    outcomes = joined.groupBy(_match_outcome().alias("outcome")).agg(
        count("*").alias("n_mentions"),
        count_distinct("university").alias("n_titles"),
        count_distinct("id").alias("n_people"),
    )
    # The unpartitioned window is safe: there is one row per outcome, five at most.
    total_mentions = F.sum("n_mentions").over(Window.partitionBy())
    return outcomes.withColumn("share", col("n_mentions") / total_mentions)


def _match_outcome() -> Column:
    return (
        when(~has_text("university"), "no_name")
        .when(col("has_figures"), "with_figures")
        .when(~col("has_figures"), "without_figures")
        .when(col("is_near"), "near_match")
        .otherwise("unmatched")
    )


def _filter_named_schools(school_stats: DataFrame) -> DataFrame:
    return school_stats.filter(col("university").isNotNull())
