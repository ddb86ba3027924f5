"""Profile the feature table for charting: histograms, top job titles and correlations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    row_number,
    sequence,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from yearmark.columns import LABEL, NUMERIC_FEATURES
from yearmark.functions.numbers import zero_if_null, ratio_or_zero

HISTOGRAM_FEATURES = ("avg_past_months", "num_education", "num_past_experience")
BINS = 30
TOP_TITLES = 10


def label_counts() -> list[Column]:
    """Return aggregates counting short jobs as ``n_left`` and retained jobs as ``n_stayed``."""
    label = col(LABEL)
    return [
        count_if(label == 0).alias("n_left"),
        count_if(label == 1).alias("n_stayed"),
    ]


def histograms(
    df: DataFrame, features: Sequence[str] = HISTOGRAM_FEATURES, bins: int = BINS
) -> DataFrame:
    """Count rows per feature and label in equal-width bins between each group's min and max."""
    return _aggregate_bins(
        df, features, ["feature", LABEL], bins, [count("*").alias("n_rows")]
    )


def shared_histograms(
    df: DataFrame, features: Sequence[str] = HISTOGRAM_FEATURES, bins: int = BINS
) -> DataFrame:
    """Compute label counts and stay rate per feature bin, using the same bins for both labels."""
    counts = _aggregate_bins(df, features, ["feature"], bins, label_counts())
    n_rows = col("n_left") + col("n_stayed")
    return counts.withColumn("stay_rate", try_divide("n_stayed", n_rows))


def _aggregate_bins(
    df: DataFrame,
    features: Sequence[str],
    group_keys: list[str],
    bins: int,
    aggs: list[Column],
) -> DataFrame:
    values = (
        df.select(LABEL, *[col(name).cast("double") for name in features])
        .unpivot(LABEL, list(features), "feature", "value")
        .filter(col("value").isNotNull())
    )
    # At most two rows per feature, so safe to broadcast.
    bounds = values.groupBy(*group_keys).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    lo = col("lo")
    span = col("hi") - col("lo")
    bin_index = col("bin")
    offset = ratio_or_zero(bins * (col("value") - lo), span)
    assigned_bin = least(floor(offset), lit(bins - 1))
    bin_counts = (
        values.join(broadcast(bounds), group_keys)
        .groupBy(*group_keys, assigned_bin.cast("int").alias("bin"))
        .agg(*aggs)
    )
    return (
        bounds.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .join(bin_counts, [*group_keys, "bin"], "left")
        .select(
            *group_keys,
            "bin",
            (lo + bin_index * span / bins).alias("bin_low"),
            (lo + (bin_index + 1) * span / bins).alias("bin_high"),
            *[
                zero_if_null(name).alias(name)
                for name in bin_counts.columns[-len(aggs) :]
            ],
        )
    )


def top_titles(jobs: DataFrame, limit: int = TOP_TITLES) -> DataFrame:
    """Return the most common job titles with their label counts, breaking ties by title."""
    sort_order = [desc("n_jobs"), asc("title")]
    return (
        jobs.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(count("*").alias("n_jobs"), *label_counts())
        .orderBy(sort_order)
        .limit(limit)
        .withColumn("title_rank", row_number().over(Window.orderBy(sort_order)))
        .select("title", "title_rank", "n_jobs", "n_left", "n_stayed")
    )


def correlations(
    df: DataFrame, columns: Sequence[str] = (LABEL, *NUMERIC_FEATURES)
) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The result is null if either column is constant on those rows. One triangle of the matrix is
    computed in a single pass and then mirrored.
    """
    column_pairs = list(combinations_with_replacement(columns, 2))
    stack_args = [arg for i, pair in enumerate(column_pairs) for arg in (lit(i), *pair)]
    values = (
        df.select([col(name).cast("double") for name in columns])
        .select(stack(lit(len(column_pairs)), *stack_args).alias("cell", "a", "b"))
        .filter("a is not null and b is not null")
    )
    # Detect constant columns by min and max; floating-point error can make their variance nonzero.
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    upper_triangle = values.groupBy("cell").agg(
        count("*").alias("n_pairs"), when(has_variance, pearson).alias("correlation")
    )

    matrix_cells = [
        struct(
            lit(i).alias("cell"), lit(a).alias("feature_a"), lit(b).alias("feature_b")
        )
        for i, pair in enumerate(column_pairs)
        for a, b in dict.fromkeys([pair, pair[::-1]])
    ]
    correlation = col("correlation")
    is_self_correlation = (
        col("feature_a") == col("feature_b")
    ) & correlation.isNotNull()
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*matrix_cells)))
        .join(upper_triangle, "cell", "left")
        .select(
            "feature_a",
            "feature_b",
            zero_if_null("n_pairs").alias("n_pairs"),
            when(is_self_correlation, 1.0).otherwise(correlation).alias("correlation"),
        )
    )


def build_report(
    histogram_rows: DataFrame, titles: DataFrame, corr_matrix: DataFrame
) -> DataFrame:
    """Union the three chart tables in long format: ``section``, ``item``, ``detail``, ``value``."""

    def build_section(
        name: str, df: DataFrame, item: str, detail: Column, value: str
    ) -> DataFrame:
        selected = df.select(lit(name), item, detail, col(value).cast("double"))
        return selected.toDF("section", "item", "detail", "value")

    by_label = titles.withColumnsRenamed({"n_left": "0", "n_stayed": "1"})
    title_rows = by_label.unpivot("title", ["0", "1"], "label", "n_rows")
    return (
        build_section(
            "histogram",
            histogram_rows,
            "feature",
            concat_ws(":", LABEL, "bin"),
            "n_rows",
        )
        .union(build_section("title", title_rows, "title", col("label"), "n_rows"))
        .union(
            build_section(
                "correlation", corr_matrix, "feature_a", col("feature_b"), "correlation"
            )
        )
    )
