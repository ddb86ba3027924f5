"""Exact and approximate medians of columns and groups too large for one task.

Spark's built-in ``median`` collects every distinct value of a group in one task. This module counts
the values in a single pass, then locates the median from the cumulative counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct, when

from yearmark.functions.numbers import zero_if_null
from yearmark.scaling.quantiles import estimate_quantiles, aggregate_sketches_and_sums
from yearmark.scaling.running import with_running_totals


def compute_grouped_medians(
    df: DataFrame, group: str, column: str, frequency: Column | int = 1
) -> DataFrame:
    """Return ``n_values`` and the exact ``median`` of ``column`` per ``group``, ignoring nulls in both.

    Each row is weighted by ``frequency``, which must be at least 1.
    """
    non_null_df = df.dropna(subset=[group, column])
    value_counts = non_null_df.groupBy(group, column).agg(
        F.sum(lit(frequency)).alias("count")
    )
    preceding_count = col("values_before")
    cumulative_count = col("values_before") + col("count")
    return (
        with_running_totals(value_counts, [group], column, values="count")
        .filter(
            col("values_in_group").between(2 * preceding_count, 2 * cumulative_count)
        )
        .groupBy(group)
        .agg(F.max("values_in_group").alias("n_values"), avg(column).alias("median"))
    )


def unpivot_features(
    df: DataFrame, columns: Sequence[str], frequency: Column | int = 1
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` and ``value``, with ``frequency`` as the ``repeats`` column."""
    double_columns = [col(name).cast("double") for name in columns]
    weighted_df = df.select(
        lit(frequency).cast("bigint").alias("repeats"), *double_columns
    )
    return weighted_df.unpivot("repeats", list(columns), "feature", "value")


def compute_unpivoted_medians(
    values_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Aggregate ``unpivot_features`` output to ``n_values`` and ``median`` per feature, even if empty."""
    return _reindex_by_features(
        compute_grouped_medians(values_df, "feature", "value", col("repeats")), features
    )


def compute_exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's name (``feature``), ``n_values`` and ``median``, even if it has no values."""
    return compute_unpivoted_medians(unpivot_features(df, columns), columns)


def compute_approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate ``compute_exact_medians`` within a 0.01% rank error, shuffling only sketches."""
    values_df = unpivot_features(df, columns).dropna(subset="value")
    sketches = aggregate_sketches_and_sums(
        values_df, ["feature"], {"sketch": "value"}, {"n_values": "repeats"}
    )
    return _reindex_by_features(
        sketches.withColumn("median", estimate_quantiles("sketch", lit(0.5))), columns
    )


def _reindex_by_features(medians: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per feature, in the order of ``features``."""

    def build_entry(name: str) -> Column:
        stats = F.max(when(col("feature") == name, struct("n_values", "median")))
        n_values = zero_if_null(stats.n_values).alias("n_values")
        median = stats.median.alias("median")
        return struct(lit(name).alias("feature"), n_values, median)

    return medians.agg(array(*map(build_entry, features)).alias("entries")).select(
        inline("entries")
    )
