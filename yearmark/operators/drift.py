"""Measure feature drift between new data and the training data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    lit,
    ln,
    map_from_arrays,
    sequence,
    size,
    when,
)

from yearmark.functions.numbers import zero_if_null
from yearmark.scaling.reuse import stage
from yearmark.scaling.running import with_running_totals

BINS = 10
# Added to every bin count so that the logarithm is defined for empty bins.
SMOOTHING = 0.5


def population_stability_index(
    df: DataFrame, period_col: str, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the population stability index (PSI) per period and feature over training deciles.

    Also returns ``n_rows``, ``mean``, ``training_mean`` and ``n_bins``. Both inputs are
    pre-aggregated to value counts, so only distinct values are binned.
    """
    train_counts = stage(_value_counts(train_df, [], features))
    bin_edges = _deciles(train_counts, features)
    expected = _aggregate_bins(train_counts, [], bin_edges).toDF(
        "feature", "n_training", "training_mean", "expected"
    )
    n_bins = size(_feature_bin_edges(bin_edges)) + 1

    def compute_psi_term(bin_index: Column) -> Column:
        actual_share, expected_share = (
            (zero_if_null(col(bins_col)[bin_index]) + SMOOTHING)
            / (zero_if_null(total_col) + SMOOTHING * n_bins)
            for bins_col, total_col in (("bins", "n_rows"), ("expected", "n_training"))
        )
        return (actual_share - expected_share) * ln(actual_share / expected_share)

    psi = aggregate(
        sequence(lit(0), n_bins - 1), lit(0.0), lambda acc, i: acc + compute_psi_term(i)
    )
    return (
        _aggregate_bins(
            _value_counts(df, [period_col], features), [period_col], bin_edges
        )
        .join(expected, "feature", "left")
        .withColumns({"n_bins": n_bins, "stability_index": psi})
        .select(
            period_col,
            "feature",
            "n_rows",
            "mean",
            "training_mean",
            "n_bins",
            "stability_index",
        )
    )


def _value_counts(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str]
) -> DataFrame:
    numeric_df = df.select(
        *group_cols, *(col(name).cast("double") for name in features)
    )
    unpivoted = numeric_df.unpivot(list(group_cols), list(features), "feature", "value")
    return unpivoted.groupBy(*group_cols, "feature", "value").count()


def _deciles(counts: DataFrame, features: Sequence[str]) -> Mapping[str, list[float]]:
    """Return up to nine distinct decile boundaries for each feature."""

    def to_decile_index(count_expr: str) -> Column:
        return expr(f"least({BINS} * ({count_expr}) div rows_in_group, {BINS - 1})")

    cumulative = with_running_totals(counts, ["feature"], "value", rows="count")
    edge_rows = cumulative.filter(
        to_decile_index("rows_before + count") > to_decile_index("rows_before")
    ).collect()
    return {
        name: sorted(row.value for row in edge_rows if row.feature == name)
        for name in features
    }


def _feature_bin_edges(bin_edges: Mapping[str, list[float]]) -> Column:
    edge_arrays = array(
        *(lit(edges).cast("array<double>") for edges in bin_edges.values())
    )
    return map_from_arrays(lit(list(bin_edges)), edge_arrays)[col("feature")]


def _aggregate_bins(
    counts: DataFrame, group_cols: Sequence[str], bin_edges: Mapping[str, list[float]]
) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and per-bin row counts (``bins``) per group and feature."""
    value, count = col("value"), col("count")
    bin_index = size(F.filter(_feature_bin_edges(bin_edges), lambda edge: edge < value))
    bin_counts = [F.sum(when(col("bin") == i, count)) for i in range(BINS)]
    return (
        counts.withColumn("bin", bin_index)
        .groupBy(*group_cols, "feature")
        .agg(
            F.sum(count).alias("n_rows"),
            (F.sum(value * count) / F.sum(count)).alias("mean"),
            array(*bin_counts).alias("bins"),
        )
    )
