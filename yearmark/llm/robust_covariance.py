"""Minimum covariance determinant (MCD) estimation for any number of cohorts of any size.

Implements the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): re-estimate the
mean and covariance from the fraction of points nearest to the previous estimate, until the
determinant stops decreasing. A cluster of outliers can cause a local minimum, so the first steps
run from several initial estimates and only the one with the smallest determinant continues. A
final reweighting step refits the estimate on all inliers.

Each step is one pass over the points. Spark aggregates their moments into narrow distance bins,
and the next estimate is computed from a few hundred bins per cohort. No cohort is sorted, sampled
or collected into a single task.

Each covariance is regularised by adding the identity, so it stays invertible when most points
coincide. Features should be scaled so that a difference of 1 is within normal variation.
"""

import logging
import math
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    log2,
    percentile,
    struct,
)

from yearmark.functions.matrices import as_matrix
from yearmark.functions.numbers import constant_array
from yearmark.scaling.joins import get_latest_per_key, join_lookup
from yearmark.scaling.reuse import stage

log = logging.getLogger(__name__)

ESTIMATES_SCHEMA = """cohort string, start long, centre array<double>, precision array<double>,
    log_det double, converged boolean"""

DISTANCE_BINS_PER_DOUBLING = 16
LOG_DET_TOLERANCE = 0.01
TRIAL_STEPS, MAX_STEPS = 2, 30
INLIER_FRACTION = 0.975


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile, using the Wilson-Hilferty approximation."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` given ``centre`` and ``precision``."""
    terms = (
        f"{1 + (i != j)} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return expr(" + ".join(terms))


def estimate_robust_covariance(
    points_df: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Estimate the ``centre`` and inverse covariance (``precision``) of ``point`` per ``cohort``.

    The fit uses the most concentrated ``support`` fraction, so the rest may be arbitrary outliers.
    """

    def run_c_step(current_df: DataFrame) -> DataFrame:
        return _estimate_from_moments(
            _aggregate_moments_by_bin(points_df, current_df, dimensions),
            support,
            support,
        )

    estimates_df = stage(_initial_estimates(points_df, dimensions))
    for _ in range(TRIAL_STEPS):
        estimates_df = stage(run_c_step(estimates_df))
    best_df = get_latest_per_key(
        estimates_df.withColumn("gain", -col("log_det")), "cohort", "gain", "start"
    )
    estimates_df = stage(best_df.drop("gain"))
    for _ in range(MAX_STEPS):
        unconverged_df = estimates_df.filter("not converged")
        if unconverged_df.isEmpty():
            break
        estimates_df = stage(
            estimates_df.filter("converged").union(run_c_step(unconverged_df))
        )
    else:
        log.warning(
            "some cohorts may not have converged in %d concentration steps", MAX_STEPS
        )

    max_inlier_bin = _distance_bin(
        lit(chi_square_quantile(INLIER_FRACTION, dimensions))
    )
    inliers_df = _aggregate_moments_by_bin(points_df, estimates_df, dimensions).filter(
        col("ring") <= max_inlier_bin
    )
    return stage(
        _estimate_from_moments(inliers_df, 1.0, INLIER_FRACTION).select(
            "cohort", "centre", "precision"
        )
    )


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _initial_estimates(points_df: DataFrame, dimensions: int) -> DataFrame:
    """Build a spherical start at the medians and single-axis starts at each feature's p10 and p90."""
    # Rounding limits the number of distinct values that an exact percentile has to store.
    deciles = [
        percentile(F.round(col("point")[i], 1), [0.1, 0.5, 0.9])
        for i in range(dimensions)
    ]
    p10, median, p90 = (expr(f"transform(deciles, own -> own[{n}])") for n in range(3))
    axes = np.eye(dimensions)
    initial_params = [
        (median, axes),
        *((decile, np.diag(axis)) for axis in axes for decile in (p10, p90)),
    ]
    starts = [
        struct(lit(start_id), centre, constant_array(precision.ravel()))
        for start_id, (centre, precision) in enumerate(initial_params)
    ]
    return (
        points_df.groupBy("cohort")
        .agg(array(*deciles).alias("deciles"))
        .select("cohort", inline(array(*starts)).alias("start", "centre", "precision"))
        .withColumn("log_det", lit(math.inf))
    )


def _distance_bin(distance: Column) -> Column:
    return floor(
        DISTANCE_BINS_PER_DOUBLING * log2(distance + 1 / DISTANCE_BINS_PER_DOUBLING)
    )


def _aggregate_moments_by_bin(
    points_df: DataFrame, estimates_df: DataFrame, dimensions: int
) -> DataFrame:
    """Aggregate the count, feature sums and pairwise product sums per cohort and distance bin."""
    factors = ["1D", *(f"point[{i}]" for i in range(dimensions))]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    return (
        join_lookup(points_df, estimates_df, "cohort", "inner")
        .groupBy(
            "cohort",
            "start",
            "log_det",
            _distance_bin(squared_mahalanobis_distance(dimensions)).alias("ring"),
        )
        .agg(expr(f"array({sums})").alias("moments"))
    )


def _estimate_from_moments(
    moments_df: DataFrame, support: float, coverage: float
) -> DataFrame:
    """Fit the nearest ``support`` fraction, correcting for a Gaussian truncated to ``coverage``."""

    def fit_cohort(bins: pa.Table) -> pa.Table:
        cohort, start_id, prev_log_det = (
            bins[name][0].as_py() for name in ("cohort", "start", "log_det")
        )
        moments = as_matrix(bins.sort_by("ring")["moments"].combine_chunks())
        counts = moments[:, 0]
        dimensions = math.isqrt(2 * moments.shape[1]) - 1
        weights = ((support * counts.sum() - counts.cumsum()) / counts + 1).clip(0, 1)
        means = np.zeros((dimensions + 1, dimensions + 1))
        upper = np.triu_indices_from(means)
        means[upper] = means.T[upper] = weights @ moments / (weights @ counts)

        centre = means[0, 1:]
        cutoff = chi_square_quantile(coverage, dimensions) / (dimensions + 2)
        consistency_factor = coverage / _wilson_hilferty_distribution(
            dimensions + 2
        ).cdf(math.cbrt(cutoff))
        covariance = consistency_factor * (
            means[1:, 1:] - np.outer(centre, centre)
        ) + np.eye(dimensions)
        log_det = np.linalg.slogdet(covariance).logabsdet
        return pa.table(
            {
                "cohort": [cohort],
                "start": [start_id],
                "centre": [centre],
                "precision": [np.linalg.inv(covariance).ravel()],
                "log_det": [log_det],
                "converged": [log_det > prev_log_det - LOG_DET_TOLERANCE],
            }
        )

    return moments_df.groupBy("cohort", "start").applyInArrow(
        fit_cohort, ESTIMATES_SCHEMA
    )
