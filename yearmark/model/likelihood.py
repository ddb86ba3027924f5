"""Compute the weighted log loss, gradient and Hessian for given coefficients in a single pass.

All three are sums over rows. Each task aggregates its partition with a few matrix products per
batch, and a grouped sum merges the partial results. The size of the collected result depends only
on the number of features. Several models share a pass, so the rows are read and unpacked only once.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from yearmark.columns import LABEL
from yearmark.functions.matrices import as_matrix
from yearmark.functions.numbers import zero_if_null
from yearmark.operators.vectors import PACKED_COLUMN, FeatureLayout

# Sized so that a block of feature vectors fits in the CPU cache.
BLOCK_ROWS = 512


class CandidateModel(NamedTuple):
    """A model to evaluate.

    ``terms`` holds the coefficients for the feature indices in ``places``, then the intercept.
    Rows with a null ``weight`` are excluded.
    """

    weight: Column
    places: Sequence[int]
    terms: np.ndarray


class Sums(NamedTuple):
    """One model's aggregates from a pass. Arrays have one entry, or row and column, per term."""

    n_rows: float
    n_positive: float
    weight: float
    loss: float
    values: np.ndarray
    net_pull: np.ndarray
    gross_pull: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        coefficients: np.ndarray,
    ) -> "Sums":
        """Compute the sums for a block of rows.

        ``net_pull`` is the negative gradient of the loss, ``gross_pull`` is the sum of the absolute
        per-row gradients, and ``curvature`` is the Hessian.
        """
        signs = 2.0 * labels - 1
        losses = np.logaddexp(0, -signs * (features @ coefficients))
        weighted_errors = weights * -np.expm1(-losses)
        scaled = features * np.sqrt(weighted_errors * np.exp(-losses))[:, None]
        totals = (
            len(labels),
            labels.sum(),
            weights.sum(),
            weights @ losses,
            features.sum(axis=0),
        )
        return cls(
            *totals,
            (signs * weighted_errors) @ features,
            weighted_errors @ np.abs(features),
            scaled.T @ scaled
        )

    @classmethod
    def zero(cls, n_terms: int) -> "Sums":
        """Return the all-zero sums of an empty input."""
        return cls(
            0, 0, 0.0, 0.0, *np.zeros((3, n_terms)), np.zeros((n_terms, n_terms))
        )

    def plus(self, other: "Sums") -> "Sums":
        """Merge two partial sums by adding them field by field."""
        return Sums(*map(np.add, self, other))

    def flatten(self) -> np.ndarray:
        """Flatten to a 1-D array, keeping only the lower triangle of the symmetric Hessian."""
        return np.hstack(
            [*self[:-1], self.curvature[np.tri(len(self.values), dtype=bool)]]
        )

    @classmethod
    def unflatten(cls, flat_sums: np.ndarray, n_terms: int) -> "Sums":
        """Rebuild the sums from the output of ``flatten``."""
        scalars, per_term, triangle = np.split(flat_sums, [4, 4 + 3 * n_terms])
        hessian = np.empty((n_terms, n_terms))
        lower_mask = np.tri(n_terms, dtype=bool)
        hessian[lower_mask] = hessian.T[lower_mask] = triangle
        return cls(*scalars, *per_term.reshape(3, n_terms), hessian)


def compute_likelihood_sums(
    df: DataFrame, layout: FeatureLayout, candidates: Sequence[CandidateModel]
) -> list[Sums]:
    """Compute each candidate model's sums over labelled rows with packed features."""
    # The intercept is the coefficient of an appended feature that is always 1.
    models = [
        ([*candidate.places, len(layout.names)], candidate.terms)
        for candidate in candidates
    ]
    sizes = [len(Sums.zero(len(coefficients)).flatten()) for _, coefficients in models]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [Sums.zero(len(coefficients)) for _, coefficients in models]
        for features, labels, weights in _iter_blocks(batches, layout):
            for index, (feature_indices, coefficients) in enumerate(models):
                row_mask = weights[:, index] > 0
                selected = (
                    features
                    if len(feature_indices) == features.shape[1]
                    else features[:, feature_indices]
                )
                block_sums = Sums.of(
                    selected[row_mask],
                    labels[row_mask],
                    weights[row_mask, index],
                    coefficients,
                )
                totals[index] = totals[index].plus(block_sums)
        partial_sums = np.hstack([total.flatten() for total in totals])
        yield pa.record_batch(
            {"slot": np.arange(len(partial_sums), dtype=np.int32), "part": partial_sums}
        )

    aggregated = (
        df.select(
            col(PACKED_COLUMN).withField("one", lit(1.0)).alias("with_intercept"),
            LABEL,
            array(*[zero_if_null(candidate.weight) for candidate in candidates]).alias(
                "weights"
            ),
        )
        .mapInArrow(aggregate_partition, "slot int, part double")
        .groupBy("slot")
        .agg(F.sum("part").alias("total"))
        .toArrow()
    )
    flat_sums = np.zeros(sum(sizes))
    flat_sums[aggregated["slot"].to_numpy()] = aggregated["total"].to_numpy()
    candidate_sums = np.split(flat_sums, np.cumsum(sizes)[:-1])
    return [
        Sums.unflatten(sums, len(candidate.terms))
        for sums, candidate in zip(candidate_sums, candidates)
    ]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], layout: FeatureLayout
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's feature vectors, labels and weights in blocks of up to ``BLOCK_ROWS``."""
    for batch in batches:
        packed, labels, weights = batch.columns
        for row_slice, features in layout.pieces(packed):
            columns = (
                features,
                labels[row_slice].to_numpy(),
                as_matrix(weights[row_slice]),
            )
            for start in range(0, len(features), BLOCK_ROWS):
                yield [column[start : start + BLOCK_ROWS] for column in columns]
