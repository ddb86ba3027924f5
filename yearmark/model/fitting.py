"""Solvers for unpenalised, class-weighted logistic regression.

There are two solvers. Newton's method needs about six passes over the packed rows, and any number
of models can share them. Spark ML's ``LogisticRegression`` (L-BFGS) needs a hundred or more passes
over a cached copy of the full vectors, but unlike Newton's method it scales to high dimensions.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from yearmark.columns import LABEL
from yearmark.errors import ModelError
from yearmark.model.likelihood import Sums, CandidateModel, compute_likelihood_sums
from yearmark.model.regression import FittedRegression
from yearmark.operators.vectors import FeatureLayout

log = logging.getLogger(__name__)

NEWTON, LBFGS = "newton", "lbfgs"
SINGLE_CLASS_MESSAGE = "fitting needs both labels, 0 and 1, among the train rows"

# With this many features, the Hessian takes 34 MB per model in each task and on the driver.
NEWTON_MAX_FEATURES = 2_060
NEWTON_MAX_STEPS = 60
LBFGS_MAX_STEPS = 300

# A fit has converged when the next step would reduce the mean loss by less than GAIN_TOLERANCE, and
# each gradient component is at most GRADIENT_TOLERANCE times the sum of its per-row magnitudes. The
# second check keeps an extreme outlier, which makes steps tiny for a while, from ending a fit early.
GAIN_TOLERANCE = 1e-9
GRADIENT_TOLERANCE = 1e-3

# Below this mean loss the data is treated as separable: there is no finite optimum, and further
# steps barely improve the fit.
NEGLIGIBLE_LOSS = 1e-6

# A variance below this fraction of the sums it was computed from is rounding error.
ROUNDING_TOLERANCE = 1e-12


class FitSpec(NamedTuple):
    """A model to fit: each row's ``weight`` (null excludes the row) and the ``features`` to use."""

    weight: Column
    features: Sequence[str] | None = None

    def places(self, layout: FeatureLayout) -> list[int]:
        """Return the vector indices of the selected features (all features by default)."""
        selected = set(layout.names if self.features is None else self.features)
        return [index for index, name in enumerate(layout.names) if name in selected]


def fit(
    rows: DataFrame,
    layout: FeatureLayout,
    specs: Sequence[FitSpec],
    solver: str = NEWTON,
) -> list[FittedRegression]:
    """Fit one model per spec by minimising the weighted log loss on the packed features.

    Unused features, and those that are constant over a spec's rows, get a coefficient of 0.
    ``rows`` is scanned once per iteration, so materialise or cache it first.
    """
    models = try_fit(rows, layout, specs, solver)
    if None in models:
        raise ModelError(SINGLE_CLASS_MESSAGE)
    return models


def try_fit(
    rows: DataFrame,
    layout: FeatureLayout,
    specs: Sequence[FitSpec],
    solver: str = NEWTON,
) -> list[FittedRegression | None]:
    """Like ``fit``, but return None for each spec whose rows do not contain both classes."""
    if solver == NEWTON:
        models = _fit_by_newton(rows, layout, specs)
    elif solver == LBFGS:
        models = [_fit_by_lbfgs(rows, layout, spec) for spec in specs]
    else:
        raise ModelError(f"unknown solver {solver}; there are {NEWTON} and {LBFGS}")
    for model in filter(None, models):
        if model.converged:
            log.info(
                "a fit on %d rows converged in %d steps", model.n_rows, model.steps
            )
        else:
            log.warning(
                "a fit on %d rows did not converge in %d steps",
                model.n_rows,
                model.steps,
            )
    return models


def _fit_by_newton(
    rows: DataFrame, layout: FeatureLayout, specs: Sequence[FitSpec]
) -> list[FittedRegression | None]:
    max_features = max(len(spec.places(layout)) for spec in specs)
    if max_features > NEWTON_MAX_FEATURES:
        raise ModelError(
            f"{max_features} features are too many for the solver {NEWTON}, which takes "
            f"{NEWTON_MAX_FEATURES}; choose {LBFGS}"
        )
    optimizers = [_NewtonOptimizer(spec.weight, spec.places(layout)) for spec in specs]
    while active := [optimizer for optimizer in optimizers if not optimizer.finished]:
        for optimizer, sums in zip(
            active,
            compute_likelihood_sums(rows, layout, [opt.trial() for opt in active]),
        ):
            optimizer.advance(sums)
    return [optimizer.result(layout) for optimizer in optimizers]


class _NewtonOptimizer:
    """Minimises one model's loss with Newton's method, starting from zero coefficients."""

    def __init__(self, weight: Column, places: Sequence[int]):
        self.weight, self.places = weight, places
        self.best_terms = self.step = np.zeros(len(places) + 1)
        self.best: Sums | None = None
        self.steps = 0
        self.converged = False

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.best.n_positive < self.best.n_rows

    @property
    def finished(self) -> bool:
        if self.best is None:
            return False
        is_degenerate = (
            not self.has_both_labels
            or self.best.loss < NEGLIGIBLE_LOSS * self.best.weight
        )
        return self.converged or is_degenerate or self.steps == NEWTON_MAX_STEPS

    def trial(self) -> CandidateModel:
        return CandidateModel(self.weight, self.places, self.best_terms + self.step)

    def advance(self, sums: Sums) -> None:
        """Accept the candidate that produced ``sums``, or halve the step if the loss increased."""
        self.steps += 1
        if self.best is not None and not sums.loss <= self.best.loss * (
            1 + ROUNDING_TOLERANCE
        ):
            self.step = self.step / 2
            return
        self.best_terms, self.best, self.step = (
            self.trial().terms,
            sums,
            _newton_step(sums),
        )
        expected_gain = self.step @ sums.net_pull / 2
        is_gradient_small = (
            np.abs(sums.net_pull) <= GRADIENT_TOLERANCE * sums.gross_pull
        )
        self.converged = bool(
            expected_gain < GAIN_TOLERANCE * sums.weight and is_gradient_small.all()
        )

    def result(self, layout: FeatureLayout) -> FittedRegression | None:
        if not self.has_both_labels:
            return None
        *coefficients, intercept = (
            self.trial().terms if self.converged else self.best_terms
        )
        return FittedRegression(
            features=layout.names,
            coefficients=_pad_to_layout(coefficients, self.places, layout),
            intercept=float(intercept),
            n_rows=int(self.best.n_rows),
            n_positive=int(self.best.n_positive),
            converged=self.converged,
            steps=self.steps,
            means=_pad_to_layout(
                self.best.values[:-1] / self.best.n_rows, self.places, layout
            ),
            solver=NEWTON,
        )


def _newton_step(sums: Sums) -> np.ndarray:
    """Return the coefficient update that minimises the quadratic approximation of the loss.

    It is solved for standardised features, so their scale does not matter. Constant features stay
    at 0, and collinear features get the minimum-norm solution.
    """
    if not np.isfinite(sums.curvature).all():
        raise ModelError("the features hold NaN, infinite or far too large values")
    intercept_hessian = sums.curvature[-1, -1]
    step = np.zeros(len(sums.net_pull))
    if intercept_hessian == 0:
        return step
    means = sums.curvature[-1, :-1] / intercept_hessian
    feature_hessian = sums.curvature[:-1, :-1]
    centred_hessian = feature_hessian - intercept_hessian * np.outer(means, means)
    non_constant = np.flatnonzero(
        centred_hessian.diagonal() > ROUNDING_TOLERANCE * feature_hessian.diagonal()
    )
    scale = np.sqrt(centred_hessian.diagonal()[non_constant])

    correlation = centred_hessian[np.ix_(non_constant, non_constant)] / np.outer(
        scale, scale
    )
    neg_gradient = (sums.net_pull[:-1] - means * sums.net_pull[-1])[
        non_constant
    ] / scale
    step[non_constant] = (
        np.linalg.pinv(correlation, ROUNDING_TOLERANCE, hermitian=True)
        @ neg_gradient
        / scale
    )
    step[-1] = sums.net_pull[-1] / intercept_hessian - means @ step[:-1]
    return step


def _fit_by_lbfgs(
    rows: DataFrame, layout: FeatureLayout, spec: FitSpec
) -> FittedRegression | None:
    feature_indices = spec.places(layout)
    features = array_to_vector(
        layout.apply(lambda vectors: vectors[:, feature_indices])
    )
    examples = rows.filter(spec.weight.isNotNull()).select(
        col(LABEL).alias("label"),
        spec.weight.alias("weight"),
        features.alias("features"),
    )
    n_rows, n_positive = examples.agg(count("*"), count_if(col("label") == 1)).first()
    if not 0 < n_positive < n_rows:
        return None
    (means,) = examples.agg(Summarizer.mean(col("features"))).first()
    model = LogisticRegression(weightCol="weight", maxIter=LBFGS_MAX_STEPS).fit(
        examples
    )
    return FittedRegression(
        features=layout.names,
        coefficients=_pad_to_layout(
            model.coefficients.toArray(), feature_indices, layout
        ),
        intercept=model.intercept,
        n_rows=n_rows,
        n_positive=n_positive,
        converged=model.summary.totalIterations < LBFGS_MAX_STEPS,
        steps=model.summary.totalIterations,
        means=_pad_to_layout(means.toArray(), feature_indices, layout),
        solver=LBFGS,
    )


def _pad_to_layout(
    values: Sequence[float], places: Sequence[int], layout: FeatureLayout
) -> list[float]:
    """Return a layout-sized list with ``values`` at the indices in ``places`` and 0 elsewhere."""
    padded = np.zeros(len(layout.names))
    padded[places] = values
    return padded.tolist()
