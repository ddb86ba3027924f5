"""Tests for model fitting and scoring on small synthetic datasets, including edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests import brute_force
from yearmark.columns import LABEL
from yearmark.errors import ModelError
from yearmark.model import fitting, regression
from yearmark.model.experiments import out_of_fold_scores
from yearmark.model.fitting import FitSpec
from yearmark.operators.vectors import FeatureLayout, pack_array


def make_synthetic_data(n_rows=2_000):
    """Generate three features on very different scales and labels sampled from a known model."""
    rng = np.random.default_rng(7)
    features = rng.normal(size=(n_rows, 3)) * [1e-4, 30, 1e4] + [0, 40, 25_000]
    margins = features @ [5e3, 0.02, -5e-5] + 1
    return features, (rng.random(n_rows) < brute_force.sigmoid(margins)).astype(int)


def make_layout(n_features):
    return FeatureLayout([f"x{n}" for n in range(n_features)])


def make_examples_df(spark, features, labels, **columns):
    df = spark.createDataFrame(
        pa.table({"values": features.tolist(), LABEL: labels, **columns})
    )
    return df.select(*columns, LABEL, pack_array("values"))


def fit(spark, features, labels, use=None, solver=fitting.NEWTON):
    df = make_examples_df(spark, features, labels)
    weight = regression.class_weight(
        regression.weights_by_label(regression.class_weights(df))
    )
    (model,) = fitting.fit(
        df, make_layout(features.shape[1]), [FitSpec(weight, use)], solver
    )
    return model


def assert_minimises_loss(model, features, labels):
    weights = brute_force.balanced_weights(labels)
    coefficients, intercept = brute_force.fit(features, labels, weights)
    assert model.converged
    assert model.coefficients == pytest.approx(coefficients, rel=1e-5)
    assert model.intercept == pytest.approx(intercept, abs=1e-5)


def test_coefficients_use_original_feature_scale(spark):
    features, labels = make_synthetic_data()
    model = fit(spark, features, labels)
    assert_minimises_loss(model, features, labels)
    assert model.coefficients == pytest.approx([5e3, 0.02, -5e-5], rel=0.3)
    assert (model.n_rows, model.n_positive) == (len(labels), labels.sum())


@pytest.mark.parametrize("outlier", [1e5, 9e6, 1e12])
@pytest.mark.parametrize("label", [0, 1])
def test_outlier_does_not_cause_premature_convergence(spark, outlier, label):
    features, labels = make_synthetic_data()
    features[0, 1], labels[0] = outlier, label
    weights = brute_force.balanced_weights(labels)
    model = fit(spark, features, labels)
    # A correctly classified outlier (label 1) adds no loss, so exclude it from the reference fit.
    start = label
    coefficients, intercept = brute_force.fit(
        features[start:], labels[start:], weights[start:]
    )
    assert model.converged
    assert model.coefficients == pytest.approx(coefficients, rel=1e-4)
    assert model.intercept == pytest.approx(intercept, abs=1e-4)


def test_constant_and_unused_features_have_zero_coefficients(spark):
    features, labels = make_synthetic_data()
    padded = np.column_stack(
        [features, np.full(len(labels), 0.1), np.zeros(len(labels))]
    )
    model = fit(spark, padded, labels, use=["x1", "x2", "x3", "x4"])
    assert [model.coefficients[n] for n in (0, 3, 4)] == [0, 0, 0]
    assert_minimises_loss(model, padded * [0, 1, 1, 1, 1], labels)


def test_fits_intercept_only_when_all_features_are_constant(spark):
    df = make_examples_df(spark, np.ones((4, 2)), np.array([1, 1, 1, 0]))
    (model,) = fitting.fit(df, make_layout(2), [FitSpec(lit(1.0))])
    assert (model.coefficients, model.intercept) == ([0, 0], pytest.approx(np.log(3)))


def test_collinear_features_do_not_change_margins(spark):
    features, labels = make_synthetic_data()
    collinear = np.column_stack([features, features[:, 1], features @ [1e4, -2, 0]])
    model = fit(spark, collinear, labels)
    baseline = fit(spark, features, labels)
    margins = features @ baseline.coefficients + baseline.intercept
    assert collinear @ model.coefficients + model.intercept == pytest.approx(
        margins, abs=1e-4
    )


@pytest.mark.parametrize("shape", [(200, 3), (12, 40)])
def test_separable_data_gives_finite_coefficients_and_near_zero_loss(spark, shape):
    features = np.random.default_rng(1).normal(size=shape)
    labels = (features[:, 0] > features[:, 1]).astype(int)
    model = fit(spark, features, labels)
    margins = features @ model.coefficients + model.intercept
    assert np.isfinite(margins).all()
    assert (
        brute_force.mean_log_loss(margins, labels, brute_force.balanced_weights(labels))
        < 1e-3
    )


@pytest.mark.parametrize("solver", [fitting.NEWTON, fitting.LBFGS])
@pytest.mark.parametrize("condition", [f"{LABEL} = 1", "false"])
def test_fit_requires_both_classes(spark, condition, solver):
    df = make_examples_df(spark, *make_synthetic_data(20)).filter(condition)
    with pytest.raises(ModelError, match="both labels"):
        fitting.fit(df, make_layout(3), [FitSpec(lit(0.5))], solver)


def test_fit_rejects_nan_features(spark):
    features, labels = make_synthetic_data(20)
    features[3, 0] = np.nan
    with pytest.raises(ModelError, match="NaN"):
        fit(spark, features, labels)


def test_newton_and_lbfgs_converge_to_same_model(spark):
    newton, lbfgs = (
        fit(spark, *make_synthetic_data(), ["x0", "x2"], s) for s in ("newton", "lbfgs")
    )
    assert newton.converged and lbfgs.converged
    for attr in ("coefficients", "intercept", "means", "n_rows", "n_positive"):
        assert getattr(lbfgs, attr) == pytest.approx(getattr(newton, attr), rel=1e-3)


def test_models_fitted_together_are_independent(spark):
    features, labels = make_synthetic_data()
    weights = brute_force.balanced_weights(labels)
    mask = np.arange(len(labels)) < 700
    df = make_examples_df(spark, features, labels, weight=weights, early=mask)
    specs = [FitSpec(col("weight"), ["x1"]), FitSpec(when(col("early"), col("weight")))]
    single_feature_model, row_subset_model = fitting.fit(df, make_layout(3), specs)
    for model, expected in (
        (single_feature_model, brute_force.fit(features * [0, 1, 0], labels, weights)),
        (
            row_subset_model,
            brute_force.fit(features[mask], labels[mask], weights[mask]),
        ),
    ):
        assert [*model.coefficients, model.intercept] == pytest.approx(
            np.hstack(expected), 1e-5
        )
    assert row_subset_model.means == pytest.approx(features[mask].mean(axis=0))


def test_identical_feature_vectors_get_identical_scores(spark):
    vector, coefficients = np.random.default_rng(2).normal(size=(2, 207))
    model = regression.FittedRegression(
        make_layout(207).names, coefficients.tolist(), 0.1, 0, 0, True, 0
    )
    df = make_examples_df(spark, np.tile(vector, (203, 1)), np.zeros(203, int))
    assert model.score(df, make_layout(207)).distinct().count() == 1


def test_probability_and_prediction_are_derived_from_margin(spark):
    model = regression.FittedRegression(["x0", "x1"], [2.0, -1.0], 0.5, 0, 0, True, 0)
    features = np.array([[0, 0.5], [1, 0], [-1e6, 0], [1e6, 0]])
    df = make_examples_df(spark, features, np.zeros(4, int))
    scores = model.score(df, make_layout(2)).drop(LABEL).collect()
    assert [tuple(row) for row in scores] == [
        (0, 0.5, 0),
        (2.5, pytest.approx(0.9241418), 1),
        (-1_999_999.5, 0, 0),
        (2_000_000.5, 1, 1),
    ]


def test_score_rejects_mismatched_feature_order(spark):
    model = regression.FittedRegression(
        ["x1", "x0", "x2"], [1.0] * 3, 0.0, 0, 0, True, 0
    )
    with pytest.raises(ModelError, match="layout differs"):
        model.score(make_examples_df(spark, *make_synthetic_data(5)), make_layout(3))


def test_ranking_breaks_ties_by_name(spark):
    terms = {"c": 0.0, "b": 2.0, "a": -2.0, "other": 9.0}
    model = regression.FittedRegression(
        list(terms), list(terms.values()), 9.0, 0, 0, True, 0
    )
    assert regression.rank_coefficients(
        model.terms(spark), ["a", "b", "c"]
    ).collect() == [
        ("a", -2, 2, "not_positive", 1),
        ("b", 2, 2, "positive", 2),
        ("c", 0, 0, "not_positive", 3),
    ]


def test_fold_containing_entire_class_gets_null_scores(spark):
    features, labels = make_synthetic_data(300)
    folds = np.where(labels == 0, 0, np.arange(len(labels)) % 3)
    df = make_examples_df(spark, features, labels, fold=folds)
    scores = out_of_fold_scores(df, make_layout(3), 3).rows.collect()
    assert len(scores) == len(labels)
    assert all((row.probability is None) == (row.fold == 0) for row in scores)


def test_requested_solver_is_used_regardless_of_feature_count(spark, monkeypatch):
    monkeypatch.setattr(fitting, "NEWTON_MAX_FEATURES", 2)
    df = make_examples_df(spark, *make_synthetic_data(300))
    layout = make_layout(3)
    weight = lit(1.0)
    with pytest.raises(
        ModelError, match="3 features are too many for the solver newton"
    ):
        fitting.fit(df, layout, [FitSpec(weight)])
    assert (
        fitting.fit(df, layout, [FitSpec(weight, ["x0", "x2"])])[0].solver == "newton"
    )
    assert fitting.fit(df, layout, [FitSpec(weight)], "lbfgs")[0].solver == "lbfgs"


def test_fit_reports_non_convergence_at_max_steps(spark, monkeypatch, caplog):
    monkeypatch.setattr(fitting, "NEWTON_MAX_STEPS", 2)
    df = make_examples_df(spark, *make_synthetic_data(300), fold=np.arange(300) % 2)
    expected_status = {"solver": "newton", "converged": False, "steps": 2}
    assert out_of_fold_scores(df, make_layout(3), 2).fits == {
        0: expected_status,
        1: expected_status,
    }
    assert caplog.text.count("did not converge in 2 steps") == 2
