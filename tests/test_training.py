"""The training and scoring jobs on the sample tables, against NumPy fits of SQL-built vectors."""

import json
from pathlib import Path

import numpy as np
import pytest

from tests import awkward, brute_force
from tests.tables import (
    assert_same_rows,
    job,
    load,
    make_profile,
    to_records,
    run_sql,
    write_tables,
)
from yearmark.columns import JOB_KEY, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from yearmark.errors import InputError, ModelError
from yearmark.plans import candidates, experiments, scoring, splits, training, vectors
from yearmark.plans.candidates_sql import CANDIDATE_FEATURES
from yearmark.plans.companies_sql import SCREENED_JOBS
from yearmark.plans.features_sql import FEATURE_MEDIANS, FEATURE_TABLE
from yearmark.plans.profiling import profile_report
from yearmark.plans.saved import SavedModel
from yearmark.plans.text_sql import build_vectors_query
from yearmark.plans.vectors_sql import FEATURE_VECTORS
from yearmark.sources.outputs import get_latest_version, open_output
from yearmark.sources.tables import Inputs
from yearmark.streaming.candidates import stream_candidate_scores

INPUT_FEATURES = (*TEXT_FEATURES, *NUMERIC_FEATURES)


def sort_by_job_key(table):
    return table.sort_by([(name, "ascending") for name in JOB_KEY])


def keys(table):
    return [tuple(row.values()) for row in table.select(JOB_KEY).to_pylist()]


def load_saved_regression(spark, output):
    return SavedModel.load(open_output(spark, output)).regression


class TrainingReference:
    """Reference feature vectors in key order, their splits, and converged fits on any subset."""

    def __init__(self, spark, data):
        table = sort_by_job_key(run_sql(data, FEATURE_VECTORS))
        self.keys = keys(table)
        self.features = np.array(table["features"].to_pylist())
        self.labels = table[LABEL].to_numpy()
        self.weights = brute_force.balanced_weights(self.labels)
        row_splits = sort_by_job_key(splits.split_train_test(spark, data).toArrow())[
            "split"
        ].to_numpy()
        self.train = row_splits == "train"
        self.test = row_splits == "test"
        self.coefficients, self.intercept = self.fit(self.train)
        self.margins = self.features @ self.coefficients + self.intercept

    def fit(self, rows, columns=slice(None), weights=None):
        weights = self.weights[rows] if weights is None else weights
        return brute_force.fit(
            self.features[rows][:, columns], self.labels[rows], weights
        )


@pytest.fixture(scope="module")
def truth(spark, tiny_data):
    return TrainingReference(spark, tiny_data)


@pytest.fixture(scope="module")
def trained(spark, tiny_data, tmp_path_factory):
    """Run the end-to-end job and return its output path."""
    output = str(tmp_path_factory.mktemp("trained"))
    training.run_end_to_end(spark, tiny_data, output)
    return output


def assert_metrics_match(row, margins, labels):
    auc, f1, accuracy = brute_force.compute_metrics(
        brute_force.sigmoid(margins), labels
    )
    assert row["auc"] == pytest.approx(auc, abs=0.001)
    assert (row["f1"], row["accuracy"]) == pytest.approx((f1, accuracy))


def test_end_to_end_metrics_match_reference_fit(spark, trained, truth):
    (row,) = open_output(spark, trained).read("metrics").collect()
    margins = truth.margins[truth.test]
    labels = truth.labels[truth.test]
    counts = (
        len(truth.labels),
        truth.labels.sum(),
        207,
        truth.train.sum(),
        truth.test.sum(),
    )
    assert row[:9] == (
        *counts,
        *brute_force.confusion_counts(brute_force.sigmoid(margins), labels),
    )
    assert_metrics_match(row, margins, labels)


def test_end_to_end_writes_tables_and_model(spark, tiny_data, trained, truth):
    run_output = open_output(spark, trained)
    table = run_sql(tiny_data, FEATURE_TABLE)
    assert_same_rows(run_output.read("feature_table"), table)
    assert run_output.read("set_aside").count() == len(table) - len(truth.labels)
    assert run_output.read("test_scores").count() == truth.test.sum()

    model = json.loads(Path(run_output.path("model.json")).read_text())
    expected = to_records(run_sql(tiny_data, FEATURE_MEDIANS))
    medians = {row["feature"]: row["median"] for row in expected}
    assert model["preparation"]["medians"] == pytest.approx(medians)
    assert model["regression"]["features"][-7:] == list(NUMERIC_FEATURES)


def test_model_beats_random_baseline_on_test_set(spark, sample_data):
    row = training.run_end_to_end(spark, sample_data).first()
    assert row.auc > 0.68 and row.f1 > 0.68


def test_end_to_end_supports_spark_ml_solver(spark, tiny_data, truth, tmp_path):
    training.run_end_to_end(
        spark, tiny_data, str(tmp_path), text_columns=(), solver="lbfgs"
    )
    model = load_saved_regression(spark, str(tmp_path))
    features = truth.features[:, -7:]
    coefficients, intercept = truth.fit(truth.train, slice(-7, None))
    expected = features @ coefficients + intercept
    assert features @ model.coefficients + model.intercept == pytest.approx(
        expected, abs=0.01
    )


def test_end_to_end_handles_edge_case_rows(spark, awkward_data, as_if_large):
    row = training.run_end_to_end(spark, awkward_data).first()
    assert (
        row.n_rows
        == row.n_train + row.n_test
        == len(run_sql(awkward_data, FEATURE_VECTORS))
    )
    assert row.tp + row.fp + row.fn + row.tn == row.n_test


def test_empty_test_set_returns_zero_or_null_metrics(spark, awkward_data):
    row = training.run_end_to_end(spark, awkward_data, train_share=1.0).first()
    assert row[4:] == (0, 0, 0, 0, 0, None, 0, None)


def test_single_class_input_fails_without_publishing(spark, tmp_path):
    tables = {
        "profiles": [make_profile(1, [job()] * 9)],
        "school_stats": awkward.SCHOOL_STATS,
    }
    data = write_tables(tmp_path / "in", **tables, **awkward.DICTIONARIES)
    with pytest.raises(ModelError, match="both labels"):
        training.run_end_to_end(spark, data, f"{tmp_path}/out")
    assert get_latest_version(spark, f"{tmp_path}/out") is None


def test_trains_from_saved_vector_table(spark, tiny_data, truth, tmp_path):
    vectors.build_feature_vectors(spark, tiny_data, f"{tmp_path}/vectors")
    paths = {"output": f"{tmp_path}/model", "vectors": f"{tmp_path}/vectors"}
    terms = training.train_model(spark, "unused", **paths).collect()
    text_features = [
        f"{field}_{n}" for field in ("title", "subtitle") for n in range(100)
    ]
    assert [row[:2] for row in terms] == list(
        enumerate([*text_features, *NUMERIC_FEATURES, "intercept"])
    )
    *coefficients, intercept = (row.coefficient for row in terms)
    assert truth.features @ coefficients + intercept == pytest.approx(
        truth.margins, abs=1e-3
    )

    run_output = open_output(spark, f"{tmp_path}/model")
    row_splits = sort_by_job_key(run_output.read("split").toArrow())["split"].to_numpy()
    assert list(row_splits == "train") == list(truth.train)
    assert run_output.read("class_weights").count() == 2
    metrics = run_output.read("metrics").first()
    assert_metrics_match(metrics, truth.margins[truth.test], truth.labels[truth.test])


def test_job_scores_match_reference(spark, tiny_data, truth):
    scores = sort_by_job_key(scoring.score_jobs(spark, tiny_data).toArrow())
    margins = scores["margin"].to_numpy()
    probabilities = scores["probability"].to_numpy()
    assert keys(scores) == truth.keys
    assert list(scores["split"].to_numpy() == "train") == list(truth.train)
    assert margins == pytest.approx(truth.margins, abs=1e-3)
    assert probabilities == pytest.approx(brute_force.sigmoid(margins))
    assert scores["prediction"].to_pylist() == list(probabilities > 0.5)


def test_ranks_numeric_coefficients_by_magnitude(
    spark, tiny_data, trained, truth, tmp_path
):
    ranking_df = scoring.rank_coefficients(spark, tiny_data, trained)
    terms = zip(NUMERIC_FEATURES, truth.coefficients[-7:])
    expected = sorted(terms, key=lambda term: -abs(term[1]))
    assert [row[:2] for row in ranking_df.orderBy("importance_rank").collect()] == [
        (name, pytest.approx(coefficient, rel=1e-3)) for name, coefficient in expected
    ]
    profile_report(spark, "unused", str(tmp_path), features=trained, model=trained)
    assert_same_rows(
        open_output(spark, str(tmp_path)).read("coefficient_rank"), ranking_df
    )


def test_feature_importance_is_mean_absolute_effect(spark, tiny_data, trained, truth):
    coefficients = load_saved_regression(spark, trained).coefficients
    terms = (truth.features - truth.features[truth.train].mean(axis=0)) * coefficients
    abs_effects = np.abs(np.add.reduceat(terms, [0, 100, *range(200, 207)], axis=1))
    top_shares = np.bincount(abs_effects.argmax(axis=1), minlength=9) / len(abs_effects)
    ranks = (-abs_effects.mean(axis=0)).argsort().argsort() + 1
    expected = zip(
        INPUT_FEATURES,
        abs_effects.mean(axis=0).tolist(),
        top_shares.tolist(),
        ranks.tolist(),
    )
    rows = scoring.feature_importance(spark, tiny_data, trained).collect()
    assert [(name, values) for name, *values in sorted(rows)] == [
        (name, pytest.approx(values, rel=1e-4)) for name, *values in sorted(expected)
    ]


def test_numeric_model_converges_to_reference_fit(spark, tiny_data, truth, tmp_path):
    terms = training.fit_numeric_model(spark, tiny_data, str(tmp_path)).collect()
    coefficients, intercept = truth.fit(slice(None), slice(-7, None))
    assert [row.feature for row in terms] == [*NUMERIC_FEATURES, "intercept"]
    assert [row.coefficient for row in terms] == pytest.approx(
        [*coefficients, intercept], rel=1e-6
    )
    assert {row.n_rows for row in terms} == {len(truth.labels)}
    assert load_saved_regression(spark, str(tmp_path)).converged


def test_screened_model_uses_only_jobs_passing_size_filter(spark, tiny_data, truth):
    eligible_keys = set(keys(run_sql(tiny_data, SCREENED_JOBS)))
    eligible_mask = np.array([key in eligible_keys for key in truth.keys])
    weights = brute_force.balanced_weights(truth.labels[eligible_mask])[
        truth.train[eligible_mask]
    ]
    coefficients, intercept = truth.fit(eligible_mask & truth.train, weights=weights)
    test_mask = eligible_mask & truth.test

    row = training.run_screened(spark, tiny_data).first()
    assert row[:3] == (
        eligible_mask.sum(),
        (~eligible_mask).sum(),
        truth.labels[eligible_mask].sum(),
    )
    assert row[3:5] == (len(weights), test_mask.sum())
    assert_metrics_match(
        row,
        truth.features[test_mask] @ coefficients + intercept,
        truth.labels[test_mask],
    )


def test_feature_set_comparison_matches_reference(spark, tiny_data, truth, tmp_path):
    feature_sets = {
        "numbers": slice(200, 207),
        "title": slice(100),
        "texts": slice(200),
        "all": slice(207),
    }
    comparison_df = experiments.compare_feature_sets(spark, tiny_data, str(tmp_path))
    rows = {row.feature_set: row for row in comparison_df.collect()}
    fits = open_output(spark, str(tmp_path)).read_note("fits")
    assert (
        rows.keys() == fits.keys() == feature_sets.keys()
        and fits["numbers"]["converged"]
    )
    for name, columns in feature_sets.items():
        coefficients, intercept = truth.fit(truth.train, columns)
        margins = truth.features[:, columns] @ coefficients + intercept
        loss = brute_force.mean_log_loss(
            margins, truth.labels, truth.weights * truth.train
        )
        counts = (len(coefficients), len(truth.labels), truth.test.sum())
        assert rows[name][1:5] == (*counts, pytest.approx(loss))
        assert_metrics_match(rows[name], margins[truth.test], truth.labels[truth.test])


def test_cross_validation_scores_held_out_profiles(spark, tiny_data, truth, tmp_path):
    scores = sort_by_job_key(
        experiments.cross_validate(spark, tiny_data, str(tmp_path)).toArrow()
    )
    folds = scores["fold"].to_numpy()
    probabilities = scores["probability"].to_numpy()
    assert keys(scores) == truth.keys
    profile_folds = set(zip(scores["id"].to_pylist(), folds))
    assert len(profile_folds) == len(scores["id"].unique())
    fold_shares = np.bincount([fold for _, fold in profile_folds]) / len(profile_folds)
    assert fold_shares == pytest.approx([0.2] * 5, abs=2 / len(profile_folds) ** 0.5)

    run_output = open_output(spark, str(tmp_path))
    assert list(run_output.read_note("fits")) == list("01234")
    metrics = run_output.read("fold_metrics").orderBy("fold").collect()
    for fold in range(5):
        fold_mask = folds == fold
        weights = brute_force.balanced_weights(truth.labels[~fold_mask])
        coefficients, intercept = truth.fit(~fold_mask, weights=weights)
        expected = brute_force.sigmoid(
            truth.features[fold_mask] @ coefficients + intercept
        )
        # Scores are underdetermined for jobs with a word unique to this fold; the rest must match.
        assert np.quantile(np.abs(probabilities[fold_mask] - expected), 0.9) < 1e-4
        expected_metrics = brute_force.compute_metrics(
            probabilities[fold_mask], truth.labels[fold_mask]
        )
        assert metrics[fold][2:] == pytest.approx(expected_metrics, abs=0.001)
    aucs = [row.auc for row in metrics]
    summary = run_output.read("summary").where("metric = 'auc'").first()
    assert summary[1:] == pytest.approx((np.mean(aucs), np.std(aucs, ddof=1)))


def test_candidates_are_scored_like_training_rows(spark, tiny_data, trained, tmp_path):
    candidate_rows = to_records(run_sql(tiny_data, CANDIDATE_FEATURES))
    texts_query = "select unnest([title, subtitle]) as text from candidates"
    text_vectors = run_sql(tiny_data, build_vectors_query(texts_query))
    embeddings = {row["text"]: row["text_vector"] for row in to_records(text_vectors)}
    model = load_saved_regression(spark, trained)

    def predict(row):
        if not row["scorable"]:
            return None, None
        features = (
            embeddings[row["title"]]
            + embeddings[row["subtitle"]]
            + [row[n] for n in NUMERIC_FEATURES]
        )
        probability = float(
            brute_force.sigmoid(np.dot(features, model.coefficients) + model.intercept)
        )
        return probability, int(probability > 0.5)

    assert_same_rows(
        candidates.score_candidates(spark, tiny_data, str(tmp_path), trained),
        [
            (r["candidate_id"], r["company_id"], r["scorable"], *predict(r))
            for r in candidate_rows
        ],
    )


@pytest.fixture
def awkward_applicants(tiny_data, awkward_data):
    """Combine the sample lookup tables with the edge-case candidates and schools."""
    paths = {
        name: f"{awkward_data}/{name}.parquet"
        for name in ("candidates", "school_stats")
    }
    return Inputs(tiny_data, paths)


def test_unscorable_candidates_are_quarantined_with_reason(
    spark, awkward_applicants, trained, tmp_path
):
    scores_df = candidates.score_candidates(
        spark, awkward_applicants, str(tmp_path), trained
    )
    scores = scores_df.collect()
    unscorable_df = open_output(spark, str(tmp_path)).read("unscorable")
    assert dict(unscorable_df.select("candidate_id", "reason").collect()) == {
        10: "blank_title",
        11: "blank_subtitle",
        12: "unusable_mean_graduation_rate",
        13: "unusable_avg_past_months",
    }
    assert sorted(row.candidate_id for row in scores) == list(range(1, 15))
    for row in scores:
        assert (
            row.scorable
            == (row.probability is not None)
            == (row.prediction is not None)
        )


def test_feature_effects_reconstruct_candidate_scores(
    spark, awkward_applicants, trained
):
    model = load_saved_regression(spark, trained)
    base_margin = model.intercept + np.dot(model.means, model.coefficients)
    effects = candidates.explain_candidate_scores(
        spark, awkward_applicants, trained
    ).toPandas()
    probabilities = {}
    for candidate_id, rows in effects.sort_values("effect_rank").groupby(
        "candidate_id"
    ):
        assert sorted(rows.feature) == sorted(INPUT_FEATURES)
        assert list(rows.effect_rank) == list(range(1, 10))
        assert rows.effect.abs().is_monotonic_decreasing
        probabilities[candidate_id] = brute_force.sigmoid(
            base_margin + rows.effect.sum()
        )
    scores_df = candidates.score_candidates(
        spark, awkward_applicants, model=trained
    ).where("scorable")
    assert probabilities == pytest.approx(
        dict(scores_df.select("candidate_id", "probability").collect())
    )


@pytest.mark.parametrize(("texts", "n_features"), [(["subtitle"], 301), ([], 1)])
def test_scoring_reuses_training_feature_config(
    spark, awkward_data, tmp_path, texts, n_features
):
    output = str(tmp_path)
    feature_config = (texts, ["num_education"], "word_vectors_300")
    metrics = training.run_end_to_end(
        spark, awkward_data, output, *feature_config
    ).first()
    assert metrics.n_features == n_features
    scores_df = scoring.score_jobs(spark, awkward_data, model=output).where(
        "split = 'test'"
    )
    assert_same_rows(
        scores_df.drop("split"), open_output(spark, output).read("test_scores")
    )


def test_shortlist_returns_top_five_per_employer(
    spark, awkward_applicants, trained, tmp_path
):
    shortlist_df = candidates.shortlist_candidates(
        spark, awkward_applicants, str(tmp_path), trained
    )
    scores_by_company = {}
    for row in open_output(spark, str(tmp_path)).read("scores").collect():
        if row.scorable and row.company_id is not None:
            scores_by_company.setdefault(row.company_id, []).append(
                (-row.probability, row.candidate_id)
            )
    assert len(scores_by_company["acme"]) == 8
    expected = [
        (company_id, rank, candidate_id, -neg_probability, len(scores))
        for company_id, scores in scores_by_company.items()
        for rank, (neg_probability, candidate_id) in enumerate(sorted(scores)[:5], 1)
    ]
    assert_same_rows(shortlist_df, expected)


@pytest.mark.parametrize(
    "scoring_job",
    [
        candidates.score_candidates,
        candidates.shortlist_candidates,
        candidates.explain_candidate_scores,
        stream_candidate_scores,
    ],
)
def test_empty_candidates_return_no_rows(
    spark, tiny_data, empty_data, trained, scoring_job
):
    data = Inputs(tiny_data, {"candidates": f"{empty_data}/candidates.parquet"})
    assert scoring_job(spark, data, model=trained).collect() == []


def test_cross_validation_returns_no_rows_for_empty_input(spark, empty_data):
    assert experiments.cross_validate(spark, empty_data).collect() == []


def test_model_does_not_depend_on_arrow_settings(
    spark, tiny_data, truth, unusual_arrow
):
    scores = sort_by_job_key(scoring.score_jobs(spark, tiny_data).toArrow())
    assert scores["margin"].to_numpy() == pytest.approx(truth.margins, abs=1e-3)


def test_rejects_incompatible_or_missing_model(
    spark, tiny_data, awkward_data, trained, tmp_path
):
    with pytest.raises(ModelError, match="layout differs"):
        candidates.score_candidates(
            spark, tiny_data, model=trained, vector_set="word_vectors_300"
        )
    with pytest.raises(ModelError, match="other word vectors"):
        candidates.score_candidates(spark, awkward_data, model=trained)
    with pytest.raises(InputError, match="no finished run"):
        candidates.score_candidates(spark, tiny_data, model=str(tmp_path))


def test_candidate_stream_reuses_initial_model(spark, tiny_data, trained, tmp_path):
    applications = load(tiny_data, "candidates")
    data = Inputs(tiny_data, {"candidates": f"{tmp_path}/candidates.parquet"})
    for input_batch, model in (
        (applications[20:], trained),
        (applications[:30], "no such model"),
    ):
        write_tables(tmp_path, candidates=input_batch)
        streamed_df = stream_candidate_scores(spark, data, f"{tmp_path}/out", model)
    batch_df = candidates.score_candidates(spark, tiny_data, model=trained)
    assert_same_rows(streamed_df.drop("received_at"), batch_df.drop("company_id"))
