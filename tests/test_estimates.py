"""Test that approximate results stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.tables import to_records, run_sql
from yearmark.columns import IMPUTED_FEATURES
from yearmark.model import metrics
from yearmark.plans import evaluation, features, profiling
from yearmark.plans.evaluation_sql import OUTCOMES
from yearmark.plans.features_sql import JOB_FEATURES
from yearmark.scaling.frequent import find_frequent_values


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_monthly_auc(spark, data):
    groups = {}
    for row in to_records(run_sql(data, OUTCOMES)):
        key = (row["model_name"], row["scored_at"].date().replace(day=1))
        groups.setdefault(key, []).append((row["score"], row["stayed"]))
    rows = evaluation.monthly_auc(spark, data).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        scores, labels = np.array(groups[row[:2]]).T
        expected_auc = pytest.approx(brute_force.auc(scores, labels), abs=0.0007)
        assert row[2:] == (labels.sum(), len(labels) - labels.sum(), expected_auc)


@pytest.mark.parametrize(
    "squeeze",
    [lambda s: s, lambda s: 0.5 + s * 1e-12, lambda s: s.round(1), lambda s: s * 0],
    ids=["spread", "clustered", "tied", "constant"],
)
def test_auc_is_accurate_across_score_distributions(spark, squeeze):
    rng = np.random.default_rng(3)
    probabilities = rng.random(30_000)
    scores = squeeze(probabilities)
    labels = (rng.random(30_000) < probabilities**4).astype(int)
    outcomes_df = spark.createDataFrame(pa.table({"score": scores, "stayed": labels}))
    expected_auc = brute_force.auc(scores, labels)
    assert metrics.exact_auc(outcomes_df, []).first().auc == pytest.approx(
        expected_auc, abs=1e-12
    )
    assert metrics.evaluate_classifier(outcomes_df).first().auc == pytest.approx(
        expected_auc, abs=0.0007
    )


def test_approximate_medians(spark, data):
    table = run_sql(data, JOB_FEATURES)
    rows = features.approximate_feature_medians(spark, data).collect()
    assert [row.feature for row in rows] == list(IMPUTED_FEATURES)
    for feature, n_values, median in rows:
        values = table[feature].drop_null().to_numpy()
        assert n_values == len(values) and (median is None) == (n_values == 0)
        if n_values:
            non_median = values[~np.isclose(values, median, rtol=1e-9, atol=0)]
            assert len(non_median) < n_values
            assert (
                max((non_median < median).sum(), (non_median > median).sum())
                <= 0.501 * n_values
            )


def assert_finds_heavy_hitters(rows, exact_counts):
    total = exact_counts.total()
    estimates = {row.title: row.n_estimate for row in rows}
    assert len(estimates) == len(rows) and all(row.n_total == total for row in rows)
    assert {
        title for title, n in exact_counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    for title, estimate in estimates.items():
        assert exact_counts[title] >= 0.004 * total
        assert abs(estimate - exact_counts[title]) <= 0.001 * total


def test_frequent_titles(spark, data):
    exact_counts = Counter(run_sql(data, JOB_FEATURES)["title"].drop_null().to_pylist())
    assert_finds_heavy_hitters(
        profiling.frequent_titles(spark, data).collect(), exact_counts
    )


def test_frequent_titles_when_cardinality_exceeds_sketch_capacity(spark):
    exact_counts = Counter({f"rare {n}": 1 for n in range(110_050)})
    exact_counts.update(
        {f"common {n}": 1_000 for n in range(50)}
        | {f"near {n}": 799 for n in range(50)}
    )
    titles = np.random.default_rng(5).permutation(list(exact_counts.elements()))
    titles_df = spark.createDataFrame(pa.table({"title": titles}))
    frequent_df = find_frequent_values(
        titles_df, "title", profiling.MIN_FREQUENT_FRACTION
    )
    assert_finds_heavy_hitters(frequent_df.collect(), exact_counts)
