"""Test text statistics against a Python reference, and robust covariance estimates against NumPy."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose, make_random_texts
from tests.tables import assert_same_rows
from yearmark.llm.quality_rules import evaluate_quality_rules
from yearmark.llm.robust_covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
)


def with_symbols(text):
    return text.replace(" ", " <#> ")


def test_text_statistics_and_base_rules_match_reference(spark, unusual_arrow):
    fragments = [
        "a b c d e ",
        "a ",
        "b\n",
        "\n",
        " \n",
        "é😀 ",
        "#*$%&|<> ",
        *"\r\x0b\x1c\xa0",
    ]
    boundary_text = f"a b c d e {prose(1, 40)} a b c d e"
    rows = [
        *enumerate(
            [
                *make_random_texts(fragments, 300, 25),
                boundary_text,
                boundary_text.replace(" ", "", 6),
            ]
        ),
        *EDGE_CASE_ROWS,
    ]
    results_df = evaluate_quality_rules(make_documents_df(spark, rows))
    expected = []
    for doc_id, text in rows:
        counts = n_words, *_, n_repeat_words = brute_force.text_statistics(text)
        expected.append(
            (doc_id, *counts, n_words < 10 or 100 * n_repeat_words > 20 * n_words)
        )
    actual = results_df.select(*results_df.columns[:6], "base_failed", "kept").collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert not any(row.base_failed and row.kept for row in actual)


def test_documents_are_evaluated_within_language_and_source_cohort(spark, as_if_large):
    cases = {
        # (text transform, language, source, document count, expected cohort, expected kept flag)
        "plain": (str, "en", "web", 220, '["en","web"]', True),
        "junk": (with_symbols, "en", "web", 40, '["en","web"]', False),
        "shouting": (str.upper, "en", "web", 30, '["en","web"]', False),
        "code": (with_symbols, "en", None, 50, '["en",null]', True),
        "rare source": (str, "en", "blog", 3, '["en"]', True),
        "rare junk": (str.upper, None, "en", 2, "[]", False),
    }
    rows, expected = [], []
    for transform, lang, source, count, *outcome in cases.values():
        for doc_id in range(len(rows), len(rows) + count):
            rows.append((doc_id, transform(prose(doc_id, 60 + doc_id)), lang, source))
            expected.append((doc_id, *outcome))
    results_df = evaluate_quality_rules(make_documents_df(spark, rows))
    assert_same_rows(results_df.select("doc_id", "cohort", "kept"), expected)


def test_keeps_documents_when_too_few_for_outlier_detection(spark):
    results_df = evaluate_quality_rules(
        make_documents_df(spark, [(1, with_symbols(prose(1, 30)))])
    )
    assert results_df.select("kept", "distance").collect() == [(True, None)]


def test_empty_input(spark):
    assert evaluate_quality_rules(make_documents_df(spark, [])).isEmpty()


def test_covariance_estimate_is_robust_to_one_third_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 270, 0], [270, 225, 0], [0, 0, 100]])
    inliers = rng.multivariate_normal([50, -20, 0], covariance, 6_000)
    # Multivariate outliers: each individual coordinate is within the inliers' range.
    outliers = rng.normal([80, -45, 0], [6, 6, 10], (3_000, 3))
    points = [*inliers, *outliers, *np.ones((9, 3))]
    columns = {"cohort": ["mixed"] * 9_000 + ["equal"] * 9, "point": points}
    estimates = estimate_robust_covariance(
        spark.createDataFrame(pa.table(columns)), 3, 0.55
    ).collect()
    constant_estimate, mixed_estimate = sorted(estimates)
    assert np.allclose(mixed_estimate.centre, inliers.mean(axis=0), atol=1)
    estimated_covariance = np.linalg.inv(np.reshape(mixed_estimate.precision, (3, 3)))
    assert np.allclose(estimated_covariance, covariance, rtol=0.1, atol=10)
    assert np.allclose(constant_estimate.centre, 1) and np.allclose(
        constant_estimate.precision, np.eye(3).ravel()
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, rel=0.01)
    assert chi_square_quantile(0.9999, 6) == pytest.approx(27.856, rel=0.03)
