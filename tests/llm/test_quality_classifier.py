"""Test the quality classifier's held-out accuracy, and its update against published FTRL-Proximal."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    prose,
)
from tests.tables import assert_same_rows
from yearmark.llm import quality_classifier
from yearmark.llm.ngram_features import hash_ngrams
from yearmark.llm.quality_classifier import (
    FtrlConfig,
    QualityModel,
    drop_low_quality,
    train_classifier,
)


def make_document_text(doc_id):
    """Generate text whose class depends only on word order; odd ids are high quality."""
    class_bigram = "north south" if doc_id % 2 else "south north"
    return " ".join(
        f"{prose(100 * doc_id + n, 4, 60)} {class_bigram}" for n in range(12)
    )


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
LABELS = [(doc_id, doc_id % 2) for doc_id in range(300)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    return train_classifier(make_documents_df(spark, ROWS), labels(spark, LABELS))


def test_classifies_unseen_documents_by_bigrams(spark, model, unusual_arrow):
    filtered_df = drop_low_quality(make_documents_df(spark, ROWS[300:]), model, 0.5)
    assert_same_rows(collect_ids_and_texts(filtered_df), ROWS[301::2])


def test_sharded_training_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "EXAMPLES_PER_SHARD", 100)
    edge_case_labels = [
        (None, 1),
        (5, None),
        (6, 7),
        (7, 1),
        (901, 0),
        (901, 1),
        (906, 1),
        (909, 1),
        (999, 0),
    ]
    first_model, second_model = (
        train_classifier(
            make_documents_df(spark, rows).repartition(n_partitions),
            labels(spark, LABELS + edge_case_labels),
        )
        for rows, n_partitions in (
            (ROWS + EDGE_CASE_ROWS, 1),
            (EDGE_CASE_ROWS[::-1] + ROWS[::-1], 5),
        )
    )
    assert np.allclose(first_model.weights, second_model.weights)
    filtered_df = drop_low_quality(
        make_documents_df(spark, ROWS[300:]), first_model, 0.5
    )
    assert_same_rows(collect_ids_and_texts(filtered_df), ROWS[301::2])


def test_scores_are_stable_across_batching_and_model_reload(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = QualityModel.load(spark, f"{tmp_path}/model")
    scores = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .coalesce(1)
        .select("text", model.score("text"))
        .collect()
    )
    repartitioned_scores = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .repartition(9)
        .select("text", loaded_model.score("text"))
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and dict(scores) == dict(
        repartitioned_scores
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]


@pytest.mark.parametrize(("rows", "labelled"), [(ROWS, []), ([], LABELS)])
def test_scores_default_to_half_without_training_examples(spark, rows, labelled):
    model = train_classifier(
        make_documents_df(spark, rows), labels(spark, labelled), FtrlConfig(passes=1)
    )
    assert make_documents_df(spark, rows).select(model.score("text")).collect() == [
        (0.5,)
    ] * len(rows)


def test_max_examples_limits_training_sample(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"word{doc_id}") for doc_id in range(100, 300)]
    )
    labels_df = labels(spark, LABELS[100:])
    model = train_classifier(
        docs_df, labels_df, FtrlConfig(passes=1, l1=0), max_examples=10
    )
    # Each word yields two n-grams; all documents share two shape n-grams and the intercept.
    assert np.count_nonzero(model.weights) == 2 * 10 + 3


def test_update_matches_ftrl_proximal():
    ftrl = FtrlConfig(bits=6, learning_rate=0.5, l1=0.05, l2=0.3)
    targets = np.array([0, 1] * 10)
    features = hash_ngrams(pa.array([text for _, text in ROWS[:20]]), ftrl.bits)
    z, n = [0.0] * 64, [0.0] * 64
    for start, stop, target in zip(features.bounds, features.bounds[1:], targets):
        x = dict(zip(features.indices[start:stop], features.values[start:stop]))
        w = {
            i: -(z[i] - math.copysign(0.05, z[i])) / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
            for i in x
            if abs(z[i]) > 0.05
        }
        probability = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in w)))
        for i in x:
            gradient = (probability - target) * x[i]
            z[i] += gradient - (
                (n[i] + gradient**2) ** 0.5 - n[i] ** 0.5
            ) / 0.5 * w.get(i, 0)
            n[i] += gradient**2
    state = np.zeros((2, 64))
    ftrl.learn(state, features, targets)
    assert np.allclose(state, [z, n])
