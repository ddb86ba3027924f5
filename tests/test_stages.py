"""Tests for the Spark ML stages, the jobs that use them and the backtest, against NumPy fits."""

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector

from tests import brute_force
from tests.tables import assert_same_rows, load, to_records, run_sql, write_tables
from tests.test_regression import make_synthetic_data
from tests.test_training import assert_metrics_match, sort_by_job_key
from yearmark.columns import LABEL, NUMERIC_FEATURES
from yearmark.errors import ModelError
from yearmark.model.held_out import train_on_vectors
from yearmark.model.stages import BalancedRegression, RegressionModel
from yearmark.operators.vectors import Vectorizer
from yearmark.plans import monitoring, portable
from yearmark.plans.candidates_sql import CANDIDATE_FEATURES
from yearmark.plans.careers_sql import JOB_HISTORY
from yearmark.plans.profiles_sql import LATEST_VALID_PROFILES
from yearmark.plans.text_sql import build_vectors_query
from yearmark.plans.vectors_sql import TITLE_VECTORS
from yearmark.sources.outputs import open_output


def assert_minimal_log_loss(margins, features, labels, weights):
    coefficients, intercept = brute_force.fit(features, labels, weights)
    min_loss = brute_force.mean_log_loss(
        features @ coefficients + intercept, labels, weights
    )
    assert brute_force.mean_log_loss(margins, labels, weights) == pytest.approx(
        min_loss, abs=1e-3
    )


def test_trains_on_any_dataframe_with_vector_and_label_columns(spark):
    features, labels = make_synthetic_data(500)
    rejected = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 3.0],
        [1.0, 2.0, np.nan],
        [np.inf] * 3,
        [0.0] * 3,
    ]
    columns = {
        "n": range(507),
        "x": features.tolist() + rejected,
        "y": [*labels, *[1] * 6, None],
    }
    result = train_on_vectors(
        spark.createDataFrame(pa.table(columns)), ["n"], "x", "y", 3
    )
    scores = result.scores.orderBy("n").collect()
    assert [row[3:] for row in scores[500:]] == [("rejected", None, None, None)] * 7

    is_train = np.array([row.split == "train" for row in scores[:500]])
    weights = brute_force.balanced_weights(labels)
    coefficients, intercept = brute_force.fit(
        features[is_train], labels[is_train], weights[is_train]
    )
    assert result.class_weights == pytest.approx(dict(zip(labels, weights)))
    assert np.allclose(
        [row.margin for row in scores[:500]], features @ coefficients + intercept
    )

    vectors_df = result.scores.where("n < 500").select(
        "n", array_to_vector("x").alias("x")
    )
    rescored_df = result.model.transform(vectors_df).select("n", "margin")
    assert_same_rows(rescored_df, [(row.n, row.margin) for row in scores[:500]])


def test_stages_work_in_pipeline_after_save_and_load(spark, tmp_path):
    features, labels = make_synthetic_data(300)
    df = spark.createDataFrame(
        pa.table({**dict(zip("abc", features.T)), "label": labels})
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features")
    Pipeline(
        stages=[Vectorizer(None, [], "abc", "raw"), scaler, BalancedRegression()]
    ).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(df).save(f"{tmp_path}/fitted")
    scores = (
        PipelineModel.load(f"{tmp_path}/fitted").transform(df.drop("label")).collect()
    )
    margins = np.array([row.margin for row in scores])
    assert_minimal_log_loss(
        margins, features, labels, brute_force.balanced_weights(labels)
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([], "both labels"),
        ([([1.0], 1), ([2.0], 1)], "both labels"),
        ([([1.0], 1), ([2.0], 0), ([3.0], 2)], "0 or 1"),
        ([([1.0], 1), ([2.0, 3.0], 0)], "one length"),
        ([([1.0], 1), ([None], 0)], "NaN"),
    ],
)
def test_estimator_rejects_invalid_training_data(spark, rows, message):
    with pytest.raises(ModelError, match=message):
        BalancedRegression().fit(
            spark.createDataFrame(rows, "features array<double>, label int")
        )


def test_trains_on_stored_vector_table(spark, tiny_data, tmp_path):
    scores_df = portable.train_own_vectors(spark, tiny_data, str(tmp_path))
    output = open_output(spark, str(tmp_path))
    test_pdf = scores_df.where("split = 'test'").toPandas()
    assert_metrics_match(
        output.read("metrics").first(),
        test_pdf.margin.to_numpy(),
        test_pdf.target.to_numpy(),
    )
    assert output.read("coefficients").count() == 65
    loaded_model = RegressionModel.load(output.path("model"))
    rescored_df = loaded_model.transform(
        spark.read.parquet(f"{tiny_data}/embeddings.parquet")
    )
    assert_same_rows(
        rescored_df.select("vec_id", "probability"),
        scores_df.select("vec_id", "probability"),
    )


def test_bundle_loaded_from_path_scores_raw_text_and_numeric_columns(
    spark, tiny_data, tmp_path
):
    scores = sort_by_job_key(
        portable.build_model_bundle(spark, tiny_data, str(tmp_path)).toArrow()
    )
    features = np.array(
        sort_by_job_key(run_sql(tiny_data, TITLE_VECTORS))["model_input"].to_pylist()
    )
    labels = scores[LABEL].to_numpy()
    margins = scores["margin"].to_numpy()
    is_train = scores["split"].to_numpy() == "train"
    weights = brute_force.balanced_weights(labels)
    assert_minimal_log_loss(
        margins[is_train], features[is_train], labels[is_train], weights[is_train]
    )

    bundle = PipelineModel.load(open_output(spark, str(tmp_path)).path("bundle"))
    model = bundle.stages[-1].regression
    assert model.features[-3:] == [
        "title_299",
        "avg_past_months",
        "recommendations_count",
    ]
    assert np.allclose(model.margins(features), margins, atol=1e-4)
    schema = "title string, avg_past_months double, recommendations_count int"
    new_df = spark.createDataFrame(
        [("Senior Engineer", 9.0, 1), ("engineer SENIOR", 9.0, 1)], schema
    )
    first, second = bundle.transform(new_df).collect()
    assert first.title == "Senior Engineer" and first.margin == pytest.approx(
        second.margin
    )


def test_backtest_replays_jobs_as_applications(spark, tiny_data, tmp_path):
    job_keys, applications = [], []
    for profile in to_records(run_sql(tiny_data, LATEST_VALID_PROFILES)):
        for pos, job in enumerate(profile["experience"]):
            year_match = re.search("[0-9]{4}", job and job["duration"] or "")
            if year_match and int(year_match[0]) <= profile["crawled_at"].year - 2:
                history = {
                    "candidate_id": len(job_keys),
                    "experience": profile["experience"][pos + 1 :],
                }
                applications.append(profile | job | history)
                job_keys.append((profile["id"], pos, int(year_match[0])))
    table_names = ("profiles", "school_stats", "lemma_forms", "word_vectors")
    tables = {name: load(tiny_data, name) for name in table_names}
    data = write_tables(tmp_path, candidates=applications, **tables)
    scorable_rows = [
        row for row in to_records(run_sql(data, CANDIDATE_FEATURES)) if row["scorable"]
    ]
    scorable_rows.sort(key=lambda row: job_keys[row["candidate_id"]])
    text_vectors = run_sql(
        data,
        build_vectors_query("select unnest([title, subtitle]) as text from candidates"),
    )
    embeddings = {row["text"]: row["text_vector"] for row in to_records(text_vectors)}
    label_by_job = {
        (row["id"], row["pos"]): row[LABEL]
        for row in to_records(run_sql(data, JOB_HISTORY))
    }

    scores = sorted(
        monitoring.backtest_hiring(spark, tiny_data, f"{tmp_path}/out", 2019).collect()
    )
    assert_same_rows(
        [row[:6] for row in scores],
        [
            (
                *key,
                label_by_job[key[:2]],
                row["num_past_experience"],
                row["avg_past_months"],
            )
            for row in scorable_rows
            for key in [job_keys[row["candidate_id"]]]
        ],
    )
    assert all((row.split == "train") == (row.start_year < 2019) for row in scores)

    numeric_features = [
        [row[name] for name in NUMERIC_FEATURES] for row in scorable_rows
    ]
    features = np.hstack(
        [
            [embeddings[r["title"]] + embeddings[r["subtitle"]] for r in scorable_rows],
            numeric_features,
        ]
    )
    labels = np.array([row[LABEL] for row in scores])
    probs = np.clip([row.probability for row in scores], 1e-15, 1 - 1e-15)
    is_train = np.array([row.split == "train" for row in scores])
    margins = np.log(probs / (1 - probs))
    weights = brute_force.balanced_weights(labels[is_train])
    assert_minimal_log_loss(
        margins[is_train], features[is_train], labels[is_train], weights
    )
    output = open_output(spark, f"{tmp_path}/out")
    assert_metrics_match(
        output.read("metrics").first(), margins[~is_train], labels[~is_train]
    )
    years = sorted(row.start_year for row in output.read("yearly_metrics").collect())
    assert years == [2019, 2020, 2021, 2022]
