"""Test the disk and memory footprint of the Spark jobs that process vectors."""

import tracemalloc
from contextlib import suppress
from itertools import groupby
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors

from tests import awkward
from tests.plans import max_partition_share, get_query_plan
from tests.tables import (
    assert_same_rows,
    make_df,
    job,
    make_profile,
    run_sql,
    write_tables,
)
from tests.test_regression import assert_minimises_loss, make_synthetic_data
from yearmark.folders import SHARED_FOLDER_SETTING
from yearmark.functions.matrices import as_compact, as_lists, from_compact
from yearmark.model import likelihood
from yearmark.model.stages import BalancedRegression
from yearmark.operators.embeddings import TextEmbedder
from yearmark.operators.vectors import CHUNK_ROWS, FeatureLayout, Vectorizer
from yearmark.plans import portable, training, vectors
from yearmark.plans.features_sql import TRAINING_ROWS
from yearmark.plans.vectors_sql import FEATURE_VECTORS, TITLE_VECTORS
from yearmark.sources.outputs import Version, open_output

N_PEOPLE, JOBS_EACH = 1_000, 4
N_JOBS = N_PEOPLE * JOBS_EACH


@pytest.fixture(scope="module")
def scattered_data(tmp_path_factory):
    """Write synthetic profiles with 300 job titles and 300 employers in random order."""
    rng = np.random.default_rng(5)
    words = [f"word{n}" for n in range(300)]

    def make_random_job():
        duration = f"{rng.integers(2, 12)} {rng.choice(['months', 'years'])}"
        return job(duration, *rng.choice(words, 2).tolist())

    return write_tables(
        tmp_path_factory.mktemp("scattered"),
        profiles=[
            make_profile(n, [make_random_job() for _ in range(JOBS_EACH)])
            for n in range(N_PEOPLE)
        ],
        school_stats=awkward.SCHOOL_STATS,
        lemma_forms=[("words", "word0")],
        word_vectors=[(word, rng.normal(size=100).tolist()) for word in words],
        word_vectors_300=[(word, rng.normal(size=300).tolist()) for word in words],
    )


def bytes_per_job(folder):
    return sum(file.stat().st_size for file in Path(folder).rglob("part-*")) / N_JOBS


def count_remaining_bytes(files):
    total = 0
    for file in files:
        with suppress(FileNotFoundError):
            total += file.stat().st_size
    return total


def count_runs(values):
    return sum(1 for _ in groupby(values))


@pytest.fixture
def staged_bytes_per_job(spark):
    """Return a function that measures shared folder growth during the test, in bytes per job."""
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    baseline = bytes_per_job(shared_dir)
    return lambda: bytes_per_job(shared_dir) - baseline


def test_stored_feature_vectors_are_small_and_complete(spark, scattered_data, tmp_path):
    vectors_df = vectors.build_feature_vectors(spark, scattered_data, str(tmp_path))
    assert vectors_df.count() == N_JOBS and bytes_per_job(tmp_path) < 400
    assert_same_rows(vectors_df, run_sql(scattered_data, FEATURE_VECTORS))


def test_cluster_by_text_spreads_skewed_key_across_partitions(spark, as_if_large):
    jobs_df = spark.range(8_000).selectExpr(
        "id", "0 as crawled_at", "0 as pos", "'clerk' as title"
    )
    assert max_partition_share(vectors.cluster_by_text(jobs_df, ["title"])) < 0.4


def test_title_vectors_stay_small_when_written_by_caller(
    spark, scattered_data, tmp_path
):
    vectors_df = vectors.build_title_vectors(spark, scattered_data, f"{tmp_path}/own")
    vectors_df.write.option("parquet.enable.dictionary", False).parquet(
        f"{tmp_path}/copy"
    )
    assert (
        bytes_per_job(f"{tmp_path}/own") < 200
        and bytes_per_job(f"{tmp_path}/copy") < 500
    )
    assert_same_rows(vectors_df, run_sql(scattered_data, TITLE_VECTORS))


def test_stored_title_vectors_are_complete_and_use_four_bytes_per_value(
    spark, awkward_data, tmp_path
):
    vectors_df = vectors.build_title_vectors(spark, awkward_data, str(tmp_path))
    output = open_output(spark, str(tmp_path))
    stored_df = output.read("vectors")
    assert {len(row.model_input.bytes) for row in stored_df.collect()} == {4 * 302}
    assert_same_rows(
        stored_df.drop("model_input"), run_sql(awkward_data, TRAINING_ROWS)
    )
    assert output.read("set_aside").columns == [*stored_df.columns[:-1], "reason"]
    assert_same_rows(vectors_df, run_sql(awkward_data, TITLE_VECTORS))


def test_vectorization_eagerly_cleans_up_staging_tables_and_shuffle_files(
    spark, scattered_data, tmp_path, as_if_large, monkeypatch
):
    shared_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    block_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for folder in block_dirs
            for file in Path(folder).rglob("shuffle_*.data")
        }

    initial_tables = set(shared_dir.iterdir())
    initial_shuffle_files = list_shuffle_files()
    staged_table_counts = {}
    original_write = Version.write

    def count_and_write(version, name, df):
        staged_table_counts[name] = len(set(shared_dir.iterdir()) - initial_tables)
        return original_write(version, name, df)

    monkeypatch.setattr(Version, "write", count_and_write)
    vectors_df = vectors.build_title_vectors(spark, scattered_data, str(tmp_path))
    assert (
        staged_table_counts["vectors"] == 1
        and set(shared_dir.iterdir()) == initial_tables
    )
    assert_same_rows(vectors_df, run_sql(scattered_data, TITLE_VECTORS))
    assert (
        count_remaining_bytes(list_shuffle_files() - initial_shuffle_files)
        < 10 * N_JOBS
    )


def test_titles_with_identical_vectors_are_stored_contiguously(spark, tmp_path):
    # Synthetic data: 400 distinct titles, each an out-of-vocabulary word plus one of four roles.
    roles = ["Head clerk", "nurse", "CLERKS  head", "Nurses"]
    data_dir = write_tables(
        tmp_path,
        profiles=[
            make_profile(
                n, [job("2 years", f"team{n}x{k} {roles[k]}") for k in range(4)]
            )
            for n in range(100)
        ],
        school_stats=awkward.SCHOOL_STATS,
        lemma_forms=[("clerks", "clerk"), ("nurses", "nurse")],
        word_vectors_300=[
            ("clerk", [1.0] * 300),
            ("nurse", [4.0] * 300),
            ("head", [8.0] * 300),
        ],
    )
    vectors_df = vectors.build_title_vectors(spark, data_dir)
    assert count_runs(row.model_input[0] for row in vectors_df.collect()) == 2
    assert_same_rows(vectors_df, run_sql(data_dir, TITLE_VECTORS))


def test_sorted_rows_from_single_file_are_not_repartitioned(spark, tmp_path):
    columns = (
        "xxhash64(id) as id",
        "0 as crawled_at",
        "0 as pos",
        "string(id % 3) as title",
    )
    spark.range(100_000, numPartitions=1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/jobs"
    )
    lemmas_df = make_df(spark, "lemma_forms", [("one", "1")])
    word_vectors_df = make_df(
        spark, "word_vectors", [(str(n), [float(n)]) for n in range(3)]
    )
    vectorizer = Vectorizer(TextEmbedder(lemmas_df, word_vectors_df), ["title"], [])
    jobs_df = vectors.cluster_by_text(spark.read.parquet(f"{tmp_path}/jobs"), ["title"])
    titles = vectorizer.pack(jobs_df, spread=False).toArrow()["title"].to_pylist()
    assert len(titles) == 100_000 and count_runs(titles) == 3


def test_vector_keys_without_broadcast_ignore_case_whitespace_and_word_order(spark):
    lemmas_df = make_df(spark, "lemma_forms", [("clerks", "clerk")])
    word_vectors_df = make_df(spark, "word_vectors", [("clerk", [1.0])])
    key = TextEmbedder(lemmas_df, word_vectors_df, max_broadcast_bytes=0).vector_key(
        "title"
    )
    texts = ["Head clerk", " CLERK  head", "clerk", "", None]
    titles_df = spark.createDataFrame(zip(texts), ["title"])
    head_clerk, reordered, clerk, empty, null = (
        value for (value,) in titles_df.select(key).collect()
    )
    assert (
        head_clerk == reordered
        and empty == null
        and len({head_clerk, clerk, empty}) == 3
    )


def test_bundle_limits_staged_bytes_and_vectorizes_and_scores_in_one_udf_pass(
    spark, scattered_data, tmp_path, staged_bytes_per_job, as_if_large
):
    assert (
        portable.build_model_bundle(spark, scattered_data, str(tmp_path)).count()
        == N_JOBS
    )
    assert staged_bytes_per_job() < 200

    bundle = PipelineModel.load(open_output(spark, str(tmp_path)).path("bundle"))
    columns = (
        "string(id) as title",
        "id as avg_past_months",
        "id as recommendations_count",
    )
    plan = get_query_plan(
        bundle.transform(spark.range(9).selectExpr(*columns)).drop("features")
    )
    assert plan.count(") ArrowEvalPython") == 1 and "margin_of(to_vector(" in plan


def test_compact_vectors_are_downcast_only_when_lossless():
    fits_float32 = np.array([[0.5, -3.0], [2.0**24, 0.0]])
    needs_float64 = np.array([[0.1, 1e300]])
    column = pa.concat_arrays(
        [
            as_compact(as_lists(part))
            for part in (fits_float32, needs_float64, fits_float32)
        ]
    )
    assert [len(row["bytes"]) for row in column.to_pylist()] == [8, 8, 16, 8, 8]
    for rows in (slice(None), slice(1, 4), slice(2, 3), slice(4, 5)):
        assert np.array_equal(
            from_compact(column[rows]),
            np.vstack([fits_float32, needs_float64, fits_float32])[rows],
        )


def test_sparse_vectors_are_fitted_and_scored_like_dense_ones(spark, unusual_arrow):
    features, labels = make_synthetic_data(90)
    features[::3, 1] = 0
    mixed_vectors = [
        Vectors.dense(row) if row[1] else Vectors.sparse(3, [0, 2], row[::2])
        for row in features
    ]
    train_df = spark.createDataFrame(
        zip(mixed_vectors, labels.tolist()), ["features", "label"]
    )
    model = BalancedRegression().fit(train_df)
    assert_minimises_loss(model.regression, features, labels)

    invalid_vectors = [
        None,
        Vectors.sparse(4, [0], [1.0]),
        Vectors.dense([1.0, np.inf, 1.0]),
    ]
    scored_df = model.transform(
        spark.createDataFrame(zip(invalid_vectors + mixed_vectors), ["features"])
    )
    expected = [None] * 3 + model.regression.margins(features).tolist()
    assert [row.margin for row in scored_df.collect()] == expected


def test_compact_feature_vectors_preserve_values(spark, awkward_data):
    vectors_df = vectors.build_feature_vectors(spark, awkward_data, compact=True)
    assert_same_rows(vectors_df, run_sql(awkward_data, FEATURE_VECTORS))


def test_training_limits_staged_bytes_per_vector(
    spark, scattered_data, tmp_path, staged_bytes_per_job
):
    assert training.train_model(spark, scattered_data, str(tmp_path)).count() == 208
    assert open_output(spark, str(tmp_path)).read("metrics").first().n_rows == N_JOBS
    assert staged_bytes_per_job() < 300


def test_scoring_unpacks_batches_in_chunks(spark):
    vectorizer = Vectorizer(None, [], ["id"])
    with_chunk_size = vectorizer.layout.apply(
        lambda matrix: np.insert(matrix, 1, len(matrix), axis=1)
    )
    rows = (
        vectorizer.pack(spark.range(9_000, numPartitions=1))
        .select("id", with_chunk_size)
        .collect()
    )
    assert [(key, value) for key, (value, _) in rows] == [(n, n) for n in range(9_000)]
    assert max(chunk_size for _, (_, chunk_size) in rows) == CHUNK_ROWS


def test_training_pass_never_materializes_all_vectors_in_batch():
    n_rows, dimension = 30_000, 200
    fake_broadcast = SimpleNamespace(
        value=({"clerk": 1}, np.ones((dimension, 2), np.float32))
    )
    numbers = np.arange(n_rows, dtype=float)
    packed = pa.StructArray.from_arrays(
        [["clerk"] * n_rows, numbers], ["text", "number"]
    )
    batch = pa.record_batch(
        [packed, numbers, as_lists(numbers[:, None])], ["x", "y", "weights"]
    )

    n_processed = 0
    tracemalloc.start()
    try:
        for features, labels, weights in likelihood._iter_blocks(
            [batch], FeatureLayout([], fake_broadcast)
        ):
            assert (features[:, -1] == labels).all() and (weights[:, 0] == labels).all()
            n_processed += len(labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_processed == n_rows and peak_bytes < n_rows * dimension * 8 / 3
