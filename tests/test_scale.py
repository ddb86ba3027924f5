"""Tests for query plans and for behaviour specific to large or skewed data."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit

from tests import awkward
from tests.plans import max_partition_share, get_query_plan, get_shuffled_columns
from tests.tables import assert_same_rows, run_sql
from yearmark.columns import JOB_KEY, LABEL
from yearmark.operators import candidates
from yearmark.operators.careers import flat_jobs, job_history_from_flat
from yearmark.operators.embeddings import TextEmbedder
from yearmark.operators.features import feature_table
from yearmark.operators.vectors import Vectorizer
from yearmark.plans import (
    careers,
    collection,
    evaluation,
    features,
    incremental,
    profiling,
    retention,
    schools,
    text,
)
from yearmark.plans.features_sql import FEATURE_TABLE
from yearmark.plans.vectors_sql import FEATURE_VECTORS
from yearmark.scaling.joins import prefilter_by_keys, join_lookup
from yearmark.scaling.medians import compute_exact_medians, compute_grouped_medians
from yearmark.scaling.reuse import stage
from yearmark.scaling.running import with_running_totals
from yearmark.scaling.sizing import repartition_for_parallelism
from yearmark.sources.tables import read_table, read_word_vectors
from yearmark.streaming.pages import stream_school_facts
from yearmark.streaming.profiles import stream_job_features


@pytest.fixture
def plans(spark, as_if_large, monkeypatch):
    """Capture the query plan of every DataFrame written to Parquet or collected during the test."""
    captured_plans = []
    df_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = df_class.collect

    def spy_write(writer, *args, **kwargs):
        captured_plans.append(get_query_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def spy_collect(df):
        captured_plans.append(get_query_plan(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(df_class, "collect", spy_collect)
    return captured_plans


@pytest.fixture
def lopsided(spark, as_if_large, settings):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    settings({"spark.sql.shuffle.partitions": "32"})
    key = expr("case id % 3 when 0 then 0 when 1 then id end")
    return spark.range(30_000, numPartitions=32).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, how):
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id as key", "-id as found")
    assert_same_rows(
        join_lookup(lopsided, lookup_df, "key", how),
        lopsided.join(lookup_df, "key", how),
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, lopsided):
    lookup_df = spark.range(30_000).selectExpr("id as key", "-id as found")
    assert max_partition_share(lopsided.join(lookup_df, "key", "left")) > 0.33
    assert max_partition_share(join_lookup(lopsided, lookup_df, "key")) < 0.12


def test_running_totals_split_skewed_group_across_partitions(lopsided):
    df = lopsided.selectExpr("id % 10 = 0 as is_rare", "id * id as place", "id")
    totals_df = with_running_totals(df, ["is_rare"], "place", ids="id", rows=lit(1))
    assert max_partition_share(totals_df) < 0.2
    for _, group in totals_df.toPandas().sort_values("place").groupby("is_rare"):
        assert (group.ids_before == group.id.cumsum() - group.id).all()
        assert (group.ids_in_group == group.id.sum()).all()
        assert list(group.rows_before) == list(range(len(group)))


@pytest.mark.parametrize("n_rows", [60_000, 60_001])
def test_medians_of_large_columns_are_exact(spark, as_if_large, n_rows):
    rng = np.random.default_rng(n_rows)
    samples = rng.normal(size=n_rows)
    is_first_half = np.arange(n_rows) < n_rows / 2
    columns = {
        "smooth": samples,
        "rising": np.sort(samples),
        "wild": samples * 10.0 ** rng.integers(-200, 200, n_rows),
        "hot_middle": np.where(rng.random(n_rows) < 1 / 3, 0.0, samples),
        "hot_half": np.where(is_first_half, 0.0, np.abs(samples)),
        "far_apart": samples + np.where(is_first_half, -1e9, 1e9),
        "mostly_null": np.where(rng.random(n_rows) < 0.999, np.nan, samples),
    }
    table = pa.table(
        {name: pa.array(values, from_pandas=True) for name, values in columns.items()}
    )
    medians = compute_exact_medians(
        spark.createDataFrame(table), list(columns)
    ).collect()
    assert medians == [
        (c, np.isfinite(v).sum(), np.nanmedian(v)) for c, v in columns.items()
    ]


@pytest.mark.parametrize(("row_groups", "is_dealt_out"), [(1, True), (8, False)])
def test_only_unsplittable_files_are_repartitioned(
    spark, tmp_path, row_groups, is_dealt_out
):
    path = f"{tmp_path}/50% off.parquet"
    numbers = np.random.default_rng(0).random(80_000)
    pq.write_table(
        pa.table({"number": numbers}), path, row_group_size=len(numbers) // row_groups
    )
    assert (
        "Exchange"
        in get_query_plan(repartition_for_parallelism(spark.read.parquet(path)))
    ) == is_dealt_out


def test_task_retries_do_not_drop_or_duplicate_rows(spark, awkward_data, as_if_large):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("power cut")

    profiles_df = read_table(spark, awkward_data, "profiles")
    flaky_df = profiles_df.mapInArrow(fail_on_first_attempt, profiles_df.schema)
    features_df, _ = feature_table(
        flaky_df, read_table(spark, awkward_data, "school_stats")
    )
    assert_same_rows(features_df, run_sql(awkward_data, FEATURE_TABLE))


def test_grouped_medians(spark):
    values = {
        "even": [10, 1, 4, 2],
        "odd": [5, None, 1, 9],
        "tied": [3, 3, 3, 8],
        None: [1],
    }
    df = spark.createDataFrame(
        [(g, v) for g in values for v in values[g]], "name string, v long"
    )
    expected = [("even", 4, 3.0), ("odd", 3, 5.0), ("tied", 4, 3.0)]
    assert_same_rows(compute_grouped_medians(df, "name", "v"), expected)


@pytest.mark.parametrize("skip_unknown", [False, True])
def test_dictionaries_over_broadcast_limit_are_joined(
    spark, awkward_data, as_if_large, skip_unknown
):
    lemma_forms = read_table(spark, awkward_data, "lemma_forms")
    word_vectors = read_word_vectors(spark, awkward_data, "word_vectors")
    texts_df = spark.createDataFrame(
        [(title,) for title in awkward.TITLES * 2], "text string"
    )
    broadcast_df, joined_df = (
        TextEmbedder(lemma_forms, word_vectors, limit).embed(
            texts_df, "text", "pooled", skip_unknown
        )
        for limit in (2**20, 100)
    )
    assert "Exchange" not in get_query_plan(broadcast_df)
    assert "EvalPython" not in get_query_plan(
        joined_df
    ) and "Broadcast" not in get_query_plan(joined_df)
    assert_same_rows(
        joined_df.select("text", "pooled.*"), broadcast_df.select("text", "pooled.*")
    )


def test_feature_vectors_match_reference_with_joined_dictionaries(spark, awkward_data):
    lemma_forms = read_table(spark, awkward_data, "lemma_forms")
    word_vectors = read_word_vectors(spark, awkward_data, "word_vectors")
    vectorizer = Vectorizer(
        TextEmbedder(lemma_forms, word_vectors, max_broadcast_bytes=100)
    )
    packed_df = vectorizer.pack(features.build_training_rows(spark, awkward_data))
    vectors_df = packed_df.select(
        *JOB_KEY, LABEL, vectorizer.layout.values().alias("features")
    )
    assert_same_rows(vectors_df, run_sql(awkward_data, FEATURE_VECTORS))


@pytest.mark.parametrize(
    "job", [careers.career_steps, careers.job_tenure, careers.past_tenure]
)
def test_careers_are_exploded_without_shuffle(spark, tiny_data, as_if_large, job):
    assert "Exchange" not in get_query_plan(job(spark, tiny_data))


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize(
    "job",
    [
        careers.career_steps,
        careers.duration_readability,
        features.job_features,
        profiling.top_titles,
        retention.retention_by_company_size,
        retention.retention_by_school,
        schools.school_match_coverage,
        text.lemma_counts,
    ],
)
def test_jobs_prune_free_text_and_avoid_python_udfs_and_cross_joins(
    spark, tiny_data, request, job, large
):
    captured_plans = request.getfixturevalue("plans") if large else []
    plan = get_query_plan(job(spark, tiny_data)) + "".join(captured_plans)
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "experience" in read_schemas and not re.search(
        "description|degree|about", read_schemas
    )
    assert not re.search("EvalPython|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "job", [text.text_tokens, text.lemma_counts, text.vector_coverage]
)
def test_token_aggregation_reuses_text_key_partitioning(spark, tiny_data, job):
    plan = get_query_plan(job(spark, tiny_data))
    assert len(re.findall(r"hashpartitioning\([^)]*text_key", plan)) == 1
    assert len(re.findall("ReadSchema: .*experience", plan)) == 1


def test_html_is_not_shuffled(spark, tiny_data, as_if_large):
    plan = get_query_plan(collection.page_fact_values(spark, tiny_data))
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(exchanges) == 1 and "html" not in exchanges[0]


@pytest.mark.parametrize(
    ("job", "long_text"),
    [
        (collection.collect_school_facts, "html"),
        (collection.merge_school_stats, "html"),
        (stream_school_facts, "html"),
        (text.about_vectors, "about"),
    ],
)
def test_long_text_is_read_once_and_never_shuffled(
    spark, tiny_data, plans, job, long_text
):
    job(spark, tiny_data).collect()
    assert get_shuffled_columns(plans) and long_text not in get_shuffled_columns(plans)
    (scan_plan,) = [plan for plan in plans if f"{long_text}#" in plan]
    assert "max_by" not in scan_plan


def test_feature_job_scans_and_explodes_profiles_once(spark, tiny_data, plans):
    features.build_feature_table(spark, tiny_data)
    assert len(re.findall("ReadSchema: .*education:array", "".join(plans))) == 1
    assert sum("approx_top_k" in plan for plan in plans) == 1
    assert (
        sum(bool(re.search(r"posexplode\(arrays_zip\(.*title", plan)) for plan in plans)
        == 1
    )


def test_footer_validation_uses_one_python_worker_per_task(spark, awkward_data, plans):
    read_table(spark, awkward_data, "profiles")
    assert [plan.count(") ArrowEvalPython") for plan in plans] == [1]


def test_hot_key_detection_runs_once_per_load(spark, tiny_data, plans):
    incremental.backfill_job_features(spark, tiny_data)
    assert sum("approx_top_k" in plan for plan in plans) == 2


@pytest.mark.parametrize(
    "job",
    [
        features.approximate_feature_medians,
        profiling.frequent_titles,
        evaluation.monthly_auc,
    ],
)
def test_sketches_do_not_coalesce_partitions(spark, tiny_data, plans, job):
    job(spark, tiny_data).collect()
    assert "Coalesce" not in "".join(plans)


def test_typical_flat_careers_use_one_shuffle_and_one_window(
    spark, tiny_data, as_if_large
):
    flat_df = stage(flat_jobs(read_table(spark, tiny_data, "profiles")))
    plan = get_query_plan(job_history_from_flat(flat_df))
    assert plan.count(") Exchange") == plan.count(") Window") == 1


def test_features_and_quarantine_share_one_streaming_query(
    spark, awkward_data, tmp_path
):
    stream_job_features(spark, awkward_data, str(tmp_path))
    assert [path.name for path in tmp_path.glob("checkpoints/*")] == ["job_features"]


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    filtered_df = prefilter_by_keys(
        spark.range(500_000), spark.range(0, 500_000, 5), ["id"]
    )
    assert (
        filtered_df.where("id % 5 = 0").count() == 100_000
        and filtered_df.count() < 100_100
    )


def test_shortlist_limit_is_applied_before_shuffle(spark):
    scores_df = spark.range(99).selectExpr(
        "id as candidate_id",
        "string(id % 2) as company_id",
        "true as scorable",
        "id / 99 as probability",
    )
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(candidates.build_shortlist(scores_df)),
    )
