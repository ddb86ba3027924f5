"""Test data preparation from profiles to vectors and splits: examples, options and rejected rows."""

from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, desc, lit

from tests import awkward
from tests.tables import (
    assert_same_rows,
    make_df,
    job,
    make_profile,
    to_records,
    run_sql,
    write_tables,
)
from yearmark.columns import JOB_KEY, LABEL
from yearmark.errors import InputError, YearmarkError
from yearmark.functions.draws import assign_split
from yearmark.functions.text import tokens
from yearmark.operators import careers, retention
from yearmark.operators.vectors import Vectorizer
from yearmark.plans import companies, features, profiles, schools, splits, text, vectors
from yearmark.plans.careers import job_history_from_flat
from yearmark.plans.careers_sql import JOB_HISTORY
from yearmark.plans.features_sql import (
    FEATURE_TABLE,
    HAS_TEXTS,
    JOB_FEATURES,
    TRAINING_ROWS,
)
from yearmark.plans.text_sql import TEXT_VECTORS
from yearmark.sources.outputs import open_output
from yearmark.sources.tables import read_table


def test_parses_job_durations(spark):
    cases = {
        "2 years 3 months": (2, 3, 1),
        "1 year": (1, 0, 1),
        "14 months": (0, 14, 0),
        "1.5 years": (5, 0, 1),
        "2147483648 years 2 months": (0, 2, 0),
        "9" * 200_000 + " days 4 years": (4, 0, 1),
        **dict.fromkeys(
            ["10+ years", "3 yrs", "less than a year", "2\xa0years", None], (0, 0, 0)
        ),
    }
    profiles_df = make_df(
        spark, "profiles", [make_profile(1, [job(duration) for duration in cases])]
    )
    rows = (
        careers.job_tenure(profiles_df)
        .orderBy("pos")
        .select("years", "months", LABEL)
        .collect()
    )
    assert rows == list(cases.values())


def test_unparseable_jobs_count_as_zero_in_past_tenure(spark):
    profiles_df = make_df(
        spark, "profiles", [make_profile(1, [job("1 year"), None, job("3 months")])]
    )
    rows = careers.past_tenure(profiles_df).orderBy("pos").collect()
    assert [row[-2:] for row in rows] == [(0, None), (12, 12), (12, 6)]


@pytest.mark.parametrize(
    "lengths", [range(1, 35), [50_000]], ids=["short", "absurdly long"]
)
def test_past_tenure_is_a_running_sum_for_careers_of_any_length(spark, lengths):
    months = [n * n % 11 for n in range(max(lengths))]
    profile_rows = [
        make_profile(n, [job(f"{m} months") for m in months[:n]]) for n in lengths
    ]
    tenure_df = careers.past_tenure(make_df(spark, "profiles", profile_rows)).select(
        "id", "pos", "past_months"
    )
    cumulative_months = [0, *accumulate(months)]
    assert_same_rows(
        tenure_df,
        [(n, pos, cumulative_months[pos]) for n in lengths for pos in range(n)],
    )


def test_tokens(spark):
    line = lit(" Sr. C++\tDév2\xa0İ🚀")
    assert spark.range(1).select(
        tokens(line), tokens(line, punctuation=False)
    ).first() == (
        ["sr", ".", "c", "+", "+", "dév2", "\xa0", "i", "̇", "🚀"],
        ["sr", "c", "dév2", "i"],
    )


@pytest.mark.parametrize(
    ("newest_first", "earlier"),
    [(True, [(2, 4), (1, 6), (0, None)]), (False, [(0, None), (1, 1), (2, 1.5)])],
)
def test_sort_direction_determines_prior_jobs(spark, newest_first, earlier):
    profiles_df = make_df(
        spark, "profiles", [make_profile(1, [job(f"{n} months") for n in (1, 2, 6)])]
    )
    jobs_with_gaps_df = careers.flat_jobs(profiles_df).withColumn(
        "pos", col("pos") * 10 - 5
    )
    for history_df in (
        careers.job_history(profiles_df, newest_first),
        careers.job_history_from_flat(jobs_with_gaps_df, newest_first),
        careers.job_history_from_flat(
            jobs_with_gaps_df, newest_first, ordinary_career=2
        ),
    ):
        assert [row[-2:] for row in history_df.orderBy("pos").collect()] == earlier


def test_job_history_from_flat_table_matches_nested_input(
    spark, awkward_data, tmp_path
):
    history = run_sql(awkward_data, JOB_HISTORY)
    data_dir = write_tables(tmp_path, flat_jobs=to_records(history))
    assert_same_rows(job_history_from_flat(spark, data_dir), history)


def test_survival_curve_includes_every_duration_and_counts_short_jobs(spark):
    durations = ("2 months", "5 months", "less than a year")
    current_jobs = [
        job(duration=f"Jan 2024 - Present {duration}") for duration in durations
    ]
    ended_jobs = list(
        map(
            job, ["2 months", "7 months", "Less than a year", "30 years", "3 yrs", None]
        )
    )
    assert_same_rows(
        retention.survival_curve(
            make_df(spark, "profiles", [make_profile(1, current_jobs + ended_jobs)])
        ),
        [
            (2, 6, 1, 1, 5 / 6, 3),
            (5, 4, 0, 1, 5 / 6, 3),
            (7, 3, 1, 0, 5 / 9, 3),
            (11, 2, 1, 0, 5 / 18, 3),
            (360, 1, 1, 0, 0.0, 3),
        ],
    )


@pytest.mark.parametrize("keys", [[(1, 0), (2, 0), (1, 0)], [(1, None)], [(None, 0)]])
def test_flat_jobs_require_unique_non_null_key(spark, keys):
    with pytest.raises(InputError, match="unique, non-null key"):
        careers.job_history_from_flat(make_df(spark, "flat_jobs", keys))


def test_every_profile_is_stored_as_valid_or_quarantined(spark, awkward_data, tmp_path):
    profiles.validate_profiles(spark, awkward_data, str(tmp_path))
    output = open_output(spark, str(tmp_path))
    valid_df, quarantined_df = (
        output.read(f"profiles/outcome={name}") for name in ("valid", "quarantined")
    )
    assert sorted(row.id for row in quarantined_df.collect()) == [2, 3, 4, 5, 6]
    assert_same_rows(
        valid_df.union(quarantined_df).selectExpr("to_json(struct(* except (status)))"),
        read_table(spark, awkward_data, "profiles").selectExpr("to_json(struct(*))"),
    )


def test_union_of_valid_and_rejected_rows_equals_feature_table(
    spark, awkward_data, tmp_path
):
    valid_df = features.build_training_rows(spark, awkward_data, str(tmp_path))
    rejected_df = open_output(spark, str(tmp_path)).read("set_aside")
    assert_same_rows(
        valid_df.union(rejected_df.drop("reason")), run_sql(awkward_data, FEATURE_TABLE)
    )
    reasons = dict(rejected_df.select("id", "reason").collect())
    assert (reasons[9], reasons[13]) == (
        "blank_title",
        "unusable_mean_avg_cost_after_aid",
    )


def test_malformed_csv_lines_are_stored_verbatim(spark, awkward_data, tmp_path):
    lines_df = schools.load_school_csv(spark, awkward_data, str(tmp_path)).orderBy(
        "line_id"
    )
    statuses = [row.status for row in lines_df.collect()]
    assert statuses == ["header"] * 2 + ["bad"] + ["ok"] * 11 + ["bad"] * 26
    output = open_output(spark, str(tmp_path))
    valid_df = lines_df.where("status = 'ok'").drop("line_id", "status")
    assert_same_rows(output.read("school_stats"), valid_df)
    raw_lines = awkward.TABLES["school_csv_lines"]
    assert_same_rows(
        output.read("bad_lines"),
        [line for line, status in zip(raw_lines, statuses) if status == "bad"],
    )


def test_company_size_filter_records_rejection_reasons(spark, awkward_data, tmp_path):
    companies.screen_by_size(spark, awkward_data, str(tmp_path), min_employees=12)
    jobs_df = open_output(spark, str(tmp_path)).read("jobs").where("id = 10")
    assert dict(jobs_df.select("company_id", "reason").collect()) == {
        "acme": None,
        **dict.fromkeys(["tiny", "open"], "too_small"),
        **dict.fromkeys(["vague", "shrunk"], "unknown_size"),
        **dict.fromkeys(["Acme", "nowhere", ""], "unknown_company"),
        None: "no_company",
    }


@pytest.mark.parametrize(
    ("texts", "numbers", "names"),
    [
        ([], ["num_education", "pos"], ["num_education", "pos"]),
        (["subtitle"], [], [f"subtitle_{n}" for n in range(100)]),
    ],
)
def test_text_or_numeric_column_list_may_be_empty(
    spark, awkward_data, tmp_path, texts, numbers, names
):
    vectors_df = vectors.build_feature_vectors(
        spark, awkward_data, str(tmp_path), texts, numbers
    )
    assert {len(row.features) for row in vectors_df.collect()} == {len(names)}
    output = open_output(spark, str(tmp_path))
    assert output.read_note("layout") == {"column": "features", "positions": names}
    assert_same_rows(
        output.read("vectors").drop("features"), run_sql(awkward_data, TRAINING_ROWS)
    )


@pytest.mark.parametrize(
    ("choice", "message"),
    [
        ({"text_columns": ["headline"]}, "unknown text column headline"),
        ({"numeric_columns": ["title"]}, "unknown numeric column title"),
        ({"text_columns": [], "numeric_columns": []}, "at least one"),
        ({"column": "title"}, "exists already"),
        ({"vector_set": "word_vectors_50"}, "table word_vectors_50 is missing"),
    ],
)
def test_invalid_vector_options_raise_descriptive_error(
    spark, awkward_data, choice, message
):
    with pytest.raises(InputError, match=message):
        vectors.build_feature_vectors(spark, awkward_data, **choice)


def test_text_vectors_do_not_depend_on_arrow_settings(
    spark, awkward_data, unusual_arrow
):
    assert_same_rows(
        text.text_vectors(spark, awkward_data), run_sql(awkward_data, TEXT_VECTORS)
    )


def test_word_vectors_must_have_same_dimension(spark):
    ragged_vectors_df = make_df(
        spark, "word_vectors", [("a", [1.0, 2.0]), ("b", [1.0])]
    )
    with pytest.raises(InputError, match="lengths from 1 to 2"):
        text.TextEmbedder(make_df(spark, "lemma_forms", []), ragged_vectors_df)


def test_vectorizer_works_as_pipeline_stage(spark, awkward_data):
    train_df = features.build_training_rows(spark, awkward_data)
    vectorizer = Vectorizer(text.load_embedder(spark, awkward_data, "word_vectors"))
    pipeline = Pipeline(
        stages=[vectorizer, LogisticRegression(labelCol=LABEL, maxIter=2)]
    )
    predictions_df = pipeline.fit(train_df).transform(train_df)
    assert predictions_df.where("prediction in (0, 1)").count() == train_df.count()
    attributes = predictions_df.schema["features"].metadata["ml_attr"]["attrs"][
        "numeric"
    ]
    assert [attribute["name"] for attribute in attributes] == vectorizer.layout.names


def test_class_weights_sum_to_half_of_row_count_per_label(
    spark, awkward_data, tmp_path
):
    splits.weight_classes(spark, awkward_data, str(tmp_path))
    weighted_pdf = open_output(spark, str(tmp_path)).read("weighted_rows").toPandas()
    assert list(weighted_pdf.groupby(LABEL).class_weight.sum()) == pytest.approx(
        [len(weighted_pdf) / 2] * 2
    )


def assert_train_share(assignments, expected_share=0.8):
    assert np.mean(assignments == "train") == pytest.approx(
        expected_share, abs=2 / len(assignments) ** 0.5
    )


def test_split_preserves_all_rows_and_is_uniform_across_groups(
    spark, sample_data, tmp_path
):
    result_df = splits.split_train_test(spark, sample_data, str(tmp_path))
    output = open_output(spark, str(tmp_path))
    train_df, test_df = (
        output.read(f"rows/split={name}") for name in ("train", "test")
    )
    assert_same_rows(train_df.union(test_df), run_sql(sample_data, TRAINING_ROWS))
    jobs_pdf = result_df.toPandas().drop_duplicates()
    assert not jobs_pdf.duplicated(list(JOB_KEY)).any()
    assert_train_share(jobs_pdf.split)
    for column in (LABEL, "pos"):
        for _, group in jobs_pdf.groupby(column):
            assert_train_share(group.split)


def test_split_assignment_depends_only_on_key_train_share_and_seed(spark):
    def collect_splits(df, *split_args):
        return (
            df.select("id", assign_split(["id"], *split_args).alias("s"))
            .orderBy("id")
            .toPandas()
            .s
        )

    ids_df = spark.range(20_000)
    assert collect_splits(ids_df).equals(
        collect_splits(ids_df.orderBy(desc("id")).repartition(7))
    )
    assert not collect_splits(ids_df).equals(collect_splits(ids_df, 0.8, 43))
    assert_train_share(collect_splits(ids_df, 0.3), 0.3)
    with pytest.raises(YearmarkError, match="train share"):
        assign_split(["id"], 80)


@pytest.mark.parametrize("tables", ["sample_data", "awkward_data"])
def test_preparation_does_not_leak_test_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = splits.prepare_without_leakage(spark, data_dir)
    split_by_id = (
        result_df.select("id", "split").distinct().toPandas().set_index("id").split
    )
    assert split_by_id.index.is_unique
    assert_train_share(split_by_id)

    rows = run_sql(
        data_dir, f"select * from ({JOB_FEATURES}) where {HAS_TEXTS}"
    ).to_pylist()
    train_rows = [row for row in rows if split_by_id[row["id"]] == "train"]
    label_counts = Counter(row[LABEL] for row in train_rows)
    medians = {
        name: float(
            np.median([row[name] for row in train_rows if row[name] is not None])
        )
        for name in splits.NULLABLE_FEATURES
    }
    expected = [
        (
            *[row[name] for name in (*JOB_KEY, LABEL)],
            split_by_id[row["id"]],
            *[
                median if row[name] is None else row[name]
                for name, median in medians.items()
            ],
            (
                len(train_rows) / (2 * label_counts[row[LABEL]])
                if split_by_id[row["id"]] == "train"
                else None
            ),
        )
        for row in rows
    ]
    assert_same_rows(result_df, expected)
