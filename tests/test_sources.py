"""Tests for input readers, CSV import and export, and atomic output writes."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from tests import awkward
from tests.tables import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    run_sql,
    write_tables,
)
from yearmark import folders
from yearmark.columns import SCHOOL_CSV_HEADER
from yearmark.errors import InputError, YearmarkError
from yearmark.operators.embeddings import TextEmbedder
from yearmark.plans import collection, features, profiles, schools
from yearmark.plans.features_sql import FEATURE_TABLE
from yearmark.plans.text import load_embedder
from yearmark.scaling.reuse import SHUFFLE_CLEANUP_SETTING, stage, stage_result
from yearmark.sources import csv_files, footers, tables
from yearmark.sources.outputs import new_version, open_output
from yearmark.sources.tables import Inputs, read_table
from yearmark.streaming.profiles import stream_job_features, stream_title_retention

HEADER = ",".join(SCHOOL_CSV_HEADER)


def write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(rows)
    return str(path)


@pytest.mark.parametrize(
    "job", [profiles.validate_profiles, features.build_feature_table]
)
@pytest.mark.parametrize(
    ("column", "replacement", "message"),
    [
        ("education", None, "column education is missing"),
        ("id", "cast(id as string)", "column id is string, expected bigint"),
        ("education", "education.title", "column education is string, expected struct"),
        (
            "education",
            "array(named_struct('title', 1, 'degree', ''))",
            "education.title is int",
        ),
        (
            "experience",
            "array(named_struct('title', ''))",
            "experience.duration is missing",
        ),
    ],
)
def test_schema_mismatch_reports_column(
    spark, awkward_data, tmp_path, job, column, replacement, message
):
    df = read_table(spark, awkward_data, "profiles")
    invalid_df = (
        df.withColumn(column, expr(replacement)) if replacement else df.drop(column)
    )
    invalid_df.write.parquet(f"{tmp_path}/changed")
    with pytest.raises(InputError, match=message):
        job(spark, Inputs(awkward_data, {"profiles": f"{tmp_path}/changed"}))


@pytest.mark.parametrize("job", [features.build_feature_table, stream_job_features])
@pytest.mark.parametrize(
    ("column", "replacement", "message"),
    [
        ("education", None, "column education is missing"),
        (
            "education",
            "array(named_struct('degree', ''))",
            "column education.title is missing",
        ),
        ("id", "cast(id as string)", "column id is string"),
    ],
)
def test_schema_mismatch_in_later_file_reports_file_and_column(
    spark, awkward_data, tmp_path, job, column, replacement, message
):
    for _ in range(3):
        write_tables(tmp_path, profiles=awkward.PROFILES)
    df = read_table(spark, awkward_data, "profiles")
    invalid_df = (
        df.withColumn(column, expr(replacement)) if replacement else df.drop(column)
    )
    pq.write_table(
        invalid_df.toArrow(), tmp_path / "profiles.parquet" / "1 of 3.parquet"
    )
    with pytest.raises(InputError, match=f"1 of 3.parquet: {message}"):
        job(spark, Inputs(awkward_data, {"profiles": f"{tmp_path}/profiles.parquet"}))


def add_file_without_education(folder):
    table = make_arrow_table("profiles", awkward.PROFILES).drop_columns("education")
    pq.write_table(table, folder / "profiles.parquet" / "late.parquet")


@pytest.mark.parametrize("job", [stream_job_features, stream_title_retention])
def test_stream_fails_on_invalid_file_added_during_validation(
    spark, awkward_data, tmp_path, monkeypatch, job
):
    def validate_then_add_file(session, path, expected_schema, **kwargs):
        footers.require_columns(session, path, expected_schema, **kwargs)
        if path.endswith("profiles.parquet"):
            add_file_without_education(tmp_path)

    write_tables(tmp_path, profiles=awkward.PROFILES)
    monkeypatch.setattr(tables, "require_columns", validate_then_add_file)
    data = Inputs(awkward_data, {"profiles": f"{tmp_path}/profiles.parquet"})
    with pytest.raises(
        StreamingQueryException, match="late.parquet: column education is missing"
    ):
        job(spark, data, f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/**/*.parquet"))


def test_executors_validate_files_on_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch
):
    for _ in range(3):
        write_tables(tmp_path, profiles=awkward.PROFILES)
    add_file_without_education(tmp_path)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./in", tmp_path.as_uri()
    )
    with pytest.raises(InputError, match="late.parquet: column education is missing"):
        read_table(spark, "viewfs://far/in", "profiles")

    checked_on_driver = []
    monkeypatch.setattr(
        footers, "_require_match", lambda file, *_: checked_on_driver.append(file)
    )
    read_table(spark, "viewfs://far/in", "profiles")
    assert checked_on_driver == ["viewfs://far/in/profiles.parquet/late.parquet"]


def test_valid_files_are_not_rechecked_on_driver(
    spark, awkward_data, tmp_path, monkeypatch
):
    df = read_table(spark, awkward_data, "profiles")
    df.write.parquet(f"{tmp_path}/50% off/profiles.parquet", partitionBy="id")
    monkeypatch.setattr("yearmark.sources.footers._require_match", pytest.fail)
    assert read_table(spark, f"{tmp_path}/50% off", "profiles").count() == df.count()


def test_rejects_empty_folder(spark, tmp_path):
    with pytest.raises(InputError, match="there are no Parquet files"):
        read_table(spark, Inputs(paths={"profiles": str(tmp_path)}), "profiles")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="table school_stats is missing"):
        read_table(spark, str(tmp_path), "school_stats")


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        *(
            "a\nb",
            "a\rb",
            "a\r\nb",
            "end\r",
            "\r",
            "\n",
            '"',
            '""',
            '"a',
            'a"',
            "\\",
            '\\"',
            "a,b",
        ),
        *(
            " ",
            "\t a \t",
            "#hash",
            "null",
            "NaN",
            "﻿mark",
            "a\0b",
            "\0",
            "大学 🎓",
            "University",
        ),
    ]
    rows = [(name, 0.1 + n, None, -1e300) for n, name in enumerate(names)] + [
        (None,) * 4
    ] * 2
    csv_files.append_school_stats(make_df(spark, "school_stats", rows), str(tmp_path))
    assert_same_rows(csv_files.read_school_stats(spark, str(tmp_path)), rows)


def test_csv_export_appends_files_with_headers(spark, awkward_data, tmp_path):
    schools.export_school_csv(spark, awkward_data, str(tmp_path))
    original_contents = {
        file: file.read_bytes() for file in tmp_path.glob("school_stats.csv/part-*")
    }
    appended_df = schools.export_school_csv(spark, awkward_data, str(tmp_path))
    assert appended_df.count() == 2 * len(awkward.SCHOOL_STATS)
    assert len(original_contents) >= 2
    for file, content in original_contents.items():
        assert file.read_bytes() == content
        assert content.decode().startswith(",".join(SCHOOL_CSV_HEADER) + "\n")


def test_reads_scraped_csv_with_null_markers_and_repeated_header(spark, tmp_path):
    header = SCHOOL_CSV_HEADER
    lines = [header, ("A, B", 1.0, "––", 0.5), header, ("C", None, 5e-05, None)]
    path = write_csv(tmp_path / "figures.csv", lines)
    expected = [("A, B", 1.0, None, 0.5), ("C", None, 5e-05, None)]
    assert_same_rows(csv_files.read_school_stats(spark, path), expected)


@pytest.mark.parametrize(
    "ends", ["\n \n \n", "\r\n \r\n \r\n", "\n \r\n \r\n", "\r\n \n "]
)
def test_reads_lf_and_crlf_line_endings(spark, tmp_path, ends):
    def write_lines(name, *lines):
        (tmp_path / name).write_bytes(
            "".join(map(str.__add__, lines, ends.split(" "))).encode()
        )
        return str(tmp_path / name)

    stats_path = write_lines(
        "figures.csv", f"\ufeff{HEADER}", '"A\r\nB",1,0.5,0.25', 'C,2,,"0.75"'
    )
    expected = [("A\r\nB", 1.0, 0.5, 0.25), ("C", 2.0, None, 0.75)]
    assert_same_rows(csv_files.read_school_stats(spark, stats_path), expected)
    worklist_path = write_lines("list.csv", "title", "A", '"B\r"')
    assert_same_rows(
        csv_files.read_worklist(spark, worklist_path), [(0, "A"), (1, "B\r")]
    )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    ("torn", "message"),
    [
        ('"B,1,2,3', "a quote is unclosed"),
        ('"B,1,2,3\n"C,1,2,3', "a quote is unclosed"),
        ("B,1,2", "the record does not have 4 field"),
        ("B,1,2,3C,1,2,3", "the record does not have 4 field"),
    ],
)
def test_rejects_malformed_csv_record(spark, tmp_path, torn, message):
    (tmp_path / "figures.csv").write_text(
        "\n".join([HEADER, "A,1,2,3", torn, *["Z,1,2,3"] * 99])
    )
    with pytest.raises(InputError, match=f"figures.csv, line 3: {message}"):
        csv_files.read_school_stats(spark, str(tmp_path))


def test_reads_multiline_csv_across_partitions(spark, tmp_path, as_if_large, settings):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    names = [f'{n} "x"' + "\nnext,\n" * (n % 3) for n in range(2_000)]
    path = write_csv(tmp_path / "list.csv", [["title"], *([name] for name in names)])
    assert [
        title for _, title in sorted(csv_files.read_worklist(spark, path).collect())
    ] == names


def test_only_new_export_skips_existing_rows(spark, tmp_path):
    old = [("A", 1.0, None, None), (None, 2.0, None, None)] * 2
    new = [("B", 3.0, None, None)]
    for rows in (old, new):
        data = write_tables(tmp_path / "in", school_stats=rows)
        exported_df = schools.export_school_csv(
            spark, data, str(tmp_path), only_new=True
        )
    assert_same_rows(exported_df, old + new)


def test_rejects_csv_without_header(spark, tmp_path):
    with pytest.raises(InputError, match="the header lacks University"):
        csv_files.read_school_stats(
            spark, write_csv(tmp_path / "bare.csv", [("A", 1, 2, 3)])
        )


def test_feature_job_accepts_school_stats_as_csv(spark, tiny_data, tmp_path):
    schools.export_school_csv(spark, tiny_data, str(tmp_path))
    data = Inputs(tiny_data, {"school_stats": f"{tmp_path}/school_stats.csv"})
    assert_same_rows(
        features.build_feature_table(spark, data), run_sql(tiny_data, FEATURE_TABLE)
    )


@pytest.mark.parametrize(
    ("lines", "first_row_no"),
    [
        ([["title"], [awkward.ALDER], ["New"], ["New"]], 1),
        ([["title", "row_no"], ["New", 70], [awkward.ALDER, 3], ["New", 50]], 50),
    ],
)
def test_reads_worklist_from_csv(spark, awkward_data, tmp_path, lines, first_row_no):
    data = Inputs(
        awkward_data, {"school_worklist": write_csv(tmp_path / "list.csv", lines)}
    )
    assert collection.pending_schools(spark, data).collect() == [
        ("New", first_row_no, 2, 3)
    ]


def test_reads_dictionaries_in_published_text_formats(spark, tmp_path):
    (tmp_path / "small.txt").write_text('3 2\nlead 1 -2e-1 \n" 0.5 0\n7 3 1\n\n7 0 0\n')
    (tmp_path / "lemma_forms.txt").write_text(
        "Lead\t->\tleads\tLED\nlight -> led lit\n; a note\n"
    )
    assert_same_rows(
        read_table(spark, str(tmp_path), "lemma_forms"),
        [("leads", "lead"), ("led", "lead"), ("lit", "light")],
    )
    titles_df = spark.createDataFrame([('Led "7',)], "title string")
    pooled_df = load_embedder(spark, str(tmp_path), "small").embed(
        titles_df, "title", "pooled"
    )
    assert_same_rows(pooled_df.select("pooled.*"), [(3, 3, [1.5, 0.8 / 3])])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
@pytest.mark.parametrize("repeated", ["lemma_forms", "word_vectors"])
def test_rejects_duplicate_tokens_regardless_of_broadcast_limit(
    spark, max_broadcast_bytes, repeated
):
    tables = {"lemma_forms": [("a", "b")], "word_vectors": [("a", [1.0])]}
    dfs = [
        make_df(spark, name, rows * (1 + (name == repeated)))
        for name, rows in tables.items()
    ]
    with pytest.raises(InputError, match="token 'a' more than once"):
        TextEmbedder(*dfs, max_broadcast_bytes)


def test_job_output_is_readable_as_downstream_input(spark, awkward_data, tmp_path):
    expected_df = collection.build_worklist(spark, awkward_data, str(tmp_path))
    data = Inputs(paths={"school_worklist": str(tmp_path)})
    worklist_df = read_table(spark, data, "school_worklist")
    assert_same_rows(worklist_df.select("title"), expected_df.select("title"))


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    def write_version(n_rows, second_id_expr="id"):
        with new_version(spark, str(tmp_path)) as out:
            out.write("first", spark.range(n_rows))
            out.write(
                "second", spark.range(n_rows).selectExpr(f"{second_id_expr} as id")
            )

    def get_row_counts():
        output = open_output(spark, str(tmp_path))
        return [output.read(name).count() for name in ("first", "second")]

    (tmp_path / "notes.txt").write_text("not ours")
    write_version(1)
    with pytest.raises(Exception, match="power cut"):
        write_version(2, "cast(raise_error('power cut') as bigint)")
    assert get_row_counts() == [1, 1]
    write_version(3)
    assert get_row_counts() == [3, 3]
    assert (tmp_path / "notes.txt").exists()


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in stage(spark.range(9)).inputFiles()
    )


def test_stage_result_cleans_up_intermediate_tables(spark):
    source_df, files = stage(spark.range(9)), []

    def stage_self_union():
        intermediate_df = stage(source_df.union(source_df))
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert stage_result(spark, stage_self_union).count() == 2 * source_df.count() == 18
    assert files and not any(folders.exists(spark, file) for file in files)
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(YearmarkError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
