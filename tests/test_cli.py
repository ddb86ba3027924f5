"""Test the command-line interface."""

import pytest

from tests.tables import utc_timestamp
from yearmark import cli


def test_each_job_has_unique_subcommand_with_help(capsys):
    commands = {job.__name__.replace("_", "-") for job in cli.JOBS}
    assert len(commands) == len(cli.JOBS)
    parser = cli.build_parser()
    for command in commands:
        assert command in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert "--data" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("backfill-profiles --cut-off 2024-03-05", "cut_off", utc_timestamp(3, 5)),
        ("build-job-history --no-newest-first", "newest_first", False),
        ("build-feature-vectors --text-columns", "text_columns", []),
        ("split-train-test --train-share 0.5", "train_share", 0.5),
        ("stream-school-facts --output out --files-per-batch 2", "files_per_batch", 2),
    ],
)
def test_options_are_parsed_as_parameter_types(arguments, option, value):
    assert getattr(cli.build_parser().parse_args(arguments.split()), option) == value


@pytest.mark.parametrize(
    "command", ["run-end-to-end", "train-own-vectors", "stream-job-features"]
)
def test_jobs_writing_models_or_checkpoints_require_output(capsys, command):
    with pytest.raises(SystemExit, match="2"):
        cli.main([command, "--data", "tables"])
    assert "required: --output" in capsys.readouterr().err


def test_job_writes_result(spark, awkward_data, tmp_path):
    table_arg = f"profiles={awkward_data}/profiles.parquet"
    options = ["--table", table_arg, "--limit", "1", "--result", f"{tmp_path}/top"]
    assert cli.main(["top-titles", *options]) == 0
    assert [row.title for row in spark.read.parquet(f"{tmp_path}/top").collect()] == [
        "Engineer"
    ]


def test_missing_table_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["job-tenure", "--data", str(tmp_path)]) == 1
    assert "table profiles is missing" in capsys.readouterr().err
