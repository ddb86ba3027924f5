"""Read input tables with their declared schemas.

Jobs locate their inputs through ``data``: either a folder containing a ``<table>.parquet`` file or
folder for each table, or an ``Inputs`` with per-table path overrides. School statistics and the
worklist may also be ``.csv`` files with a header, and word vectors and lemmas may be ``.txt``
files in their published formats.
"""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearmark import folders
from yearmark.errors import InputError
from yearmark.sources import csv_files, word_lists
from yearmark.sources.footers import require_columns
from yearmark.sources.outputs import Version, get_latest_version
from yearmark.sources.schemas import SCHEMAS

# Readers for tables that also support a text format, keyed by table kind and file extension.
TEXT_FORMAT_READERS = {
    "school_stats": {"csv": csv_files.read_school_stats},
    "school_worklist": {"csv": csv_files.read_worklist},
    "word_vectors": {"txt": word_lists.read_word_vectors},
    "lemma_forms": {"txt": word_lists.read_lemma_forms},
}

# Streams process a backlog in micro-batches of this size, so a failure costs at most one batch.
BYTES_PER_BATCH = 2**40


@dataclass(frozen=True)
class Inputs:
    """A ``folder`` of input tables, with per-table overrides in ``paths``.

    An override may also point to the output of a job that writes a table of that name.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)


InputSource = str | Inputs
FileCheck = Callable[[], None]


def _as_inputs(data: InputSource) -> Inputs:
    return data if isinstance(data, Inputs) else Inputs(data)


def _get_job_output(
    spark: SparkSession, data: InputSource, name: str
) -> Version | None:
    """Return the latest version of the job output configured for the table ``name``, if any."""
    path = _as_inputs(data).paths.get(name)
    return get_latest_version(spark, path) if path else None


def resolve_table_path(
    spark: SparkSession, data: InputSource, name: str, endings: Iterable[str] = ()
) -> str:
    """Return the path of the table ``name``, as Parquet or with a file extension in ``endings``."""
    inputs = _as_inputs(data)
    text_file_names = [f"{name}.{extension}" for extension in endings]
    if version := _get_job_output(spark, data, name):
        search_paths = [
            version.path(file_name) for file_name in (name, *text_file_names)
        ]
    elif name in inputs.paths:
        search_paths = [inputs.paths[name]]
    else:
        search_paths = [
            f"{inputs.folder}/{n}"
            for n in (f"{name}.parquet", *text_file_names)
            if inputs.folder
        ]
    for path in search_paths:
        if folders.exists(spark, path):
            return path.rstrip("/")
    raise InputError(
        f"table {name} is missing; looked at {' and '.join(search_paths) or 'no path'}"
    )


def read_table(
    spark: SparkSession, data: InputSource, name: str, kind: str | None = None
) -> DataFrame:
    """Read an input table, failing fast on a missing or mistyped column.

    ``kind`` selects the declared schema and defaults to the table name.
    """
    declared = SCHEMAS[kind or name]
    text_readers = TEXT_FORMAT_READERS.get(kind or name, {})
    version = _get_job_output(spark, data, name)
    if version and version.holds_changes_to(name):
        return version.read(name).to(declared)
    path = resolve_table_path(spark, data, name, text_readers)
    if read_text := text_readers.get(path.rpartition(".")[2]):
        return read_text(spark, path)
    require_columns(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, data: InputSource, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data, name) for name in names]


def read_word_vectors(spark: SparkSession, data: InputSource, name: str) -> DataFrame:
    """Read a set of word vectors with any table name and any dimension."""
    return read_table(spark, data, name, kind="word_vectors")


def read_stream(
    spark: SparkSession,
    data: InputSource,
    name: str,
    files_per_batch: int | None = None,
) -> tuple[DataFrame, FileCheck]:
    """Return a Parquet file stream for an input table and a callback that validates its files.

    Existing files are validated immediately, so that an invalid one never enters a checkpoint.
    Invoke the callback to cover files that arrive before the run lists its input.
    """
    path = resolve_table_path(spark, data, name)
    validate_files = partial(
        require_columns, spark, path, SCHEMAS[name], may_be_empty=True
    )
    validate_files()
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # The file source treats a plain path as a folder; a glob pattern also matches a single file.
    parent, slash, basename = re.sub(r"([\\*?\[\]{}])", r"\\\1", path).rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{basename}}}"), validate_files
