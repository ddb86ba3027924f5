"""Schema validation for every file of a Parquet table.

Spark infers a table's schema from one file and reads columns missing from other files as null. To
catch this, all footers are read on the executors before a job starts.
"""

import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, substring
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from yearmark import folders
from yearmark.errors import InputError
from yearmark.scaling.sizing import estimate_size_bytes
from yearmark.sources.schemas import find_schema_mismatches

# A task loads a fetched file fully into memory and looks for the footer in its last TAIL_BYTES.
MAX_FETCHED_BYTES = 256 * 2**20
TAIL_BYTES = 2**20


def require_columns(
    spark: SparkSession, path: str, declared: StructType, may_be_empty: bool = False
) -> None:
    """Raise ``InputError`` if a declared column is missing or has the wrong type in any file.

    Files that the executors could not validate get a final check with Spark's own reader.
    """
    if not folders.is_folder(spark, path):
        _require_match(path, spark.read.parquet(path).schema, declared)
        return
    files_df = spark.read.format("binaryFile").load(path)
    if estimate_size_bytes(files_df) == 0 and not may_be_empty:
        raise InputError(f"{path}: there are no Parquet files")
    for file in _find_suspect_files(files_df, declared):
        _require_match(
            file, spark.read.option("basePath", path).parquet(file).schema, declared
        )


def _require_match(file: str, actual: StructType, declared: StructType) -> None:
    if mismatches := list(find_schema_mismatches(actual, declared)):
        raise InputError(f"{file}: {'; '.join(mismatches)}")


def _find_suspect_files(files_df: DataFrame, declared: StructType) -> list[str]:
    """Return the files whose footers do not match ``declared`` or could not be read.

    Arrow reads only the footer. If Arrow cannot access the file system, Spark fetches the file.
    """

    def has_valid_schema(uri: str, tail: bytes | None) -> bool | None:
        """Check a file's schema, using ``tail`` if given. Return None if it cannot be opened."""
        try:
            if tail is None:
                file_system, location = FileSystem.from_uri(
                    re.sub("^s3[an]:", "s3:", uri)
                )
                source = file_system.open_input_file(location)
            else:
                source = pa.BufferReader(tail)
        except (OSError, pa.ArrowException):
            return None
        # Partition columns are encoded in the path, not stored in the file.
        expected = StructType(
            [field for field in declared if f"/{field.name}=" not in uri]
        )
        try:
            with source:
                arrow_schema = pq.read_schema(source)
            actual = from_arrow_schema(
                pa.schema(f for f in arrow_schema if f.name in expected.names)
            )
        except (OSError, pa.ArrowException, PySparkTypeError):
            return False
        return not any(find_schema_mismatches(actual, expected))

    def check_batch(uris: pa.Array, tails: pa.Array) -> pa.Array:
        return pa.array(
            map(has_valid_schema, uris.to_pylist(), tails.to_pylist()), pa.bool_()
        )

    # Spark would duplicate a deterministic UDF call into the filter. Each task would then start two
    # Python workers, and the executor would keep both and alternate between them for all later work.
    check_schema_udf = arrow_udf(check_batch, "boolean").asNondeterministic()

    # At worst this collects every file name, which Spark's listing already holds on the driver.
    is_footer_valid = check_schema_udf(
        "_metadata.file_path", lit(None).cast("binary")
    ).alias("sound")
    suspect_files = dict(
        files_df.select("path", is_footer_valid).where("sound is not true").collect()
    )
    if None not in suspect_files.values():
        return sorted(suspect_files)
    is_tail_valid = check_schema_udf(
        "path", substring("content", -TAIL_BYTES, TAIL_BYTES)
    )
    valid_df = (
        files_df.where(col("length") <= MAX_FETCHED_BYTES)
        .where(is_tail_valid)
        .select("path")
    )
    return sorted(suspect_files.keys() - {row.path for row in valid_df.collect()})
