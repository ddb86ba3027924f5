"""Read and write school statistics and worklists as CSV files with a header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, trim

from yearmark.columns import SCHOOL_STAT_COLUMNS, SCHOOL_CSV_HEADER
from yearmark.errors import InputError
from yearmark.folders import list_names
from yearmark.functions.numbers import finite_or_null, read_number
from yearmark.scaling.joins import join_lookup
from yearmark.sources.csv_records import read_records
from yearmark.sources.schemas import SCHEMAS

# Quotes are escaped by doubling and whitespace is preserved. The line separator is set explicitly,
# because Spark otherwise rewrites carriage returns inside quoted names.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to a CSV folder as new files with headers, leaving existing files unchanged."""
    df.write.options(**DIALECT).csv(path, mode="append", emptyValue="")


def normalize_for_export(school_stats: DataFrame) -> DataFrame:
    """Replace empty school names and NaN or infinite statistics with null for CSV export."""
    stat_columns = [
        finite_or_null(col(stat)).alias(stat) for stat in SCHOOL_STAT_COLUMNS
    ]
    return school_stats.select(
        nullif("university", lit("")).alias("university"), *stat_columns
    )


def append_school_stats(school_stats: DataFrame, path: str) -> None:
    """Append school statistics to a CSV folder."""
    append_csv(normalize_for_export(school_stats).toDF(*SCHOOL_CSV_HEADER), path)


def read_school_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read school statistics from CSV with their declared schema. Unparseable numbers become null."""
    header, records = read_records(spark, path)
    name, *raw_stats = _get_columns_by_name(path, header, SCHOOL_CSV_HEADER)
    stat_columns = [
        read_number(trim(raw)).alias(stat)
        for raw, stat in zip(raw_stats, SCHOOL_STAT_COLUMNS)
    ]
    return records.select(name.alias("university"), *stat_columns).to(
        SCHEMAS["school_stats"]
    )


def read_exported(spark: SparkSession, path: str) -> DataFrame | None:
    """Read school statistics from an export folder, or return None if it has no data files yet."""
    return read_school_stats(spark, path) if list_names(spark, path, "[!_.]*") else None


def read_worklist(spark: SparkSession, path: str) -> DataFrame:
    """Read a worklist from CSV with its declared schema.

    Without a ``row_no`` column, rows are numbered from 0, ordered by file name and line number.
    """
    header, records = read_records(spark, path)
    (title,) = _get_columns_by_name(path, header, ["title"])
    if "row_no" in header:
        row_no = col("fields")[header.index("row_no")].cast("bigint")
    else:
        # The unpartitioned window is safe because it processes only one row per file.
        line_offset = F.sum("n").over(Window.orderBy("file")) - col("n")
        line_counts = records.groupBy("file").agg(F.max("line").alias("n"))
        records = join_lookup(
            records, line_counts.select("file", line_offset.alias("before")), "file"
        )
        row_no = col("before") + col("line") - 2
    return (
        records.select(row_no, title)
        .toDF("row_no", "title")
        .to(SCHEMAS["school_worklist"])
    )


def _get_columns_by_name(
    path: str, header: Sequence[str], names: Sequence[str]
) -> list[Column]:
    if missing := [name for name in names if name not in header]:
        raise InputError(f"{path}: the header lacks {', '.join(missing)}")
    return [col("fields")[header.index(name)] for name in names]
