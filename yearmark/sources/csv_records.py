"""A strict CSV reader that returns every record of every file or fails with a specific error.

Spark's built-in reader supports one line ending per job and silently consumes the rest of a file
after an unclosed quote. This reader loads files as text lines, which can be split across tasks.
A line break is inside a quoted field if an odd number of quotes precede it in its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from yearmark.errors import InputError
from yearmark.functions.csv_lines import QUOTED_FIELD, unquote
from yearmark.scaling.reuse import stage
from yearmark.scaling.running import with_running_totals

# A field and its trailing comma, anchored to the previous match. Only quoted fields allow quotes.
NEXT_FIELD_PATTERN = rf'\G({QUOTED_FIELD}|[^,"\n]*+),'

# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
ROW_BITS = 33


def read_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the shared header and each data record's ``file``, ``line`` and ``fields``.

    Line numbers start at 1. LF and CRLF endings may be mixed within a file. Blank lines and
    repeated headers are skipped, and empty fields become null.
    """
    records = stage(_parse_records(spark, path))
    line, fields = col("line"), col("fields")
    header = records.filter(line == 1).agg(min_by(fields, "file")).first()[0] or []
    is_header = fields.eqNullSafe(lit(header).cast("array<string>"))
    error_message = (
        when(fields.isNull(), "a quote is unclosed or out of place")
        .when((line == 1) & ~is_header, f"the header is not {','.join(header)}")
        .when(
            size(fields) != len(header),
            f"the record does not have {len(header)} field(s)",
        )
    )
    errors_df = records.select("file", "line", error_message.alias("fault")).dropna()
    if first_error := errors_df.orderBy("file", "line").first():
        raise InputError(
            f"{first_error.file}, line {first_error.line}: {first_error.fault}"
        )
    values = transform(fields, lambda field: nullif(field, lit("")))
    return header, records.filter(~is_header).select(
        "file", "line", values.alias("fields")
    )


def _parse_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``file``, starting ``line`` and ``fields`` (null if malformed)."""
    split_offset_kb = shiftright("_metadata.file_block_start", 10)
    position = (
        shiftleft(split_offset_kb, ROW_BITS)
        + monotonically_increasing_id() % 2**ROW_BITS
    )
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        col("_metadata.file_path").alias("file"),
        position.alias("place"),
        (regexp_count("value", lit('"')) % 2).alias("is_odd"),
    )
    numbered_df = with_running_totals(
        lines_df, ["file"], "place", lines=lit(1), odd="is_odd"
    )

    # A multiline record spans from one line with an odd number of quotes to the next such line.
    line = (col("lines_before") + 1).alias("line")
    odd_before = col("odd_before")
    is_single_line = (odd_before % 2 == 0) & (col("is_odd") == 0)
    record_id = when(is_single_line, -col("lines_before") - 1).otherwise(
        shiftright(odd_before, 1)
    )
    record_text = array_join(
        sort_array(collect_list(struct(line, "value"))).value, "\n"
    )
    return (
        numbered_df.groupBy("file", record_id)
        .agg(
            F.min(line).alias("line"),
            regexp_replace(record_text, r"\r\z", "").alias("text"),
        )
        .filter(col("text") != "")
        .select("file", "line", _fields(col("text")).alias("fields"))
    )


def _fields(text: Column) -> Column:
    raw_fields = regexp_extract_all(concat(text, lit(",")), lit(NEXT_FIELD_PATTERN), 1)
    return when(array_join(raw_fields, ",") == text, transform(raw_fields, unquote))
