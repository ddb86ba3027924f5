"""Parse typed school stats from the raw lines of CSV files produced by other collectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, transform, when

from yearmark.columns import SCHOOL_STAT_COLUMNS
from yearmark.functions.csv_lines import is_school_header, split_raw_fields, unquote
from yearmark.functions.figures import NO_DATA
from yearmark.functions.numbers import read_number


def parse_school_lines(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` into a ``status`` (``ok``, ``header`` or ``bad``) and, if ok, its fields."""
    columns = ("university", *SCHOOL_STAT_COLUMNS)
    fields = transform(array(*split_raw_fields(col("raw_line"), len(columns))), unquote)
    school_name, *raw_stats = [col("fields")[i] for i in range(len(columns))]

    is_valid = school_name != ""
    for raw_stat in raw_stats:
        is_valid &= raw_stat.isin("", NO_DATA) | read_number(raw_stat).isNotNull()
    status = (
        when(is_school_header([school_name, *raw_stats]), "header")
        .when(is_valid, "ok")
        .otherwise("bad")
    )
    values = dict(zip(columns, [school_name, *map(read_number, raw_stats)]))
    return (
        lines.withColumn("fields", fields)
        .withColumn("status", status)
        .withColumns(
            {c: when(col("status") == "ok", value) for c, value in values.items()}
        )
        .drop("fields")
    )
