"""Strict parsing of individual CSV lines.

Spark's ``from_csv`` tolerates unclosed and stray quotes. Lines from external collectors need
strict parsing so that truncated or malformed records can be detected and quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substring,
    when,
)

from yearmark.columns import SCHOOL_CSV_HEADER

QUOTED_FIELD = '"(?:[^"]++|"")*+"'
PLAIN_FIELD = '(?!")[^,]*+'


def split_raw_fields(line: Column, n_fields: int) -> list[Column]:
    """Split a CSV line into fields, preserving quotes.

    All fields are empty unless the line has exactly ``n_fields`` well-formed fields.
    """
    pattern = r"\A" + ",".join([f"({QUOTED_FIELD}|{PLAIN_FIELD})"] * n_fields) + r"\z"
    return [regexp_extract(line, pattern, i + 1) for i in range(n_fields)]


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), regexp_replace(content, '""', '"')).otherwise(
        field
    )


def is_school_header(fields: Sequence[Column]) -> Column:
    """Return whether the fields match the school statistics CSV header."""
    return array(*fields).eqNullSafe(lit(list(SCHOOL_CSV_HEADER)))
