"""Parse job durations from strings such as ``Mar 2020 - Present 3 years 9 months``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_substr,
    sequence,
    size,
    transform,
    zip_with,
)

from yearmark.functions.numbers import zero_if_null

# End date placeholder that profiles use for a current job.
ONGOING = "Present"
# Duration placeholder that profiles use for some short jobs.
UNDER_A_YEAR = "less than a year"


def _extract_unit_digits(text: Column, unit: str) -> Column:
    """Extract the first digit sequence followed by whitespace and ``unit``.

    The regex runs in linear time, even on long digit sequences.
    """
    return regexp_extract(text, rf"([0-9](?<![0-9]{{2}})[0-9]*+)\s++{unit}", 1)


def has_unit_amount(text: Column, unit: str) -> Column:
    """Return whether the text has a parsable amount of ``unit``, including an explicit zero."""
    return nullif(_extract_unit_digits(text, unit), lit("")).try_cast("int").isNotNull()


def parse_unit_amount(text: Column, unit: str) -> Column:
    """Parse the amount of ``unit`` (``year`` or ``month``); 0 if missing or on int overflow."""
    # Prepend a zero to avoid the cast's slow failure path on the many rows with no match.
    return zero_if_null(
        concat(lit("0"), _extract_unit_digits(text, unit)).try_cast("int")
    )


def total_months(text: Column) -> Column:
    """Return the total duration in months, or 0 for null or unparsable text."""
    return parse_unit_amount(text, "year").cast("bigint") * 12 + parse_unit_amount(
        text, "month"
    )


def lasted_a_year(text: Column) -> Column:
    """Return the label: 1 if the year component is at least 1, else 0 (even for ``14 months``)."""
    return (parse_unit_amount(text, "year") >= 1).cast("int")


def is_ongoing(text: Column) -> Column:
    """Return whether the job was ongoing when the profile was crawled."""
    return text.contains(ONGOING)


def is_under_a_year(text: Column) -> Column:
    """Return whether the text contains ``less than a year``, ignoring case."""
    return lower(text).contains(UNDER_A_YEAR)


def start_year(text: Column) -> Column:
    """Parse the first four consecutive digits as the start year; null if there is no match."""
    return regexp_substr(text, lit("[0-9]{4}")).cast("int")


def sum_months(durations: Column) -> Column:
    """Sum an array of job durations."""
    return aggregate(durations, lit(0).cast("bigint"), lambda acc, months: acc + months)


def cumulative_months_before(durations: Column) -> Column:
    """Return the exclusive prefix sums of a non-empty array of job durations.

    Each pass doubles the offset, so even very long job histories need only a few passes.
    """

    def add_shifted(sums: Column, offset: Column) -> Column:
        return transform(
            sums, lambda total, i: total + zero_if_null(get(sums, i - offset))
        )

    exponents = sequence(lit(0), log2(size(durations)).cast("int"))
    offsets = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return zip_with(
        aggregate(offsets, durations, add_shifted),
        durations,
        lambda total, months: total - months,
    )
