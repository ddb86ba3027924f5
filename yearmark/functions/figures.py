"""Parse school statistics and employer sizes from scraped text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

from yearmark.functions.numbers import finite_or_null, read_number

# Source pages use two en dashes as a placeholder for missing values.
NO_DATA = "––"

HEADCOUNT_PATTERN = "[0-9]{1,9}(?![0-9])"


def money(text: Column) -> Column:
    """Parse an amount from the text's digits and dots, multiplying by 1,000 if ``K`` is present."""
    amount = read_number(regexp_replace(text, "[^0-9.]", ""), exponent=False)
    return finite_or_null(amount * when(text.contains("K"), 1000).otherwise(1))


def percentage(text: Column) -> Column:
    """Parse text such as ``85%`` into a fraction, assuming the last character is the unit."""
    return read_number(trim(left(text, length(text) - 1)), exponent=False) / 100


def parse_headcount_range(text: Column) -> tuple[Column, Column]:
    """The least and greatest headcount of a band such as ``1,001-5,000 employees``.

    An open band (``10,001+``) has no greatest, a single number is both, and a wording that does
    not start with a number has neither.
    """
    normalized = translate(text, ", ", "")

    def extract_headcount(pattern: str) -> Column:
        return nullif(regexp_extract(normalized, pattern, 1), lit("")).cast("int")

    lower_bound = extract_headcount(f"^({HEADCOUNT_PATTERN})")
    upper_bound = extract_headcount(f"^{HEADCOUNT_PATTERN}[-–]({HEADCOUNT_PATTERN})")
    return lower_bound, when(
        normalized.rlike(f"^{HEADCOUNT_PATTERN}[-–+]"), upper_bound
    ).otherwise(lower_bound)
