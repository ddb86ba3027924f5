"""Tokenisation and blank checks for job titles, employer names and free text."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all, trim

WORD_PATTERN = r"[\p{L}\p{N}]+"


def has_text(text: Column | str) -> Column:
    """Return whether the text contains a character other than an ASCII space; false for null."""
    return coalesce(trim(text) != "", lit(False))


def tokens(text: Column | str, punctuation: bool = True) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null gives an empty array.

    With ``punctuation``, each remaining character except ASCII whitespace is a separate token.
    """
    pattern = rf"{WORD_PATTERN}|\S" if punctuation else WORD_PATTERN
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(pattern), 0)


def normalise_name(name: Column | str) -> Column:
    """Trim and lowercase a name for exact matching."""
    return lower(trim(name))
