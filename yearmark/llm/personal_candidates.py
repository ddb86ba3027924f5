"""Generate candidate personal data (PII) spans and the features used to classify them.

Base patterns are precise enough to redact their matches directly. Candidate patterns are
deliberately broad and overlap; a model classifies their matches. All patterns match in linear time
and without recursion, even on very long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from yearmark.llm import spans


class Pattern(NamedTuple):
    """A Java regex with a cheap prefilter regex and an optional match validator.

    Every match of ``pattern`` must contain a match of the prefilter, ``hint``.
    """

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted, lit(0), lambda acc, x: acc + x) % 10 == 0


def _is_card(value: Column) -> Column:
    return spans.let(
        _extract_digits(value), lambda d: length(d).between(13, 19) & _passes_luhn(d)
    )


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_ip(value: Column) -> Column:
    return concat(value, lit(".")).rlike(r"^(?:0*+(?:25[0-5]|2[0-4]\d|1?\d?\d)?\.){4}$")


DIGIT = "[0-9]"
LOCAL_PART = "[A-Za-z0-9._%+-]"
DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"

BASE_PATTERNS = (
    Pattern("email", rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@{DOMAIN}", "@"),
    Pattern("ip", r"(?<!\d)\d++(?:\.\d++){3}", DIGIT, _is_ip),
    Pattern("card", r"\d(?:[ -]?\d)++", DIGIT, _is_card),
    Pattern("phone", r"\+\d[ ().0-9-]+\d", DIGIT, _is_phone),
)

MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
STREET = "(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Boulevard|Blvd|Court|Way)"
TITLE = r"(?:M(?:r|rs|s|x)|Dr|Prof)\.? "
DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
AT_HOST = r"(?: ?[\[(]at[\])] ?| at | @ )[\w-]{1,63}+"

CANDIDATE_PATTERNS = (
    Pattern(
        "mailbox",
        rf"(?<![\w.+-])[\w.+-]{{1,64}}+{AT_HOST}(?:{DOT}[a-z]{{2,24}}+){{1,3}}",
        AT_HOST + DOT,
    ),
    Pattern(
        "telephone",
        r"\+?\(?\d{1,5}\)?(?:[ ./-]{1,2}\(?\d{1,8}\)?){0,4}[ ./-]\d{2,8}",
        DIGIT,
    ),
    Pattern("account", r"\d(?:[ -]?\d){6,18}(?!\d)", DIGIT),
    Pattern("ssn", r"\d{3}[ -]\d{2}[ -]\d{4}", DIGIT),
    Pattern("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?", DIGIT),
    Pattern("ipv6", r"(?<!\w)\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}", ":"),
    Pattern(
        "birthdate",
        rf"\d{{1,4}}[./-]\d\d?[./-]\d{{2,4}}|\d\d? {MONTH} \d{{4}}|{MONTH} \d\d?, \d{{4}}",
        DIGIT,
    ),
    Pattern(
        "address", rf"\d{{1,5}} (?:\p{{Lu}}\p{{L}}{{1,20}} ){{1,3}}{STREET}\b", DIGIT
    ),
    Pattern(
        "name",
        rf"\b{TITLE}\p{{Lu}}\p{{Ll}}{{1,20}}(?: \p{{Lu}}\p{{Ll}}{{1,20}})?",
        TITLE,
    ),
)

KINDS = [pattern.kind for pattern in BASE_PATTERNS + CANDIDATE_PATTERNS]

# Feature patterns for a candidate's format, its preceding context and the text directly after it.
FORMAT_PATTERNS = (
    r"^\+",
    r"\(\d+\)",
    r"^(?:\+?1[ .-])?\(?\d{3}\)?[ .-]?\d{3}[.-]\d{4}$",
    r"^0\d",
    r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$",
    r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)",
    r"^(?:19|20)\d\d ?- ?(?:19|20)\d\d$",
    r"^\d+\.\d+$",
    r"^\d{1,3}(?:[ .]\d{3})+$",
    r"::|(?::\w+){7}",
    r"@|[\[(](?:at|dot)[\])]| dot ",
)
CUES_BEFORE = (
    r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact|reach|whatsapp)",
    r"(?i)\b(?:card|visa|account|acct|iban|bank|konto|compte|cuenta)",
    r"(?i)\b(?:ssn|social security|passport|taxpayer|patient|licen[cs]e|national id)",
    r"(?i)\b(?:born|birth|dob|geboren|naissance|nacimiento)",
    r"(?i)\b(?:order|invoice|tracking|serial|isbn|sku|ticket|part|model|build|version|timestamp)",
    r"(?i)\b(?:total|population|price|pages?|score|published|updated|released|row|range)\b",
    r"(?:\w|\d[.,:/-])\z",
    r"[$€£#=] ?\z",
)
CUES_AFTER = (
    r"^(?:\w|[.,:/-]\d)",
    r"(?i)^ ?(?:bytes|km|kg|ms|people|views|units|dollars|euros|usd|eur)\b",
)


def find_valid_matches(text: Column, patterns: tuple[Pattern, ...]) -> Column:
    """Return the valid matches of all patterns, evaluating each distinct prefilter only once."""

    def match_pattern(pattern: Pattern) -> Column:
        matches = spans.find(text, pattern.kind, pattern.pattern)
        return (
            F.filter(matches, lambda m: pattern.is_valid(m.value))
            if pattern.is_valid
            else matches
        )

    def match_with_prefilter(hint: str) -> Column:
        matches = [
            match_pattern(pattern) for pattern in patterns if pattern.hint == hint
        ]
        return spans.spans_or_empty(text.rlike(hint), concat(*matches))

    return concat(
        *map(match_with_prefilter, dict.fromkeys(pattern.hint for pattern in patterns))
    )


def features(candidate: Column) -> Column:
    """Encode a candidate's kind, format and context as a numeric feature array."""
    value = candidate.value
    feature_cols = [
        *(candidate.kind == pattern.kind for pattern in CANDIDATE_PATTERNS),
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit(r"\w+")),
        size(array_distinct(split(value, ""))),
        _is_card(value),
        *map(value.rlike, FORMAT_PATTERNS),
        *map(candidate.before.rlike, CUES_BEFORE),
        *map(candidate.after.rlike, CUES_AFTER),
    ]
    return array(*(col.cast("double") for col in feature_cols))
