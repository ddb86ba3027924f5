"""Regex and entropy rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    split,
    transform,
)

from yearmark.llm import spans


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one ``kind`` of secret with a Java regular expression.

    The capture ``group`` of a match must meet ``min_length`` and ``min_entropy`` (bits/character).
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: Column) -> Column:
        """Return the spans of the full matches in ``text``."""

        def meets_thresholds(value: Column) -> Column:
            has_min_length = length(value) >= self.min_length
            return (
                has_min_length & (_entropy(value) >= self.min_entropy)
                if self.min_entropy
                else has_min_length
            )

        def is_secret(match: Column) -> Column:
            group_value = regexp_extract(match.value, self.pattern, self.group)
            return spans.let(
                group_value if self.group else match.value, meets_thresholds
            )

        return spans.strip_content(
            F.filter(spans.find(text, self.kind, self.pattern), is_secret)
        )


def _entropy(value: Column) -> Column:
    """Return the Shannon entropy of ``value`` in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda character: 1 - length(replace(value, character)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Well-known key and token formats, and high-entropy strings.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:\s++[A-Za-z0-9+/=]{16,}+)++)",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]*"),
    SecretRule(
        "service_token",
        r"\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|npm_|AIza)[\w-]{20,}",
        min_entropy=3.0,
    ),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,256}+@"),
    SecretRule(
        "bearer", r"Bearer ([\w.~+/-]+=*)", group=1, min_length=20, min_entropy=3.0
    ),
    SecretRule("upper_hex", r"[0-9A-F]{32,}", min_entropy=3.0),
    SecretRule("random", r"[A-Za-z0-9+/]{40,}={0,2}", min_entropy=4.5),
)

RULES = BASE_RULES + FORMAT_RULES
