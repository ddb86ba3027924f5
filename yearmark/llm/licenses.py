"""Detect the licences in each document and determine their combined usage category.

One Aho-Corasick automaton finds all notice phrases and ``SPDX-License-Identifier`` tags in a
single pass over a batch of texts. Only texts with a match are processed further: tags and notices
are parsed into expressions, which ``license_expressions`` evaluates. No shuffle is required.
"""

import math
import re
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from yearmark.llm.license_catalog import (
    BASE_PHRASES,
    GRANT_PHRASES,
    SPDX_TAG,
    build_notice_phrases,
)
from yearmark.llm.license_expressions import evaluate, licenses_in, tokenize_expression
from yearmark.llm.words import map_text_slices, to_bytes

SCAN_RESULT_TYPE = """struct<
    n_words long, n_base long, first_word long, last_word long, base_labels array<string>,
    labels array<string>, score double, expression string, usage string
>"""
EMPTY_SCAN_RESULT = {"n_base": 0, "base_labels": [], "labels": [], "score": 0.0}

# Words are runs of digits, letters and non-ASCII bytes; every other byte maps to a space.
NORMALISATION_TABLE = re.sub(rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower())

# Evidence weights for an SPDX tag, an explicit licence grant and a plain mention.
TAG_EVIDENCE = 0.99
GRANT_EVIDENCE = 0.9
MENTION_EVIDENCE = 0.6
# A grant phrase or an "or" applies to a notice that follows within this many words.
NEARBY_WORDS = 8


class PhraseMatch(NamedTuple):
    """A matched phrase with its text index, word range ``[start, stop)`` and end byte offset."""

    text: int
    start: int
    stop: int
    end_byte: int
    phrase: str


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan each document for licences, returning ``doc_id``, ``n_words`` and:

    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the count, first and last position,
      and labels of matches for "MIT license", "Apache license" and "General Public License";
    - ``labels``: all detected licences, as sorted lower-case identifiers;
    - ``score``: confidence from 0 to 1 that the text declares its own licence;
    - ``expression`` and ``usage``: the combined licence expression and its ``UsageCategory``.

    A text with no licence, including a null or empty one, has no labels, a score of 0, and null
    positions, expression and usage. Every input row is returned, regardless of its id.
    """
    label_by_phrase = build_notice_phrases()
    automaton = ahocorasick.Automaton()
    for phrase in (*label_by_phrase, *GRANT_PHRASES, SPDX_TAG):
        automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    automaton.make_automaton()
    result_type = to_arrow_type(DataType.fromDDL(SCAN_RESULT_TYPE))

    def scan_batch(texts: pa.Array) -> pa.Array:
        n_words, matches = _find_phrase_matches(texts, automaton)
        summaries = {
            text_index: _summarise_matches(
                texts[text_index].as_py().encode(), list(text_matches), label_by_phrase
            )
            for text_index, text_matches in groupby(matches, lambda match: match.text)
        }
        rows = [
            summaries.get(i, EMPTY_SCAN_RESULT) | {"n_words": count}
            for i, count in enumerate(n_words)
        ]
        return pa.array(rows, result_type)

    scanned = docs.select(
        "doc_id", map_text_slices("text", scan_batch, SCAN_RESULT_TYPE).alias("scan")
    )
    return scanned.select("doc_id", "scan.*")


def _find_phrase_matches(
    texts: pa.Array, automaton: ahocorasick.Automaton
) -> tuple[np.ndarray, list[PhraseMatch]]:
    """Return the word count of each text and all phrase matches, ordered by end position."""
    data, bounds = to_bytes(pc.binary_join_element_wise(" ", texts, " ", ""))
    normalised = np.frombuffer(data.tobytes().translate(NORMALISATION_TABLE), np.uint8)
    in_word = normalised != ord(" ")
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    word_offsets = starts.searchsorted(bounds)

    # The automaton expects each word to be delimited by a single space on both sides.
    in_word[0] = in_word[ends] = True
    separator_positions = np.cumsum(ends - starts + 1)
    matches = []
    for end_position, phrase in automaton.iter(
        normalised[in_word].tobytes().decode("latin-1")
    ):
        last_word = separator_positions.searchsorted(end_position)
        text_index = word_offsets.searchsorted(last_word, "right") - 1
        stop = last_word + 1 - word_offsets[text_index]
        if (start := stop - len(phrase.split())) >= 0:
            matches.append(
                PhraseMatch(
                    text_index,
                    start,
                    stop,
                    ends[last_word] - bounds[text_index] - 1,
                    phrase,
                )
            )
    return np.diff(word_offsets), matches


def _summarise_matches(
    text: bytes, matches: list[PhraseMatch], label_by_phrase: dict[str, str]
) -> dict:
    tags = [
        tokenize_expression(text, match.end_byte)
        for match in matches
        if match.phrase == SPDX_TAG
    ]
    tagged_licenses = {name for tokens in tags for name in licenses_in(tokens)}
    statements = {tuple(tokens): TAG_EVIDENCE for tokens in tags if licenses_in(tokens)}
    for tokens, evidence in _extract_notices(text, matches, label_by_phrase):
        if not tagged_licenses.issuperset(licenses_in(tokens)):
            statements[tuple(tokens)] = max(evidence, statements.get(tuple(tokens), 0))
    if not statements:
        return EMPTY_SCAN_RESULT

    base_matches = [match for match in matches if match.phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[match.phrase] for match in base_matches}
    clauses = [
        f"({' '.join(tokens)})" if len(tokens) > 1 else tokens[0]
        for tokens in statements
    ]
    return {
        "n_base": len(base_matches),
        "first_word": min((match.start for match in base_matches), default=None),
        "last_word": max((match.start for match in base_matches), default=None),
        "base_labels": sorted(base_labels),
        "labels": sorted(base_labels.union(*map(licenses_in, statements))),
        "score": 1 - math.prod(1 - evidence for evidence in statements.values()),
        "expression": " and ".join(clauses),
        "usage": min(map(evaluate, statements)).name.lower(),
    }


def _extract_notices(
    text: bytes, matches: list[PhraseMatch], label_by_phrase: dict[str, str]
) -> list[tuple[list[str], float]]:
    """Extract free-text notices and their evidence weights, using leftmost-longest matching."""
    notices, previous, grant_scope_end = [], None, -1
    for match in sorted(matches, key=lambda match: (match.start, -match.stop)):
        if match.phrase in GRANT_PHRASES:
            grant_scope_end = match.stop + NEARBY_WORDS
        if match.phrase not in label_by_phrase or (
            previous and match.start < previous.stop
        ):
            continue
        is_near = previous and match.start - previous.stop <= NEARBY_WORDS
        if is_near and b" or " in text[previous.end_byte : match.end_byte].translate(
            NORMALISATION_TABLE
        ):
            notices[-1][0].extend(["or", label_by_phrase[match.phrase]])
        else:
            evidence = (
                GRANT_EVIDENCE if match.start <= grant_scope_end else MENTION_EVIDENCE
            )
            notices.append(([label_by_phrase[match.phrase]], evidence))
        previous = match
    return notices
