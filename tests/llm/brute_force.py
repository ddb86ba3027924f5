"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import re
from collections import Counter
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingle_set(text, width=5):
    words = WORD_PATTERN.findall(lower_ascii(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_similar_documents(rows, width=5, percent=80):
    """Cluster (id, text) rows by all-pairs Jaccard similarity.

    Return (id, shingle count, minimum id in the connected component, degree) for each row.
    """
    shingles = [shingle_set(text, width) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    min_ids = [
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    ]
    return [
        (row[0], len(shingles[i]), min_ids[i], degrees[i]) for i, row in enumerate(rows)
    ]


def text_statistics(text):
    """Count words, code points in words, symbols, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def find_license_phrases(text):
    """Search the text for the three base licence phrases.

    Return the word count, match count, word offsets of the first and last match, and labels.
    """
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    matches = [
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def passes_luhn(digits):
    terms = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


def personal_spans(text):
    """Return (kind, start, end) PII spans for emails, IPs, cards and phones, in that order."""

    def get_digits(value):
        return re.findall("[0-9]", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secret_spans(text):
    """Return (kind, start, end) spans for secret assignments, access keys and hex strings.

    Spans are sorted by start offset.
    """
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = {"assign": (assignment, 2, 8), "access": ("AKIA[A-Z0-9]+", 0, 16)}
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in (
            rules | {"hex": ("[0-9a-f]+", 0, 32)}
        ).items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
