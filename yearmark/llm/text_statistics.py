"""Word, character and line statistics for text columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from yearmark.llm.arrays import (
    bounds_to_parent_indices,
    run_starts,
    segment_sums,
    to_structs,
)
from yearmark.llm.words import (
    HASH_MULTIPLIER,
    Words,
    map_text_slices,
    to_bytes,
    to_numpy,
    window_hashes,
    count_remaining_words,
)

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
REPEAT_WIDTH = 5

STATISTICS_SCHEMA = """struct<
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, n_upper_words long, n_letterless_words long
>"""


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all zero for a null or empty text.

    Words are split on ASCII whitespace. ``word_chars`` counts code points in words, and
    ``n_symbols`` counts those in ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by a 5-gram that occurs more than once.
    """
    return map_text_slices(text, _compute_statistics, STATISTICS_SCHEMA)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    vocabulary = words.vocabulary
    vocab_bytes, vocab_bounds = to_bytes(vocabulary)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[words.codes], words.bounds)

    n_lines, n_distinct_lines = np.array(
        [*map(_count_lines, to_numpy(texts.cast(pa.binary())))]
    ).T
    return to_structs(
        {
            "n_words": np.diff(words.bounds),
            "word_chars": sum_per_text(to_numpy(pc.utf8_length(vocabulary))),
            "n_symbols": sum_per_text(
                segment_sums(np.isin(vocab_bytes, SYMBOLS), vocab_bounds)
            ),
            "n_dup_lines": n_lines - n_distinct_lines,
            "n_repeat_words": segment_sums(_repeated_ngram_mask(words), words.bounds),
            "n_lines": n_lines,
            "n_upper_words": sum_per_text(to_numpy(pc.utf8_is_upper(vocabulary))),
            "n_letterless_words": sum_per_text(
                ~to_numpy(pc.match_substring_regex(vocabulary, r"\pL"))
            ),
        }
    )


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _repeated_ngram_mask(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    ngram_hashes = window_hashes(words.hashes(), words.bounds, REPEAT_WIDTH)
    ngram_hashes ^= (
        bounds_to_parent_indices(words.bounds).astype(np.uint64) * HASH_MULTIPLIER
    )
    starts = np.flatnonzero(count_remaining_words(words.bounds) >= REPEAT_WIDTH)
    starts = starts[ngram_hashes[starts].argsort()]
    duplicate_indices = np.flatnonzero(~run_starts(ngram_hashes[starts]))
    mask = np.zeros(len(ngram_hashes), dtype=bool)
    for offset in range(REPEAT_WIDTH):
        mask[starts[duplicate_indices] + offset] = mask[
            starts[duplicate_indices - 1] + offset
        ] = True
    return mask
