"""Feature hashing of word n-grams into sparse vectors."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearmark.llm.arrays import bounds_to_parent_indices, run_starts
from yearmark.llm.words import (
    HASH_MULTIPLIER,
    Words,
    hash_strings,
    to_numpy,
    window_hashes,
)

NGRAM_ORDERS = (1, 2)
INTERCEPT_INDEX = 0

LETTER_BYTES = string.ascii_letters.encode() + bytes(range(128, 256))
DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with one row per text; ``bounds`` are offsets into ``indices`` and ``values``."""

    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense weight vector."""
        return np.add.reduceat(weights[self.indices] * self.values, self.bounds[:-1])


def hash_ngrams(texts: pa.Array, bits: int) -> SparseRows:
    """Hash the n-grams of lower-cased words and of word shapes into ``2**bits`` buckets.

    Each value is the square root of the n-gram's relative frequency, so texts of different lengths
    are comparable. Every text, even an empty one, also gets the intercept feature.
    """
    words = Words.split(texts)
    text_indices = bounds_to_parent_indices(words.bounds)
    word_hashes = hash_strings(to_numpy(pc.utf8_lower(words.vocabulary)))[words.codes]
    keys = [(np.arange(len(texts)) << bits) + INTERCEPT_INDEX]
    for symbols in (word_hashes, _word_shapes(words, text_indices)):
        for order in NGRAM_ORDERS:
            buckets = window_hashes(symbols, words.bounds, order) >> np.uint64(
                64 - bits
            )
            keys.append(
                (text_indices << bits)
                + np.maximum(buckets.astype(np.int64), INTERCEPT_INDEX + 1)
            )

    sorted_keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(run_starts(sorted_keys))
    rows = sorted_keys[starts] >> bits
    indices = sorted_keys[starts] & (2**bits - 1)
    totals = np.maximum((len(keys) - 1) * np.diff(words.bounds), 1)
    values = np.sqrt(np.diff(starts, append=len(sorted_keys)) / totals[rows])
    values[indices == INTERCEPT_INDEX] = 1.0
    return SparseRows(indices, values, np.searchsorted(rows, np.arange(len(texts) + 1)))


def _word_shapes(words: Words, text_indices: np.ndarray) -> np.ndarray:
    """Hash each word's non-letter characters, case, and whether it repeats the previous word."""
    non_letter_hashes = hash_strings(
        word.translate(DIGITS_AS_ZERO, LETTER_BYTES)
        for word in to_numpy(words.vocabulary.cast(pa.binary()))
    )
    is_upper = to_numpy(pc.utf8_is_upper(words.vocabulary))
    is_lower = to_numpy(pc.utf8_is_lower(words.vocabulary))
    flags = (2 * is_upper + is_lower)[words.codes] + 4 * run_starts(
        words.codes, text_indices
    )
    return (non_letter_hashes[words.codes] ^ flags.astype(np.uint64)) * HASH_MULTIPLIER
