"""The words and word windows of many texts at once, as arrays, for use inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from yearmark.llm.arrays import lengths_to_bounds, bounds_to_parent_indices, run_starts

# Texts are worked on in slices of about this size, which bounds the memory of a Python worker.
SLICE_BYTES = 2 * 2**20

# An odd number with evenly mixed bits (2**64 over the golden ratio) that chains word hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(
    batch: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """A batch as runs of whole texts, with null made empty, each after its first row's number."""
    texts = batch.cast(pa.string()).fill_null("")
    numbers = lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1] // slice_bytes
    for start, stop in pairwise([*np.flatnonzero(run_starts(numbers)), len(texts)]):
        yield start, texts[start:stop]


def map_text_slices(
    text: Column | str, compute: Callable[[pa.Array], pa.Array], result: str
) -> Column:
    """A column of type ``result`` from a function of a slice of texts, none of them null."""

    @arrow_udf(result)
    def in_slices(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute(texts) for _, texts in iter_text_slices(batch)]
        )

    return in_slices(text)


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and their bounds."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``to_bytes``."""
    offsets = pa.py_buffer(bounds.astype(np.int32))
    return pa.StringArray.from_buffers(len(bounds) - 1, offsets, pa.py_buffer(data))


def to_numpy(column: pa.Array) -> np.ndarray:
    """Any Arrow column, also of strings or booleans, as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def hash_strings(strings: Iterable[str | bytes]) -> np.ndarray:
    """A 64-bit hash of each string that is the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64)


@dataclass(frozen=True)
class Words:
    """Texts as ``codes`` into a ``vocabulary``, so that each different word is examined once."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space."""
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(
            encoded.dictionary,
            codes[is_word],
            lengths_to_bounds(is_word)[pieces.offsets],
        )

    def hashes(self) -> np.ndarray:
        """The hash of every word."""
        return hash_strings(to_numpy(self.vocabulary.cast(pa.binary())))[self.codes]


def window_hashes(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
    """For every word, a hash of the ``width`` words from it on, or of those its text has left."""
    places = np.arange(len(hashes)) + bounds_to_parent_indices(bounds) * (width - 1)
    length = len(hashes) + len(bounds) * (width - 1)
    padded = np.zeros(length + width, np.uint64)
    padded[places] = hashes
    windows = np.zeros(length, np.uint64)
    for offset in range(width):
        windows *= HASH_MULTIPLIER
        windows += padded[offset : offset + length]
    return windows[places]


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """For every word, how many its text has from it on."""
    return np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
