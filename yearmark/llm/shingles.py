"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from yearmark.llm.arrays import (
    lengths_to_bounds,
    bounds_to_parent_indices,
    run_starts,
    to_lists,
    to_structs,
)
from yearmark.llm.words import (
    Words,
    map_text_slices,
    window_hashes,
    count_remaining_words,
)


def shingle_hashes(text: Column | str, width: int) -> Column:
    """Return the sorted, distinct hashes of all ``width``-word shingles, after ASCII lowercasing.

    A shorter text yields one shingle of all its words, and a text with no words yields none.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, bounds = _compute_shingle_sets(texts, width)
        return to_lists(hashes.view(np.int64), bounds)

    return map_text_slices(text, hash_batch, "array<long>")


def summarize_shingle_set(
    text: Column | str, width: int, sample_fraction: float = 0.0
) -> Column:
    """Return the set's 128-bit digest (``high``, ``low``), its ``size`` and a sample (``part``).

    The sample contains the shingles in the lowest ``sample_fraction`` of the hash space. Sampling
    is therefore consistent: a shingle is sampled from every set that contains it, or from none.
    """

    def summarize_batch(texts: pa.Array) -> pa.Array:
        hashes, bounds = _compute_shingle_sets(texts, width)
        digests = b"".join(
            xxhash.xxh3_128_digest(hashes[a:b]) for a, b in pairwise(bounds)
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        is_sampled = hashes < sample_fraction * 2.0**64
        sample = to_lists(
            hashes[is_sampled].view(np.int64), lengths_to_bounds(is_sampled)[bounds]
        )
        return to_structs(
            {"high": high, "low": low, "size": np.diff(bounds), "part": sample}
        )

    return map_text_slices(
        text,
        summarize_batch,
        "struct<high long, low long, size long, part array<long>>",
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(pc.ascii_lower(texts))
    text_indices = bounds_to_parent_indices(words.bounds)
    is_shingle = (count_remaining_words(words.bounds) >= width) | run_starts(
        text_indices
    )
    hashes = window_hashes(words.hashes(), words.bounds, width)[is_shingle]
    bounds = lengths_to_bounds(is_shingle)[words.bounds]
    for start, stop in pairwise(bounds):
        hashes[start:stop].sort()
    is_first_occurrence = run_starts(text_indices[is_shingle], hashes)
    return hashes[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
