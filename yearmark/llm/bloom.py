"""A bounded-size Bloom filter, built with Spark and probed with NumPy inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

# Capped at 2**22 64-bit words (32 MiB). Beyond that, more hashes only add false positives.
MAX_ADDRESS_BITS = 22
WORDS_PER_HASH = 4
BITS_PER_HASH = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: each hash sets a few bits within one of the ``words``."""

    words: np.ndarray

    @classmethod
    def of(cls, hashes_df: DataFrame) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of uniformly distributed 64-bit hashes."""
        size = 2 ** min(
            (WORDS_PER_HASH * hashes_df.count() + 1).bit_length(), MAX_ADDRESS_BITS
        )

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy().view(np.uint64)
                masks = {
                    "address": _word_indices(values, size),
                    "bits": _bit_masks(values).view(np.int64),
                }
                yield pa.record_batch(masks)

        masks_df = hashes_df.mapInArrow(compute_masks, "address long, bits long")
        addresses, bits = (
            masks_df.groupBy("address").agg(bit_or("bits")).toArrow().columns
        )
        words = np.zeros(size, np.uint64)
        words[addresses.to_numpy()] = bits.to_numpy().view(np.uint64)
        return cls(words)

    def might_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with few false positives and no false negatives."""
        words = self.words[_word_indices(hashes, len(self.words))]
        is_match = words != 0
        is_match[is_match] = _bit_masks(hashes[is_match]) & ~words[is_match] == 0
        return is_match


def _word_indices(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - size.bit_length())).view(np.int64)


def _bit_masks(hashes: np.ndarray) -> np.ndarray:
    bits = np.zeros_like(hashes)
    for i in range(BITS_PER_HASH):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
    return bits
