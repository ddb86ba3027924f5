"""Deterministic assignment of rows to train/test splits and cross-validation folds.

Assignment uses a hash of the seed and the row key. Unlike ``randomSplit``, it needs no sort and
is stable when files are reordered, tasks are retried or new rows arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

from yearmark.errors import YearmarkError

SEED = 42
TRAIN_SHARE = 0.8
HASH_BUCKETS = 2**30


def fold(key_columns: Sequence[str], n_folds: int, seed: int = SEED) -> Column:
    """Hash the key columns to a uniformly distributed fold index from 0 to ``n_folds - 1``."""
    return pmod(xxhash64(lit(seed), *key_columns), lit(n_folds)).cast("int")


def assign_split(
    key_columns: Sequence[str], train_share: float = TRAIN_SHARE, seed: int = SEED
) -> Column:
    """Assign each distinct key to ``train`` with probability ``train_share``, else ``test``."""
    if not 0 <= train_share <= 1:
        raise YearmarkError(
            f"the train share must lie from 0 to 1, not at {train_share}"
        )
    return when(
        fold(key_columns, HASH_BUCKETS, seed) < train_share * HASH_BUCKETS, "train"
    ).otherwise("test")
