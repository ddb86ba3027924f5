"""Joins and deduplication that handle skewed keys, such as a very common school, employer or person."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from yearmark.scaling.frequent import find_frequent_values_by_kind
from yearmark.scaling.sizing import is_small, get_task_count

# Keys with at least this share of the rows are salted across all tasks; at most 1,000 can qualify.
HOT_KEY_SHARE = 0.001

# Maximum number of 64-bit words in the ``prefilter_by_keys`` Bloom filter: 16 MB with their indexes.
BLOOM_FILTER_WORDS = 2**20
BLOOM_FILTER_NUM_HASHES = 3


def find_hot_keys(df: DataFrame, *join_keys: Sequence[str] | Column) -> list[int]:
    """Return the hot key hashes for several joins in one pass, or an empty list if ``df`` is small.

    Each of ``join_keys`` is either the column names for one join or an array column of its key
    values. Hashes are used because they are compact and support any type, including nulls.
    """

    def build_hash_array(key: Sequence[str] | Column) -> Column:
        if isinstance(key, Column):
            return transform(key, lambda value: xxhash64(value))
        return array(xxhash64(*key))

    if is_small(df):
        return []
    hashes_df = df.select(
        posexplode(array(*map(build_hash_array, join_keys))).alias("kind", "hashes")
    )
    values_df = hashes_df.select("kind", explode("hashes").alias("value"))
    return sorted(
        {
            row.value
            for row in find_frequent_values_by_kind(values_df, HOT_KEY_SHARE).collect()
        }
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str | Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, as a left, inner, semi or anti join.

    Spark broadcasts a small lookup table automatically, and a small ``df`` cannot overload a task.
    When both sides are large, the hot keys of ``df`` are salted. Finding them takes a pass over
    ``df``, unless their hashes are passed as ``hot``.
    """
    key_columns = [join_key] if isinstance(join_key, str) else list(join_key)
    if is_small(lookup_df) or is_small(df):
        hot = ()
    elif hot is None:
        hot = find_hot_keys(df, key_columns)
    if not hot:
        return df.join(lookup_df, key_columns, how)

    is_hot = xxhash64(*key_columns).isin(list(hot))
    n_salts = get_task_count(df.sparkSession)
    # Salting by partition ID separates even exact duplicates and, unlike rand(), is stable on retry.
    row_salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    lookup_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return (
        df.withColumn("_salt", row_salt)
        .join(
            lookup_df.withColumn("_salt", explode(lookup_salts)),
            [*key_columns, "_salt"],
            how,
        )
        .drop("_salt")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    An exact join must follow; this reduces the wide rows that reach it. Key sets too large to
    broadcast use a bounded Bloom filter, whose false positive rate rises past about 10 million keys.
    """
    if is_small(keys_df):
        return df.join(keys_df, list(join_key), "left_semi")
    key_hash = xxhash64(*join_key)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bitmask = lit(0)
    for hash_index in range(BLOOM_FILTER_NUM_HASHES):
        bit_index = (
            shiftrightunsigned(key_hash, 58 - 6 * hash_index).bitwiseAND(63).cast("int")
        )
        bitmask = bitmask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, key: Sequence[str], hot: Sequence[int]
) -> DataFrame:
    """Return ``updates_df`` plus the rows of ``target_df`` whose key has no update."""
    unchanged_df = join_lookup(
        target_df, updates_df.select(*key).distinct(), key, "left_anti", hot
    )
    return updates_df.unionByName(unchanged_df).select(target_df.columns)


def get_latest_per_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the latest row for each key, according to ``order_by``.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    value_columns = [column for column in df.columns if column != key]
    latest = max_by(struct(*value_columns), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("newest")).select(key, "newest.*")
