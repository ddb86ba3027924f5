"""Sharding by weighted rendezvous hashing, using only built-in Spark functions.

Each shard is scored by hashing its id with the record's key, and the record is assigned to the
highest-scoring shard. Assignment needs no lookup table or shuffle, and when a shard is added,
removed or reweighted, records move only into or out of that shard.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    crc32,
    lit,
    ln,
    map_from_arrays,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from yearmark.errors import YearmarkError
from yearmark.llm.documents import text_or_empty
from yearmark.llm.numbering import number_rows
from yearmark.llm.spans import let
from yearmark.scaling.sizing import get_task_count

# Either a count of equally weighted shards (ids start at 0), or a mapping of shard id to weight.
ShardSpec = int | Mapping[int, float]

# Bytes per record for the id, in addition to the text.
RECORD_OVERHEAD = 8


def assign_shard(key: Column | str, shards: ShardSpec) -> Column:
    """Return the shard for each key, distributing keys in proportion to the shard weights.

    Keys are hashed as strings, so 7 and "7" map to the same shard. Null is a regular key.
    """
    weights = _shard_weights(shards)
    shard_ids = lit(list(weights))
    shard_weights = lit([float(weight) for weight in weights.values()])

    def select_shard(key_hash: Column) -> Column:
        def score_shard(shard: Column, weight: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5
            ) / 2.0**52
            return struct((ln(uniform) / weight).alias("score"), shard.alias("shard"))

        return array_max(zip_with(shard_ids, shard_weights, score_shard)).shard

    return let(
        xxhash64((col(key) if isinstance(key, str) else key).cast("string")),
        select_shard,
    )


def build_shard_manifest(
    docs: DataFrame, shards: ShardSpec, next_shards: ShardSpec
) -> DataFrame:
    """Return each document's shard assignment before and after resharding to ``next_shards``.

    Columns: ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard``, ``slot`` and ``next_shard``.
    Slots are contiguous from 0 in a deterministic pseudorandom order. Null text is treated as
    empty. Rows with the same id, including null, share a shard but get separate slots.
    """
    records_df = docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    numbered_df = number_rows(
        records_df, assign_shard("doc_id", shards), records_df.columns
    )
    return numbered_df.select(
        "row.*",
        col("group").alias("shard"),
        col("number").alias("slot"),
        assign_shard("row.doc_id", next_shards).alias("next_shard"),
    )


def write_shards(df: DataFrame, key: str, shards: ShardSpec, path: str) -> None:
    """Write ``df`` to the new directory ``path`` as Parquet, partitioned by ``shard``.

    An existing ``shard`` column is replaced. Each shard is split across tasks in proportion to its
    weight, so no shard has to fit in a single task.
    """
    weights = _shard_weights(shards)
    n_tasks = get_task_count(df.sparkSession)
    total_weight = sum(weights.values())
    writer_counts = [
        math.ceil(n_tasks * weight / total_weight) for weight in weights.values()
    ]
    writers_per_shard = map_from_arrays(lit(list(weights)), lit(writer_counts))
    salted_df = df.withColumn("shard", assign_shard(key, shards)).select(
        struct("*").alias("row"),
        "shard",
        pmod(xxhash64(key), writers_per_shard[col("shard")]).alias("writer"),
    )
    salted_df.hint("rebalance", "shard", "writer").select("row.*").write.parquet(
        path, partitionBy="shard"
    )


def _shard_weights(shards: ShardSpec) -> Mapping[int, float]:
    weights = dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else shards
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise YearmarkError(
            "sharding needs at least one shard, and positive, finite weights"
        )
    return weights
