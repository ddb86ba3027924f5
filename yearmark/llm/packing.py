"""Bin-pack document chunks into as few training sequences as possible.

Chunks that fill a sequence skip packing. The rest are randomly assigned to fixed-size *regions*.
Each region is a representative sample of the lengths, so packing it independently wastes very
little space. A grouping genetic algorithm searches each region with several islands, one Spark
group per island. Between epochs, a shuffle migrates each island's best packings to the next island
in a ring topology. Islands see only lengths and use seeded RNGs, so task retries are deterministic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
)

from yearmark.functions.matrices import as_lists, as_matrix
from yearmark.llm.bin_evolution import Island
from yearmark.llm.numbering import number_rows
from yearmark.scaling.reuse import stage
from yearmark.scaling.sizing import get_task_count

PACKING_SCHEMA = (
    "region long, island int, lengths array<int>, bins array<int>, cost double"
)


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings. ``children`` and ``migrants`` are counts per island per epoch."""

    region_size: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 40
    migrants: int = 1
    seed: int = 0


def pack(
    chunks_df: DataFrame,
    capacity: int,
    key_cols: Sequence[str],
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Pack rows by ``length``, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Offsets start at 0 and leave no gaps. Sequence ids are unique but not consecutive. ``key_cols``
    determine the region assignment, so the result is independent of file layout and partitioning.
    Keys may be null or duplicated; every row is still packed. A length that is null or outside
    1 to ``capacity`` raises an error.
    """
    length = col("length")
    is_full = when(length.between(1, capacity), length == capacity).otherwise(
        raise_error(f"every length must be from 1 to {capacity}")
    )
    numbered_df = stage(
        number_rows(chunks_df, is_full, [*key_cols, "length"])
        .withColumnRenamed("group", "is_full")
        .withColumn("length", col("row.length").cast("int"))
    )
    full_df = numbered_df.filter("is_full").select(
        "row",
        (2 * col("number")).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )
    items_df = numbered_df.filter("not is_full").select(
        "row",
        "length",
        expr(f"number div {config.region_size}").alias("region"),
        (col("number") % config.region_size).cast("int").alias("item"),
    )

    bins_df = _find_best_packings(items_df, capacity, config).select(
        "region", posexplode("bins").alias("item", "bin")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("region", "bin").orderBy("item")
    )
    packed_df = items_df.join(bins_df, ["region", "item"]).select(
        "row",
        (2 * (col("region") * config.region_size + col("bin")) + 1).alias(
            "sequence_id"
        ),
        (cumulative_length - length).alias("offset"),
    )
    row = col("row").withField("sequence_id", col("sequence_id"))
    result_df = full_df.union(packed_df).select(
        row.withField("offset", col("offset")).alias("row")
    )
    return result_df.select("row.*")


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id`` and collect ``doc_ids`` and ``offsets``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    items_df: DataFrame, capacity: int, config: SearchConfig
) -> DataFrame:
    """Return the lowest-cost ``bins`` assignment across all islands for each ``region``."""
    lengths = sort_array(collect_list(struct("item", "length"))).getField("length")
    packings_df = (
        items_df.groupBy("region")
        .agg(lengths.alias("lengths"))
        .withColumn("island", explode(sequence(lit(0), lit(config.islands - 1))))
    )
    for epoch in range(config.epochs):
        packings_df = _run_epoch(packings_df, capacity, config, epoch)
    best_bins = F.min(struct("cost", "bins")).bins
    return stage(packings_df.groupBy("region").agg(best_bins.alias("bins")))


def _run_epoch(
    packings_df: DataFrame, capacity: int, config: SearchConfig, epoch: int
) -> DataFrame:
    """Evolve each island and migrate copies of its best packings to the next island."""

    def evolve_island(table: pa.Table) -> pa.Table:
        region = table["region"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, region, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        if epoch:
            population = sorted(
                as_matrix(table["bins"].combine_chunks()), key=np.ndarray.tobytes
            )
        else:
            population = island.found(config.population)
        survivors = island.evolve(population, config.population, config.children)
        migrants = survivors[: config.migrants]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.islands
        ] * len(migrants)
        return pa.table(
            {
                "region": [region] * len(target_islands),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": as_lists(np.tile(lengths, (len(target_islands), 1))),
                "bins": as_lists(np.array(survivors + migrants, np.int32)),
                "cost": [island.cost(bins) for bins in survivors + migrants],
            }
        )

    partitioned_df = packings_df.repartition(
        get_task_count(packings_df.sparkSession), "region", "island"
    )
    return partitioned_df.groupBy("region", "island").applyInArrow(
        evolve_island, PACKING_SCHEMA
    )
