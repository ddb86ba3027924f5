"""Connected components of arbitrarily large graphs, using randomised contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from yearmark.scaling.joins import join_lookup
from yearmark.scaling.reuse import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` id for each ``node`` on an edge between distinct ids ``a`` and ``b``.

    Each round merges every node into the lowest-ranked of itself and its neighbours. The ranking
    is fixed for two rounds, which collapses any star, and then re-randomised, which shrinks any
    chain by a constant fraction. The number of rounds is therefore logarithmic in the size of the
    largest component. Every round is staged to shared storage, and no task ever holds a node's
    adjacency list in memory.
    """
    mappings = []
    edges = edges.filter(col("a") != col("b"))
    for round_number in count():
        symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
        sort_key = (
            xxhash64("to", lit(round_number // 2)) if round_number >= 2 else col("to")
        )
        mapping = stage(
            symmetric_edges.select(
                col("a").alias("node"), explode(array("a", "b")).alias("to")
            )
            .groupBy("node")
            .agg(min_by("to", sort_key).alias("component"))
        )
        mappings.append(mapping)
        contracted = _relabel_merged_nodes(
            _relabel_merged_nodes(edges, "a", mapping), "b", mapping
        )
        edges = stage(contracted.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break

    components = mappings.pop()
    while mappings:
        components = stage(
            _relabel_merged_nodes(mappings.pop(), "component", components)
        )
    return components


def _relabel_merged_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    lookup = mapping.select(col("node").alias(column), col("component").alias("next"))
    relabelled = join_lookup(df, lookup, column).withColumn(
        column, coalesce("next", column)
    )
    return relabelled.select(df.columns)
