"""Exact Jaccard similarity self-join of documents on their word shingles.

No step loses a link (a pair that meets the threshold) or enumerates pairs of exact duplicates:

1. Identical shingle sets are deduplicated.
2. Sets with too many exclusive shingles cannot meet the threshold and are pruned. Counting the
   shingles in a single hash range is enough to prune most sets.
3. The remaining shingles are sorted by ascending frequency to keep common passages out of prefixes.
4. Sets that share prefix shingles are grouped into families around a pivot. Those most similar to
   the pivot form its core: their overlap with the pivot guarantees that they all link pairwise.
5. Other sets are compared only with families whose index blocks pass the positional filter. Each
   candidate family pair is split into tiles of bounded size, and ``set_skipping`` joins each tile.
6. Tiles and cores emit link counts and one edge per set, used to compute connected components.

Shingles are compared by 64-bit hash, so the probability that a collision affects a pair of texts
is about the product of their lengths divided by 2**64.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from yearmark.errors import YearmarkError
from yearmark.functions.numbers import zero_if_null
from yearmark.llm.components import connected_components
from yearmark.llm.documents import join_on_row_key, row_key
from yearmark.llm.set_skipping import link_tile
from yearmark.llm.shingles import summarize_shingle_set, shingle_hashes
from yearmark.scaling.joins import find_hot_keys, prefilter_by_keys, join_lookup
from yearmark.scaling.reuse import stage
from yearmark.scaling.sizing import get_task_count

DIGEST_COLUMNS = ["high", "low"]
SET_METADATA_COLUMNS = ["set_id", "size", "copies"]

# Step 2 samples this multiple of the maximum fraction of exclusive shingles a linked set can have.
COUNTED_MARGIN = 1.4

# Approximate limit on shingles per tile side; each set counts as at least ``MIN_SET_LOAD``.
TILE_SHINGLES = 400_000
MIN_SET_LOAD = 200
# To avoid idle tasks, tiles shrink until each task gets several, down to ``MIN_TILE_SIDE`` sets.
TILES_PER_TASK = 4
MIN_TILE_SIDE = 32


def similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two rows link if the Jaccard similarity of their ``width``-word shingle sets is greater than or
    equal to ``percent``. ``component_id`` is the smallest id in the connected component, and is
    null only if all its ids are null. Null texts and texts without words never link. Duplicate
    rows link with each other, and different texts with the same id are separate documents.
    """
    return _assign_components(docs, width, percent, tile_shingles).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, from each ``similar_documents`` component.

    Texts without words are all kept, apart from duplicate rows, which are kept once.
    """
    clustered = _assign_components(docs, width, percent, TILE_SHINGLES)
    representatives = clustered.filter(col("row_key") == col("leader.row_key"))
    counts = stage(representatives.groupBy("row_key").count())
    unique_rows = join_on_row_key(docs, counts.filter(col("count") == 1), "left_semi")
    # Only the few exact duplicates need to go through dropDuplicates.
    duplicate_rows = join_on_row_key(
        docs, stage(counts.filter(col("count") > 1)), "left_semi"
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(["row_key"])).select(
        "row.*"
    )


def _assign_components(
    docs: DataFrame, width: int, percent: int, tile_shingles: int
) -> DataFrame:
    """Return each row's set ``size``, ``n_links`` and component representative (``leader``)."""
    if width < 1 or not 0 < percent <= 100:
        raise YearmarkError(
            "shingles need at least one word, and a percentage from 1 to 100"
        )
    texts = docs.select("doc_id", "text", row_key())
    doc_digests = stage(
        texts.select(
            "doc_id", "row_key", summarize_shingle_set("text", width).alias("set")
        ).select("doc_id", "row_key", "set.high", "set.low", "set.size")
    )
    row_identity = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    first_row = F.min(row_identity).alias("first")
    sets = stage(
        doc_digests.filter(col("size") > 0)
        .groupBy(*DIGEST_COLUMNS)
        .agg(F.min("size").alias("size"), count("*").alias("copies"), first_row)
        .join(_count_exclusive_shingles(texts, width, percent), DIGEST_COLUMNS, "left")
        .withColumn("set_id", monotonically_increasing_id())
    )

    hot = find_hot_keys(doc_digests, ["row_key"], DIGEST_COLUMNS)
    candidates = sets.filter(
        100 * (col("size") - zero_if_null("private")) >= percent * col("size")
    )
    ranked = stage(
        _sort_shingles_by_frequency(
            stage(_build_full_shingle_sets(texts, candidates, width, hot)), percent
        )
    )

    hot_pivots = find_hot_keys(ranked, ["pivot"])
    families = stage(_group_by_pivot(ranked, percent, hot_pivots))
    tile_links = _find_links_by_tile(families, percent, tile_shingles)
    links = stage(_find_core_links(families, hot_pivots).union(tile_links))

    return join_lookup(
        doc_digests, _summarise_components(sets, links), DIGEST_COLUMNS, hot=hot
    ).select(
        "doc_id",
        "row_key",
        "size",
        coalesce("leader", row_identity).alias("leader"),
        zero_if_null("n_links").alias("n_links"),
    )


def _count_exclusive_shingles(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return a lower bound on the number of shingles exclusive to each set, as ``private``."""
    summary = summarize_shingle_set(
        "text", width, COUNTED_MARGIN * (100 - percent) / 100
    )
    # A plain explode would make Spark filter out empty arrays first, processing every text twice.
    return (
        texts.select(summary.alias("set"))
        .select("set.high", "set.low", explode_outer("set.part").alias("shingle"))
        .dropna(subset="shingle")
        .groupBy("shingle")
        .agg(
            F.min("high").alias("high"),
            F.max("high").alias("highest"),
            F.min("low").alias("low"),
        )
        .filter(col("high") == col("highest"))
        .groupBy(*DIGEST_COLUMNS)
        .agg(count("*").alias("private"))
    )


def _shingle_prefix(values: str, percent: int) -> Column:
    """Return the prefix of a set's shared shingles that every linked set must overlap."""
    return F.slice(
        values, 1, size(values) - expr(f"({percent} * size + 99) div 100") + 1
    )


def _build_full_shingle_sets(
    texts: DataFrame, sets: DataFrame, width: int, hot: Sequence[int]
) -> DataFrame:
    """Compute all ``shingles`` of each set from the text of its first row."""
    first_rows = sets.select("first.row_key", *SET_METADATA_COLUMNS)
    return (
        join_lookup(
            prefilter_by_keys(texts, first_rows, ["row_key"]),
            first_rows,
            "row_key",
            "inner",
            hot,
        )
        .select(*SET_METADATA_COLUMNS, shingle_hashes("text", width).alias("shingles"))
        .dropDuplicates(["set_id"])
    )


def _sort_shingles_by_frequency(full_sets: DataFrame, percent: int) -> DataFrame:
    """Sort each set's shared ``shingles`` by ascending frequency and assign its ``pivot``.

    The pivot is the smallest id among the sets that contain one of its prefix shingles.
    """
    postings = full_sets.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = stage(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_sets"), F.min("set_id").alias("holder"))
        .filter(col("n_sets") > 1)
    )
    # Safe to collect: each hot shingle exceeds one task's share, so there are fewer than tasks.
    n_postings = full_sets.select(F.sum("size")).scalar()
    hot_shingles = shared_shingles.filter(
        col("n_sets") * get_task_count(full_sets.sparkSession) > n_postings
    )
    hot = [key for (key,) in hot_shingles.select(xxhash64("shingle")).collect()]

    sorted_shingles = sort_array(collect_list(struct("n_sets", "shingle", "holder")))
    return (
        join_lookup(postings, shared_shingles, "shingle", "inner", hot)
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sorted_shingles.alias("ordered"))
        .join(full_sets.select(*SET_METADATA_COLUMNS), "set_id")
        .filter(100 * size("ordered").cast("long") >= percent * col("size"))
        .select(
            *SET_METADATA_COLUMNS,
            col("ordered.shingle").alias("shingles"),
            array_min(_shingle_prefix("ordered.holder", percent)).alias("pivot"),
        )
    )


def _group_by_pivot(sets: DataFrame, percent: int, hot: Sequence[int]) -> DataFrame:
    """Split each pivot's sets into two families: core and non-core.

    Two sets missing m and m' of a pivot's p shingles, with e and e' extra shingles, have an
    intersection of at least p - m - m' and a union of at most p + e + e'. They therefore link if
    each would meet the threshold against a set equally distant from the pivot.
    """
    pivots = sets.select(col("set_id").alias("pivot"), col("shingles").alias("centre"))
    pivot_size = size("centre").cast("long")
    n_common = col("common")
    n_missing = pivot_size - n_common
    n_extra = col("size") - n_common
    in_core = isnotnull("centre") & (
        100 * (pivot_size - 2 * n_missing) >= percent * (pivot_size + 2 * n_extra)
    )
    return (
        join_lookup(sets, pivots, "pivot", hot=hot)
        .withColumn("common", size(array_intersect("shingles", "centre")))
        .withColumn("in_core", in_core)
        .withColumn("family", 2 * col("pivot") + col("in_core").cast("int"))
        .drop("centre", "common")
    )


def _find_core_links(families: DataFrame, hot: Sequence[int]) -> DataFrame:
    """Compute the links within each core in time linear in the core's size."""
    core = families.filter("in_core").select("set_id", "pivot", "copies")
    totals = core.groupBy("pivot").agg(
        F.sum("copies").alias("all"), F.min("set_id").alias("root")
    )
    n_links = (col("all") - col("copies")).alias("n_links")
    return join_lookup(core, totals, "pivot", hot=hot).select("set_id", n_links, "root")


def _find_candidate_groups(families: DataFrame, percent: int) -> DataFrame:
    """Pair each set with every family (``other``) that may contain a match not yet found."""
    # Positional filter: the largest set size that the shingles from this position on could match.
    max_match_size = expr(
        f"(size(shingles) - pos) * {100 + percent}L div {percent} - size"
    )
    postings = families.select(
        "*", posexplode(_shingle_prefix("shingles", percent)).alias("pos", "shingle")
    ).select(
        "set_id", "family", "in_core", "size", "shingle", max_match_size.alias("reach")
    )
    index_blocks = postings.groupBy("shingle", col("family").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        count("*").alias("n_sets"),
    )
    return (
        join_lookup(postings, index_blocks, "shingle", "inner")
        .filter("least_size <= reach and size <= most_reach")
        .filter("family != other or (n_sets > 1 and not in_core)")
        .select("set_id", "other")
        .distinct()
    )


def _find_links_by_tile(
    families: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Bucket both sides of each candidate family pair and join every pair of buckets as a tile."""
    candidates = join_lookup(
        stage(_find_candidate_groups(families, percent)), families, "set_id", "inner"
    )
    load = F.sum(greatest("size", lit(MIN_SET_LOAD))).alias("load")
    side_stats = candidates.groupBy("family", "other").agg(
        count("*").cast("double").alias("n"), load
    )
    other_side_stats = side_stats.toDF("other", "family", "other_n", "other_load")
    pair_stats = stage(side_stats.join(other_side_stats, ["family", "other"]))

    n_tasks = get_task_count(families.sparkSession)
    (n_pairs,) = pair_stats.agg(zero_if_null(expr("sum(n * other_n) / 2"))).first()
    tile_side = max(MIN_TILE_SIDE, math.sqrt(n_pairs / (TILES_PER_TASK * n_tasks)))

    def bucket_count(count_column: str, load_column: str) -> Column:
        return ceil(
            greatest(col(count_column) / tile_side, col(load_column) / tile_shingles)
        )

    bucket = array("family", pmod(xxhash64("set_id"), bucket_count("n", "load")))
    other_bucket = array("other", "other_part")
    other_bucket_ids = sequence(lit(0), bucket_count("other_n", "other_load") - 1)
    tiles = (
        join_lookup(candidates, pair_stats, ["family", "other"], "inner")
        .withColumn("other_part", explode(other_bucket_ids))
        .select(
            concat(least(bucket, other_bucket), greatest(bucket, other_bucket)).alias(
                "tile"
            ),
            (bucket <= other_bucket).alias("probing"),
            (bucket >= other_bucket).alias("indexed"),
            "set_id",
            "size",
            "copies",
            "shingles",
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, percent)

    repartitioned = tiles.repartition(n_tasks, "tile")
    return repartitioned.groupBy("tile").applyInArrow(
        join_tile, "set_id long, n_links long, root long"
    )


def _summarise_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the first row of each set's component as ``leader``, and its per-row link count."""
    edges = links.select(col("set_id").alias("a"), col("root").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "set_id")
    linked_sets = components.join(sets, "set_id")
    representatives = stage(
        linked_sets.groupBy("component").agg(F.min("first").alias("leader"))
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    return (
        sets.join(
            join_lookup(components, representatives, "component"), "set_id", "left"
        )
        .join(link_counts, "set_id", "left")
        .select(
            *DIGEST_COLUMNS,
            coalesce("leader", "first").alias("leader"),
            (zero_if_null("n_links") + col("copies") - 1).alias("n_links"),
        )
    )
