"""Test rendezvous sharding: key distribution, rebalancing, slot numbering and output files."""

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.plans import max_partition_share, get_query_plan
from tests.tables import assert_same_rows
from yearmark.errors import YearmarkError
from yearmark.llm.numbering import number_rows
from yearmark.llm.sharding import build_shard_manifest, assign_shard, write_shards

ROWS = [(n, prose(n % 50, 8)) for n in range(300)] + EDGE_CASE_ROWS
N_KEYS = 40_000


def count_shard_moves(spark, old_shards, new_shards):
    """Count the keys for each (old shard, new shard) pair."""
    counts_df = (
        spark.range(N_KEYS)
        .groupBy(assign_shard("id", old_shards), assign_shard("id", new_shards))
        .count()
    )
    return {(old, new): count for old, new, count in counts_df.collect()}


def test_key_distribution_is_proportional_to_shard_weights(spark):
    weights = {0: 1, 5: 2, 9: 5}
    for (shard, _), count in count_shard_moves(spark, weights, weights).items():
        assert count / N_KEYS == pytest.approx(weights[shard] / 8, abs=0.01)


@pytest.mark.parametrize(
    ("before", "after", "changed", "share"),
    [
        (24, 25, 24, 1 / 25),
        (4, {0: 1, 1: 1, 3: 1}, 2, 1 / 4),
        (3, {0: 1, 1: 2, 2: 1}, 1, 1 / 6),
    ],
    ids=["added", "removed", "reweighted"],
)
def test_resharding_moves_minimum_number_of_keys(spark, before, after, changed, share):
    move_counts = {
        pair: n
        for pair, n in count_shard_moves(spark, before, after).items()
        if pair[0] != pair[1]
    }
    assert all(changed in pair for pair in move_counts)
    assert sum(move_counts.values()) / N_KEYS == pytest.approx(share, rel=0.1)


def test_manifest_is_complete_and_independent_of_partitioning(spark, settings):
    manifest_df = build_shard_manifest(make_documents_df(spark, ROWS), 5, 6)
    rows = manifest_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows([row[:3] for row in rows], expected)
    for shard, size in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(size)
        )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(dict(ROWS))
    assert "Python" not in get_query_plan(manifest_df)

    settings({"spark.sql.shuffle.partitions": "13"})
    assert_same_rows(
        build_shard_manifest(make_documents_df(spark, ROWS[::-1]).repartition(7), 5, 6),
        rows,
    )


def test_row_numbering_spreads_skewed_key_across_partitions(
    spark, as_if_large, settings
):
    settings({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(60_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) as key"
    )
    numbered_df = number_rows(skewed_df, col("key") % 2, ["key"]).filter("number >= 0")
    assert max_partition_share(numbered_df) < 0.15
    group_stats_df = numbered_df.groupBy("group").agg(
        count_distinct("number"), F.max("number")
    )
    assert_same_rows(group_stats_df, [(0, 40_000, 39_999), (1, 20_000, 19_999)])


def test_written_shards_contain_all_rows(spark, tmp_path):
    write_shards(
        make_documents_df(spark, ROWS), "doc_id", {0: 1, 1: 3}, f"{tmp_path}/shards"
    )
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(shards_df.select("doc_id", "text"), ROWS)
    assert shards_df.filter(
        col("shard") != assign_shard("doc_id", {0: 1, 1: 3})
    ).isEmpty()


def test_empty_input(spark):
    assert build_shard_manifest(make_documents_df(spark, []), 2, 3).isEmpty()


@pytest.mark.parametrize("shards", [0, {0: 1, 1: 0}, {0: float("nan")}])
def test_invalid_shard_weights_raise(shards):
    with pytest.raises(YearmarkError, match="positive"):
        assign_shard("id", shards)
