"""Test tokenisation against the reference tokenizer, and packing invariants and round trips."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, prose
from tests.tables import assert_same_rows
from yearmark.llm.bin_evolution import Island
from yearmark.llm.packing import SearchConfig, build_sequences, pack
from yearmark.llm.tokens import Encoder, get_merge_ranks, tokenize_into_pieces

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.<é大😀",
    *"  |word| It|'s|'ll|12".split("|"),
]
TEXT_FRAGMENTS.append("<|endoftext|>")


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer_definition("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition, get_merge_ranks(definition))


def reference_token_ids(encoder, text):
    return encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def make_triplet_lengths(n_bins):
    """Generate lengths that fill ``n_bins`` bins of 1,000 exactly; best-fit decreasing needs more."""
    rng = np.random.default_rng(0)
    large = rng.integers(380, 490, n_bins)
    medium = rng.integers(250, (1_000 - large) // 2)
    return np.concatenate([large, medium, 1_000 - large - medium])


def assert_contiguous_packing(packed_rows, capacity):
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1, max_size=4
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert encoder.by_rank
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(encoder, text) for text in texts
    ]


def test_other_tokenizer_types_fall_back_to_reference_tokenizer():
    word_bpe_definition = read_tokenizer_definition("word_bpe_49k.json")
    encoder = Encoder(word_bpe_definition, get_merge_ranks(word_bpe_definition))
    ids, _ = encoder.encode(pa.array(["Two Words"]))
    assert not encoder.by_rank and ids.tolist() == reference_token_ids(
        encoder, "Two Words"
    )


def test_documents_round_trip_through_packed_sequences(
    spark, definition, encoder, unusual_arrow
):
    boundary_rows = [(n, "a" + " a" * (n - 2)) for n in (255, 256, 257, 512, 513)]
    rows = (
        [(n, prose(n, 1 + n % 90)) for n in range(250)] + boundary_rows + EDGE_CASE_ROWS
    )
    pieces_df = tokenize_into_pieces(make_documents_df(spark, rows), definition, 256, 0)
    packed_df = pack(
        pieces_df, 256, ["doc_id", "piece"], SearchConfig(region_size=100, children=5)
    ).cache()
    assert_contiguous_packing(packed_df.collect(), 256)

    sequences = dict(build_sequences(packed_df).select("sequence_id", "ids").collect())
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            ids[row.offset : row.offset + row.length].tolist(),
        )
        for row in packed_df.collect()
        for ids in [np.frombuffer(sequences[row.sequence_id], "<u4")]
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(encoder, text), 0]
        offsets = [0, *reversed(range(len(ids), 0, -256))]
        expected += [
            (doc_id, n, offsets[n], ids[offsets[n] : offsets[n + 1]])
            for n in range(len(offsets) - 1)
        ]
    assert_same_rows(actual, expected)


def test_evolution_beats_best_fit_decreasing():
    lengths = make_triplet_lengths(60)
    island = Island(lengths, 1_000, np.random.default_rng(0))
    initial_population = island.found(4)
    best, *_ = island.evolve(initial_population, 4, 300)
    assert np.bincount(best, lengths).max() <= 1_000 and set(best) == set(
        range(best.max() + 1)
    )
    assert best.max() + 1 <= 63 < initial_population[0].max() + 1


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, as_if_large):
    lengths = make_triplet_lengths(60)
    table = pa.table(
        {"key": range(180), "length": lengths, "offset": lengths, "region": lengths}
    )
    pieces_df = spark.createDataFrame(table)
    packed_rows = pack(pieces_df, 1_000, ["key"]).collect()
    assert assert_contiguous_packing(packed_rows, 1_000) <= 63
    assert all(row.region == row.length for row in packed_rows)
    assert_same_rows(pack(pieces_df.repartition(7), 1_000, ["key"]), packed_rows)


def test_packing_is_deterministic_after_task_retry(spark, monkeypatch):
    class FailOnceIsland(Island):
        def evolve(self, *args):
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("power cut")
            return super().evolve(*args)

    pieces_df = spark.createDataFrame(
        pa.table({"key": range(60), "length": make_triplet_lengths(20)})
    )
    expected = pack(pieces_df, 1_000, ["key"]).collect()
    monkeypatch.setattr("yearmark.llm.packing.Island", FailOnceIsland)
    assert_same_rows(pack(pieces_df, 1_000, ["key"]), expected)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="every length must be from 1 to 10"):
        pack(spark.createDataFrame([(length,)], "length long"), 10, [])


def test_empty_input(spark, definition):
    assert pack(
        tokenize_into_pieces(make_documents_df(spark, []), definition, 9, 0),
        9,
        ["doc_id"],
    ).isEmpty()
