"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    collect_ids_and_texts,
    prose,
)
from tests.tables import assert_same_rows
from yearmark.errors import YearmarkError
from yearmark.llm import jaccard_join
from yearmark.llm.components import connected_components
from yearmark.llm.jaccard_join import drop_near_duplicates, similar_documents
from yearmark.llm.set_skipping import link_tile


def make_near_duplicate_corpus():
    """Build rows with near-threshold clusters, a transitive chain, ties and shared boilerplate."""
    boilerplate = prose("banner", 25)
    chain = prose("chain", 400).split()
    tied = prose("tie", 14).split()
    texts = [
        f"{boilerplate} {apply_random_edits(prose(cluster, 40 + 30 * cluster), 100 * cluster + i, i % 6)}"
        for cluster in range(5)
        for i in range(25)
    ]
    texts += [f"{boilerplate} {prose(f'other {i}', i)}" for i in range(30)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    texts += [" ".join(tied), " ".join(tied[:12]), " ".join(tied[3:])]
    texts += ["a b c", "A  B\nc", "a b c d", "É", "é", "x " * 5, "x " * 50]
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (None, texts[0]),
        (911, apply_random_edits(EDGE_CASE_ROWS[-2][1], 0, 99)),
    ]


def test_components_and_links_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    assert_same_rows(
        similar_documents(make_documents_df(spark, rows)),
        brute_force.find_similar_documents(rows),
    )


def test_matches_brute_force_with_small_tiles_salting_and_custom_params(
    spark, as_if_large, unusual_arrow
):
    rows = make_near_duplicate_corpus()
    result_df = similar_documents(
        make_documents_df(spark, rows), width=3, percent=65, tile_shingles=1_000
    )
    assert_same_rows(
        result_df, brute_force.find_similar_documents(rows, width=3, percent=65)
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(tile, percent):
        raise AssertionError("a core needs no tile")

    monkeypatch.setattr(jaccard_join, "link_tile", fail_if_called)
    shared_text = prose("shared", 200)
    rows = [(i, f"{shared_text} own{i}") for i in range(5, 1_505)]
    expected = [(doc_id, 197, 5, 1_499) for doc_id, _ in rows]
    assert_same_rows(similar_documents(make_documents_df(spark, rows)), expected)


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = prose("kept", 200)
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text),
        (8, text.upper()),
        *EDGE_CASE_ROWS,
        (902, ""),
    ]
    deduplicated = collect_ids_and_texts(
        drop_near_duplicates(make_documents_df(spark, rows))
    )
    assert_same_rows(deduplicated, [(3, text + " more"), *set(EDGE_CASE_ROWS)])


def test_empty_input(spark):
    assert similar_documents(make_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold(spark):
    with pytest.raises(YearmarkError, match="percentage"):
        similar_documents(make_documents_df(spark, []), percent=0)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=2, max_size=14),
    st.integers(30, 100),
    st.booleans(),
)
def test_link_tile_matches_brute_force(sets, percent, is_bipartite):
    doc_freq = Counter(token for tokens in sets for token in tokens)
    shared_tokens = [
        sorted(t for t in tokens if doc_freq[t] > 1) or [99 + i]
        for i, tokens in enumerate(sets)
    ]
    set_ids = range(len(sets))
    tile = {
        "set_id": set_ids,
        "size": [len(tokens) for tokens in sets],
        "copies": [i + 1 for i in set_ids],
        "probing": [not is_bipartite or i % 2 == 0 for i in set_ids],
        "indexed": [not is_bipartite or i % 2 == 1 for i in set_ids],
        "shingles": shared_tokens,
    }
    expected = Counter()
    for a, b in combinations(set_ids, 2):
        is_candidate = not is_bipartite or (a + b) % 2
        if is_candidate and 100 * len(sets[a] & sets[b]) >= percent * len(
            sets[a] | sets[b]
        ):
            expected.update({a: b + 1, b: a + 1})
    result = link_tile(pa.table(tile), percent).to_pydict()
    assert dict(zip(result["set_id"], result["n_links"])) == expected


def test_connected_components_of_ordered_path_and_star_graphs(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(500, i) for i in range(100, 400)]
        + [(999, 999)]
    )
    results = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    components = {}
    for node, component in results:
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == [
        [*range(41)],
        [*range(100, 400), 500],
    ]
