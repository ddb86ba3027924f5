"""Test benchmark contamination detection on exact copies, reparameterised copies and near misses.

All questions are synthetic.
"""

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    prose,
)
from tests.tables import assert_same_rows
from yearmark.llm.bloom import BloomFilter
from yearmark.llm.decontamination import detect_contamination, drop_contaminated

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to see {1}, and {1} walks {4} {5} to see {2}. If {2} then joins {6} and "
    "{7} for {3} more {5}, how far has {8} gone?"
)
ITEM = QUESTION_TEMPLATE.format(
    "Tom", "Ann", "Raj", 3, 12, "miles", "Tom", "Ann", "Raj"
)
OTHER_NAMES = ("Mary Lou", "Bo", "Zoë")
SHORT_ITEM = "Which gas do größere plants absorb?"

# (text, is contaminated, is reparameterised)
CASES = [
    (ITEM, True, False),
    (ITEM.upper().replace(" ", " \n").replace(",", " —"), True, False),
    (ITEM.lower()[20:], True, False),
    (
        QUESTION_TEMPLATE.format(*OTHER_NAMES, "2.5", "forty", "km", *OTHER_NAMES),
        True,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Kim", "Bo", "Zoë", 7, 9, "km", "Sam", "Lee", "Max"),
        False,
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Bo", "Bo", "Bo", 7, 7, "km", "Bo", "Bo", "Bo"),
        False,
        False,
    ),
    (ITEM[:38], False, False),
    (f"“{SHORT_ITEM.upper()}”", True, False),
    (SHORT_ITEM.replace("absorb", "emit"), False, False),
    ("yes it is", False, False),
    ("7 km 8 km Bo 9 km Al 1 km", False, False),
]


def make_benchmark_df(spark, *extra):
    items = [
        (1, ITEM),
        (1, ITEM),
        (None, SHORT_ITEM),
        (3, "Yes it is"),
        (4, None),
        (5, ""),
        *extra,
    ]
    items.append((6, "1 mile 2 miles Jo 3 miles Ed 4 miles"))
    return spark.createDataFrame(items, "item_id long, text string")


def test_detects_copies_and_consistent_template_matches(spark, unusual_arrow):
    rows = [
        (i, f"{prose(i, 40)} {case[0]} {prose(-i, 40)}") for i, case in enumerate(CASES)
    ]
    results = detect_contamination(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), make_benchmark_df(spark)
    ).collect()
    expected = [(i, *case[1:]) for i, case in enumerate(CASES)]
    expected += [(doc_id, False, False) for doc_id, _ in EDGE_CASE_ROWS]
    assert_same_rows(
        [(r.doc_id, r.contaminated, r.reparameterised) for r in results], expected
    )
    assert [(row.item_ids, row.coverage) for row in results if row.doc_id == 0] == [
        ([1], 1.0)
    ]


def get_contamination_results(spark, items, texts):
    """Return (contaminated, coverage, reparameterised) for each text."""
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    results = detect_contamination(
        docs_df, make_benchmark_df(spark, *enumerate(items, 10))
    ).collect()
    return [
        (row.contaminated, row.coverage, row.reparameterised) for row in sorted(results)
    ]


def test_detects_reparameterised_item_with_many_slots(spark):
    item = "Tom ran 5 miles in 40 minutes and Ann ran 3 miles in 30 minutes. Who was faster?"
    reparameterised = (
        "Raj ran 8 km in 50 minutes and Bo ran 6 km in 45 minutes. Who was faster?"
    )
    inconsistent = (
        "Raj ran 8 km in 8 minutes and Raj ran 8 km in 8 minutes. Who was faster?"
    )
    results = get_contamination_results(
        spark, [item], [item, reparameterised, inconsistent]
    )
    assert results == [(True, 1.0, False), (True, 1.0, True), (False, 0.0, False)]


def test_long_slot_values_do_not_reduce_short_item_coverage(spark):
    item = "Mary Lou Smith paid 1,250,000.50 dollars for the old farm"
    texts = ["Bo paid 9 euros for the old farm", "Bo paid 9 euros for the new farm"]
    assert get_contamination_results(spark, [item], texts) == [
        (True, 1.0, True),
        (False, 0.0, False),
    ]


def test_passage_match_threshold_is_thirteen_words(spark, as_if_large):
    rng = random.Random(0)
    items = [(i, prose(f"item {i}", 40)) for i in range(10, 30)]
    rows, expected = [], list(EDGE_CASE_ROWS)
    for i in range(120):
        start = rng.randrange(20)
        length = rng.randint(6, 20)
        passage = " ".join(rng.choice(items)[1].split()[start : start + length])
        rows.append(
            (i % 100, f"{prose(i, i % 3 * 20)} {passage} {prose(-i, i % 2 * 20)}")
        )
        expected += rows[-1:] * (length < 13)
    rows += [(None, f"{EDGE_CASE_ROWS[-2][1]} {ITEM}"), *[(906, f"{ITEM} " * 200)] * 2]
    clean_df = drop_contaminated(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        make_benchmark_df(spark, *items),
    )
    assert_same_rows(collect_ids_and_texts(clean_df), expected)


def test_repeated_ngrams_do_not_cause_join_explosion(spark):
    def make_text(base, n_rows):
        return " ".join(
            f"in row {base + i} the value is {base - i} too" for i in range(n_rows)
        )

    rows = [(1, "a " * 300_000), (2, make_text(9_000, 2_000))]
    benchmark_df = make_benchmark_df(spark, (7, "a " * 999), (8, make_text(999, 500)))
    result_df = detect_contamination(make_documents_df(spark, rows), benchmark_df)
    assert_same_rows(result_df.select("doc_id", "item_ids"), [(1, [7]), (2, [8])])


def test_coverage_scales_with_pattern_occurrences_in_document(spark):
    def make_text(base, n_rows):
        return " ".join(
            f"in row {base + i} the value is {base - i} too" for i in range(n_rows)
        )

    item = make_text(999, 500)
    split_text = f"{make_text(9_000, 250)} and so on {make_text(5_000, 250)}"
    texts = [
        make_text(9_000, 500),
        split_text,
        make_text(9_000, 250),
        make_text(9_000, 1),
    ]
    assert get_contamination_results(
        spark, [item], [*texts, item, make_text(999, 250)]
    ) == [
        (True, 1.0, True),
        (True, 1.0, True),
        (True, 0.5, True),
        (False, 0.0, False),
        (True, 1.0, False),
        (True, 0.5, False),
    ]


def test_short_repeated_pattern_matches_only_with_consistent_values(spark):
    def format_sum(numbers):
        return " plus ".join(map(str, numbers))

    results = get_contamination_results(
        spark,
        [format_sum(range(12))],
        [format_sum(range(50, 62)), format_sum([7] * 12)],
    )
    assert results == [(True, 1.0, True), (False, 0.0, False)]


def test_shared_instruction_does_not_generate_candidate_pairs(spark, as_if_large):
    """A naive join of these 25 million document-item pairs would produce billions of rows."""
    instruction = "read all 4 options and then pick the one that fits"
    items = [(i, f"{instruction} {prose(f'item {i}', 12)}") for i in range(10, 5_010)]
    rows = [
        (i, f"{'Al Bo and ' * (i % 7)}a{i} {instruction} b{i}") for i in range(5_000)
    ]
    rows += [(-1, items[0][1]), (-2, f"Al Bo and {items[0][1]}"), (-3, items[1][1])]
    result_df = detect_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, *items)
    )
    contaminated_df = result_df.filter("contaminated").select("doc_id", "item_ids")
    assert_same_rows(contaminated_df, [(-1, [10]), (-2, [10]), (-3, [11])])


def test_empty_documents_or_benchmark(spark):
    assert detect_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark)
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark).limit(0)
        ).count()
        == 1
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 20_000), np.uint64
    )
    bloom = BloomFilter.of(
        spark.createDataFrame(pa.table({"hash": members.view(np.int64)}))
    )
    assert (
        bloom.might_hold(members).all() and bloom.might_hold(non_members).mean() < 0.001
    )
