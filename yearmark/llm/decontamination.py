"""Benchmark contamination detection, including items with changed numbers, names or units.

Documents and items are split into verbatim and templated word windows, joined on window hash.
A Bloom filter of the item windows removes nearly all corpus windows before that join.
Matches with the same relative offset form one alignment of an item with a document. An alignment
is valid only if its slots are consistent: a value repeated in the item corresponds to a value
repeated in the document, and vice versa. A window that repeats within a text is aggregated into
one join row with a list of its occurrences.

The windows that a document shares with the benchmark form its fingerprint (the ``trace`` column).
Each distinct fingerprint is evaluated once, so duplicate documents and passages common to many
documents and items do not cause a pairwise blow-up.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from yearmark.llm import alignments, templates
from yearmark.llm.bloom import BloomFilter
from yearmark.llm.documents import join_on_row_key, row_key
from yearmark.scaling.joins import join_lookup
from yearmark.scaling.reuse import stage, stage_if_large


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds: a document must match ``min_words`` or ``min_share`` of an item.

    Matching uses windows of ``width`` words. Shorter items must match in full, and items with fewer
    than ``min_width`` words are ignored as too common. A slot counts as one word, and up to
    ``max_conflict_share`` of an alignment's slots may violate the one-to-one mapping of values.
    An alignment that is mostly slots needs ``min_plain_words`` non-slot words, because bare lists
    of values can match by chance. When slot values differ, coverage is measured on the template.
    """

    width: int = 8
    min_width: int = 5
    min_words: int = 13
    min_share: float = 0.7
    max_conflict_share: float = 0.2
    min_plain_words: int = 3


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag the documents that contain benchmark items.

    Returns ``doc_id``, ``contaminated``, ``item_ids``, ``coverage`` and ``reparameterised`` per row.
    ``benchmark`` must have ``item_id`` and ``text``. ``coverage`` is the highest matched fraction
    of any item, and ``reparameterised`` is true if an item matched with different slot values.
    Null and empty texts never match, on either side. Duplicate items count once. An item with a
    null id flags the document but is omitted from ``item_ids``.
    """
    joined = join_on_row_key(
        docs.select("doc_id", "text"),
        _find_contaminated_rows(docs, benchmark, overlap),
        "left",
    )
    return joined.select(
        "row.doc_id",
        isnotnull("coverage").alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``detect_contamination`` does not flag, unchanged."""
    contaminated_keys = _find_contaminated_rows(docs, benchmark, overlap).select(
        "row_key"
    )
    return join_on_row_key(docs, contaminated_keys, "left_anti").select("row.*")


def _find_contaminated_rows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return one row per contaminated ``row_key``."""
    item_windows = stage(_build_item_windows(benchmark, overlap))
    fingerprints = stage(_fingerprint_matches(docs, item_windows, overlap))
    doc_windows = (
        fingerprints.dropDuplicates(["trace"])
        .select("trace", inline("windows"))
        .groupBy("trace", "window")
        .agg(collect_list(struct("start", "slots")).alias("in_text"))
    )
    contaminated = _find_contaminated_fingerprints(
        join_lookup(doc_windows, item_windows, "window", "inner"), overlap
    )
    return stage(
        join_lookup(fingerprints.drop("windows"), contaminated, "trace", "inner").drop(
            "trace"
        )
    )


def _fingerprint_matches(
    docs: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the matched ``windows`` per ``row_key``, and their 128-bit fingerprint as ``trace``.

    Start offsets are relative to the first match, so the fingerprint does not depend on where a
    passage appears in the document.
    """
    candidates = stage_if_large(_build_document_windows(docs, item_windows, overlap))
    matched_windows = sort_array(collect_set(struct("start", "window", "slots")))
    relative_windows = transform(
        "found", lambda window: window.withField("start", window.start - col("first"))
    )
    return (
        join_lookup(
            candidates, item_windows.select("window").distinct(), "window", "left_semi"
        )
        .groupBy("row_key")
        .agg(matched_windows.alias("found"), F.min("start").alias("first"))
        .select("row_key", relative_windows.alias("windows"))
        .withColumn(
            "trace", array(*(xxhash64(lit(seed), "windows") for seed in (0, 1)))
        )
    )


def _find_contaminated_fingerprints(
    matches: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return one row per fingerprint that meets the overlap threshold with consistent slots."""
    group_columns = ["trace", "item_key", "item_id", "n_words", "n_symbols"]
    shared = col("shared")
    aligned = col("aligned")
    verbatim_windows = F.filter(shared, lambda window: ~window.is_template)
    template_windows = F.filter(shared, lambda window: window.is_template)

    def covered_positions(windows: Column, field: str) -> Column:
        return array_distinct(flatten(flatten(windows.in_item)[field]))

    def count_matched(field: str) -> Column:
        """Count matched positions; a sentence matching several parts of an item counts once."""
        verbatim_positions = covered_positions(verbatim_windows, field)
        all_positions = array_union(verbatim_positions, aligned[field])
        return greatest(size(verbatim_positions), size(all_positions) - aligned.surplus)

    def coverage(n_words: Column, n_symbols: Column) -> Column:
        return greatest(n_words / col("n_words"), n_symbols / col("n_symbols"))

    def meets_threshold(n_words: Column, n_symbols: Column) -> Column:
        return (n_words >= overlap.min_words) | (
            coverage(n_words, n_symbols) >= overlap.min_share
        )

    upper_bounds = size(covered_positions(shared, "places")), size(
        covered_positions(shared, "template_places")
    )
    match_counts = count_matched("places"), when(
        aligned.changed, count_matched("template_places")
    )
    return (
        matches.groupBy(*group_columns)
        .agg(collect_list(struct("is_template", "in_item", "in_text")).alias("shared"))
        .filter(meets_threshold(*upper_bounds))
        .withColumn(
            "aligned",
            alignments.align_windows(
                template_windows, partial(_is_valid_alignment, overlap)
            ),
        )
        .filter(meets_threshold(*match_counts))
        .groupBy("trace")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(coverage(*match_counts)).alias("coverage"),
            F.max(aligned.changed).alias("reparameterised"),
        )
    )


def _build_item_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    def is_widest_window(
        hashes: np.ndarray, bounds: np.ndarray, width: int
    ) -> np.ndarray:
        lengths = np.diff(bounds)
        return np.repeat(np.minimum(lengths, overlap.width) == width, lengths)

    def item_length(field: str) -> Column:
        return array_max(flatten(col("windows")[field])) + 1

    widths = range(min(overlap.min_width, overlap.width), overlap.width + 1)
    occurrence = struct("start", "places", "template_places", "slots")
    return (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn(
            "windows", templates.windows("text", widths, is_widest_window, is_item=True)
        )
        .withColumn("item_key", xxhash64("text"))
        .withColumns(
            {
                "n_words": item_length("places"),
                "n_symbols": item_length("template_places"),
            }
        )
        .select("item_key", "item_id", "n_words", "n_symbols", inline_outer("windows"))
        .dropna(subset="window")
        .groupBy("item_key", "item_id", "n_words", "n_symbols", "window", "is_template")
        .agg(collect_list(occurrence).alias("in_item"))
    )


def _build_document_windows(
    docs: DataFrame, item_windows: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the document windows that pass a Bloom filter of the item windows."""
    widths = {
        row[0]
        for row in item_windows.selectExpr("size(in_item[0].places)")
        .distinct()
        .collect()
    }
    bloom_filter = BloomFilter.of(item_windows.select("window"))

    def in_filter(hashes: np.ndarray, bounds: np.ndarray, width: int) -> np.ndarray:
        return bloom_filter.might_hold(hashes)

    candidates = templates.windows(
        "text", sorted(widths | {overlap.width}), in_filter, is_item=False
    )
    # Verbatim windows have no slots to check. A null start groups them into a single alignment.
    start = when(col("is_template"), col("start")).alias("start")
    keyed_docs = docs.select(row_key(), "text")
    return keyed_docs.select("row_key", inline(candidates)).select(
        "row_key", "window", start, "slots"
    )


def _is_valid_alignment(
    overlap: OverlapConfig, item_slots: np.ndarray, slots: np.ndarray
) -> bool:
    """Check that an alignment has enough non-slot words and stays within the conflict limit.

    For a value on either side, each distinct pairing after the first counts as a conflict.
    """
    is_slot = item_slots != 0
    if np.count_nonzero(~is_slot) < min(overlap.min_plain_words, len(slots) / 2):
        return False
    item_values = item_slots[is_slot].tolist()
    doc_values = slots[is_slot].tolist()
    conflicts = (
        2 * len(set(zip(item_values, doc_values)))
        - len(set(item_values))
        - len(set(doc_values))
    )
    return conflicts <= overlap.max_conflict_share * len(item_values)
