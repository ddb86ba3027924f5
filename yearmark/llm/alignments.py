"""Align an item's template with a document's at every offset where they share a window.

A window repeated on both sides matches once per pair of start positions. Those pairs are never
materialised as rows: the alignments of each item and document are evaluated sequentially, using
memory linear in their lengths.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from yearmark.llm.arrays import lengths_to_bounds, to_lists, to_structs

ALIGNMENT_SCHEMA = (
    "places array<long>, template_places array<long>, surplus long, changed boolean"
)

# Predicate that accepts an alignment given the item's and document's slot values (0 for a word).
Test = Callable[[np.ndarray, np.ndarray], bool]


@dataclass(frozen=True)
class Side:
    """The ``starts`` of each shared window, plus the window id (or -1) and slot per position."""

    starts: list[np.ndarray]
    windows: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, occurrences: list[list[dict]]) -> "Side":
        """Build one side of an alignment from the occurrences of each shared window."""
        starts = [
            np.array([occurrence["start"] for occurrence in group])
            for group in occurrences
        ]
        slots = _field_by_position(occurrences, "slots")
        windows = np.full(len(slots), -1)
        for window_id, window_starts in enumerate(starts):
            windows[window_starts] = window_id
        return cls(starts, windows, slots)


def align_windows(shared_windows: Column, predicate: Test) -> Column:
    """Return the item's ``places`` and ``template_places`` in alignments passing ``predicate``.

    ``shared_windows`` lists template windows, each with its ``in_item`` and ``in_text``
    occurrences. ``surplus`` is how many more positions the accepted alignments cover in the item
    than in the document. ``changed`` is true if a document slot differs from the item's value in
    the longest alignment covering it.
    """

    @arrow_udf(ALIGNMENT_SCHEMA)
    def align_batch(pairs: pa.Array) -> pa.Array:
        positions, matched, surplus, changed = zip(
            *(_align(p.as_py(), predicate) for p in pairs)
        )
        bounds = lengths_to_bounds([len(indices) for indices in matched])
        return to_structs(
            {
                "places": to_lists(np.concatenate(positions), bounds),
                "template_places": to_lists(np.concatenate(matched), bounds),
                "surplus": np.array(surplus, np.int64),
                "changed": np.array(changed, bool),
            }
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in each filter on its result.
    return align_batch.asNondeterministic()(shared_windows)


def _align(
    windows: list[dict], predicate: Test
) -> tuple[np.ndarray, np.ndarray, int, bool]:
    if not windows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), 0, False
    in_item, in_text = (
        [window[side] for window in windows] for side in ("in_item", "in_text")
    )
    item, doc = Side.of(in_item), Side.of(in_text)
    is_matched = np.zeros(len(item.slots), bool)
    longest, longest_equal = np.zeros((2, len(doc.slots)), np.int64)
    for item_pos, doc_pos in _iter_alignments(
        item, doc, width=len(in_item[0][0]["slots"])
    ):
        if predicate(item.slots[item_pos], doc.slots[doc_pos]):
            is_matched[item_pos] = True
            np.maximum.at(longest, doc_pos, len(item_pos))
            np.maximum.at(
                longest_equal,
                doc_pos[item.slots[item_pos] == doc.slots[doc_pos]],
                len(item_pos),
            )
    matched = np.flatnonzero(is_matched)
    surplus = max(0, len(matched) - np.count_nonzero(longest))
    return (
        _field_by_position(in_item, "places")[matched],
        matched,
        surplus,
        (longest > longest_equal).any(),
    )


def _iter_alignments(
    item: Side, doc: Side, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the item and document positions covered by matching windows at each offset."""
    length = len(item.windows)
    has_match = np.zeros(length + len(doc.windows), bool)
    for item_starts, doc_starts in zip(item.starts, doc.starts):
        for start in item_starts:
            has_match[doc_starts - start + length] = True
    for offset in np.flatnonzero(has_match) - length:
        first = max(0, -offset)
        stop = min(length, len(doc.windows) - offset)
        window_ids = item.windows[first:stop]
        matches = (window_ids >= 0) & (
            window_ids == doc.windows[first + offset : stop + offset]
        )
        positions = first + np.flatnonzero(np.convolve(matches, np.ones(width)))
        yield positions, positions + offset


def _field_by_position(occurrences: list[list[dict]], field: str) -> np.ndarray:
    """Return the occurrences' ``field`` values indexed by template position, with 0 in gaps."""
    starts = np.array(
        [occurrence["start"] for group in occurrences for occurrence in group]
    )
    values = np.array(
        [occurrence[field] for group in occurrences for occurrence in group], np.int64
    )
    by_position = np.zeros(starts.max() + values.shape[1], np.int64)
    by_position[starts[:, None] + np.arange(values.shape[1])] = values
    return by_position
