"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array.

The lists are delimited by offsets in ``bounds``: list ``n`` is ``values[bounds[n]:bounds[n + 1]]``.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)``."""
    bounds = lengths_to_bounds(stops - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], stops - starts)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of integers or booleans."""
    return np.diff(lengths_to_bounds(values)[bounds])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_structs(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
