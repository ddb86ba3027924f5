"""Convert between NumPy matrices and Arrow vector columns: lists, ML vectors and compact vectors.

A compact vector stores its length and its values as little-endian floats: 32-bit when lossless,
64-bit otherwise. Spark copies it as one binary value, whereas it copies arrays element by element.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COMPACT_TYPE = "struct<length:int,bytes:binary>"


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert each list to a matrix row. Null values become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to an Arrow list."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return lists.value_lengths().fill_null(0).to_numpy()


def as_ml_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert each matrix row to a dense ML vector."""
    n_rows = len(matrix)
    fields = {
        "type": pa.array(np.ones(n_rows, np.int8)),
        "size": pa.nulls(n_rows, pa.int32()),
        "indices": pa.nulls(n_rows, pa.list_(pa.int32())),
        "values": as_lists(matrix),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_dense_lists(vectors: pa.Array) -> pa.Array:
    """Convert dense or sparse ML vectors to dense lists. Lists are returned unchanged."""
    if not pa.types.is_struct(vectors.type):
        return vectors
    _, sizes, indices, values = vectors.flatten()
    is_sparse = sizes.is_valid().to_numpy(zero_copy_only=False)
    if not is_sparse.any():
        return values
    counts = list_lengths(values)
    positions = np.arange(counts.sum()) - np.repeat(_offsets(counts)[:-1], counts)
    positions[np.repeat(is_sparse, counts)] = indices.flatten().to_numpy()
    offsets = _offsets(np.where(is_sparse, sizes.fill_null(0).to_numpy(), counts))
    dense = np.zeros(offsets[-1])
    dense[np.repeat(offsets[:-1], counts) + positions] = values.flatten().to_numpy()
    return pa.LargeListArray.from_arrays(offsets, dense)


def as_compact(lists: pa.Array) -> pa.Array:
    """Encode lists of doubles as compact vectors. Null lists become empty and null values NaN."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    lengths = list_lengths(lists)
    with np.errstate(over="ignore"):
        downcast = values.astype("<f4")
    encoded = (
        downcast
        if np.array_equal(downcast, values)
        else values.astype("<f8", copy=False)
    )
    buffers = [
        None,
        pa.py_buffer(_offsets(lengths) * encoded.itemsize),
        pa.py_buffer(encoded),
    ]
    payload = pa.Array.from_buffers(pa.large_binary(), len(lists), buffers)
    return pa.StructArray.from_arrays(
        [pa.array(lengths, pa.int32()), payload], ["length", "bytes"]
    )


def from_compact(vectors: pa.Array) -> np.ndarray:
    """Decode each compact vector to a matrix row. All vectors must have the same length."""
    lengths, payload = vectors.flatten()
    length = lengths[0].as_py()
    byte_sizes = pc.binary_length(payload).to_numpy()

    def decode(blobs: pa.Array, byte_size: int) -> np.ndarray:
        fixed_width = blobs.cast(pa.binary(byte_size))
        dtype = f"<f{byte_size // length}"
        byte_offset = fixed_width.offset * byte_size
        values = np.frombuffer(
            fixed_width.buffers()[1], dtype, len(blobs) * length, byte_offset
        )
        return values.reshape(-1, length)

    if byte_sizes.min() == byte_sizes.max():
        return decode(payload, int(byte_sizes[0]))
    matrix = np.empty((len(vectors), length))
    for byte_size in np.unique(byte_sizes).tolist():
        matrix[byte_sizes == byte_size] = decode(
            payload.filter(byte_sizes == byte_size), byte_size
        )
    return matrix


def _offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))
