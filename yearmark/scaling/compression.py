"""Lossless Parquet compression settings for tables with vector columns."""

from pyspark.sql import DataFrame

from yearmark.functions.matrices import COMPACT_TYPE

# Snappy's window covers a few dozen vectors; Zstandard's covers over a thousand within a page.
# Zstandard also entropy-codes the zero bytes of 32-bit values stored as doubles. Row groups are
# small, so that even a highly compressed table can be read by many tasks.
VECTOR_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": 4 * 2**20,
    "parquet.block.size": 32 * 2**20,
}

# Parquet leaf column path for each vector column type.
VALUE_PATHS = {"array<double>": "list.element", COMPACT_TYPE: "bytes"}


def get_vector_write_options(df: DataFrame) -> dict:
    """Return the Parquet write options for ``df``, or an empty dict if it has no vector columns."""
    vector_paths = [
        f"{name}.{VALUE_PATHS[dtype]}"
        for name, dtype in df.dtypes
        if dtype in VALUE_PATHS
    ]
    # Attempting dictionary encoding on vector values doubles the write time.
    dictionary_options = {
        f"parquet.enable.dictionary#{path}": False for path in vector_paths
    }
    return VECTOR_OPTIONS | dictionary_options if vector_paths else {}
