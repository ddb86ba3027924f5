"""Feature vectors: pooled text embeddings followed by numeric features, with a name per index.

A job's 207 values take 1.6 kB, while the source tokens and numbers take about 100 bytes. Rows are
therefore cached and shuffled with *packed* features: a struct of each text's tokens and each number.
A task pools each distinct text in an Arrow batch once, and unpacks the batch in chunks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    raise_error,
    struct,
)
from pyspark.sql.types import DataType, NumericType, StringType

from yearmark.columns import NUMERIC_FEATURES, TEXT_FEATURES
from yearmark.errors import InputError
from yearmark.functions.matrices import (
    COMPACT_TYPE,
    as_compact,
    as_lists,
    as_matrix,
    as_ml_vectors,
    to_dense_lists,
    from_compact,
)
from yearmark.functions.text import tokens
from yearmark.operators.embeddings import TextEmbedder, mean_pool
from yearmark.scaling.sizing import repartition_for_parallelism

PACKED_COLUMN = "packed_features"

# Tokens never contain spaces, so a text's tokens can be serialized as a single string.
TOKEN_SEPARATOR = " "

# Maximum number of rows unpacked at a time, regardless of the session's Arrow batch size.
CHUNK_ROWS = 2_048


@dataclass(frozen=True)
class FeatureLayout:
    """The feature ``names`` in vector order, and the ``dictionary`` used to embed packed texts."""

    names: Sequence[str]
    dictionary: Broadcast | None = None

    def unpack(self, packed: pa.StructArray) -> np.ndarray:
        """Unpack a batch of features into a matrix with one vector per row. Runs inside a task."""
        blocks = [self._reader(field)(slice(None)) for field in packed.flatten()]
        return np.hstack(blocks, dtype=float)

    def pieces(self, packed: pa.StructArray) -> Iterator[tuple[slice, np.ndarray]]:
        """Unpack a batch in chunks, yielding each chunk's row slice and feature matrix."""
        readers = [self._reader(field) for field in packed.flatten()]
        for start in range(0, len(packed), CHUNK_ROWS):
            rows = slice(start, start + CHUNK_ROWS)
            yield rows, np.hstack([read(rows) for read in readers], dtype=float)

    def _reader(self, field: pa.Array) -> Callable[[slice], np.ndarray]:
        """Return a function that reads one packed field's values for a slice of rows."""
        if pa.types.is_floating(field.type):
            return lambda rows: field[rows].to_numpy()[:, None]
        if pa.types.is_list(field.type):
            return lambda rows: as_matrix(field[rows])
        if pa.types.is_struct(field.type):
            return lambda rows: from_compact(field[rows])
        texts = field.dictionary_encode()
        pooled = mean_pool(
            pc.split_pattern(texts.dictionary, TOKEN_SEPARATOR), self.dictionary
        )
        return lambda rows: pooled.vector[texts.indices[rows].to_numpy()]

    def apply(self, func: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Apply ``func`` to the unpacked feature matrix, returning an array of doubles per row."""

        @arrow_udf("array<double>")
        def from_features(packed: pa.Array) -> pa.Array:
            return as_lists(
                np.vstack([func(matrix) for _, matrix in self.pieces(packed)])
            )

        return from_features(PACKED_COLUMN)

    def values(self) -> Column:
        """Return each row's unpacked features as an array."""
        return self.apply(lambda matrix: matrix)

    def vector(self) -> Column:
        """Return each row's unpacked features as an ML vector.

        Spark runs an Arrow UDF chained onto this column in the same worker. If the vectors have no
        other consumer, they never leave that worker.
        """

        @arrow_udf(VectorUDT())
        def to_vector(packed: pa.Array) -> pa.Array:
            return as_ml_vectors(self.unpack(packed))

        return to_vector(PACKED_COLUMN)


def to_compact_vector(vector: Column) -> Column:
    """Convert an ML vector or array of doubles to the compact format for fast writes and reads."""

    @arrow_udf(COMPACT_TYPE)
    def to_compact(vectors: pa.Array) -> pa.Array:
        return as_compact(to_dense_lists(vectors))

    return to_compact(vector)


def pack_array(values: Column | str) -> Column:
    """Wrap a precomputed feature vector, in array or compact format, as packed features."""
    return struct(values).alias(PACKED_COLUMN)


class Vectorizer(Transformer, MLReadable, MLWritable):
    """Transformer that adds an ML vector column. Usable as a ``Pipeline`` stage without fitting.

    Either column list may be empty; ``embedder`` is only required for text columns. The
    dictionaries are saved with the stage, so a loaded pipeline is self-contained.
    """

    def __init__(
        self,
        embedder: TextEmbedder | None,
        text_columns: Sequence[str] = TEXT_FEATURES,
        numeric_columns: Sequence[str] = NUMERIC_FEATURES,
        output: str = "features",
    ):
        super().__init__()
        if not text_columns and not numeric_columns:
            raise InputError("choose at least one text or numeric column")
        self.embedder = embedder
        self.text_columns = tuple(text_columns)
        self.numeric_columns = tuple(numeric_columns)
        self.output = output

    @property
    def layout(self) -> FeatureLayout:
        """The vector layout, with feature names such as ``title_0`` or ``num_education``."""
        text_names = [
            f"{c}_{i}"
            for c in self.text_columns
            for i in range(self.embedder.dimension)
        ]
        return FeatureLayout(
            [*text_names, *self.numeric_columns],
            self.embedder.dictionary if text_names else None,
        )

    @property
    def positions(self) -> dict[str, slice]:
        """A mapping from each input column to its slice of the vector."""
        widths = {column: self.embedder.dimension for column in self.text_columns}
        widths |= dict.fromkeys(self.numeric_columns, 1)
        ends = accumulate(widths.values())
        return {
            column: slice(end - widths[column], end)
            for column, end in zip(widths, ends)
        }

    @property
    def fingerprint(self) -> int | None:
        """A checksum of the lemmas and word vectors in use; None without text columns."""
        return self.embedder.fingerprint if self.text_columns else None

    def require_columns(self, rows: DataFrame) -> None:
        """Raise ``InputError`` for a missing or mistyped input column or an existing output column."""
        _require_columns(rows, self.text_columns, StringType, "text")
        _require_columns(rows, self.numeric_columns, NumericType, "numeric")
        if self.output in rows.columns:
            raise InputError(f"the output column {self.output} exists already")

    def vector_keys(self) -> dict[str, Column]:
        """Return the embedder's ``vector_key`` for each text column, keyed by a column alias."""
        return {f"_key_{c}": self.embedder.vector_key(c) for c in self.text_columns}

    def pack(self, dataset: DataFrame, spread: bool = True) -> DataFrame:
        """Add the packed features, embedding texts up front if there is no broadcast dictionary.

        With ``spread``, input that would leave cores idle is repartitioned and loses its sort order.
        """
        self.require_columns(dataset)
        df = repartition_for_parallelism(dataset) if spread else dataset
        text_exprs = []
        for i, column in enumerate(self.text_columns):
            if self.embedder.dictionary is None:
                df = self.embedder.embed(df, column, f"_text_{i}")
                text_exprs.append(col(f"_text_{i}.vector"))
            else:
                text_exprs.append(array_join(tokens(column), TOKEN_SEPARATOR))
        fields = [*text_exprs, *map(_to_non_null_double, self.numeric_columns)]
        packed = struct(*[field.alias(f"part_{i}") for i, field in enumerate(fields)])
        return df.select(*dataset.columns, packed.alias(PACKED_COLUMN))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        attributes = [
            {"idx": i, "name": name} for i, name in enumerate(self.layout.names)
        ]
        metadata = {
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(attributes)}
        }
        vector = self.layout.vector().alias(self.output, metadata=metadata)
        return self.pack(dataset).select(*dataset.columns, vector)

    def write(self) -> MLWriter:
        """Return the writer that ``save`` and pipelines use to persist this stage."""
        return _VectorizerWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        """Return the reader that ``load`` and pipelines use to restore this stage."""
        return _VectorizerReader()


# The parameters and tables persisted with a vectorizer.
PERSISTED_PARAMS = ("text_columns", "numeric_columns", "output")
DICTIONARY_TABLES = ("lemma_forms", "word_vectors")


class _VectorizerWriter(MLWriter):
    def __init__(self, stage: Vectorizer):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        stage = self.stage
        params = {name: getattr(stage, name) for name in PERSISTED_PARAMS}
        DefaultParamsWriter.saveMetadata(
            stage, path, self.sparkSession, {"choices": params}
        )
        for name in DICTIONARY_TABLES if stage.text_columns else ():
            getattr(stage.embedder, name).write.parquet(f"{path}/{name}")


class _VectorizerReader(MLReader):
    def load(self, path: str) -> Vectorizer:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        tables = (
            self.sparkSession.read.parquet(f"{path}/{name}")
            for name in DICTIONARY_TABLES
        )
        embedder = (
            TextEmbedder(*tables) if metadata["choices"]["text_columns"] else None
        )
        return Vectorizer(embedder, **metadata["choices"])._resetUid(metadata["uid"])


def _to_non_null_double(column: str) -> Column:
    """Cast the column to double. A null fails the job, since vectors cannot contain nulls."""
    null_error = raise_error(f"{column} is null in a feature vector")
    return coalesce(col(column).cast("double"), null_error)


def _require_columns(
    rows: DataFrame, columns: Sequence[str], dtype: type[DataType], type_name: str
) -> None:
    available = [
        field.name for field in rows.schema if isinstance(field.dataType, dtype)
    ]
    for column in columns:
        if column not in available:
            raise InputError(
                f"unknown {type_name} column {column}; there are {', '.join(available)}"
            )
