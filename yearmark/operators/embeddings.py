"""Text embeddings, computed by mean pooling the word vectors of each text's lemmas.

Pretrained dictionaries do not grow with the data. If they fit within the broadcast threshold,
they are broadcast to the executors and texts are embedded without a shuffle. Larger dictionaries
are joined to the tokens of the distinct texts instead. Both strategies give the same result.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from yearmark.errors import InputError
from yearmark.functions.matrices import as_lists, as_matrix
from yearmark.functions.numbers import zero_if_null
from yearmark.functions.text import tokens
from yearmark.operators.vocabulary import text_key, with_lemmas
from yearmark.scaling.joins import join_lookup

MAX_BROADCAST_BYTES = 256 * 2**20

# Memory overhead of a Python dict entry, excluding the bytes of its token.
ENTRY_BYTES = 120

POOLED_SCHEMA = "n_tokens int, n_known int, vector array<float>"


class PooledEmbeddings(NamedTuple):
    """Mean pooling results for a batch, with one array element or matrix row per text."""

    n_tokens: np.ndarray
    n_known: np.ndarray
    vector: np.ndarray


class TextEmbedder:
    """Embeds text columns by mean pooling, using ``lemma_forms`` and one set of word vectors.

    ``dictionary`` is the broadcast of both tables, or None if they are too large to broadcast.
    """

    def __init__(
        self,
        lemma_forms: DataFrame,
        word_vectors: DataFrame,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self.lemma_forms = lemma_forms
        self.word_vectors = word_vectors
        stats = _compute_dictionary_stats(lemma_forms, word_vectors)
        if not stats.shortest or stats.shortest != stats.longest:
            raise InputError(
                "word vectors must all have one length above zero, "
                f"found lengths from {stats.shortest} to {stats.longest}"
            )
        if stats.repeated is not None:
            raise InputError(
                f"a dictionary lists the token {stats.repeated!r} more than once"
            )
        self.dimension: int = stats.shortest
        self.fingerprint: int = stats.fingerprint
        can_broadcast = stats.n_bytes <= max_broadcast_bytes
        self.dictionary = self._broadcast_dictionary() if can_broadcast else None

    def embed(
        self, df: DataFrame, input_col: str, output_col: str, skip_unknown: bool = False
    ) -> DataFrame:
        """Add ``output_col``, a struct of the text's ``n_tokens``, ``n_known`` and mean ``vector``.

        Out-of-vocabulary lemmas count as zero vectors, or are excluded with ``skip_unknown``. Null
        texts and texts with nothing to average get a zero vector.
        """
        if self.dictionary is None:
            return self._embed_by_join(df, input_col, output_col, skip_unknown)
        pooled = _pooled_column(tokens(input_col), self.dictionary, skip_unknown)
        return df.withColumn(output_col, pooled)

    def vector_key(self, input_col: str) -> Column:
        """Return a hash, for use as a cheap sort key, shared by texts that must embed identically.

        It ignores case, whitespace and word order. With a broadcast dictionary, it also ignores
        inflection and treats all out-of-vocabulary words as equal. Hash collisions are possible.
        """
        words = tokens(input_col)
        if self.dictionary is not None:
            words = _token_indices_column(words, self.dictionary)
        return F.hash(sort_array(words))

    def _broadcast_dictionary(self) -> Broadcast:
        """Broadcast a token-to-index map and a (dimension, index) matrix; index 0 holds zeros."""
        vectors = self.word_vectors.select("token", "embedding").toArrow()
        forms = self.lemma_forms.select("token", "lemma").toArrow().to_pydict()
        vector_indices = {
            token: i for i, token in enumerate(vectors["token"].to_pylist(), 1)
        }
        lemma_indices = [vector_indices.get(lemma, 0) for lemma in forms["lemma"]]
        token_to_index = vector_indices | dict(zip(forms["token"], lemma_indices))
        # Real tokens are never empty, but splitting a packed text with no tokens yields "".
        token_to_index.pop("", None)

        embedding_matrix = np.zeros((self.dimension, len(vectors) + 1), np.float32)
        embedding_matrix[:, 1:] = as_matrix(vectors["embedding"].combine_chunks()).T
        return self.word_vectors.sparkSession.sparkContext.broadcast(
            (token_to_index, embedding_matrix)
        )

    def _embed_by_join(
        self, df: DataFrame, input_col: str, output_col: str, skip_unknown: bool
    ) -> DataFrame:
        texts = df.select(col(input_col).alias("text")).distinct()
        vectors = self.word_vectors.select(col("token").alias("lemma"), "embedding")
        zeros = array_repeat(lit(0).cast("float"), self.dimension)
        totals = (
            join_lookup(with_lemmas(texts, self.lemma_forms), vectors, "lemma")
            .groupBy("text_key")
            .agg(
                F.count("*").cast("int").alias("n_tokens"),
                F.count("embedding").cast("int").alias("n_known"),
                Summarizer.sum(array_to_vector(coalesce("embedding", zeros))).alias(
                    "total"
                ),
            )
        )
        divisor = greatest("n_known" if skip_unknown else "n_tokens", lit(1))
        mean = transform(
            vector_to_array(col("total")), lambda x: (x / divisor).cast("float")
        )
        pooled = totals.select(
            col("text_key").alias("_text_key"),
            struct("n_tokens", "n_known", mean.alias("vector")).alias(output_col),
        )
        embedding = col(output_col)
        with_defaults = struct(
            zero_if_null(embedding.n_tokens).alias("n_tokens"),
            zero_if_null(embedding.n_known).alias("n_known"),
            coalesce(embedding.vector, zeros).alias("vector"),
        )
        keyed = df.withColumn("_text_key", text_key(input_col))
        return join_lookup(keyed, pooled, "_text_key").select(
            *df.columns, with_defaults.alias(output_col)
        )


def _compute_dictionary_stats(lemma_forms: DataFrame, word_vectors: DataFrame) -> Row:
    """Compute the size, vector length range, checksum and any duplicate token in a single pass."""
    length = zero_if_null(array_size("embedding"))
    entries = word_vectors.select(
        "token", length.alias("length"), xxhash64("token", "embedding").alias("hash")
    ).unionByName(
        lemma_forms.select("token", xxhash64("token", "lemma").alias("hash")),
        allowMissingColumns=True,
    )
    per_token = entries.groupBy("token", isnull("length")).agg(
        F.count("*").alias("n"),
        F.min("length").alias("length"),
        bit_xor("hash").alias("hash"),
    )
    return per_token.agg(
        F.sum(ENTRY_BYTES + octet_length("token") + 4 * zero_if_null("length")).alias(
            "n_bytes"
        ),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        bit_xor("hash").alias("fingerprint"),
        F.min(when(col("n") > 1, col("token"))).alias("repeated"),
    ).first()


def mean_pool(
    token_lists: pa.Array, dictionary: Broadcast, skip_unknown: bool = False
) -> PooledEmbeddings:
    """Compute the token counts and mean vector of each token list. Runs on the executors."""
    token_to_index, embedding_matrix = dictionary.value
    n_texts = len(token_lists)
    token_indices = _lookup_token_indices(token_lists, token_to_index)
    n_tokens = token_lists.value_lengths().to_numpy()
    text_indices = np.repeat(np.arange(n_texts), n_tokens)[token_indices > 0]
    token_indices = token_indices[token_indices > 0]
    n_known = np.bincount(text_indices, minlength=n_texts)

    # Pool one dimension at a time to keep memory at O(tokens) rather than O(tokens * dimensions).
    divisors = np.maximum(n_known if skip_unknown else n_tokens, 1.0)
    means = np.empty((len(embedding_matrix), n_texts), np.float32)
    for mean, row in zip(means, embedding_matrix):
        mean[:] = np.bincount(text_indices, row[token_indices], n_texts) / divisors
    return PooledEmbeddings(n_tokens, n_known, np.ascontiguousarray(means.T))


def _lookup_token_indices(
    token_lists: pa.Array, token_to_index: dict[str, int]
) -> np.ndarray:
    """Return the embedding indices of the flattened tokens, with 0 for out-of-vocabulary ones."""
    encoded = token_lists.flatten().dictionary_encode()
    vocab_indices = np.array(
        [token_to_index.get(token, 0) for token in encoded.dictionary.to_pylist()], int
    )
    return vocab_indices[encoded.indices.to_numpy()]


def _token_indices_column(token_lists: Column, dictionary: Broadcast) -> Column:
    @arrow_udf("array<bigint>")
    def lookup_indices(batch: pa.Array) -> pa.Array:
        token_to_index, _ = dictionary.value
        offsets = np.append(0, np.cumsum(batch.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(
            offsets, _lookup_token_indices(batch, token_to_index)
        )

    return lookup_indices(token_lists)


def _pooled_column(
    token_lists: Column, dictionary: Broadcast, skip_unknown: bool
) -> Column:
    @arrow_udf(POOLED_SCHEMA)
    def pool_texts(batch: pa.Array) -> pa.Array:
        n_tokens, n_known, vector = mean_pool(batch, dictionary, skip_unknown)
        counts = [pa.array(count, pa.int32()) for count in (n_tokens, n_known)]
        return pa.StructArray.from_arrays(
            [*counts, as_lists(vector)], PooledEmbeddings._fields
        )

    return pool_texts(token_lists)
