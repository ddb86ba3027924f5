"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013).
It is sequential, so Spark trains on shards of the examples in parallel and averages their updates
after every pass. Only the fixed-size model state is collected to the driver. Scoring is a sparse
dot product per text and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, lit, pmod, xxhash64

from yearmark.functions.matrices import as_lists, as_matrix
from yearmark.llm.documents import text_or_empty
from yearmark.llm.ngram_features import SparseRows, hash_ngrams
from yearmark.llm.words import map_text_slices, iter_text_slices
from yearmark.scaling.reuse import cached

EXAMPLES_PER_SHARD = 2_000
# Per-shard state deltas are shuffled and summed in blocks of this many values.
BLOCK_SIZE = 2**9


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The optimiser state has two rows: ``z`` and summed squared gradients."""

    bits: int = 18
    passes: int = 4
    learning_rate: float = 8.0
    smoothing: float = 1.0
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far; most are exactly zero."""
        z, grad_sq_sum = state
        denominator = (
            self.smoothing + np.sqrt(grad_sq_sum)
        ) / self.learning_rate + self.l2
        return (z.clip(-self.l1, self.l1) - z) / denominator

    def learn(self, state: np.ndarray, rows: SparseRows, labels: np.ndarray) -> None:
        """Update ``state`` in place, one example at a time."""
        for (start, stop), label in zip(pairwise(rows.bounds), labels):
            indices = rows.indices[start:stop]
            values = rows.values[start:stop]
            z, grad_sq_sum = active_state = state[:, indices]
            weights = self.weights(active_state)
            gradient = (_sigmoid(weights @ values) - label) * values
            new_grad_sq_sum = grad_sq_sum + gradient**2
            sigma = (
                np.sqrt(new_grad_sq_sum) - np.sqrt(grad_sq_sum)
            ) / self.learning_rate
            state[:, indices] = z + gradient - sigma * weights, new_grad_sq_sum


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1. Null or empty text is scored by the intercept only."""
        weights = self.weights
        bits = len(self.weights).bit_length() - 1

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(_sigmoid(hash_ngrams(texts, bits).dot(weights)))

        return map_text_slices(text, score_batch, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        spark.createDataFrame(pa.table({"weights": [self.weights]})).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Read a saved model."""
        return cls(np.array(spark.read.parquet(path).first().weights))


def train_classifier(
    docs_df: DataFrame,
    labels: DataFrame,
    ftrl: FtrlConfig = FtrlConfig(),
    max_examples: int = 50_000,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, and ``quality`` 0 or 1), using only text features.

    Up to ``max_examples`` labelled ids are sampled by hash. This limit lets the labels be
    broadcast, so unlabelled texts are never shuffled. Null ids and invalid labels are ignored,
    multiple labels for one id are averaged, and documents are deduplicated by id. With no training
    examples, every text scores 0.5.
    """
    doc_hash = xxhash64("doc_id")
    sampled_labels_df = (
        labels.filter(col("quality").isin(0, 1) & isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .orderBy(doc_hash)
        .limit(max_examples)
    )
    num_shards = max(1, math.ceil(sampled_labels_df.count() / EXAMPLES_PER_SHARD))
    examples_df = (
        docs_df.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("shard", pmod(doc_hash, lit(num_shards)))
        .repartitionById(num_shards, col("shard").cast("int"))
        .sortWithinPartitions(doc_hash)
        .select("text", "label")
    )
    state = np.zeros((2, 2**ftrl.bits))
    with cached(examples_df):
        for _ in range(ftrl.passes):
            state = state + _sum_shard_updates(examples_df, ftrl, state) / num_shards
    return QualityModel(ftrl.weights(state))


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of ``docs_df`` that score at least ``threshold``, unchanged."""
    return docs_df.filter(model.score("text") >= threshold)


def _sum_shard_updates(
    examples_df: DataFrame, ftrl: FtrlConfig, before: np.ndarray
) -> np.ndarray:
    """Run one training pass per shard, starting from the state ``before``, and sum the deltas."""
    block_ids = np.arange(max(1, before.size // BLOCK_SIZE))

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = before.copy()
        for batch in batches:
            labels = batch["label"].to_numpy()
            for start, texts in iter_text_slices(batch["text"]):
                ftrl.learn(state, hash_ngrams(texts, ftrl.bits), labels[start:])
        delta = (state - before).astype(np.float32).reshape(len(block_ids), -1)
        yield pa.record_batch({"block": block_ids, "change": as_lists(delta)})

    summed_deltas = (
        examples_df.mapInArrow(train_shard, "block long, change array<float>")
        .repartition("block")
        .groupBy("block")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("change"))).alias("total"))
        .toArrow()
        .sort_by("block")
    )
    if not summed_deltas:
        return np.zeros_like(before)
    return as_matrix(summed_deltas["total"].combine_chunks()).reshape(before.shape)
