"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the input table directory. All stages except the
last preserve the input columns, regardless of their names, and empty input yields empty output.
Texts are never truncated, and ids may be null or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearmark.llm.decontamination import drop_contaminated
from yearmark.llm.documents import read_corpus
from yearmark.llm.jaccard_join import drop_near_duplicates
from yearmark.llm.quality_classifier import drop_low_quality
from yearmark.llm.queries import (
    QUALITY_THRESHOLD,
    build_packing_plan,
    train_quality_model,
)
from yearmark.llm.secret_ledger import redact_secrets
from yearmark.scaling.reuse import stage_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the ``labels`` table.

    Nothing is dropped if no document is labelled. Null text is scored as an empty string, and
    identical texts always get the same prediction.
    """
    model = train_quality_model(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``, preserving all rows and nulls."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a packing plan that covers every chunk of every document.

    A null or empty text contributes only the end-of-document token.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
