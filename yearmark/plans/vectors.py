"""The vectorization job: builds one feature vector for each job row usable for training."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yearmark.columns import (
    JOB_KEY,
    LABEL,
    NUMERIC_FEATURES,
    SCHOOL_MEANS,
    TEXT_FEATURES,
)
from yearmark.folders import temporary_scratch
from yearmark.operators.features import career_features, feature_table
from yearmark.operators.vectors import (
    FeatureLayout,
    Vectorizer,
    to_compact_vector,
    pack_array,
)
from yearmark.plans.features import quarantine_unusable_rows
from yearmark.plans.saved import Preparation
from yearmark.plans.text import DEFAULT_VECTORS, VECTORS_300D, load_embedder
from yearmark.scaling.reuse import freeing_shuffles, staging
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, read_tables


class PreparedFeatures(NamedTuple):
    """A feature table, its vectorizer, and the preprocessing metadata for both."""

    table: DataFrame
    vectorizer: Vectorizer
    preparation: Preparation


def load_vectorizer(
    spark: SparkSession,
    data: InputSource,
    vector_set: str,
    text_columns: Sequence[str] = TEXT_FEATURES,
    numeric_columns: Sequence[str] = NUMERIC_FEATURES,
    column: str = "features",
) -> Vectorizer:
    """Build a vectorizer, reading lemmas and word vectors only if there are text columns."""
    embedder = load_embedder(spark, data, vector_set) if text_columns else None
    return Vectorizer(embedder, text_columns, numeric_columns, column)


def prepare_features(
    spark: SparkSession,
    data: InputSource,
    vector_set: str = DEFAULT_VECTORS,
    text_columns: Sequence[str] = TEXT_FEATURES,
    numeric_columns: Sequence[str] = NUMERIC_FEATURES,
    column: str = "features",
    extra_fields: Sequence[str] = (),
) -> PreparedFeatures:
    """Build the feature table, validating the selected columns first to fail fast."""
    vectorizer = load_vectorizer(
        spark, data, vector_set, text_columns, numeric_columns, column
    )
    profiles, school_stats = read_tables(spark, data, "profiles", "school_stats")
    placeholder_means = dict.fromkeys(SCHOOL_MEANS, lit(0.0))
    vectorizer.require_columns(
        career_features(profiles, extra_fields).withColumns(placeholder_means)
    )
    features_df, medians = feature_table(profiles, school_stats, extra_fields)
    return PreparedFeatures(
        features_df, vectorizer, Preparation.of(medians, vectorizer, vector_set)
    )


def cluster_by_text(jobs: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Sort by text before pooling, so that identical vectors are adjacent and compress well.

    The last column is the primary sort key: an employer's rows are scattered, while common titles
    repeat throughout. The job key spreads the rows of a very frequent text across tasks.
    """
    return jobs.orderBy(*reversed(text_columns), *JOB_KEY) if text_columns else jobs


def build_feature_vectors(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    text_columns: Sequence[str] = TEXT_FEATURES,
    numeric_columns: Sequence[str] = NUMERIC_FEATURES,
    vector_set: str = DEFAULT_VECTORS,
    column: str = "features",
    compact: bool = False,
) -> DataFrame:
    """Write ``vectors``: training rows with text embeddings and numeric features in one vector.

    ``layout.json`` names the vector positions; ``preparation.json`` describes how to preprocess
    new rows. ``compact`` stores vectors as bytes instead of arrays, which is lossless, smaller and
    faster to read during training. The returned DataFrame always holds arrays.
    Intermediate tables and shuffle files are deleted as soon as the next table is written.
    """
    with new_version(spark, output) as out, temporary_scratch(spark):
        with staging(spark, compression="zstd") as materialize:
            features_df, vectorizer, preparation = prepare_features(
                spark, data, vector_set, text_columns, numeric_columns, column
            )
            vector_keys = vectorizer.vector_keys()
            keyed_df = materialize(features_df.withColumns(vector_keys))
        out.write_note(
            "layout", {"column": column, "positions": vectorizer.layout.names}
        )
        out.write_note("preparation", asdict(preparation))
        usable_df = quarantine_unusable_rows(out, keyed_df.select(features_df.columns))
        # Spark can sort by columns dropped from the projection. Sort by the vector keys first, so
        # that different texts with the same vector are also adjacent.
        packed_df = vectorizer.pack(
            cluster_by_text(usable_df, [*text_columns, *vector_keys]),
            spread=not vector_keys,
        )
        values = vectorizer.layout.values()
        vector = to_compact_vector(values) if compact else values
        with freeing_shuffles(spark):
            vectors_df = out.write(
                "vectors", packed_df.select(*features_df.columns, vector.alias(column))
            )
    if compact:
        array_col = FeatureLayout(vectorizer.layout.names).values()
        vectors_df = vectors_df.select("*", pack_array(column)).withColumn(
            column, array_col
        )
    return vectors_df.select(*JOB_KEY, LABEL, column)


def build_title_vectors(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    compact: bool = True,
) -> DataFrame:
    """Build vectors from 300-dimensional title embeddings, tenure and recommendation counts only.

    These wide vectors are stored ``compact`` by default. The returned DataFrame always holds arrays.
    """
    return build_feature_vectors(
        spark,
        data,
        output,
        text_columns=["title"],
        numeric_columns=["avg_past_months", "recommendations_count"],
        vector_set=VECTORS_300D,
        column="model_input",
        compact=compact,
    )
