"""Text processing jobs for job titles, employer names and profile summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearmark.columns import CRAWL_KEY
from yearmark.operators import vocabulary
from yearmark.operators.embeddings import TextEmbedder
from yearmark.scaling.sizing import repartition_for_parallelism
from yearmark.sources.tables import (
    InputSource,
    read_table,
    read_tables,
    read_word_vectors,
)

DEFAULT_VECTORS = "word_vectors"
VECTORS_300D = "word_vectors_300"


def load_embedder(
    spark: SparkSession, data: InputSource, vector_set: str
) -> TextEmbedder:
    """Build an embedder from the input's lemma table and the named word vector table."""
    word_vectors = read_word_vectors(spark, data, vector_set)
    return TextEmbedder(read_table(spark, data, "lemma_forms"), word_vectors)


def text_tokens(spark: SparkSession, data: InputSource) -> DataFrame:
    """Tokenize and lemmatize each distinct job title and employer name."""
    return vocabulary.text_tokens(*read_tables(spark, data, "profiles", "lemma_forms"))


def lemma_counts(
    spark: SparkSession, data: InputSource, vector_set: str = DEFAULT_VECTORS
) -> DataFrame:
    """Count the lemmas in job titles and employer names, flagging those without a word vector."""
    tables = read_tables(spark, data, "profiles", "lemma_forms")
    return vocabulary.count_lemmas(*tables, read_word_vectors(spark, data, vector_set))


def vector_coverage(
    spark: SparkSession,
    data: InputSource,
    vector_sets: Sequence[str] = (DEFAULT_VECTORS, VECTORS_300D),
) -> DataFrame:
    """Measure how well each word vector set covers job titles and employer names."""
    vectors_by_name = {
        name: read_word_vectors(spark, data, name) for name in vector_sets
    }
    return vocabulary.vector_coverage(
        *read_tables(spark, data, "profiles", "lemma_forms"), vectors_by_name
    )


def text_vectors(
    spark: SparkSession, data: InputSource, vector_set: str = DEFAULT_VECTORS
) -> DataFrame:
    """Embed each distinct job title and employer name; out-of-vocabulary tokens count as zeros."""
    texts = (
        vocabulary.job_texts(read_table(spark, data, "profiles"))
        .select("text")
        .distinct()
    )
    embedded_df = load_embedder(spark, data, vector_set).embed(
        repartition_for_parallelism(texts), "text", "pooled"
    )
    return embedded_df.select("text", "pooled.*").withColumnRenamed(
        "vector", "text_vector"
    )


def about_vectors(
    spark: SparkSession, data: InputSource, vector_set: str = DEFAULT_VECTORS
) -> DataFrame:
    """Embed each crawl's profile summary as one vector, skipping out-of-vocabulary tokens."""
    crawls = (
        read_table(spark, data, "profiles")
        .select(*CRAWL_KEY, "about")
        .dropna(subset="about")
    )
    embedder = load_embedder(spark, data, vector_set)
    embedded_df = embedder.embed(
        repartition_for_parallelism(crawls), "about", "pooled", skip_unknown=True
    )
    # Deduplicate after pooling to avoid shuffling long texts.
    deduplicated_df = embedded_df.select(*CRAWL_KEY, "pooled.*").dropDuplicates(
        list(CRAWL_KEY)
    )
    return deduplicated_df.withColumnRenamed("vector", "about_vector")
