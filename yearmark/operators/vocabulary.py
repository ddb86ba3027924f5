"""Tokenization, lemmatization and word vector coverage for job titles and employer names.

Titles and names are heavily duplicated, so each distinct text is counted first and tokenized once.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    posexplode_outer,
    row_number,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    when,
)

from yearmark.columns import TEXT_FEATURES
from yearmark.functions.numbers import zero_if_null
from yearmark.functions.text import tokens
from yearmark.operators.careers import explode_jobs
from yearmark.scaling.joins import join_lookup
from yearmark.scaling.sizing import get_task_count


def text_key(text: Column | str) -> Column:
    """Hash a text to a fixed-size key, to avoid repeating the full text on every token row."""
    return unhex(sha2(text, 256))


def job_texts(profiles: DataFrame) -> DataFrame:
    """Unpivot each job's title and employer name into ``field`` and ``text``, dropping nulls."""
    texts = explode_jobs(profiles, *TEXT_FEATURES).unpivot(
        [], list(TEXT_FEATURES), "field", "text"
    )
    return texts.filter(col("text").isNotNull())


def with_lemmas(texts: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Explode ``text`` into token rows, replacing it with ``text_key``, ``token`` and ``lemma``."""
    token_rows = (
        _partition_by_text_key(texts)
        .withColumn("token", explode(tokens("text")))
        .drop("text")
    )
    return _lemmatise(token_rows, lemma_forms)


def _partition_by_text_key(texts: DataFrame) -> DataFrame:
    """Repartition distinct texts by key, so their tokens can be regrouped without a shuffle."""
    keyed = texts.withColumn("text_key", text_key("text"))
    return keyed.repartition(get_task_count(texts.sparkSession), "text_key")


def _lemmatise(token_rows: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Look up each token's lemma, falling back to the token itself if there is no match."""
    joined = join_lookup(token_rows, lemma_forms.select("token", "lemma"), "token")
    return joined.withColumn("lemma", coalesce("lemma", "token"))


def text_tokens(profiles: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    """Return each distinct title or employer name with its occurrence count, tokens and lemmas."""
    texts = job_texts(profiles).groupBy("text").agg(count("*").alias("n_uses"))
    # Keep the full text on the first token row only, to avoid joining it back afterwards.
    header = when(zero_if_null("place") == 0, struct("text", "n_uses")).alias("header")
    token_rows = (
        _partition_by_text_key(texts)
        .select("*", posexplode_outer(tokens("text")).alias("place", "token"))
        .select("text_key", header, "place", "token")
    )
    # Group size is bounded by the number of tokens in a single text.
    token_struct = when(col("token").isNotNull(), struct("place", "token", "lemma"))
    return (
        _lemmatise(token_rows, lemma_forms)
        .groupBy("text_key")
        .agg(
            F.max("header").alias("header"),
            sort_array(collect_list(token_struct)).alias("words"),
        )
        .selectExpr("header.*", "words.token as tokens", "words.lemma as lemmas")
    )


def _field_lemmas(profiles: DataFrame, lemma_forms: DataFrame) -> DataFrame:
    texts = job_texts(profiles).groupBy("field", "text").agg(count("*").alias("n_uses"))
    return with_lemmas(texts, lemma_forms)


def _flag_known(lemmas: DataFrame, word_vectors: DataFrame, flag: str) -> DataFrame:
    vocabulary = word_vectors.select(col("token").alias("lemma"), lit(True).alias(flag))
    return join_lookup(lemmas, vocabulary, "lemma").withColumn(
        flag, col(flag).isNotNull()
    )


def count_lemmas(
    profiles: DataFrame, lemma_forms: DataFrame, word_vectors: DataFrame
) -> DataFrame:
    """Count occurrences, jobs and word forms per field and lemma, and flag lemmas with a vector."""
    # Each window partition holds only the occurrences of one lemma in a single text.
    lemma_window = Window.partitionBy("text_key", "field", "lemma").orderBy("token")
    counts = (
        _field_lemmas(profiles, lemma_forms)
        .withColumn("is_first", row_number().over(lemma_window) == 1)
        .groupBy("field", "lemma")
        .agg(
            F.sum("n_uses").alias("n_tokens"),
            F.sum(when(col("is_first"), col("n_uses"))).alias("n_jobs"),
            count_distinct("token").alias("n_forms"),
        )
    )
    return _flag_known(counts, word_vectors, "has_vector").select(
        *counts.columns, "has_vector"
    )


def vector_coverage(
    profiles: DataFrame, lemma_forms: DataFrame, vector_sets: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute token coverage and count fully out-of-vocabulary texts per vector set and field."""
    lemmas = _field_lemmas(profiles, lemma_forms)
    flags = {name: f"known_{i}" for i, name in enumerate(vector_sets)}
    for name, flag in flags.items():
        lemmas = _flag_known(lemmas, vector_sets[name], flag)
    text_counts = lemmas.groupBy("field", "text_key", "n_uses").agg(
        count("*").alias("length"),
        *[count_if(flag).alias(flag) for flag in flags.values()],
    )

    def build_coverage_struct(name: str, field: str) -> Column:
        n_uses = when(col("field") == field, col("n_uses"))
        n_known = col(flags[name])
        return struct(
            lit(name).alias("vector_set"),
            lit(field).alias("field"),
            zero_if_null(F.sum(n_uses)).alias("n_texts"),
            zero_if_null(F.sum(n_uses * col("length"))).alias("n_tokens"),
            zero_if_null(F.sum(n_uses * n_known)).alias("n_known"),
            zero_if_null(F.sum(when(n_known == 0, n_uses))).alias("n_texts_unknown"),
        )

    entries = [
        build_coverage_struct(name, field)
        for name in vector_sets
        for field in TEXT_FEATURES
    ]
    return (
        text_counts.agg(array(*entries).alias("entries"))
        .select(inline("entries"))
        .withColumn("coverage", try_divide("n_known", "n_tokens"))
    )
