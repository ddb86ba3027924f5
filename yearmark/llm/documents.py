"""Shared helpers for corpus operators: reading documents, row keys and joining results to rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, md5, struct, unhex

from yearmark.scaling.joins import join_lookup
from yearmark.scaling.sizing import repartition_for_parallelism
from yearmark.sources.tables import InputSource, resolve_table_path


def read_corpus(spark: SparkSession, source: InputSource, table_name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is a single small file."""
    return repartition_for_parallelism(
        spark.read.parquet(resolve_table_path(spark, source, table_name))
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def row_key() -> Column:
    """Return a non-null 128-bit hash of the document's id and text."""
    id_prefix = concat(coalesce(col("doc_id").cast("string"), lit("")), lit("\n"))
    return unhex(md5(concat(id_prefix, text_or_empty()))).alias("row_key")


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a lookup table with a unique ``row_key``.

    Each document is nested in the ``row`` struct to avoid column name collisions.
    """
    return join_lookup(
        docs.select(struct("*").alias("row"), row_key()), lookup, "row_key", how
    )
