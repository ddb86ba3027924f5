"""Compute job features and title counts from profiles as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, isnull, struct, when

from yearmark.columns import CRAWL_KEY, LABEL
from yearmark.folders import create_scratch_folder
from yearmark.operators import careers, profiles
from yearmark.operators.features import crawl_features
from yearmark.operators.profiling import label_counts
from yearmark.sources.stored import KeyedTable, create_empty_df
from yearmark.sources.tables import InputSource, read_stream, read_table
from yearmark.streaming.sinks import (
    Sink,
    append_deduplicated,
    process_available_batches,
)


def stream_job_features(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append jobs from new valid crawls to ``job_features``, and invalid crawls to ``quarantine``.

    School means use only the crawl's own schools, so written rows never need updating.
    """
    output = output or create_scratch_folder(spark)
    school_stats = read_table(spark, data, "school_stats")
    crawls, validate_files = read_stream(spark, data, "profiles", files_per_batch)

    def select_valid(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(isnull("rejected")).drop("rejected")

    def select_invalid(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(isnotnull("rejected")).select("rejected.*")

    sinks = [
        Sink(
            "job_features",
            select_valid,
            lambda new_crawls: crawl_features(new_crawls, school_stats),
        ),
        Sink("quarantine", select_invalid),
    ]
    # Retain the full record only for the few crawls that are quarantined.
    status = profiles.status().alias("status")
    rejected = when(status != profiles.VALID, struct("*", status)).alias("rejected")
    pruned_df = profiles.drop_free_text(crawls, rejected)
    return append_deduplicated(
        pruned_df, validate_files, output, CRAWL_KEY, "crawled_at", sinks
    )


def stream_title_retention(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``title_counts``: running counts of short- and long-tenure jobs per title.

    Spark's state store holds the running totals, so upserting a batch's totals is idempotent.
    """
    output = output or create_scratch_folder(spark)
    crawls, validate_files = read_stream(spark, data, "profiles", files_per_batch)
    totals = (
        careers.explode_jobs(crawls, "title")
        .filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            *label_counts(),
            avg(LABEL).alias("stay_rate"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
    )
    table = KeyedTable(spark, output, "title_counts", ["title"])
    process_available_batches(
        totals,
        validate_files,
        f"{output}/checkpoints/title_counts",
        table.upsert,
        mode="update",
    )
    return table.read_or_start(create_empty_df(spark, totals.schema))
