"""Staging and caching of DataFrames for reuse, tolerant of executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yearmark.folders import create_scratch_folder, temporary_scratch
from yearmark.scaling.sizing import is_small

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(rows: DataFrame, **options: object) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and read them back with known size statistics.

    This truncates the lineage, so Spark can delete the upstream shuffle files immediately.
    ``options`` are passed to the Parquet writer.
    """
    return stage_result(rows.sparkSession, lambda: rows, **options)


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage ``rows`` for repeated reads, unless their estimated size is small."""
    return rows if is_small(rows) else stage(rows)


def stage_result(
    spark: SparkSession, compute: Callable[[], DataFrame], **options: object
) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate tables it staged."""
    with staging(spark, **options) as materialize:
        return materialize(compute())


@contextmanager
def staging(
    spark: SparkSession, **options: object
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages one table; other tables staged in the block are deleted on exit."""
    path = f"{create_scratch_folder(spark)}/rows"

    def materialize(rows: DataFrame) -> DataFrame:
        with freeing_shuffles(spark):
            rows.write.options(**options).parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with temporary_scratch(spark):
        yield materialize


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write within the block.

    If the setting is already enabled, resetting it is left to whoever enabled it.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
