"""Helpers for tuning parallelism to the size of the data and the cluster."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from yearmark.folders import row_group_count

# Minimum compressed input size that justifies a separate task.
BYTES_PER_TASK = 128 * 2**10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``. It is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``; never if it is off."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_task_count(spark: SparkSession) -> int:
    """Return the greater of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if it would leave most cores idle.

    This applies to tables with few row groups that together fit in a single file split. Larger
    tables already have enough splits and are never repartitioned.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    n_tasks = min(size_bytes // BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    if n_tasks < 2 or size_bytes > spark._jconf.filesMaxPartitionBytes():
        return df
    n_row_groups = 0
    for uri in df.inputFiles():
        n_row_groups += row_group_count(spark, unquote(uri))
        if 2 * n_row_groups > n_tasks:
            return df
    return df.repartition(n_tasks)


def build_merge_group_key(spark: SparkSession) -> Column:
    """Build a key that buckets partitions into a few groups, so no single task merges every sketch."""
    return (spark_partition_id() % math.isqrt(get_task_count(spark))).alias(
        "merge_group"
    )
