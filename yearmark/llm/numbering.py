"""Consecutive, deterministic row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from yearmark.scaling.frequent import find_frequent_values
from yearmark.scaling.joins import HOT_KEY_SHARE
from yearmark.scaling.reuse import stage
from yearmark.scaling.sizing import get_task_count

# Rows that occur more often than this are salted to spread their numbering across tasks.
HOT_KEY_THRESHOLD = 10_000


def number_rows(
    df: DataFrame, group: Column, key_columns: Sequence[Column | str]
) -> DataFrame:
    """Return each ``row`` as a struct, its non-null ``group`` and its zero-based ``number`` in it.

    Rows are ordered by a hash of ``key_columns``, so numbering does not depend on file layout or
    partitioning. Each hash range is numbered separately, then offset by the counts of earlier ranges.
    """
    n_tasks = get_task_count(df.sparkSession)
    hashed = stage(
        df.select(
            struct("*").alias("row"),
            group.alias("group"),
            xxhash64(*key_columns).alias("draw"),
            (spark_partition_id() % n_tasks).alias("split"),
        )
    )
    frequent_hashes = find_frequent_values(hashed, "draw", HOT_KEY_SHARE).collect()
    hot_keys = [
        row.draw for row in frequent_hashes if row.n_estimate > HOT_KEY_THRESHOLD
    ]
    bucketed = hashed.withColumns(
        {
            "range": shiftright(shiftright("draw", 32) * n_tasks, 32),
            "salt": when(col("draw").isin(hot_keys), col("split")).otherwise(0),
        }
    )

    bucket_keys = ["group", "range", "salt"]
    running_total = F.sum("count").over(
        Window.partitionBy("group").orderBy("range", "salt")
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, (running_total - col("count")).alias("first"))
    )
    row_number = (
        col("first")
        + F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("draw"))
        - 1
    )
    return bucketed.join(offsets, bucket_keys).select(
        "row", "group", row_number.alias("number")
    )
