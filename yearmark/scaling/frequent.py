"""Find a column's frequent values (heavy hitters) in one pass, without shuffling rare values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit

from yearmark.scaling.sizing import build_merge_group_key

# At this capacity, a frequent-items sketch's count error is at most 0.022% of the total row count.
SKETCH_CAPACITY = 10_000


def find_frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the non-null values whose ``n_estimate`` is at least ``min_share`` of ``n_total``."""
    values_df = df.select(lit(0).alias("kind"), col(column).alias("value"))
    return (
        find_frequent_values_by_kind(values_df, min_share)
        .drop("kind")
        .withColumnRenamed("value", column)
    )


def find_frequent_values_by_kind(values_df: DataFrame, min_share: float) -> DataFrame:
    """Like ``find_frequent_values`` on ``value``, grouped by a low-cardinality ``kind``, in one pass.

    Each task builds sketches for its own input split, and the sketches are merged in two stages.
    """
    partial_sketch = expr(f"approx_top_k_accumulate(value, {SKETCH_CAPACITY})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {SKETCH_CAPACITY})")
    top_k = expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})")
    return (
        values_df.filter(col("value").isNotNull())
        .groupBy("kind", build_merge_group_key(values_df.sparkSession))
        .agg(partial_sketch.alias("sketch"), count("*").alias("n"))
        .groupBy("kind")
        .agg(merged_sketch.alias("sketch"), F.sum("n").alias("n_total"))
        .select("kind", inline(top_k).alias("value", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= min_share * col("n_total"))
    )
