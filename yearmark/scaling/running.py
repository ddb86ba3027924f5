"""Running totals over groups of any size."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yearmark.functions.numbers import zero_if_null
from yearmark.scaling.reuse import stage_if_large
from yearmark.scaling.sizing import is_small, get_task_count

Amounts = Mapping[str, Column | str]


def with_running_totals(
    rows: DataFrame, group: Sequence[str], order: str, /, **amounts: Column | str
) -> DataFrame:
    """Add ``<name>_before`` (sum of preceding rows) and ``<name>_in_group`` (group total) per amount.

    ``order`` must be numeric and unique within its group; neither may be null. A window sorts a
    whole group in one task, so a plain window is only used when the table's estimated size is small.
    """
    staged_df = stage_if_large(rows)
    add_totals = (
        totals_by_window if is_small(staged_df) else _with_range_partitioned_totals
    )
    return add_totals(staged_df, group, order, amounts)


def totals_by_window(
    rows: DataFrame, group: Sequence[str], order: str, amounts: Amounts
) -> DataFrame:
    """Compute ``with_running_totals`` with a plain window. Each group must fit in one task."""
    window = Window.partitionBy(*group).orderBy(order)
    frames = {
        "before": window.rowsBetween(Window.unboundedPreceding, -1),
        "in_group": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    totals = [
        zero_if_null(F.sum(amount).over(frame)).alias(f"{name}_{suffix}")
        for name, amount in amounts.items()
        for suffix, frame in frames.items()
    ]
    return rows.select("*", *totals)


def _with_range_partitioned_totals(
    rows: DataFrame, group: Sequence[str], order: str, amounts: Amounts
) -> DataFrame:
    """Compute running totals within each range of ``order``, offset by the preceding ranges' totals."""
    bucketed_df = _with_range_id(rows, order)
    partition_key = [*group, "_range"]
    sums = {
        f"_{name}": F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()
    }
    range_totals = bucketed_df.groupBy(*partition_key).agg(*sums.values())
    offsets = totals_by_window(
        range_totals, group, "_range", {name: name for name in sums}
    )

    totals = []
    for name in amounts:
        before = f"{name}_before"
        in_group = f"{name}_in_group"
        totals.append((col(f"_{before}") + col(before)).alias(before))
        totals.append(col(f"_{in_group}").alias(in_group))
    local_totals = totals_by_window(
        bucketed_df.join(offsets, partition_key), partition_key, order, amounts
    )
    return local_totals.select(*rows.columns, *totals)


def _with_range_id(rows: DataFrame, order: str) -> DataFrame:
    """Add ``_range``, a quantile bucket ID. The boundaries affect only load balance, not results."""
    n_ranges = get_task_count(rows.sparkSession)
    boundaries = rows.approxQuantile(
        order, [n / n_ranges for n in range(1, n_ranges + 1)], 0.25 / n_ranges
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketed_df = Bucketizer(
        splits=splits, inputCol=order, outputCol="_range"
    ).transform(rows)
    return bucketed_df.withColumn("_range", col("_range").cast("int"))
