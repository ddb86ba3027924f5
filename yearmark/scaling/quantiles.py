"""Quantile sketches built per input split and merged in two stages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    when,
)

from yearmark.functions.numbers import zero_if_null
from yearmark.scaling.sizing import build_merge_group_key

# The KLL sketch is exact up to this many values; beyond that, its rank error is about 0.01%.
SKETCH_SIZE = 2**15

NamedColumns = Mapping[str, Column | str]


def aggregate_sketches_and_sums(
    df: DataFrame,
    group: Sequence[str],
    sketch_columns: NamedColumns,
    sum_columns: NamedColumns,
) -> DataFrame:
    """Compute KLL sketches of ``sketch_columns`` and sums of ``sum_columns`` per group, in one pass."""
    partial_aggs = df.groupBy(*group, build_merge_group_key(df.sparkSession)).agg(
        *(
            kll_sketch_agg_double(value, SKETCH_SIZE).alias(name)
            for name, value in sketch_columns.items()
        ),
        *(F.sum(value).alias(name) for name, value in sum_columns.items()),
    )
    return partial_aggs.groupBy(*group).agg(
        *(
            kll_merge_agg_double(name, SKETCH_SIZE).alias(name)
            for name in sketch_columns
        ),
        *(zero_if_null(F.sum(name)).alias(name) for name in sum_columns),
    )


def estimate_quantiles(sketch: str, ranks: Column) -> Column:
    """Estimate quantiles at a constant rank or array of ranks in [0, 1]; null if the sketch is empty."""
    has_values = kll_sketch_get_n_double(sketch) > 0
    return when(has_values, kll_sketch_get_quantile_double(sketch, ranks))
