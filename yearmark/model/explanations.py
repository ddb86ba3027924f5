"""Per-row feature effects and global feature importance.

Coefficients are not comparable: one is per dollar, another per month, and a text feature has a
hundred. A feature's effect, its contribution to the log odds relative to the average training row,
is on the same scale for all features.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from yearmark.model.regression import FittedRegression
from yearmark.operators.vectors import Vectorizer


def compute_feature_effects(
    df: DataFrame,
    key_cols: Sequence[str],
    vectorizer: Vectorizer,
    model: FittedRegression,
) -> DataFrame:
    """Return the ``effect`` of each input feature on each row, ranked by magnitude in the row."""
    layout = vectorizer.layout
    positions = vectorizer.positions
    model.require_layout(layout)

    def compute_effects(vectors: np.ndarray) -> np.ndarray:
        contributions = (vectors - model.means) * model.coefficients
        return np.column_stack(
            [contributions[:, indices].sum(axis=1) for indices in positions.values()]
        )

    entries = [
        struct(lit(name).alias("feature"), col("effects")[index].alias("effect"))
        for index, name in enumerate(positions)
    ]
    sortable_entries = transform(
        array(*entries),
        lambda entry: struct(-F.abs(entry.effect), entry.alias("entry")),
    )
    return (
        vectorizer.pack(df)
        .select(*key_cols, layout.apply(compute_effects).alias("effects"))
        .select(
            *key_cols, posexplode(sort_array(sortable_entries)).alias("place", "ranked")
        )
        .select(*key_cols, "ranked.entry.*", (col("place") + 1).alias("effect_rank"))
    )


def compute_feature_importance(row_effects: DataFrame) -> DataFrame:
    """Return each feature's mean absolute effect and the fraction of rows where it ranks first."""
    # An unpartitioned window is safe here: there is only one row per feature.
    importance_window = Window.orderBy(desc("mean_abs_effect"), "feature")
    return (
        row_effects.groupBy("feature")
        .agg(
            avg(F.abs("effect")).alias("mean_abs_effect"),
            avg((col("effect_rank") == 1).cast("int")).alias("share_leading"),
        )
        .withColumn("importance_rank", row_number().over(importance_window))
    )
