"""Class weights, coefficients and scoring for the class-weighted logistic regression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    log1p,
    row_number,
    when,
)

from yearmark.columns import LABEL
from yearmark.errors import ModelError
from yearmark.model.metrics import THRESHOLD
from yearmark.operators.vectors import PACKED_COLUMN, FeatureLayout

ClassWeights = Mapping[int, float]


def balanced_class_weight(
    n_rows: Column | int, total_rows: Column | int
) -> Column | float:
    """Return the row weight that gives a class half of the total weight."""
    return total_rows / (2 * n_rows)


def class_weights(df: DataFrame) -> DataFrame:
    """Compute the row count, share of rows and balanced class weight for each label."""
    # The unpartitioned window is safe because its input has only one row per label.
    total_rows = F.sum("n_rows").over(Window.partitionBy())
    return (
        df.groupBy(LABEL)
        .agg(count("*").alias("n_rows"))
        .select(
            "*",
            (col("n_rows") / total_rows).alias("share"),
            balanced_class_weight(col("n_rows"), total_rows).alias("class_weight"),
        )
    )


def weights_by_label(weight_table: DataFrame) -> ClassWeights:
    """Collect the output of ``class_weights`` (at most two rows) into a label-to-weight mapping."""
    return {row[LABEL]: row.class_weight for row in weight_table.collect()}


def class_weight(weights: ClassWeights) -> Column:
    """Return the class weight for each row's label."""
    weight = when(col(LABEL) == 1, weights.get(1)).otherwise(weights.get(0))
    return weight.cast("double").alias("class_weight")


def probability(margin: Column) -> Column:
    """Convert log odds to the predicted probability that a job lasts a year."""
    return 1 / (1 + exp(-margin))


def with_predictions(df: DataFrame, margin: Column) -> DataFrame:
    """Add ``margin`` (log odds) and the derived ``probability`` and ``prediction`` columns."""
    return (
        df.withColumn("margin", margin)
        .withColumn("probability", probability(col("margin")))
        .withColumn("prediction", (col("probability") > THRESHOLD).cast("int"))
    )


def log_loss(margin: Column) -> Column:
    """Compute per-row log loss in a numerically stable form that avoids overflow."""
    return greatest(margin, lit(0.0)) - col(LABEL) * margin + log1p(exp(-F.abs(margin)))


@dataclass(frozen=True)
class FittedRegression:
    """A fitted model with one coefficient per named feature, on the original feature scale.

    ``means`` holds the training means of the features used in the fit.
    """

    features: Sequence[str]
    coefficients: Sequence[float]
    intercept: float
    n_rows: int
    n_positive: int
    converged: bool
    steps: int
    means: Sequence[float] = ()
    solver: str | None = None

    def convergence(self) -> dict:
        """Return the solver, convergence status and iteration count."""
        return {"solver": self.solver, "converged": self.converged, "steps": self.steps}

    def margins(self, vectors: np.ndarray) -> np.ndarray:
        """Compute log odds for a matrix of feature vectors within a Spark task."""
        # Avoid matmul: its rounding can vary by row position, and identical rows must tie exactly.
        return (vectors * self.coefficients).sum(axis=1) + self.intercept

    def require_layout(self, layout: FeatureLayout) -> None:
        """Raise ``ModelError`` if the feature layout differs from the training layout."""
        if list(layout.names) != list(self.features):
            raise ModelError(
                f"the feature layout differs: the model expects {_summarize_feature_names(self.features)}, "
                f"but the rows have {_summarize_feature_names(layout.names)}"
            )

    def score(self, df: DataFrame, layout: FeatureLayout) -> DataFrame:
        """Replace the packed features with ``margin``, ``probability`` and ``prediction``."""
        return with_predictions(df, margins([self], layout)[0]).drop(PACKED_COLUMN)

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return the coefficient table: one row per feature, followed by the intercept."""
        table = {
            "term_no": pa.array(range(len(self.features) + 1), pa.int32()),
            "feature": [*self.features, "intercept"],
            "coefficient": [*self.coefficients, self.intercept],
        }
        return spark.createDataFrame(pa.table(table)).coalesce(1)


def margins(models: Sequence[FittedRegression], layout: FeatureLayout) -> Column:
    """Return an array of log odds, one per model, unpacking each row's features only once."""
    for model in models:
        model.require_layout(layout)
    return layout.apply(
        lambda vectors: np.column_stack([m.margins(vectors) for m in models])
    )


def _summarize_feature_names(names: Sequence[str]) -> str:
    """Format the feature count and names, omitting the long runs of indexed text features."""
    display_names = [
        name for name in names if not name.rpartition("_")[2].lstrip("0").isdigit()
    ]
    return f"{len(names)} features ({', '.join(display_names)})"


def rank_coefficients(terms: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the given features by absolute ``coefficient``, largest first."""
    coefficient = col("coefficient")
    rank_window = Window.orderBy(F.abs(coefficient).desc(), "feature")
    return terms.filter(col("feature").isin(*features)).select(
        "feature",
        "coefficient",
        F.abs(coefficient).alias("abs_coefficient"),
        when(coefficient > 0, "positive").otherwise("not_positive").alias("direction"),
        row_number().over(rank_window).alias("importance_rank"),
    )
