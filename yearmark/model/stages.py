"""Spark ML stages for class-weighted regression on any DataFrame with features and a label."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasSolver, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    forall,
    lit,
    when,
)
from pyspark.sql.types import ArrayType

from yearmark.columns import LABEL
from yearmark.errors import InputError, ModelError
from yearmark.functions.matrices import as_matrix, to_dense_lists, list_lengths
from yearmark.functions.numbers import finite_or_null
from yearmark.model import fitting, regression
from yearmark.model.regression import FittedRegression
from yearmark.operators.vectors import FeatureLayout, to_compact_vector, pack_array
from yearmark.scaling.compression import get_vector_write_options
from yearmark.scaling.reuse import stage


def vector_column(df: DataFrame, column: str) -> Column:
    """Return an ML vector column unchanged, or cast an array column to ``array<double>``."""
    data_type = df.schema[column].dataType if column in df.columns else None
    if isinstance(data_type, VectorUDT):
        return col(column)
    if isinstance(data_type, ArrayType):
        return col(column).cast("array<double>")
    raise InputError(f"there is no column {column} of vectors or arrays")


def vector_values(df: DataFrame, column: str) -> Column:
    """Convert an ML vector or numeric array column to ``array<double>``."""
    vectors = vector_column(df, column)
    if isinstance(df.schema[column].dataType, VectorUDT):
        return when(vectors.isNotNull(), vector_to_array(vectors))
    return vectors


def is_valid_vector(values: Column, dimension: int) -> Column:
    """Return whether an array has ``dimension`` elements, all finite. The result is never null."""
    all_finite = forall(values, lambda value: finite_or_null(value).isNotNull())
    return coalesce((array_size(values) == dimension) & all_finite, lit(False))


class RegressionModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """A model that adds ``margin``, ``probability`` and ``prediction``; null for invalid vectors."""

    fitted = Param(Params._dummy(), "fitted", "the fields of the regression")

    @property
    def regression(self) -> FittedRegression:
        """The fitted coefficients, intercept and convergence status."""
        return FittedRegression(**self.getOrDefault(self.fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors = vector_column(dataset, self.getFeaturesCol())
        fitted = self.regression

        @arrow_udf("double")
        def compute_margins(batch: pa.Array) -> pa.Array:
            dense_lists = to_dense_lists(batch)
            margins = np.full(len(batch), np.nan)
            length_mask = list_lengths(dense_lists) == len(fitted.coefficients)
            if length_mask.any():
                matrix = as_matrix(
                    dense_lists
                    if length_mask.all()
                    else dense_lists.filter(length_mask)
                )
                with np.errstate(over="ignore", invalid="ignore"):
                    margins[length_mask] = fitted.margins(matrix)
            return pa.array(margins)

        raw_margins = dataset.withColumn("margin", compute_margins(vectors))
        return regression.with_predictions(raw_margins, finite_or_null(col("margin")))


class BalancedRegression(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasWeightCol,
    HasSolver,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """An unregularized binary logistic regression estimator with an intercept.

    If ``weightCol`` is unset, each class gets half of the total weight. Fitting fails on labels
    other than 0 or 1, and on vectors that are null, non-finite or of inconsistent length.
    """

    def __init__(self, **params: str):
        super().__init__()
        self._setDefault(solver=fitting.NEWTON)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        features_col = self.getFeaturesCol()
        has_weights = self.isSet(self.weightCol)
        sample_weight = col(self.getWeightCol()) if has_weights else lit(None)
        train_df = dataset.select(
            to_compact_vector(vector_column(dataset, features_col)).alias("values"),
            col(self.getLabelCol()).cast("double").alias(LABEL),
            sample_weight.cast("double").alias("weight"),
        )
        train_df = stage(train_df, **get_vector_write_options(train_df))
        dimension = _validate_dimension(train_df)
        ml_attrs = (
            dataset.schema[features_col].metadata.get("ml_attr", {}).get("attrs", {})
        )
        names = {
            attr["idx"]: attr.get("name")
            for attrs in ml_attrs.values()
            for attr in attrs
        }
        layout = FeatureLayout(
            [names.get(i) or f"{features_col}_{i}" for i in range(dimension)]
        )

        weight = col("weight")
        if not has_weights:
            weights = regression.weights_by_label(regression.class_weights(train_df))
            weight = regression.class_weight(weights)
        packed = train_df.select(LABEL, "weight", pack_array("values"))
        (fitted,) = fitting.fit(
            packed, layout, [fitting.FitSpec(weight)], self.getSolver()
        )
        return RegressionModel()._set(featuresCol=features_col, fitted=asdict(fitted))


def _validate_dimension(train_df: DataFrame) -> int:
    length = col("values.length")
    n_rows, n_negative, n_positive, min_length, max_length = train_df.agg(
        count("*"),
        *(count_if(col(LABEL) == label) for label in (0, 1)),
        F.min(length),
        F.max(length),
    ).first()
    if n_negative + n_positive < n_rows:
        raise ModelError("every label must be 0 or 1")
    if not (n_negative and n_positive):
        raise ModelError(fitting.SINGLE_CLASS_MESSAGE)
    if not 0 < min_length == max_length:
        raise ModelError(
            f"vectors must all have one length, not from {min_length} to {max_length}"
        )
    return min_length
