"""Class-weighted training and holdout evaluation for any table with a key, a vector and a label."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from yearmark.columns import LABEL
from yearmark.functions.draws import SEED, TRAIN_SHARE, assign_split
from yearmark.model import regression
from yearmark.model.fitting import NEWTON
from yearmark.model.metrics import evaluate_classifier
from yearmark.model.stages import (
    BalancedRegression,
    RegressionModel,
    is_valid_vector,
    vector_values,
)

SCORE_COLUMNS = ("margin", "probability", "prediction")


class TrainingResult(NamedTuple):
    """The fitted model, its class weights, and all rows with their split and scores."""

    model: RegressionModel
    class_weights: regression.ClassWeights
    scores: DataFrame


def train_on_vectors(
    df: DataFrame,
    key_cols: Sequence[str],
    features_col: str,
    label_col: str,
    dimension: int,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = NEWTON,
) -> TrainingResult:
    """Compute class weights over all valid rows, split by ``key_cols``, and fit on the train split.

    A row is valid if its label is 0 or 1 and its vector has ``dimension`` finite values. Invalid
    rows have ``split`` set to ``rejected`` and null scores.
    """
    values = vector_values(df, features_col)
    is_valid = col(label_col).isin(0, 1) & is_valid_vector(values, dimension)
    split = when(is_valid, assign_split(key_cols, train_share, seed)).otherwise(
        "rejected"
    )

    valid_df = df.filter(is_valid).select(
        col(label_col).alias(LABEL), col(features_col), split.alias("split")
    )
    weights = regression.weights_by_label(regression.class_weights(valid_df))
    train_df = valid_df.filter(col("split") == "train").select(
        "*", regression.class_weight(weights)
    )
    model = BalancedRegression(
        featuresCol=features_col,
        labelCol=LABEL,
        weightCol="class_weight",
        solver=solver,
    ).fit(train_df)

    scores = model.transform(df.withColumn("split", split))
    is_scored = col("split") != "rejected"
    masked_scores = {name: when(is_scored, col(name)) for name in SCORE_COLUMNS}
    return TrainingResult(model, weights, scores.withColumns(masked_scores))


def evaluate_held_out(
    scores: DataFrame, label_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute class counts, confusion counts, AUC, F1 and accuracy per group on the test split."""
    test_df = scores.filter(col("split") == "test").select(
        *group_cols, label_col, "probability"
    )
    return evaluate_classifier(test_df.toDF(*group_cols, "stayed", "score"), group_cols)
