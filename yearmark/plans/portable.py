"""Jobs that export Spark ML models, trained on user-supplied vectors or bundled with a vectorizer."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from yearmark.columns import JOB_KEY, LABEL
from yearmark.functions.draws import SEED, TRAIN_SHARE, assign_split
from yearmark.model import regression
from yearmark.model.fitting import NEWTON
from yearmark.model.held_out import SCORE_COLUMNS, evaluate_held_out, train_on_vectors
from yearmark.model.stages import BalancedRegression
from yearmark.operators.features import filter_usable_rows
from yearmark.plans.text import VECTORS_300D
from yearmark.plans.vectors import cluster_by_text, prepare_features
from yearmark.scaling.reuse import stage
from yearmark.scaling.sizing import is_small
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, resolve_table_path


def train_own_vectors(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    vector_table: str = "embeddings",
    key_columns: Sequence[str] = ("vec_id",),
    column: str = "embedding",
    dimension: int = 64,
    label_column: str = "label",
    positive: int = 1,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = NEWTON,
) -> DataFrame:
    """Train and evaluate a class-weighted model on any table with a vector column and a label.

    Writes ``scores``, ``coefficients``, held-out ``metrics`` and ``class_weights.json``. The fitted
    stage is saved under ``model`` and can be loaded with ``RegressionModel.load``.
    """
    target = (col(label_column) == positive).cast("int").alias("target")
    vectors_df = spark.read.parquet(resolve_table_path(spark, data, vector_table))
    examples = vectors_df.select(*key_columns, column, target)
    result = train_on_vectors(
        examples, key_columns, column, "target", dimension, train_share, seed, solver
    )
    with new_version(spark, output) as out:
        result.model.save(out.path("model"))
        out.write_note("class_weights", result.class_weights)
        out.write("coefficients", result.model.regression.terms(spark))
        scores = out.write("scores", result.scores.drop(column))
        out.write("metrics", evaluate_held_out(scores, "target"))
    return scores


def build_model_bundle(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    text_columns: Sequence[str] = ("title",),
    numeric_columns: Sequence[str] = ("avg_past_months", "recommendations_count"),
    vector_set: str = VECTORS_300D,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = NEWTON,
) -> DataFrame:
    """Fit and save a vectorizer and regression pipeline, then reload it to score all usable rows.

    ``bundle`` includes the selected columns and the dictionaries, so ``PipelineModel.load`` needs
    only its path. The ``scores`` come from the reloaded model.
    """
    features_df, vectorizer, _ = prepare_features(
        spark, data, vector_set, text_columns, numeric_columns
    )
    split_df = stage(
        filter_usable_rows(features_df).withColumn(
            "split", assign_split(JOB_KEY, train_share, seed)
        )
    )
    weight = regression.class_weight(
        regression.weights_by_label(regression.class_weights(split_df))
    )
    estimator = BalancedRegression(
        labelCol=LABEL, weightCol="class_weight", solver=solver
    )
    train_df = split_df.filter(col("split") == "train").select("*", weight)
    if not is_small(split_df):
        train_df = cluster_by_text(train_df, text_columns)
    with new_version(spark, output) as out:
        Pipeline(stages=[vectorizer, estimator]).fit(train_df).save(out.path("bundle"))
        scored_df = PipelineModel.load(out.path("bundle")).transform(split_df)
        return out.write(
            "scores",
            scored_df.select(*JOB_KEY, LABEL, *text_columns, "split", *SCORE_COLUMNS),
        )
