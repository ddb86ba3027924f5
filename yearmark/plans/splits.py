"""Jobs for class weighting and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from yearmark.columns import JOB_KEY, LABEL, SCHOOL_MEANS
from yearmark.functions.draws import SEED, TRAIN_SHARE, assign_split
from yearmark.model import regression
from yearmark.operators import features
from yearmark.plans.features import feature_table, job_features
from yearmark.scaling.reuse import stage
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource

# Features derived from array lengths are excluded because they are never null.
NULLABLE_FEATURES = (*SCHOOL_MEANS, "avg_past_months")


def weight_classes(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write and return balanced class weights, and write the weighted data to ``weighted_rows``."""
    features_df, _ = feature_table(spark, data)
    usable_df = features.filter_usable_rows(features_df)
    with new_version(spark, output) as out:
        weights_df = out.write("class_weights", regression.class_weights(usable_df))
        weight = regression.class_weight(regression.weights_by_label(weights_df))
        out.write("weighted_rows", usable_df.select("*", weight))
    return weights_df


def split_train_test(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split usable rows by job key into the ``rows/split=train`` and ``rows/split=test`` partitions."""
    split = assign_split(JOB_KEY, train_share, seed)
    features_df, _ = feature_table(spark, data)
    split_df = features.filter_usable_rows(features_df).withColumn("split", split)
    with new_version(spark, output) as out:
        return out.write("rows", split_df, partition_by="split").select(
            *JOB_KEY, LABEL, "split"
        )


def prepare_without_leakage(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Split by person and compute medians and class weights from the train split only.

    Writes the medians and weights alongside the prepared ``rows``. Test rows get a null weight.
    """
    features_df = job_features(spark, data).filter(features.has_texts())
    split_df = stage(
        features_df.withColumn("split", assign_split(["id"], train_share, seed))
    )
    is_train = col("split") == "train"
    medians = features.compute_medians(split_df.filter(is_train), NULLABLE_FEATURES)
    with new_version(spark, output) as out:
        out.write_note("medians", medians)
        weights_df = out.write(
            "class_weights", regression.class_weights(split_df.filter(is_train))
        )
        weight = when(
            is_train, regression.class_weight(regression.weights_by_label(weights_df))
        )
        imputed_columns = {
            name: features.impute_median(name, median)
            for name, median in medians.items()
        }
        written_df = out.write(
            "rows", split_df.withColumns({**imputed_columns, "class_weight": weight})
        )
    return written_df.select(
        *JOB_KEY, LABEL, "split", *NULLABLE_FEATURES, "class_weight"
    )
