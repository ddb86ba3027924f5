"""Jobs for feature ablation and for cross-validation on held-out people."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.columns import JOB_KEY, NUMERIC_FEATURES
from yearmark.errors import YearmarkError
from yearmark.functions.draws import SEED, TRAIN_SHARE, fold, assign_split
from yearmark.model import experiments
from yearmark.model.fitting import NEWTON
from yearmark.operators.features import filter_usable_rows
from yearmark.operators.vectors import FeatureLayout
from yearmark.plans.text import DEFAULT_VECTORS
from yearmark.plans.training import build_examples
from yearmark.plans.vectors import prepare_features
from yearmark.scaling.reuse import cached
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource

FOLDS = 5


def _load_examples(
    spark: SparkSession, data: InputSource, vector_set: str
) -> tuple[DataFrame, FeatureLayout]:
    features_df, vectorizer, _ = prepare_features(spark, data, vector_set)
    return (
        build_examples(filter_usable_rows(features_df), vectorizer),
        vectorizer.layout,
    )


def compare_feature_sets(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    vector_set: str = DEFAULT_VECTORS,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = NEWTON,
) -> DataFrame:
    """Write a ``comparison`` of models using numeric, title, text and all features on one split.

    ``fits.json`` records whether each fit converged.
    """
    split = assign_split(JOB_KEY, train_share, seed)
    df, layout = _load_examples(spark, data, vector_set)
    feature_sets = {
        "numbers": NUMERIC_FEATURES,
        "title": [name for name in layout.names if name.startswith("title_")],
        "texts": [name for name in layout.names if name not in NUMERIC_FEATURES],
        "all": layout.names,
    }
    with new_version(spark, output) as version, cached(
        df.withColumn("split", split)
    ) as examples:
        comparison, fits = experiments.compare_feature_sets(
            examples, layout, feature_sets, solver
        )
        version.write_note("fits", fits)
        return version.write("comparison", comparison)


def cross_validate(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    vector_set: str = DEFAULT_VECTORS,
    folds: int = FOLDS,
    seed: int = SEED,
    solver: str = NEWTON,
) -> DataFrame:
    """Compute an out-of-fold score for each job, with folds grouped by person to avoid leakage.

    Writes ``scores``, ``fold_metrics`` and a ``summary`` of their mean and spread across folds.
    ``fits.json`` records whether each fit converged.
    """
    if folds < 2:
        raise YearmarkError(f"cross-validation needs at least two folds, not {folds}")
    df, layout = _load_examples(spark, data, vector_set)
    with new_version(spark, output) as version:
        with cached(df.withColumn("fold", fold(["id"], folds, seed))) as examples:
            scored, fits = experiments.out_of_fold_scores(
                examples, layout, folds, solver
            )
            version.write_note("fits", fits)
            scores = version.write("scores", scored)
        metrics = version.write("fold_metrics", experiments.fold_metrics(scores))
        version.write("summary", experiments.summarize_fold_metrics(metrics))
    return scores
