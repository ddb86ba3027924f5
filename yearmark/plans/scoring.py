"""Jobs that apply a saved model to job rows, and that show what it goes by.

``model`` is the output of a training job; without it, a model is trained and saved first.
"""

from pyspark.sql import DataFrame, SparkSession

from yearmark.columns import JOB_KEY, LABEL, NUMERIC_FEATURES
from yearmark.folders import create_scratch_folder
from yearmark.functions.draws import TRAIN_SHARE
from yearmark.model import explanations, regression
from yearmark.operators.features import impute_and_validate, filter_usable_rows
from yearmark.operators.vectors import PACKED_COLUMN, Vectorizer
from yearmark.plans.features import job_features
from yearmark.plans.saved import SavedModel, load_or_run
from yearmark.plans.text import DEFAULT_VECTORS
from yearmark.plans.training import fit_model, fit_and_save
from yearmark.plans.vectors import load_vectorizer, prepare_features
from yearmark.sources.outputs import new_version, open_output
from yearmark.sources.tables import InputSource


def score_jobs(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    model: str | None = None,
    vector_set: str | None = None,
) -> DataFrame:
    """Store ``scores`` for every trainable job row, with the side it has in the model's split."""
    saved, vectorizer, rows = _load_scorer_and_jobs(spark, data, model, vector_set)
    examples = vectorizer.pack(rows).select(
        *JOB_KEY, LABEL, saved.split(), PACKED_COLUMN
    )
    with new_version(spark, output) as out:
        return out.write("scores", saved.regression.score(examples, vectorizer.layout))


def rank_coefficients(
    spark: SparkSession, data: InputSource, model: str | None = None
) -> DataFrame:
    """The numeric features by the size of their coefficients, with the direction of each."""
    saved = SavedModel.load(load_or_run(fit_model, spark, data, model))
    return regression.rank_coefficients(saved.regression.terms(spark), NUMERIC_FEATURES)


def feature_importance(
    spark: SparkSession,
    data: InputSource,
    model: str | None = None,
    vector_set: str | None = None,
) -> DataFrame:
    """Rank title, employer name and the numbers by how far they move the jobs' log odds."""
    saved, vectorizer, rows = _load_scorer_and_jobs(spark, data, model, vector_set)
    return explanations.compute_feature_importance(
        explanations.compute_feature_effects(rows, [], vectorizer, saved.regression)
    )


def load_scorer(
    spark: SparkSession,
    data: InputSource,
    model: str | None,
    vector_set: str | None = None,
) -> tuple[SavedModel, Vectorizer]:
    """A saved model, and a vectorizer for its features that is checked to match it.

    ``vector_set`` is only needed if the word vectors now have another name than in training.
    """
    if model is None:
        saved, vectorizer, _ = _train_scorer(spark, data, vector_set)
        return saved, vectorizer
    saved = SavedModel.load(open_output(spark, model))
    trained = saved.preparation
    vectorizer = load_vectorizer(
        spark,
        data,
        vector_set or trained.vector_set,
        trained.text_columns,
        trained.numeric_columns,
    )
    saved.require_match(vectorizer)
    return saved, vectorizer


def _load_scorer_and_jobs(
    spark: SparkSession, data: InputSource, model: str | None, vector_set: str | None
) -> tuple[SavedModel, Vectorizer, DataFrame]:
    """What ``load_scorer`` gives, and the trainable job rows filled with the model's medians."""
    if model is None:
        return _train_scorer(spark, data, vector_set)
    saved, vectorizer = load_scorer(spark, data, model, vector_set)
    table = impute_and_validate(job_features(spark, data), saved.preparation.medians)
    return saved, vectorizer, filter_usable_rows(table)


def _train_scorer(
    spark: SparkSession, data: InputSource, vector_set: str | None
) -> tuple[SavedModel, Vectorizer, DataFrame]:
    """Train, save and load a model, keeping the vectorizer and the job rows that went into it."""
    prepared = prepare_features(spark, data, vector_set or DEFAULT_VECTORS)
    output = create_scratch_folder(spark)
    fit_and_save(prepared, output, TRAIN_SHARE)
    saved = SavedModel.load(open_output(spark, output))
    saved.require_match(prepared.vectorizer)
    return saved, prepared.vectorizer, filter_usable_rows(prepared.table)
