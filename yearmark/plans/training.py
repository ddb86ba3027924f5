"""Jobs that fit, save and evaluate the retention model.

Every training job saves ``model.json``, which the scoring jobs load, and ``coefficients``.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearmark.columns import JOB_KEY, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from yearmark.functions.draws import SEED, TRAIN_SHARE, assign_split
from yearmark.model import fitting, regression
from yearmark.model.metrics import CONFUSION_COLUMNS, as_outcomes, evaluate_classifier
from yearmark.operators import companies
from yearmark.operators.features import filter_usable_rows
from yearmark.operators.vectors import (
    PACKED_COLUMN,
    FeatureLayout,
    Vectorizer,
    pack_array,
)
from yearmark.plans.features import quarantine_unusable_rows
from yearmark.plans.saved import Preparation, SavedModel, load_or_run
from yearmark.plans.text import DEFAULT_VECTORS
from yearmark.plans.vectors import (
    PreparedFeatures,
    build_feature_vectors,
    prepare_features,
)
from yearmark.scaling.reuse import cached, stage_if_large
from yearmark.sources.outputs import Version, new_version
from yearmark.sources.tables import InputSource, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trainer:
    """Fits and evaluates a model on stored or cached examples, writing the results to ``out``."""

    out: Version
    layout: FeatureLayout
    preparation: Preparation
    train_share: float = TRAIN_SHARE
    seed: int = SEED
    solver: str = fitting.NEWTON

    def fit(self, examples: DataFrame) -> SavedModel:
        """Compute class weights over all examples, fit on the training split and save the model."""
        weights_df = self.out.write("class_weights", regression.class_weights(examples))
        weights = regression.weights_by_label(weights_df)
        log.info("class weights: %s", weights)

        train_df = examples.filter(
            assign_split(JOB_KEY, self.train_share, self.seed) == "train"
        )
        fit_spec = fitting.FitSpec(regression.class_weight(weights))
        (fitted,) = fitting.fit(train_df, self.layout, [fit_spec], self.solver)
        model = SavedModel(fitted, self.preparation, self.train_share, self.seed)
        model.save(self.out)
        return model

    def fit_and_evaluate(self, examples: DataFrame) -> tuple[SavedModel, DataFrame]:
        """Run ``fit``, write the test scores, and return the model and one row of test metrics."""
        model = self.fit(examples)
        fitted = model.regression
        test_df = examples.filter(model.split() == "test")
        scores = self.out.write("test_scores", fitted.score(test_df, self.layout))
        n_test = col("n_positive") + col("n_negative")
        return model, evaluate_classifier(as_outcomes(scores)).select(
            (n_test + fitted.n_rows).alias("n_rows"),
            (col("n_positive") + fitted.n_positive).alias("n_positive"),
            lit(len(fitted.features)).alias("n_features"),
            lit(fitted.n_rows).cast("bigint").alias("n_train"),
            n_test.alias("n_test"),
            *CONFUSION_COLUMNS,
            "auc",
            "f1",
            "accuracy",
        )


def build_examples(training_df: DataFrame, vectorizer: Vectorizer) -> DataFrame:
    """Return the key, label and packed features of each training row."""
    return vectorizer.pack(training_df).select(*JOB_KEY, LABEL, PACKED_COLUMN)


def fit_and_save(
    prepared: PreparedFeatures, output: str | None, train_share: float
) -> SavedModel:
    """Fit a model on the usable rows of a feature table, and save it without evaluating it."""
    features_df, vectorizer, preparation = prepared
    examples = build_examples(filter_usable_rows(features_df), vectorizer)
    with new_version(features_df.sparkSession, output) as out, cached(examples):
        return Trainer(out, vectorizer.layout, preparation, train_share).fit(examples)


def run_end_to_end(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    text_columns: Sequence[str] = TEXT_FEATURES,
    numeric_columns: Sequence[str] = NUMERIC_FEATURES,
    vector_set: str = DEFAULT_VECTORS,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = fitting.NEWTON,
) -> DataFrame:
    """Train a model from raw profiles and school statistics, and return its test metrics.

    Writes ``feature_table``, ``set_aside``, the model, ``test_scores`` and ``metrics``.
    """
    features_df, vectorizer, preparation = prepare_features(
        spark, data, vector_set, text_columns, numeric_columns
    )
    with new_version(spark, output) as out:
        usable_df = quarantine_unusable_rows(
            out, out.write("feature_table", features_df)
        )
        trainer = Trainer(
            out, vectorizer.layout, preparation, train_share, seed, solver
        )
        with cached(build_examples(usable_df, vectorizer)) as examples:
            _, metrics = trainer.fit_and_evaluate(examples)
        return out.write("metrics", metrics)


def run_screened(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    min_employees: int = companies.MIN_EMPLOYEES,
    vector_set: str = DEFAULT_VECTORS,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = fitting.NEWTON,
) -> DataFrame:
    """Run the full pipeline, training and evaluating only on jobs that pass the employer size filter.

    Medians and past tenure still use all jobs. Excluded jobs are written to ``screened_out``.
    """
    employers = read_table(spark, data, "companies")
    features_df, vectorizer, preparation = prepare_features(
        spark, data, vector_set, extra_fields=["company_id"]
    )
    with new_version(spark, output) as out:
        usable_df = quarantine_unusable_rows(out, stage_if_large(features_df))
        screened_df = companies.screen_by_employer_size(
            usable_df, employers, min_employees
        )
        n_dropped = out.write(
            "screened_out", screened_df.filter("reason is not null")
        ).count()
        trainer = Trainer(
            out, vectorizer.layout, preparation, train_share, seed, solver
        )
        with cached(
            build_examples(screened_df.filter("reason is null"), vectorizer)
        ) as examples:
            _, metrics = trainer.fit_and_evaluate(examples)
        n_dropped_col = lit(n_dropped).cast("bigint").alias("n_dropped")
        metric_columns = metrics.drop("n_rows", "n_features").columns
        return out.write(
            "metrics", metrics.select("n_rows", n_dropped_col, *metric_columns)
        )


def train_model(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    vectors: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    solver: str = fitting.NEWTON,
) -> DataFrame:
    """Split a stored vector table, fit and evaluate a class-weighted model, and return its coefficients.

    ``vectors`` is the output of the vectorization job, compact or not. If omitted, that job runs
    first and writes compact vectors. Dense vectors are too large to cache, so each training pass
    reads the stored table.
    Writes ``class_weights``, ``split``, the model, ``test_scores`` and ``metrics``.
    """
    vector_output = load_or_run(
        partial(build_feature_vectors, compact=True), spark, data, vectors
    )
    preparation = Preparation(**vector_output.read_note("preparation"))
    layout = vector_output.read_note("layout")
    examples = vector_output.read("vectors").select(
        *JOB_KEY, LABEL, pack_array(layout["column"])
    )
    with new_version(spark, output) as out:
        trainer = Trainer(
            out,
            FeatureLayout(layout["positions"]),
            preparation,
            train_share,
            seed,
            solver,
        )
        model, metrics = trainer.fit_and_evaluate(examples)
        out.write("split", examples.select(*JOB_KEY, LABEL, model.split()))
        out.write("metrics", metrics)
    return model.regression.terms(spark)


def fit_model(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    text_columns: Sequence[str] = TEXT_FEATURES,
    vector_set: str = DEFAULT_VECTORS,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Fit and save the same model as ``run_end_to_end``, skipping its extra tables and evaluation."""
    model = fit_and_save(
        prepare_features(spark, data, vector_set, text_columns), output, train_share
    )
    return model.regression.terms(spark)


def fit_numeric_model(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Fit the interpretable model on all training rows, using only the seven numeric features.

    Convergence status is logged and recorded in the saved model.
    """
    fitted = fit_and_save(
        prepare_features(spark, data, text_columns=()), output, train_share=1.0
    ).regression
    n_rows = lit(fitted.n_rows).cast("bigint").alias("n_rows")
    return fitted.terms(spark).select("feature", "coefficient", n_rows)
