"""Monitoring jobs for candidate scoring: backtesting and monthly feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from yearmark.columns import LABEL, NUMERIC_FEATURES
from yearmark.functions.dates import utc_month
from yearmark.model import fitting, regression
from yearmark.model.held_out import evaluate_held_out
from yearmark.operators import candidates, drift, features
from yearmark.operators.vectors import PACKED_COLUMN
from yearmark.plans.features import feature_medians, feature_table
from yearmark.plans.saved import load_or_run
from yearmark.plans.text import DEFAULT_VECTORS
from yearmark.plans.vectors import load_vectorizer
from yearmark.scaling.reuse import cached
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, read_tables

FIRST_TEST_YEAR = 2020


def backtest_hiring(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
    medians: str | None = None,
    vector_set: str = DEFAULT_VECTORS,
    solver: str = fitting.NEWTON,
) -> DataFrame:
    """Replay past jobs as applications, train on hires before ``first_test_year`` and score all hires.

    Writes all ``scores``, plus ``metrics`` and ``yearly_metrics`` for the test split.
    ``medians`` is the output path of the medians job, which is run first if the path is omitted.
    """
    vectorizer = load_vectorizer(spark, data, vector_set)
    fill_values = features.collect_medians(
        load_or_run(feature_medians, spark, data, medians).read("medians")
    )
    profiles, school_stats = read_tables(spark, data, "profiles", "school_stats")
    hires = candidates.build_historical_applications(
        profiles, school_stats, fill_values
    )

    split = (
        when(col("start_year") < first_test_year, "train")
        .otherwise("test")
        .alias("split")
    )
    passthrough_columns = [
        "id",
        "pos",
        "start_year",
        LABEL,
        "num_past_experience",
        "avg_past_months",
    ]
    examples = vectorizer.pack(hires).select(*passthrough_columns, split, PACKED_COLUMN)
    with new_version(spark, output) as out:
        with cached(examples):
            train_df = examples.filter(col("split") == "train")
            weights = regression.weights_by_label(regression.class_weights(train_df))
            fit_spec = fitting.FitSpec(regression.class_weight(weights))
            (model,) = fitting.fit(train_df, vectorizer.layout, [fit_spec], solver)
            scored_df = model.score(examples, vectorizer.layout)
            scores = out.write(
                "scores", scored_df.select(*passthrough_columns, "split", "probability")
            )
        out.write_note("fit", model.convergence())
        out.write("metrics", evaluate_held_out(scores, LABEL))
        out.write("yearly_metrics", evaluate_held_out(scores, LABEL, ["start_year"]))
    return scores


def candidate_drift(spark: SparkSession, data: InputSource) -> DataFrame:
    """Measure numeric feature drift between scorable candidates and training data per UTC month.

    ``stability_index`` is the population stability index (PSI). By convention, values above 0.1
    indicate moderate drift and values above 0.25 indicate significant drift.
    """
    features_df, medians = feature_table(spark, data)
    candidates_df = candidates.build_candidate_features(
        *read_tables(spark, data, "candidates", "school_stats"), medians
    )
    scorable_df = candidates_df.filter("scorable").withColumn(
        "received_month", utc_month("received_at")
    )
    baseline_df = features.filter_usable_rows(features_df)
    report = drift.population_stability_index(
        scorable_df, "received_month", baseline_df, NUMERIC_FEATURES
    )
    return report.withColumnsRenamed(
        {"n_rows": "n_candidates", "mean": "candidate_mean"}
    )
