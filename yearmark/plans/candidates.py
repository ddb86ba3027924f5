"""Jobs that prepare, score and shortlist candidates.

``model`` is a training job's output path; if omitted, the required state is fitted on the profiles.
"""

from pyspark.sql import DataFrame, SparkSession

from yearmark.model import explanations
from yearmark.operators import candidates, features
from yearmark.plans.features import feature_medians
from yearmark.plans.saved import load_or_run
from yearmark.plans.scoring import load_scorer
from yearmark.scaling.reuse import stage
from yearmark.sources.outputs import Version, new_version
from yearmark.sources.tables import InputSource, read_tables


def prepare_candidates(
    spark: SparkSession, data: InputSource, medians: str | None = None
) -> DataFrame:
    """Build candidate features, imputed and validated as in training, with a ``scorable`` flag.

    ``medians`` is the output path of the medians job. If omitted, that job is run first.
    """
    fill_values = features.collect_medians(
        load_or_run(feature_medians, spark, data, medians).read("medians")
    )
    prepared = candidates.build_candidate_features(
        *read_tables(spark, data, "candidates", "school_stats"), fill_values
    )
    return prepared.drop("received_at", "reason")


def score_candidates(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    model: str | None = None,
    vector_set: str | None = None,
) -> DataFrame:
    """Predict whether each candidate would stay at least a year in the job they applied for.

    Writes all ``scores``, and the ``unscorable`` applications with a reason for each.
    """
    with new_version(spark, output) as version:
        return _write_scores(version, data, model, vector_set)


def shortlist_candidates(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    model: str | None = None,
    vector_set: str | None = None,
    places: int = candidates.SHORTLIST_SIZE,
) -> DataFrame:
    """Write all scores and each employer's ``shortlist`` of the candidates most likely to stay."""
    with new_version(spark, output) as version:
        scores = _write_scores(version, data, model, vector_set)
        return version.write("shortlist", candidates.build_shortlist(scores, places))


def explain_candidate_scores(
    spark: SparkSession,
    data: InputSource,
    model: str | None = None,
    vector_set: str | None = None,
) -> DataFrame:
    """Rank feature contributions to each scorable candidate's log odds of staying by magnitude."""
    tables = read_tables(spark, data, "candidates", "school_stats")
    saved_model, vectorizer = load_scorer(spark, data, model, vector_set)
    scorable = candidates.build_candidate_features(
        *tables, saved_model.preparation.medians
    ).filter("scorable")
    return explanations.compute_feature_effects(
        scorable, ["candidate_id"], vectorizer, saved_model.regression
    )


def _write_scores(
    version: Version, data: InputSource, model: str | None, vector_set: str | None
) -> DataFrame:
    tables = read_tables(version.spark, data, "candidates", "school_stats")
    saved_model, vectorizer = load_scorer(version.spark, data, model, vector_set)
    prepared = stage(
        candidates.build_candidate_features(*tables, saved_model.preparation.medians)
    )
    version.write("unscorable", prepared.filter("not scorable"))
    scores = candidates.score(prepared, vectorizer, saved_model.regression)
    return version.write("scores", scores.drop("received_at", "reason"))
