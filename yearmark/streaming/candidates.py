"""Score applications as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.folders import create_scratch_folder
from yearmark.operators import candidates
from yearmark.plans.scoring import load_scorer
from yearmark.sources.outputs import get_latest_version, new_version
from yearmark.sources.tables import InputSource, read_stream, read_table
from yearmark.streaming.sinks import Sink, append_deduplicated


def stream_candidate_scores(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    model: str | None = None,
    vector_set: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new application's score, or the reason it cannot be scored, to ``scores``.

    The first run snapshots the model and school statistics under ``setup``. Later runs use that
    snapshot regardless of ``model``, so all scores in one output are comparable.
    """
    output = output or create_scratch_folder(spark)
    applications, validate_files = read_stream(
        spark, data, "candidates", files_per_batch
    )
    setup_path = f"{output}/setup"
    if snapshot := get_latest_version(spark, setup_path):
        saved_model, vectorizer = load_scorer(spark, data, setup_path, vector_set)
        school_stats = snapshot.read("school_stats")
    else:
        saved_model, vectorizer = load_scorer(spark, data, model, vector_set)
        with new_version(spark, setup_path) as version:
            saved_model.save(version)
            school_stats = version.write(
                "school_stats", read_table(spark, data, "school_stats")
            )

    def score_batch(new_applications: DataFrame) -> DataFrame:
        features_df = candidates.build_candidate_features(
            new_applications, school_stats, saved_model.preparation.medians
        )
        return candidates.score(features_df, vectorizer, saved_model.regression)

    sinks = [Sink("scores", process=score_batch)]
    scores = append_deduplicated(
        applications, validate_files, output, ["candidate_id"], "received_at", sinks
    )
    return scores.drop("company_id", "reason")
