"""Compute daily model metrics from outcomes as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.folders import create_scratch_folder
from yearmark.model.metrics import daily_metrics, model_and_day
from yearmark.sources.stored import KeyedTable, DeduplicatedTable
from yearmark.sources.tables import InputSource, read_stream
from yearmark.streaming.sinks import process_available_batches


def stream_model_metrics(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``daily_metrics``: each model's confusion counts, F1 and accuracy per UTC day.

    Predictions are deduplicated into ``predictions``, and the days affected by a batch are
    recomputed from that table. This handles duplicates, late rows and replayed batches correctly.
    """
    output = output or create_scratch_folder(spark)
    prediction_log, validate_files = read_stream(
        spark, data, "prediction_log", files_per_batch
    )
    predictions_table = DeduplicatedTable(
        spark,
        f"{output}/predictions",
        prediction_log.schema,
        ["prediction_id"],
        "scored_at",
    )
    metrics_table = KeyedTable(
        spark, output, "daily_metrics", ["model_name", "score_day"]
    )

    def update_metrics(batch_df: DataFrame) -> None:
        predictions_table.append(predictions_table.unseen(batch_df))
        affected_keys = batch_df.select(*model_and_day()).distinct()
        metrics_table.upsert(
            daily_metrics(predictions_table.read_around(batch_df)).join(
                affected_keys, metrics_table.key, "left_semi"
            )
        )

    process_available_batches(
        prediction_log,
        validate_files,
        f"{output}/checkpoints/daily_metrics",
        update_metrics,
    )
    return metrics_table.read_or_start(daily_metrics(predictions_table.read()))
