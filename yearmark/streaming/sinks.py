"""Run a file stream over all available input and write it to deduplicated sinks."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from yearmark.scaling.reuse import cached
from yearmark.sources.stored import DeduplicatedTable, create_empty_df
from yearmark.sources.tables import FileCheck

Transform = Callable[[DataFrame], DataFrame]


def process_available_batches(
    stream: DataFrame,
    validate_files: FileCheck,
    checkpoint: str,
    batch_handler: Callable[[DataFrame], object],
    mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each micro-batch of available files not yet in ``checkpoint``.

    A run lists all its files before the first batch, so one ``validate_files`` call covers them.
    """
    validate_once = cache(validate_files)

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        validate_once()
        batch_handler(batch_df)

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    writer.foreachBatch(handle_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Sink(NamedTuple):
    """An output table ``name`` whose rows are filtered by ``select`` and transformed by ``process``.

    ``process`` receives deduplicated rows. It must preserve the key and timestamp columns and
    return at least one row per key.
    """

    name: str
    select: Transform = _identity
    process: Transform = _identity


def append_deduplicated(
    stream: DataFrame,
    validate_files: FileCheck,
    output: str,
    key: Sequence[str],
    timestamp_col: str,
    sinks: Sequence[Sink],
    preprocess: Transform = _identity,
) -> DataFrame:
    """Append each key of a stream once to every sink that selects it; return the first sink's table.

    Each batch is read once, shrunk by ``preprocess`` before any shuffle, and cached for all sinks.
    """
    spark = stream.sparkSession
    empty_df = preprocess(create_empty_df(spark, stream.schema))
    sink_tables = [
        DeduplicatedTable(
            spark,
            f"{output}/{sink.name}",
            sink.process(sink.select(empty_df)).schema,
            key,
            timestamp_col,
        )
        for sink in sinks
    ]

    def write_batch(batch_df: DataFrame) -> None:
        with cached(preprocess(batch_df)) as cached_df:
            for sink, table in zip(sinks, sink_tables):
                table.append(sink.process(table.unseen(sink.select(cached_df))))

    process_available_batches(
        stream, validate_files, f"{output}/checkpoints/{sinks[0].name}", write_batch
    )
    return sink_tables[0].read()
