"""Extract school statistics from pages as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from yearmark.folders import create_scratch_folder
from yearmark.operators.pages import read_figures
from yearmark.sources.tables import InputSource, read_stream
from yearmark.streaming.sinks import Sink, append_deduplicated


def stream_school_facts(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each new page's statistics to ``page_facts``, deduplicating after parsing."""
    pages, validate_files = read_stream(spark, data, "school_pages", files_per_batch)
    output = output or create_scratch_folder(spark)
    sinks = [Sink("page_facts")]
    return append_deduplicated(
        pages, validate_files, output, ["page_id"], "fetched_at", sinks, read_figures
    )
