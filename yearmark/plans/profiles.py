"""Ingestion jobs for raw profiles."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from yearmark.columns import CRAWL_KEY
from yearmark.folders import create_scratch_folder
from yearmark.operators import profiles
from yearmark.scaling.joins import get_latest_per_key
from yearmark.sources.outputs import new_version
from yearmark.sources.stored import KeyedTable
from yearmark.sources.tables import InputSource, read_table

CUT_OFF = datetime(2024, 12, 1, tzinfo=UTC)


def _array_length_columns() -> list[Column]:
    return [
        profiles.job_count().alias("n_jobs"),
        profiles.school_count().alias("n_schools"),
    ]


def validate_profiles(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Assign each profile a validation status and quarantine those unusable for features.

    Writes full rows to ``profiles/outcome=valid`` and ``profiles/outcome=quarantined`` in one pass.
    """
    outcome = when(col("status") == profiles.VALID, "valid").otherwise("quarantined")
    profiles_df = read_table(spark, data, "profiles").withColumn(
        "status", profiles.status()
    )
    with new_version(spark, output) as out:
        written_df = out.write(
            "profiles",
            profiles_df.withColumn("outcome", outcome),
            partition_by="outcome",
        )
    return written_df.select(*CRAWL_KEY, "status", *_array_length_columns())


def upsert_profiles(batch: DataFrame, output: str) -> DataFrame:
    """Upsert each person's latest crawl into the profiles table and return the updated table.

    A batch with no newer crawls, such as a replayed one, does not create a new version.
    """
    table = KeyedTable(batch.sparkSession, output, "profiles", ["id"])
    latest_df = get_latest_per_key(batch, "id", "crawled_at")
    existing_df = table.read()
    return table.upsert(
        latest_df
        if existing_df is None
        else profiles.filter_newer_crawls(latest_df, existing_df)
    )


def merge_profiles(spark: SparkSession, data: InputSource, output: str) -> DataFrame:
    """Merge one batch into the stored table of each person's latest profile."""
    return upsert_profiles(read_table(spark, data, "profiles"), output)


def split_loads_at_cutoff(df: DataFrame, cut_off: datetime) -> dict[str, DataFrame]:
    """Split profiles into two named batches: crawls before ``cut_off``, then those at or after it."""
    is_before_cutoff = col("crawled_at") < cut_off
    cutoff_iso = cut_off.isoformat()
    return {
        f"before {cutoff_iso}": df.filter(is_before_cutoff),
        f"from {cutoff_iso}": df.filter(~is_before_cutoff),
    }


def backfill_profiles(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Backfill the latest profiles table from crawls before ``cut_off``, then upsert the rest."""
    output = output or create_scratch_folder(spark)
    for batch in split_loads_at_cutoff(
        read_table(spark, data, "profiles"), cut_off
    ).values():
        latest_df = upsert_profiles(batch, output)
    return latest_df.select(
        *CRAWL_KEY,
        "current_company_id",
        "recommendations_count",
        *_array_length_columns(),
    )
