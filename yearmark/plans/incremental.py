"""Incremental updates to the stored job features as profile batches arrive.

A batch affects a person's existing job rows only through the school means, which aggregate over
all crawls. School mentions from every crawl are therefore stored alongside the features, so old
profiles never need to be reread.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearmark.folders import create_scratch_folder
from yearmark.operators import features, schools
from yearmark.plans.profiles import CUT_OFF, split_loads_at_cutoff
from yearmark.scaling.joins import find_hot_keys, join_lookup
from yearmark.scaling.reuse import stage
from yearmark.sources.outputs import Version, get_latest_version, new_version
from yearmark.sources.tables import InputSource, read_tables


def apply_load(
    batch: DataFrame, load_name: str, school_stats: DataFrame, output: str
) -> DataFrame:
    """Apply a batch of profiles to the stored ``job_features`` and return the updated table.

    Only people in the batch are recomputed and written. Their rows are stored with ``last_load``
    set to ``load_name`` and flagged as ``refreshed`` in the result. Rows are not deduplicated, so
    idempotency relies on ``load_name``: a load whose name was already applied is a no-op.
    """
    return _apply_load_to_version(
        get_latest_version(batch.sparkSession, output),
        batch,
        load_name,
        school_stats,
        output,
    )


def _apply_load_to_version(
    previous: Version | None,
    batch: DataFrame,
    load_name: str,
    school_stats: DataFrame,
    output: str,
) -> DataFrame:
    applied_loads = previous.read_note("loads") if previous else []
    if load_name in applied_loads:
        return _mark_refreshed(previous.read("job_features"), applied_loads[-1])

    mentions = schools.school_mentions(batch)
    stored_mentions = previous.read("mentions") if previous else mentions.limit(0)
    hot_keys = find_hot_keys(mentions.union(stored_mentions), ["id"], ["university"])
    if previous:
        affected_ids = mentions.select("id").distinct()
        mentions = stage(
            mentions.union(
                join_lookup(stored_mentions, affected_ids, "id", "left_semi", hot_keys)
            )
        )
    # Stage the means so their size is known. If small, they are broadcast to avoid shuffling the stored table.
    means = stage(schools.school_means_by_key(mentions, school_stats, ["id"], hot_keys))
    features_df = features.job_features_from_means(batch, means, hot_keys)
    if previous:
        features_df = features_df.unionByName(
            features.replace_school_means(
                previous.read("job_features"), means, hot_keys
            )
        )

    with new_version(batch.sparkSession, output) as out:
        out.write_note("loads", [*applied_loads, load_name])
        out.update("mentions", previous, mentions, ["id"], hot_keys)
        updates_df = features_df.withColumn("last_load", lit(load_name))
        return _mark_refreshed(
            out.update("job_features", previous, updates_df, ["id"], hot_keys),
            load_name,
        )


def _mark_refreshed(df: DataFrame, load_name: str) -> DataFrame:
    return df.withColumn("refreshed", col("last_load") == load_name).drop("last_load")


def update_job_features(
    spark: SparkSession, data: InputSource, output: str, load_name: str
) -> DataFrame:
    """Apply a named batch to the stored job features, recomputing only the people in it."""
    profiles, school_stats = read_tables(spark, data, "profiles", "school_stats")
    return apply_load(profiles, load_name, school_stats, output)


def backfill_job_features(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Backfill job features from crawls before ``cut_off``, then apply the rest incrementally.

    An existing table is resumed if it was initialized by this same backfill. Otherwise it is
    replaced, since its loads may contain the same crawls under different load names.
    """
    output = output or create_scratch_folder(spark)
    profiles, school_stats = read_tables(spark, data, "profiles", "school_stats")
    (first_name, first_batch), (second_name, second_batch) = split_loads_at_cutoff(
        profiles, cut_off
    ).items()
    previous = get_latest_version(spark, output)
    if not previous or previous.read_note("loads")[0] != first_name:
        _apply_load_to_version(None, first_batch, first_name, school_stats, output)
    return apply_load(second_batch, second_name, school_stats, output)
