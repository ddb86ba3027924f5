"""Jobs that extract school stats from stored pages and keep the school table up to date."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from yearmark.folders import exists, create_scratch_folder
from yearmark.operators import collection, pages, schools
from yearmark.scaling.joins import find_hot_keys
from yearmark.scaling.reuse import stage
from yearmark.sources import csv_files
from yearmark.sources.outputs import new_version
from yearmark.sources.stored import KeyedTable, read_append_only_table
from yearmark.sources.tables import InputSource, read_table, read_tables

FIRST_ROUND_END = datetime(2024, 7, 1, tzinfo=UTC)


def page_fact_texts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Extract the raw text next to each of the three stat labels in each stored page."""
    return pages.fact_texts(read_table(spark, data, "school_pages"))


def page_fact_values(spark: SparkSession, data: InputSource) -> DataFrame:
    """Parse the cost, graduation rate and acceptance rate in each stored page as numbers."""
    return pages.fact_values(read_table(spark, data, "school_pages"))


def page_fact_yield(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report monthly extraction coverage and failure reasons for each stat in the fetched pages."""
    return pages.fact_extraction_coverage(read_table(spark, data, "school_pages"))


def build_worklist(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the school names in the profiles, with mention counts, to ``school_worklist.csv``."""
    tables = read_tables(spark, data, "profiles", "school_worklist")
    referenced_schools = stage(collection.get_referenced_schools(*tables))
    with new_version(spark, output) as version:
        csv_files.append_csv(referenced_schools, version.path("school_worklist.csv"))
    return referenced_schools


def pending_schools(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Write the schools not yet collected to ``pending``, with their available page counts."""
    tables = read_tables(spark, data, "school_worklist", "school_stats", "school_pages")
    with new_version(spark, output) as version:
        return version.write("pending", collection.get_pending_schools(*tables))


def resume_by_count(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report which schools would be skipped or reprocessed if collection resumed by row count."""
    return collection.simulate_resume_by_count(
        *read_tables(spark, data, "school_worklist", "school_stats")
    )


def collect_school_facts(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Append the figures of unfinished schools to ``school_stats.parquet`` and return that table.

    The table starts as a copy of the input's school figures. Both the copying and the collecting
    append only what the table still lacks, so a run can stop anywhere and be started again.
    """
    path = f"{output or create_scratch_folder(spark)}/school_stats.parquet"
    worklist, input_stats, school_pages = read_tables(
        spark, data, "school_worklist", "school_stats", "school_pages"
    )

    def append(df: DataFrame, collected: bool) -> DataFrame:
        flagged = df.withColumn("appended", lit(collected))
        flagged.write.parquet(path, mode="append")
        return read_append_only_table(spark, path, flagged.schema)

    if exists(spark, path):
        input_stats = input_stats.exceptAll(
            read_append_only_table(spark, path, input_stats.schema)
        )
    stored_stats = append(input_stats, collected=False)
    return append(
        collection.parse_pending_school_stats(worklist, stored_stats, school_pages),
        collected=True,
    )


def collect_school_csv(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    cut_off: datetime = FIRST_ROUND_END,
) -> DataFrame:
    """Collect into the folder ``school_stats.csv``, appending only the schools that it lacks.

    The folder starts with the input's school figures. One round takes the pages fetched before the
    cut-off and a second takes all. Each asks the folder itself what is done, so a stored row never
    changes, and a run can stop anywhere and be started again.
    """
    path = f"{output or create_scratch_folder(spark)}/school_stats.csv"
    worklist, input_stats, school_pages = read_tables(
        spark, data, "school_worklist", "school_stats", "school_pages"
    )

    def append(df: DataFrame, stored_stats: DataFrame | None) -> DataFrame:
        new_rows = stage(df)
        if stored_stats is not None and new_rows.isEmpty():
            return stored_stats
        csv_files.append_school_stats(new_rows, path)
        return csv_files.read_school_stats(spark, path)

    seed_stats, stored_stats = csv_files.normalize_for_export(
        input_stats
    ), csv_files.read_exported(spark, path)
    stored_stats = append(
        seed_stats if stored_stats is None else seed_stats.exceptAll(stored_stats),
        stored_stats,
    )
    # CSV cannot distinguish an empty string from null, so an empty name would stay pending forever.
    named_schools = worklist.filter(col("title") != "")
    for page_batch in (school_pages.filter(col("fetched_at") < cut_off), school_pages):
        stored_stats = append(
            collection.parse_pending_school_stats(
                named_schools, stored_stats, page_batch
            ),
            stored_stats,
        )
    return stored_stats


def refresh_school_means(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Collect missing school stats, then upsert the school means of the affected people only.

    The full table is stored under ``means``. Returns the affected people's old and new means.
    """
    output = output or create_scratch_folder(spark)
    mentions = schools.school_mentions(read_table(spark, data, "profiles"))
    stats_after = collect_school_facts(spark, data, output)
    stats_before = stats_after.filter("not appended")
    appended_stats = stats_after.filter("appended")

    group_key = ["id", "n_new_schools"]
    hot_keys = find_hot_keys(mentions, ["id"], ["university"])
    affected = stage(schools.get_affected_mentions(mentions, appended_stats, hot_keys))
    old_means, new_means = (
        schools.school_means_by_key(affected, stats, group_key, hot_keys)
        for stats in (stats_before, stats_after)
    )
    means_table = KeyedTable(spark, f"{output}/means", "school_means", ["id"])
    stored_means = means_table.read_or_start(
        schools.school_means_by_key(mentions, stats_before, ["id"], hot_keys)
    )
    # Each new school adds matches, so an equal count means an earlier run already updated this person.
    means_table.upsert(
        new_means.drop("n_new_schools").join(
            stored_means, ["id", "n_matches"], "left_anti"
        )
    )
    return schools.compare_means(old_means, new_means, group_key)


def merge_school_stats(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Upsert the stats parsed from pages into a ``school_stats`` table with one row per school.

    The table is seeded from the input school stats. ``school_pages`` only needs to contain the new
    batch: each stat is stored with its page's timestamp and is never overwritten by an older page
    or by a page where it is missing. Only changed schools are written.
    """
    input_stats, school_pages = read_tables(spark, data, "school_stats", "school_pages")
    table = KeyedTable(
        spark, output or create_scratch_folder(spark), "school_stats", ["university"]
    )
    stored_stats = table.read_or_start(collection.init_merge_target(input_stats))
    merged = table.upsert(collection.compute_page_upserts(stored_stats, school_pages))
    return merged.drop(*collection.LINEAGE_COLUMNS.values())
