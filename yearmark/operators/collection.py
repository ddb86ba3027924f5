"""School stats collection: find schools to look up, track pending ones and upsert from new pages.

School names are matched exactly, without normalization, because profiles join to stats that way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from yearmark.columns import SCHOOL_STAT_COLUMNS
from yearmark.functions.text import has_text
from yearmark.operators.pages import read_figures
from yearmark.operators.schools import school_mentions, aggregate_by_school
from yearmark.scaling.joins import get_latest_per_key, prefilter_by_keys, join_lookup
from yearmark.scaling.reuse import stage_if_large
from yearmark.scaling.running import with_running_totals

# Maps each stat to the column recording its source page, which is null if it has no source page.
LINEAGE_COLUMNS = {stat: f"{stat}_page" for stat in SCHOOL_STAT_COLUMNS}
LINEAGE_TYPE = "struct<fetched_at timestamp, page_id bigint>"


def _stored_titles(school_stats: DataFrame) -> DataFrame:
    return school_stats.select(col("university").alias("title")).distinct()


def get_referenced_schools(profiles: DataFrame, worklist: DataFrame) -> DataFrame:
    """Count mentions and people per school in valid profiles, flagging schools on the worklist."""
    worklist_titles = (
        worklist.select("title").distinct().withColumn("listed", lit(True))
    )
    return (
        school_mentions(profiles)
        .filter(has_text("university"))
        .groupBy(col("university").alias("title"))
        .agg(count("*").alias("n_mentions"), count_distinct("id").alias("n_people"))
        .join(worklist_titles, "title", "left")
        .fillna(False, ["listed"])
    )


def get_uncollected_schools(worklist: DataFrame, school_stats: DataFrame) -> DataFrame:
    """Return worklist titles not in ``school_stats``, with their first row number and count."""
    return (
        worklist.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(F.min("row_no").alias("first_row_no"), count("*").alias("n_listed"))
        .join(_stored_titles(school_stats), "title", "left_anti")
    )


def get_pending_schools(
    worklist: DataFrame, school_stats: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return uncollected schools with the number of stored pages available for each."""
    page_counts = pages.groupBy("title").agg(count_distinct("page_id").alias("n_pages"))
    return (
        get_uncollected_schools(worklist, school_stats)
        .join(page_counts, "title", "left")
        .fillna(0, ["n_pages"])
    )


def parse_pending_school_stats(
    worklist: DataFrame, school_stats: DataFrame, pages: DataFrame
) -> DataFrame:
    """Parse a stats row from the latest page of each uncollected school that has one.

    Pages are selected using only their metadata and parsed before any shuffle of the full rows,
    so no HTML is shuffled.
    """
    pending_titles = get_uncollected_schools(worklist, school_stats).select("title")
    latest_pages = get_latest_per_key(
        pages.drop("html"), "title", "fetched_at", "page_id"
    )
    page_ids = stage_if_large(
        latest_pages.join(pending_titles, "title", "left_semi").select("page_id")
    )
    return (
        read_figures(prefilter_by_keys(pages, page_ids, ["page_id"]))
        .dropDuplicates(["page_id"])
        .join(page_ids, "page_id")
        .select(col("title").alias("university"), *SCHOOL_STAT_COLUMNS)
    )


def simulate_resume_by_count(worklist: DataFrame, school_stats: DataFrame) -> DataFrame:
    """Return each worklist row's outcome if a run resumes with the stored row count as its offset."""
    numbered = with_running_totals(worklist, [], "row_no", rows=lit(1))
    position = col("rows_before") + 1
    is_skipped = position <= school_stats.count()
    is_stored = col("stored").isNotNull()
    outcome = (
        when(is_skipped & is_stored, "done")
        .when(is_skipped, "missed")
        .when(is_stored, "redone")
        .otherwise("to_do")
    )
    stored_titles = _stored_titles(school_stats).withColumn("stored", lit(True))
    return join_lookup(numbered, stored_titles, "title").select(
        "row_no", "title", position.alias("list_position"), outcome.alias("outcome")
    )


def init_merge_target(school_stats: DataFrame) -> DataFrame:
    """Build the initial merge target, with one row per school and null lineage columns."""
    null_lineage = dict.fromkeys(LINEAGE_COLUMNS.values(), lit(None).cast(LINEAGE_TYPE))
    return aggregate_by_school(school_stats).withColumns(
        {"action": lit("kept"), **null_lineage}
    )


def compute_page_upserts(target_df: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the rows that ``pages`` insert or update in the merge target.

    A stat is overwritten only by a value from a page newer than its current source, so batches
    can arrive out of order or be replayed.
    """

    def build_versioned_value(stat: str) -> Column:
        page = struct("fetched_at", "page_id").alias("page")
        return when(isnotnull(stat), struct(page, col(stat).alias("value")))

    def is_newer(stat: str) -> Column:
        new_page = col(f"new_{stat}.page")
        old_page = col(LINEAGE_COLUMNS[stat])
        return coalesce(new_page > old_page, new_page.isNotNull())

    def merge_field(stat: str, field: str, target_col: str) -> Column:
        new_value = col(f"new_{stat}")[field]
        return (
            when(is_newer(stat), new_value).otherwise(col(target_col)).alias(target_col)
        )

    latest_values = [
        F.max(build_versioned_value(stat)).alias(f"new_{stat}")
        for stat in SCHOOL_STAT_COLUMNS
    ]
    source_df = (
        read_figures(pages)
        .groupBy(col("title").alias("university"))
        .agg(*latest_values)
    )
    action = when(col("action").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    return (
        source_df.join(target_df, "university", "left")
        .filter(isnull("action") | greatest(*map(is_newer, SCHOOL_STAT_COLUMNS)))
        .select(
            "university",
            *(merge_field(stat, "value", stat) for stat in SCHOOL_STAT_COLUMNS),
            action.alias("action"),
            *(
                merge_field(stat, "page", lineage_col)
                for stat, lineage_col in LINEAGE_COLUMNS.items()
            ),
        )
    )
