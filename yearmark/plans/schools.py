"""School statistics jobs: per-person means, data quality checks and CSV import/export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct

from yearmark.columns import SCHOOL_STAT_COLUMNS
from yearmark.folders import create_scratch_folder
from yearmark.operators import schools
from yearmark.operators.csv_lines import parse_school_lines
from yearmark.scaling.joins import join_lookup
from yearmark.scaling.reuse import stage
from yearmark.sources import csv_files
from yearmark.sources.outputs import new_version
from yearmark.sources.tables import InputSource, read_table, read_tables


def school_means(spark: SparkSession, data: InputSource) -> DataFrame:
    """Compute the mean acceptance rate, graduation rate and cost across each person's schools."""
    return schools.school_means(*read_tables(spark, data, "profiles", "school_stats"))


def school_duplicates(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report duplicate schools, which silently get extra weight in the per-person means."""
    return schools.duplicate_school_report(
        *read_tables(spark, data, "school_stats", "profiles")
    )


def school_match_coverage(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count school mentions that match statistics and those lost to spelling or missing data."""
    return schools.match_coverage(*read_tables(spark, data, "profiles", "school_stats"))


def load_school_csv(
    spark: SparkSession, data: InputSource, output: str | None = None
) -> DataFrame:
    """Parse raw CSV into the typed ``school_stats`` table, writing malformed lines to ``bad_lines``."""
    parsed_df = stage(parse_school_lines(read_table(spark, data, "school_csv_lines")))
    valid_df = parsed_df.filter("status = 'ok'")
    malformed_df = parsed_df.filter("status = 'bad'")
    with new_version(spark, output) as out:
        out.write("school_stats", valid_df.select("university", *SCHOOL_STAT_COLUMNS))
        out.write("bad_lines", malformed_df.select("line_id", "file_name", "raw_line"))
    return parsed_df.select("line_id", "status", "university", *SCHOOL_STAT_COLUMNS)


def export_school_csv(
    spark: SparkSession,
    data: InputSource,
    output: str | None = None,
    only_new: bool = False,
) -> DataFrame:
    """Append the school figures to the folder ``school_stats.csv``, and read that folder back.

    Schools with figures and schools without are appended as separate files. With ``only_new``,
    names that the folder has already are left out, so a growing table can be exported repeatedly.
    """
    path = f"{output or create_scratch_folder(spark)}/school_stats.csv"
    school_stats = csv_files.normalize_for_export(
        read_table(spark, data, "school_stats")
    )
    if only_new and (existing_df := csv_files.read_exported(spark, path)) is not None:
        # Wrap the join key in a struct for null-safe equality.
        join_key = struct("university").alias("name")
        exported_keys = existing_df.select(join_key).distinct()
        school_stats = join_lookup(
            school_stats.select("*", join_key), exported_keys, "name", "left_anti"
        )
    has_stats = coalesce(*SCHOOL_STAT_COLUMNS).isNotNull()
    for condition in (has_stats, ~has_stats):
        csv_files.append_school_stats(school_stats.filter(condition), path)
    return csv_files.read_school_stats(spark, path)
