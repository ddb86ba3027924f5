"""Extract school statistics from stored search result pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
)

from yearmark.functions.dates import utc_month
from yearmark.functions.figures import NO_DATA, money, percentage
from yearmark.functions.markup import labelled_texts
from yearmark.scaling.sizing import repartition_for_parallelism

# For each statistic: its column name, the label preceding it on the page, and its parser.
FACT_SPECS = (
    ("avg_cost_after_aid", "Avg cost after aid", money),
    ("graduation_rate", "Graduation rate", percentage),
    ("acceptance_rate", "Acceptance rate", percentage),
)
LABELS = [label for _, label, _ in FACT_SPECS]


def extract_texts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``texts``, an array of the raw text next to each label."""
    return (
        repartition_for_parallelism(pages)
        .withColumn("texts", labelled_texts("html", LABELS))
        .drop("html")
    )


def read_figures(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the three statistics; an unparseable page or value yields null."""
    return extract_texts(pages).select("*", *_parsed_fact_columns()).drop("texts")


def _parsed_fact_columns() -> list[Column]:
    return [
        parse(col("texts")[i]).alias(name)
        for i, (name, _, parse) in enumerate(FACT_SPECS)
    ]


def fact_texts(pages: DataFrame) -> DataFrame:
    """Extract the text per page and label, deduplicating afterwards to avoid shuffling HTML."""
    text_by_label = map_from_arrays(lit(LABELS), "texts")
    return (
        extract_texts(pages.select("page_id", "html"))
        .dropDuplicates(["page_id"])
        .select("page_id", explode(text_by_label).alias("label", "fact_text"))
    )


def fact_values(pages: DataFrame) -> DataFrame:
    """Return the three parsed statistics for each page, deduplicated by ``page_id``."""
    return read_figures(pages).dropDuplicates(["page_id"])


def fact_extraction_coverage(pages: DataFrame) -> DataFrame:
    """Count successfully parsed pages and each type of failure, per month and label."""
    facts = arrays_zip(lit(LABELS), "texts", array(*_parsed_fact_columns()))
    text = col("text")
    return (
        extract_texts(
            pages.select(
                "page_id", utc_month("fetched_at").alias("fetch_month"), "html"
            )
        )
        .dropDuplicates(["page_id"])
        .select("fetch_month", inline(facts).alias("label", "text", "figure"))
        .groupBy("fetch_month", "label")
        .agg(
            count("*").alias("n_pages"),
            count_if(text.isNull()).alias("n_absent"),
            count_if(text == NO_DATA).alias("n_no_data"),
            count("figure").alias("n_read"),
            count_if((text != NO_DATA) & col("figure").isNull()).alias("n_unreadable"),
        )
    )
