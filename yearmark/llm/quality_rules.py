"""Quality filtering with two heuristic rules and per-cohort outlier detection.

Each document is represented by a vector of six transformed statistics. Its cohort's mean and
covariance are estimated robustly, so low-quality documents do not inflate the normal range, and
the document is rejected if its Mahalanobis distance is statistically significant. Texts are read
once, and only the counts are stored and shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    ln,
    min_by,
    posexplode,
    sqrt,
    to_json,
    when,
)

from yearmark.llm.robust_covariance import (
    chi_square_quantile,
    estimate_robust_covariance,
    squared_mahalanobis_distance,
)
from yearmark.llm.text_statistics import text_statistics
from yearmark.scaling.joins import join_lookup
from yearmark.scaling.reuse import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# (numerator, denominator, smoothing, scale). Smoothing stabilises the ratio for short texts. Scale
# is the deviation of the transformed ratio that is tolerated even in a zero-variance cohort.
RATIO_FEATURES = (
    ("n_symbols", "word_chars", 100, 0.04),
    ("n_dup_lines", "n_lines", 4, 0.2),
    ("n_repeat_words", "n_words", 20, 0.15),
    ("n_upper_words", "n_words", 20, 0.1),
    ("n_letterless_words", "n_words", 20, 0.1),
)
LOG_WORD_LENGTH_SPREAD = 0.12
DIMENSIONS = 1 + len(RATIO_FEATURES)


@dataclass(frozen=True)
class OutlierConfig:
    """Outlier test settings: false positive rate, support fraction and minimum cohort size."""

    false_alarm_rate: float = 1e-4
    support: float = 0.6
    min_peers: int = 50


def evaluate_quality_rules(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``base_failed``, ``kept`` and diagnostics per row.

    The heuristic rules reject texts with fewer than ten words (including null or empty texts) or
    more than 20% repeated words. The rest are compared with their ``cohort``: documents with the
    same ``lang`` and ``source``, falling back to the same ``lang`` and then to the whole corpus if
    the cohort is too small. Null is a regular grouping value, and duplicate rows each count.
    ``distance`` is null if a heuristic fails or no cohort is large enough; the latter rows are kept.
    """
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    stats_df = stage(
        docs.select("doc_id", "lang", "source", text_statistics("text").alias("counts"))
        .select(
            "doc_id",
            "counts.*",
            _cohort_key("own", "lang", "source"),
            _cohort_key("wider", "lang"),
        )
        .withColumns(
            {
                "base_failed": base_failed,
                "point": when(~base_failed, _scaled_feature_vector()),
            }
        )
    )
    passed_df = stats_df.filter("not base_failed")
    memberships_df = passed_df.select(
        explode(array("own", "wider", _cohort_key("all"))).alias("cohort"), "point"
    )

    cohorts_df = stage(_choose_cohorts(passed_df, config.min_peers))
    points_df = join_lookup(
        memberships_df,
        stage(cohorts_df.select("cohort").distinct()),
        "cohort",
        "left_semi",
    )
    estimates_df = estimate_robust_covariance(points_df, DIMENSIONS, config.support)

    threshold = chi_square_quantile(1 - config.false_alarm_rate, DIMENSIONS) ** 0.5
    is_outlier = coalesce(col("distance") > threshold, lit(False))
    return (
        join_lookup(
            stats_df, stage(join_lookup(cohorts_df, estimates_df, "cohort")), "own"
        )
        .withColumn("distance", sqrt(F.abs(squared_mahalanobis_distance(DIMENSIONS))))
        .withColumn("kept", ~col("base_failed") & ~is_outlier)
        .drop("own", "wider", "point", "centre", "precision")
    )


def _cohort_key(name: str, *columns: str) -> Column:
    return to_json(array(*columns).cast("array<string>")).alias(name)


def _scaled_feature_vector() -> Column:
    """Build the scaled features: log mean word length and the arcsine square root of each ratio."""
    word_length = ln(col("word_chars") / col("n_words")) / LOG_WORD_LENGTH_SPREAD
    ratios = [
        asin(sqrt(col(numerator) / (col(denominator) + smoothing))) / scale
        for numerator, denominator, smoothing, scale in RATIO_FEATURES
    ]
    return array(word_length, *ratios)


def _choose_cohorts(passed_df: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each language and source (``own``) to the narrowest ``cohort`` that is large enough."""
    cohort_levels = posexplode(array("own", "wider", _cohort_key("all"))).alias(
        "breadth", "cohort"
    )
    candidates_df = stage(
        passed_df.groupBy("own", "wider").count().select("own", "count", cohort_levels)
    )
    sizes_df = candidates_df.groupBy("cohort").agg(F.sum("count").alias("peers"))
    return (
        join_lookup(
            candidates_df,
            sizes_df.filter(col("peers") >= min_cohort_size),
            "cohort",
            "left_semi",
        )
        .groupBy("own")
        .agg(min_by("cohort", "breadth").alias("cohort"))
    )
