"""Detect and redact personal data (PII) using only built-in Spark functions.

Broad patterns generate overlapping candidates. Gradient-boosted trees score each from its format
and context, and a threshold per kind, calibrated on held-out examples, selects the redactions.
The fitted trees are compiled into one SQL expression, so detection is a single pass over each row,
with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from yearmark.errors import ModelError
from yearmark.llm import spans
from yearmark.llm.documents import text_or_empty
from yearmark.llm.personal_candidates import (
    BASE_PATTERNS,
    CANDIDATE_PATTERNS,
    KINDS,
    features,
    find_valid_matches,
)
from yearmark.scaling.reuse import stage

TREES, DEPTH, STEP_SIZE = 12, 6, 0.5
HOLDOUT_MODULUS = 4
THRESHOLD_STEPS = 100
# A candidate is positive if its overlap with a labelled span covers at least this fraction of both.
MIN_AGREEMENT = 0.8


@dataclass(frozen=True)
class SpanModel:
    """SQL for a candidate's PII probability given features ``x``, and a threshold per kind."""

    chance_sql: str
    thresholds: Mapping[str, float]


def train_span_model(
    examples_df: DataFrame,
    false_negative_cost: float = 3.0,
    max_candidates: int = 100_000,
) -> SpanModel:
    """Train on rows of ``text`` and ``spans`` (``start``, ``end``), treating null spans as empty.

    Up to ``max_candidates`` candidates are sampled by hash. Those from about a quarter of the texts
    are held out to choose the lowest-cost threshold per kind, where one false negative costs as
    much as ``false_negative_cost`` false positives. Raises ``ModelError`` unless the training set
    contains both positive and negative candidates.
    """
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        overlap = least(span.end, candidate.end) - greatest(span.start, candidate.start)
        max_length = greatest(span.end - span.start, candidate.end - candidate.start)
        return overlap >= MIN_AGREEMENT * max_length

    labelled_df = stage(
        examples_df.select(text_or_empty().alias("text"), "spans")
        .withColumn(
            "candidate", explode(find_valid_matches(col("text"), CANDIDATE_PATTERNS))
        )
        .select(
            "candidate.kind",
            features(candidate).alias("x"),
            coalesce(exists("spans", matches_candidate), lit(False))
            .cast("double")
            .alias("label"),
            (xxhash64("text") % HOLDOUT_MODULUS == 0).alias("held_out"),
            xxhash64("text", "candidate").alias("draw"),
        )
        .orderBy("draw")
        .limit(max_candidates)
    )
    train_df = labelled_df.filter("not held_out").withColumn(
        "features", array_to_vector("x")
    )
    if train_df.select("label").distinct().count() < 2:
        raise ModelError("the examples must give both right and wrong candidates")
    classifier = GBTClassifier(
        maxIter=TREES, maxDepth=DEPTH, stepSize=STEP_SIZE, minInstancesPerNode=5, seed=0
    )
    probability_sql = probability_as_sql(
        classifier.setCheckpointInterval(-1).fit(train_df)
    )
    return SpanModel(
        probability_sql,
        _calibrate_thresholds(
            labelled_df.filter("held_out"), probability_sql, false_negative_cost
        ),
    )


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input ``row`` as a struct with its PII ``spans``, sorted by kind, then start.

    Base pattern matches are always included. Candidates that meet their threshold are included
    unless other spans already cover them. Null or empty text yields no spans. Every row is
    processed, regardless of its id.
    """
    thresholds = lit([model.thresholds.get(kind, 0.5) for kind in KINDS])

    def get_kind_index(span: Column) -> Column:
        return array_position(lit(KINDS), span.kind).cast("int") - 1

    def apply_threshold(span: Column, probability: Column) -> Column:
        return when(probability >= thresholds[get_kind_index(span)], span)

    selected_spans = array_compact(zip_with("candidates", "chances", apply_threshold))
    outermost_spans = spans.drop_nested_spans(
        spans.sort_by(
            concat("base", selected_spans),
            lambda span: [span.start, -span.end, get_kind_index(span)],
        )
    )
    model_spans = F.filter(
        outermost_spans, lambda span: get_kind_index(span) >= len(BASE_PATTERNS)
    )
    sorted_spans = spans.sort_by(
        concat("base", model_spans), lambda span: [get_kind_index(span), span.start]
    )
    return (
        docs_df.select(
            struct("*").alias("row"),
            find_valid_matches(text_or_empty(), BASE_PATTERNS).alias("base"),
            find_valid_matches(text_or_empty(), CANDIDATE_PATTERNS).alias("candidates"),
        )
        .withColumn("features", transform("candidates", features))
        .withColumn("chances", expr(f"transform(features, x -> {model.chance_sql})"))
        .select("row", spans.strip_content(sorted_spans).alias("spans"))
    )


def redact_personal_data(
    docs_df: DataFrame, model: SpanModel, marker: str = "[PERSONAL]"
) -> DataFrame:
    """Replace PII with ``marker``, preserving all rows and columns. Null text stays null."""
    return spans.redact_rows(find_personal_data(docs_df, model), marker)


def probability_as_sql(model: GBTClassificationModel) -> str:
    """Build a SQL expression for the probability of label 1 by parsing each tree's debug string."""

    def compile_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if not (split := re.fullmatch(r"If \(feature (\d+) <= (.+)\)", line)):
            return f"{line.removeprefix('Predict: ')}D"
        left_sql = compile_node(lines)
        _ = next(lines)
        right_sql = compile_node(lines)
        return f"if(x[{split[1]}] <= {split[2]}D, {left_sql}, {right_sql})"

    weighted_terms = (
        f"{weight}D * {compile_node(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )
    return f"1 / (1 + exp(-2 * ({' + '.join(weighted_terms)})))"


def _calibrate_thresholds(
    holdout_df: DataFrame, probability_sql: str, false_negative_cost: float
) -> dict[str, float]:
    """Return the lowest-cost threshold per kind, breaking ties by proximity to 0.5."""
    threshold = col("step") / THRESHOLD_STEPS
    label = col("label")
    cost = when(col("chance") >= threshold, 1 - label).otherwise(
        false_negative_cost * label
    )
    best = F.min(struct("cost", F.abs(threshold - 0.5), threshold.alias("threshold")))
    probability = expr(f"transform(array(x), x -> {probability_sql})[0]")
    costs_df = (
        holdout_df.select("kind", "label", probability.alias("chance"))
        .withColumn("step", explode(sequence(lit(1), lit(THRESHOLD_STEPS))))
        .groupBy("kind", "step")
        .agg(F.sum(cost).alias("cost"))
    )
    return dict(costs_df.groupBy("kind").agg(best.threshold).collect())
