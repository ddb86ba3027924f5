"""Report queries that apply each corpus operator to a full table with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, crc32, length, lit, sha2

from yearmark.errors import InputError
from yearmark.llm import spans
from yearmark.llm.decontamination import detect_contamination
from yearmark.llm.documents import read_corpus
from yearmark.llm.jaccard_join import similar_documents
from yearmark.llm.licenses import scan_licenses
from yearmark.llm.main_text import main_text, train_extractor
from yearmark.llm.packing import pack
from yearmark.llm.page_examples import generate_synthetic_pages
from yearmark.llm.personal_candidates import BASE_PATTERNS
from yearmark.llm.personal_data import find_personal_data, train_span_model
from yearmark.llm.personal_examples import generate_synthetic_examples
from yearmark.llm.quality_classifier import QualityModel, train_classifier
from yearmark.llm.quality_rules import evaluate_quality_rules
from yearmark.llm.secret_ledger import find_secrets
from yearmark.llm.secret_rules import BASE_RULES
from yearmark.llm.sharding import build_shard_manifest
from yearmark.llm.tokens import tokenize_into_pieces
from yearmark.sources.tables import InputSource

QUALITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def near_duplicates(
    spark: SparkSession, data: InputSource, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matching documents."""
    return similar_documents(read_corpus(spark, data, "documents"), width, percent)


def page_texts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    text = main_text("html", train_extractor(generate_synthetic_pages(spark)))
    extracted_df = read_corpus(spark, data, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def document_shards(
    spark: SparkSession, data: InputSource, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, and its assignment after adding one more shard."""
    return build_shard_manifest(
        read_corpus(spark, data, "documents"), shards, shards + 1
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        col("next_shard").alias("grown_shard"),
    )


def rule_verdicts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Report which documents pass the heuristic rules and the language/source outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results_df = evaluate_quality_rules(read_corpus(spark, data, "documents"))
    return results_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance", "cohort"
    )


def license_labels(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the licences detected in each document and their combined permissions."""
    licenses_df = scan_licenses(read_corpus(spark, data, "documents"))
    label_cols = {name: array_join(name, ",") for name in ("base_labels", "labels")}
    return licenses_df.withColumns(label_cols)


def personal_spans(spark: SparkSession, data: InputSource) -> DataFrame:
    """Return the PII spans (personal addresses, numbers and names) in each document."""
    model = train_span_model(generate_synthetic_examples(spark))
    findings_df = find_personal_data(read_corpus(spark, data, "documents"), model)
    return findings_df.select(
        _span_report_columns([pattern.kind for pattern in BASE_PATTERNS])
    )


def packed_pieces(
    spark: SparkSession, data: InputSource, tokenizer: str | None = None
) -> DataFrame:
    """Return the position of each tokenised document piece in the packed training sequences."""
    return build_packing_plan(read_corpus(spark, data, "documents"), tokenizer)


def benchmark_leaks(spark: SparkSession, data: InputSource) -> DataFrame:
    """Detect benchmark contamination, either verbatim or with altered numbers, names and units."""
    docs, benchmark_df = (
        read_corpus(spark, data, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark_df).withColumn(
        "item_ids", concat_ws(",", "item_ids")
    )


def secret_spans(
    spark: SparkSession, data: InputSource, ledger: str | None = None
) -> DataFrame:
    """Return each document's key, token and password spans; ``ledger`` avoids rescanning."""
    findings_df = find_secrets(read_corpus(spark, data, "documents"), ledger)
    return findings_df.select(_span_report_columns([rule.kind for rule in BASE_RULES]))


def quality_scores(spark: SparkSession, data: InputSource) -> DataFrame:
    """Score each document's quality with a classifier trained without the 20% holdout labels."""
    docs = read_corpus(spark, data, "documents")
    score = train_quality_model(docs, read_corpus(spark, data, "labels")).score("text")
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def train_quality_model(docs: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Train the quality classifier, excluding the holdout labels."""
    return train_classifier(docs, labels_df.filter(~_is_held_out()))


def build_packing_plan(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise and pack documents, replacing each piece's token ids with a checksum.

    ``tokenizer`` is the path of a JSON file on the client, by default in ``TOKENIZER_DIR``.
    """
    if not (tokenizer or os.environ.get("TOKENIZER_DIR")):
        raise InputError(
            f"name a tokenizer, or the folder of {TOKENIZER_FILE} in TOKENIZER_DIR"
        )
    path = Path(tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces_df = tokenize_into_pieces(
        docs, path.read_text("utf-8"), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack(checksums_df, SEQUENCE_LENGTH, ["doc_id", "piece", "ids_crc32"])


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _span_report_columns(base_kinds: list[str]) -> list[Column | str]:
    """Build report columns: counts and a digest of base-pattern spans, and a list of all spans."""
    all_spans = col("spans")
    base_spans = F.filter(all_spans, lambda span: span.kind.isin(base_kinds))
    return [
        "row.doc_id",
        *(spans.count_kind(all_spans, kind) for kind in base_kinds),
        sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    ]
