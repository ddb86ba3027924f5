"""Incremental secret scanning using only built-in Spark functions.

Each version of a text is a *blob*, identified by its SHA-256 content hash. A ledger records which
rule versions have run on each blob and where they matched. A scan processes only the (blob, rule
version) pairs missing from the ledger, so duplicates, unchanged files and unchanged rules need no
rescan. The findings are then joined back to every row with that content hash.

The ledger is an append-only Parquet directory that stores match offsets but no content. Each row
is self-contained, so an interrupted scan loses no data and reruns are idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    sha2,
    size,
    struct,
    transform,
    unhex,
    xxhash64,
)

from yearmark import folders
from yearmark.llm import spans
from yearmark.llm.documents import text_or_empty
from yearmark.llm.secret_rules import RULES, SecretRule
from yearmark.scaling.joins import find_hot_keys, join_lookup
from yearmark.scaling.reuse import stage, stage_if_large

LEDGER_SCHEMA = """
    blob binary,
    rule_versions array<string>,
    findings array<struct<kind string, start int, end int, rule_version string>>
"""

# Join key for one copy of a blob: the content hash and the hash of its path (doc_id).
BLOB_COPY_KEY = ["blob", "copy"]


def find_secrets(
    docs: DataFrame, ledger_path: str | None = None, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return each input ``row`` as a struct, with its secret ``spans`` sorted by start, then rule.

    ``doc_id`` may be a path, with historical versions stored as rows that share the id. Null or
    empty texts have no spans. If ``ledger_path`` is omitted, the scan uses a temporary ledger.
    """
    spark = docs.sparkSession
    ledger_path = ledger_path or f"{folders.create_scratch_folder(spark)}/ledger"
    hot_keys = find_hot_keys(update_ledger(docs, ledger_path, rules), ["blob"])

    versions = lit([rule.version for rule in rules])
    current_findings = F.filter(
        "findings", lambda finding: array_contains(versions, finding.rule_version)
    )
    sorted_findings = spans.sort_by(
        collect_set("finding"),
        lambda finding: [finding.start, array_position(versions, finding.rule_version)],
    )
    findings_df = stage(
        read_ledger(spark, ledger_path)
        .select("blob", explode(current_findings).alias("finding"))
        .groupBy("blob")
        .agg(spans.strip_content(sorted_findings).alias("spans"))
    )
    hashed_df = docs.select(struct("*").alias("row"), _content_hash())
    return join_lookup(hashed_df, findings_df, "blob", hot=hot_keys).select(
        "row", coalesce("spans", array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    marker: str = "[REDACTED]",
) -> DataFrame:
    """Replace secrets in ``docs`` with ``marker``, preserving all rows, columns and nulls."""
    return spans.redact_rows(find_secrets(docs, ledger_path, rules), marker)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger, one row per blob scan. The result is empty if the path does not exist."""
    paths = [ledger_path] if folders.exists(spark, ledger_path) else []
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)


def update_ledger(
    docs: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Scan one copy of each blob with its pending rule versions and append the results.

    Returns the ``blob`` hash of every row, which can be reused without rereading a large corpus.
    """
    hashed_df = docs.select(
        _content_hash(), xxhash64("doc_id").alias("copy"), text_or_empty().alias("text")
    )
    keys_df = stage_if_large(hashed_df.select(BLOB_COPY_KEY))
    scan_history_df = (
        read_ledger(docs.sparkSession, ledger_path)
        .groupBy("blob")
        .agg(flatten(collect_set("rule_versions")).alias("seen"))
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    # Computed from keys only. When few blobs are new, this is broadcast and no text is shuffled.
    pending_df = stage(
        keys_df.groupBy("blob")
        .agg(F.min("copy").alias("copy"))
        .join(scan_history_df, "blob", "left")
        .select(*BLOB_COPY_KEY, pending_versions.alias("rule_versions"))
        .filter(size("rule_versions") > 0)
    )
    if not pending_df.isEmpty():
        findings = concat(*map(_rule_findings, rules)).alias("findings")
        to_scan_df = join_lookup(
            hashed_df,
            pending_df,
            BLOB_COPY_KEY,
            "inner",
            find_hot_keys(keys_df, BLOB_COPY_KEY),
        )
        scanned_df = to_scan_df.select("blob", "rule_versions", findings)
        scanned_df.dropDuplicates(["blob"]).write.parquet(ledger_path, mode="append")
    return keys_df.select("blob")


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("blob")


def _rule_findings(rule: SecretRule) -> Column:
    findings = transform(
        rule.find(col("text")),
        lambda span: span.withField("rule_version", lit(rule.version)),
    )
    return spans.spans_or_empty(array_contains("rule_versions", rule.version), findings)
