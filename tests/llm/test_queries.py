"""The reports and the pipeline on the sample tables."""

import hashlib
import html
import math
import re
import zlib

import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, collect_ids_and_texts
from tests.plans import get_query_plan
from tests.tables import assert_same_rows, load, run_sql
from yearmark.llm import queries
from yearmark.llm.__main__ import main
from yearmark.llm.queries_sql import NEAR_DUPLICATES
from yearmark.scaling.reuse import stage


@pytest.fixture(scope="module")
def texts(tiny_data):
    return {row["doc_id"]: row["text"] for row in load(tiny_data, "documents")}


def contains_benchmark_item(data_dir, text):
    casefolded_text = (text or "").casefold()
    return any(
        item["text"].casefold() in casefolded_text
        for item in load(data_dir, "benchmark")
    )


def test_near_duplicates(spark, sample_data):
    expected = run_sql(sample_data, NEAR_DUPLICATES)
    assert_same_rows(queries.near_duplicates(spark, sample_data), expected)


def test_page_texts(spark, sample_data):
    expected = []
    for page in load(sample_data, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (
            " ".join(html.unescape(part).split()) for part in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_data), expected)


def test_document_shards(spark, tiny_data, texts):
    rows = queries.document_shards(spark, tiny_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(row.law == "key" and row.grown_shard in (row.shard, 24) for row in rows)


def test_rule_verdicts_agree_with_labels(spark, sample_data):
    labels = {row["doc_id"]: row["quality"] for row in load(sample_data, "labels")}
    rows = queries.rule_verdicts(spark, sample_data).filter("not base_failed").collect()
    correct = [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
    assert sum(correct) >= 0.98 * len(correct) > 0


def test_license_labels(spark, tiny_data, texts):
    for row in queries.license_labels(spark, tiny_data).collect():
        *positions, labels = brute_force.find_license_phrases(texts[row.doc_id])
        assert row[1:6] == (*positions, ",".join(labels))


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (
            queries.personal_spans,
            brute_force.personal_spans,
            ["email", "ip", "card", "phone"],
        ),
        (queries.secret_spans, brute_force.secret_spans, ["assign", "access", "hex"]),
    ],
)
def test_span_reports(spark, tiny_data, texts, query, plain, kinds):
    rows = query(spark, tiny_data).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, reported_spans in rows:
        base_spans = plain(texts[doc_id])
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in base_spans]
        assert counts == [sum(span[0] == kind for span in base_spans) for kind in kinds]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(reported_spans.split(","))
        assert not reported_spans or re.search("[0-9]", texts[doc_id])


def test_packed_pieces_sequence_count_is_near_optimal(spark, sample_data):
    rows = queries.packed_pieces(spark, sample_data).collect()
    lower_bound = math.ceil(sum(row.length for row in rows) / queries.SEQUENCE_LENGTH)
    assert len({row.sequence_id for row in rows}) <= lower_bound + 1


def test_benchmark_leaks(spark, tiny_data, texts):
    expected = [
        (doc_id, contains_benchmark_item(tiny_data, text))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        queries.benchmark_leaks(spark, tiny_data)["doc_id", "contaminated"], expected
    )


def test_quality_scores_on_held_out_labels(spark, sample_data):
    labels = {row["doc_id"]: row["quality"] for row in load(sample_data, "labels")}
    scores_df = queries.quality_scores(spark, sample_data)
    assert len(re.findall(r"\) ArrowEvalPython", get_query_plan(scores_df))) == 1
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(correct) >= 0.97 * len(correct) > 0


def test_each_pipeline_stage_produces_expected_output(spark, tiny_data, texts):
    docs_df = make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS])
    stage_outputs = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, tiny_data))
        stage_outputs.append(collect_ids_and_texts(docs_df))
    filtered, deduplicated, decontaminated, redacted = stage_outputs

    labels = {row["doc_id"]: row["quality"] for row in load(tiny_data, "labels")}
    assert (
        sum((doc_id in dict(filtered)) != label for doc_id, label in labels.items())
        <= 2
    )
    canonical_ids = {row[2] for row in brute_force.find_similar_documents(filtered)}
    assert_same_rows(deduplicated, {row for row in filtered if row[0] in canonical_ids})
    assert_same_rows(
        decontaminated,
        [row for row in deduplicated if not contains_benchmark_item(tiny_data, row[1])],
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated) == len(redacted)
    assert set(decontaminated) - set(redacted) == {
        row for row in decontaminated if brute_force.secret_spans(row[1])
    }
    assert not any(brute_force.secret_spans(text) for _, text in redacted)

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, tiny_data)
    assert_same_rows(
        pieces_df.filter("piece = 0").select("doc_id"), [row[:1] for row in redacted]
    )


def test_pipeline_handles_empty_input(spark, tiny_data, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{tiny_data}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_writes_query_result(spark, tiny_data, texts, tmp_path):
    assert (
        main(["license-labels", "--data", tiny_data, "--result", f"{tmp_path}/labels"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/labels").count() == len(texts)
