"""Test PII detection: base patterns against a Python reference, and the model on unseen sentences.

All names, numbers and addresses here are made up for the tests.
"""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import col, expr, size

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    collect_ids_and_texts,
    make_random_texts,
    spans_by_text,
)
from tests.plans import get_query_plan
from tests.tables import assert_same_rows
from yearmark.errors import ModelError
from yearmark.llm.personal_candidates import (
    BASE_PATTERNS,
    CANDIDATE_PATTERNS,
    find_valid_matches,
)
from yearmark.llm.personal_data import (
    probability_as_sql,
    find_personal_data,
    redact_personal_data,
    train_span_model,
)
from yearmark.llm.personal_examples import generate_synthetic_examples

BASE_KINDS = ("email", "ip", "card", "phone")

# Braces mark the expected PII spans.
SENTENCES = [
    "You can call us on {(212) 555-0147} after six.",
    "Her mobile is {0171 5550123}, I think.",
    "The form listed SSN {078-05-1120} twice.",
    "Please wire it to {DE89 3704 0044 0532 0130 00} by Friday.",
    "They typed {4111111111111112} by mistake.",
    "Write to {jo.lee [at] example [dot] org} for a copy.",
    "They were born {14/03/1987} in a small town.",
    "We met {Dr. Ivel Farrow} at {221 Baker Street} 😀 from {2001:db8::8a2e:370:7334}.",
    "Mail {a.b@example.com} or ring {+1 (555) 010-9999} from {10.0.0.255}",
    "The report was published 2021-06-30 and runs to pages 120-145.",
    "Your order 4829105537 ships with version 3.10.12 at 12:30:45.",
    "From 1990-2005 the population grew to 1 250 000 people, or 3.14159 times.",
    "See ISBN 978-3-161-48410-1 for more.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(generate_synthetic_examples(spark))


def test_base_spans_match_reference(spark, model):
    fragments = [
        *"@._-+ (é😀\n",
        "a",
        "b.c",
        "x@y.z",
        "1.2.",
        "0255.",
        "256",
        "7",
        "+49 30 ",
        "123456",
    ]
    texts = make_random_texts(
        [*fragments, "4111 1111 1111 1111", "0000000", "10.0.0.1"], 1_500
    )
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "+1 234 5678"]
    texts.append("4111-1111-1111-1111 1")
    detected = spans_by_text(
        find_personal_data(make_documents_df(spark, list(enumerate(texts))), model)
    )
    base_spans = {
        text: [span for span in detected[text] if span[0] in BASE_KINDS]
        for text in detected
    }
    assert base_spans == {text: brute_force.personal_spans(text) for text in texts}
    assert {span[0] for spans in base_spans.values() for span in spans} == set(
        BASE_KINDS
    )


def test_redacts_unseen_sentences_by_format_and_context(spark, model):
    rows = [(n, re.sub("[{}]", "", sentence)) for n, sentence in enumerate(SENTENCES)]
    redacted_df = redact_personal_data(
        make_documents_df(spark, rows + EDGE_CASE_ROWS), model, "_"
    )
    expected = [
        (n, re.sub("{.*?}", "_", sentence)) for n, sentence in enumerate(SENTENCES)
    ]
    assert_same_rows(collect_ids_and_texts(redacted_df), expected + EDGE_CASE_ROWS)


@pytest.mark.parametrize(
    "pattern", BASE_PATTERNS + CANDIDATE_PATTERNS, ids=lambda pattern: pattern.kind
)
def test_hint_prefilter_preserves_all_matches(spark, pattern):
    at_variants = [" at ", " @ ", "[at]", " [at] ", "(at)", " (at) "]
    dot_variants = [".", " dot ", "[dot]", " [dot] ", "(dot)", " (dot) "]
    texts = [
        f"jane{at}example{dot}org" for at, dot in product(at_variants, dot_variants)
    ]
    texts += [*re.findall("{(.*?)}", " ".join(SENTENCES)), "4111 1111 1111 1111"]
    match_cols = [
        find_valid_matches(col("text"), (variant,))
        for variant in (pattern, pattern._replace(hint=""))
    ]
    with_hint, without_hint = zip(
        *make_documents_df(spark, list(enumerate(texts))).select(*match_cols).collect()
    )
    assert any(without_hint) and with_hint == without_hint


def test_redacts_obfuscated_email_without_other_emails_in_document(spark, model):
    emails = [
        "jane at example [dot] org",
        "jane at example (dot) org",
        "jane(at)example.org",
    ]
    rows = [(n, f"Write to {email} for a copy.") for n, email in enumerate(emails)]
    website_row = (9, "The manual is at example.org for all to read.")
    redacted_df = redact_personal_data(
        make_documents_df(spark, [*rows, website_row]), model, "_"
    )
    expected = [(n, "Write to _ for a copy.") for n, _ in rows]
    assert_same_rows(collect_ids_and_texts(redacted_df), [*expected, website_row])


def test_recall_and_specificity_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 7_000).tail(1_000)
    rows = [(n, example.text) for n, example in enumerate(examples)]
    detected = spans_by_text(find_personal_data(make_documents_df(spark, rows), model))
    positives_correct = [
        bool(detected[example.text]) for example in examples if example.spans
    ]
    negatives_correct = [
        not detected[example.text] for example in examples if not example.spans
    ]
    assert np.mean(positives_correct) > 0.98 and np.mean(negatives_correct) > 0.93


def test_handles_long_repetitive_text_and_many_matches(spark, model):
    texts = ["7" * 200_000, "1 " * 20_000, "a" * 200_000 + "@", "a@" + "b." * 50_000]
    texts.append("a@b.c " * 20_000)
    detected = spans_by_text(
        find_personal_data(make_documents_df(spark, list(enumerate(texts))), model)
    )
    counts = [sum(span[0] in BASE_KINDS for span in detected[text]) for text in texts]
    assert counts == [0, 0, 0, 1, 20_000]
    assert detected[texts[-1]][-1] == ("email", 119_994, 119_999)


def test_detection_plan_has_no_shuffle_or_python_udf(spark, model):
    docs_df = spark.range(9).selectExpr("id as doc_id", "string(id) as text")
    assert not re.search(
        "Python|Exchange", get_query_plan(find_personal_data(docs_df, model))
    )
    assert find_personal_data(make_documents_df(spark, []), model).isEmpty()


def test_sql_expression_matches_gbt_probability(spark):
    x = np.random.default_rng(0).normal(size=(300, 3)) * [1, 1e-6, 1e9]
    train_df = spark.createDataFrame(
        pa.table({"x": list(x), "label": 1.0 * (x.prod(axis=1) > 0)})
    )
    train_df = train_df.withColumn("features", array_to_vector("x"))
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df)
    probability_cols = vector_to_array("probability")[1], expr(
        probability_as_sql(gbt_model)
    )
    probabilities_df = gbt_model.transform(train_df).select(*probability_cols)
    assert np.allclose(*np.array(probabilities_df.collect()).T)


def test_single_class_training_data_raises(spark):
    with pytest.raises(ModelError, match="both right and wrong"):
        train_span_model(
            generate_synthetic_examples(spark, 50).filter(size("spans") == 0)
        )
