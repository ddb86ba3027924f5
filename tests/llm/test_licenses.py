"""Test licence phrase matching against brute force, and licence expressions against ``eval``."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, make_random_texts
from tests.tables import assert_same_rows
from yearmark.llm.license_catalog import UsageCategory, get_usage_category
from yearmark.llm.license_expressions import evaluate, tokenize_expression
from yearmark.llm.licenses import scan_licenses

SPDX_TAG = "SPDX-License-Identifier:"

# Synthetic licence notices, mapped to their expected labels and usage category.
NOTICES = {
    "Released under the MIT\nLicense.": ("mit", "permissive"),
    "under the GNU General Public License, version 3.": ("gpl,gpl-3.0", "copyleft"),
    "GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", "weak_copyleft"),
    "Licensed under CC BY-NC-SA 4.0": ("cc-by-nc-sa-4.0", "limited"),
    "the GNU GPL v2 or, if you like, the MIT license": ("gpl-2.0,mit", "permissive"),
    "MIT License. Photos: Tous droits réservés.": (
        "all-rights-reserved,mit",
        "reserved",
    ),
    f"é /* {SPDX_TAG} (GPL-2.0+ OR MIT) AND MPL-2.0 */ or": (
        "gpl-2.0+,mit,mpl-2.0",
        "weak_copyleft",
    ),
    f"# {SPDX_TAG} MIT OR GPL-3.0 AND CC-BY-ND-4.0": (
        "cc-by-nd-4.0,gpl-3.0,mit",
        "permissive",
    ),
    f"{SPDX_TAG} GPL-2.0 WITH Classpath-exception-2.0\nand more": (
        "gpl-2.0",
        "weak_copyleft",
    ),
    f"{SPDX_TAG} LicenseRef-Own. See below": ("licenseref-own", "unknown"),
    f"{SPDX_TAG} (MIT OR": ("mit", "unknown"),
    f"submit license forms, {SPDX_TAG}": ("", None),
    "Send it to me and cc by e-mail.": ("", None),
}


def test_base_phrases_match_brute_force(spark, unusual_arrow):
    fragments = [
        "MIT ",
        "mit",
        "License",
        " license ",
        "Apache-",
        "general\n",
        "PUBLIC, ",
        *"é1\0",
    ]
    texts = [
        *make_random_texts(fragments, 600),
        "the mit",
        "license",
        "general public license " * 20_000,
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    results = scan_licenses(make_documents_df(spark, rows)).collect()
    expected = [
        (doc_id, *brute_force.find_license_phrases(text)) for doc_id, text in rows
    ]
    assert_same_rows([row[:6] for row in results], expected)
    assert all(set(row.base_labels) <= set(row.labels) for row in results)
    assert all(
        (0 < row.score <= 1) if row.labels else row.score == 0 for row in results
    )


def test_classifies_notices_and_spdx_tags(spark):
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(zip(NOTICES, ((",".join(row.labels), row.usage) for row in results)))
        == NOTICES
    )


def test_license_grant_scores_higher_than_mention(spark):
    texts = [
        "I read about the MIT license.",
        "Licensed under the MIT license.",
        f"{SPDX_TAG} MIT",
    ]
    results = (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert results[0].score < results[1].score < results[2].score


def test_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


LICENSE_NAMES = ("mit", "gpl", "mpl", "proprietary")
EXPRESSIONS = st.recursive(
    st.sampled_from(LICENSE_NAMES),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{} and {}", "{} or {}", "({} or {})"]),
        inner,
        inner,
    ),
)


@settings(max_examples=300, deadline=None, database=None)
@given(EXPRESSIONS)
def test_expression_evaluates_to_most_permissive_satisfied_category(expression):
    def is_satisfied(category):
        return eval(
            expression,
            {name: get_usage_category(name) >= category for name in LICENSE_NAMES},
        )

    assert evaluate(tokenize_expression(expression.encode(), 0)) == max(
        filter(is_satisfied, UsageCategory)
    )


@pytest.mark.parametrize(
    "tokens", ["", "mit )", "( mit", "mit and", "or mit", "mit gpl"]
)
def test_malformed_expression_evaluates_to_unknown(tokens):
    assert evaluate(tokens.split()) == UsageCategory.UNKNOWN
