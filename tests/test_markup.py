"""Test labelled text extraction from HTML. All pages, including malformed ones, are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from yearmark.functions.markup import extract_labelled_texts


def extract_rate_text(page):
    return extract_labelled_texts(page, ["Rate"])[0]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<span>Rate</span><b>85%</b>", "85%"),
        ("<span>The Rate (latest)</span>: <em>85%</em><small>est.</small>", "85%"),
        ("<span>rate</span><b>85%</b>", None),
        ("<span>R&#97;te</span><b>&#36;5&nbsp;&lt;&ndash;</b>", "$5 <–"),
        ("<span>Rate</span><b>\n 8 <i> 5</i>\t\xa0%  </b>", "8 5 % "),
        ("<span>Rate</span><br><b>85%</b>", ""),
        ("<span>Rate</span>85%", None),
        ("<div><span>Rate</span></div><div>85%</div>", None),
        ("<DL><DT>Rate</DT><DD data-rule='a>b'><B>85</B>%</DD></DL>", "85%"),
        ("<i>Rate</i><b>8<script>1</script><style>2</style><!-- 3 -->5</b>", "85"),
        ("", None),
    ],
)
def test_extracts_text_from_next_sibling(page, expected):
    assert extract_rate_text(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<div><i>x</i>Rate</div><div>85%</div>", "85%"),
        ("<div> <i>x</i>Rate</div><div>85%</div>", None),
        ("<div>x<!-- -->Rate</div><div>85%</div>", None),
        ("<div><!-- -->Rate</div><div>85%</div>", "85%"),
        ("<div>Ra</u>te</div><div>85%</div>", "85%"),
        ('<div title="Rate">x</div><div>85%</div>', None),
        ("<!-- <i>Rate</i><b>1</b> --><i>Rate</i><b>2</b>", "2"),
        ('<div><script>"<i>Rate</i><b>1</b>"</script></div><i>Rate</i><b>2</b>', "2"),
        ("<div><textarea><i>Rate</i><b>1</b></textarea></div>", None),
        ("<title>Rate</title><p>1</p>", None),
    ],
)
def test_label_matches_only_first_direct_text_node(page, expected):
    assert extract_rate_text(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p><i>Rate</i></p><p><i>Rate</i><b>2</b></p>", "2"),
        ("<p><i>Rate</i><b>n/a</b></p><p><i>Rate</i><b>2</b></p>", "n/a"),
        ("<div>Rate<i>Rate</i><b>inner</b></div><div>outer</div>", "inner"),
    ],
)
def test_uses_first_matching_sibling_in_document_order(page, expected):
    assert extract_rate_text(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>Rate<p>85%<div>more</div>", "85%"),
        ("<ul><li>Rate<li><p>85%<li>more</ul>", "85%"),
        ("<ul><li>Rate<ul><li>inner</ul><li>85%</ul>", "85%"),
        ("<dl><dt>Rate<dd>85%<dt>more</dl>", "85%"),
        ("<h2>Rate<h3>85%</h2>more", "85%"),
        ("<table><tr><th>Rate<td>85%<tr><td>more</table>", "85%"),
        ("<table><td>Rate<tr><td>85%</table>", None),
        ("<table><tr><th>Rate</th><br><td>85%</td></tr></table>", "85%"),
        ("<table><td>Rate<td><table><td>8</table>5%<td>more</table>", "85%"),
        ("<td>Rate</td><td>85%</td>", None),
        ("<div><span>Rate</span><b>85%</div>more", "85%"),
        ("<div><span>Rate<b>85%</b></div>", None),
        ("<div><b>bold</div><div>Rate</div><div>85%</div>", None),
        ("<span>Rate</span><span/>85%", "85%"),
        ("<span>Rate</span></p><b>85%</b>", ""),
        ("<span>Rate</span></div></body><b>85%</b>", "85%"),
        ("<span>Rate</span><b>1 < 2 <3</b>", "1 < 2 <3"),
    ],
)
def test_tag_nesting_matches_browser_parsing(page, expected):
    assert extract_rate_text(page) == expected


@pytest.mark.parametrize(
    ("ending", "expected"),
    [
        ("<b>8", "8"),
        ("<b>", ""),
        ("<b", None),
        ('<b x="a>', None),
        ("<b>8</b", "8"),
        ("<b>8<!-- 5>", "8"),
    ],
)
def test_handles_truncated_html(ending, expected):
    assert extract_rate_text(f"<span>Rate</span>{ending}") == expected


@pytest.mark.parametrize(
    "clutter",
    [
        "<span>",
        "<div>",
        "<li><b>",
        "<span></i>",
        "<div><li></li>",
        "<table><td>",
        "<div><td>",
    ],
)
def test_deep_nesting_takes_linear_time(clutter):
    def measure_cpu_time(depth):
        start = time.thread_time()
        assert extract_rate_text(clutter * depth + "<u>Rate</u><u>85%</u>") == "85%"
        return time.thread_time() - start

    # With quadratic complexity, 100x the depth would take 10,000x as long.
    assert measure_cpu_time(30_000) < 2_000 * measure_cpu_time(300)


@pytest.mark.parametrize(
    "page",
    [
        "<span>Rate</span><b>85%<div>est.</b></div>",
        "<b>Rate<p>85%</b></p>",
        "<b>Rate<div><p>85</b>%</p></div>",
        "<svg><title/></svg><span>Rate</span><b>85%</b>",
        "<template><i>Rate</i><b>1%</b></template><i>Rate</i><b>85%</b>",
        "<p><i>Rate</i><b>85%<template><p>unseen</b></template></b>",
        "<button>Rate<button>85%</button>",
    ],
)
def test_nesting_edge_cases_follow_html_standard(page):
    assert extract_rate_text(page) == "85%"


def test_handles_oversized_numeric_character_reference():
    assert extract_rate_text(f"<p>&#{'9' * 5_000};<i>Rate</i><b>85%</b>") == "85%"


TAGS = (
    "a b body br button caption col dd div h1 head html li option p script svg table tbody td "
    "template title tr"
).split()
HTML_FRAGMENTS = [
    template.format(tag) for template in ("<{}>", "</{}>", "<{}/>") for tag in TAGS
]
HTML_FRAGMENTS += [*"<>&\"'= ", "<!--", "-->", "Rate"]


@settings(max_examples=2_000, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30))
def test_malformed_html_never_raises(fragments):
    assert isinstance(extract_rate_text("".join(fragments)), str | None)
