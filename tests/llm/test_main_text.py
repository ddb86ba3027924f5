"""Test main text extraction: block parsing, CRF inference and accuracy on held-out pages."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import prose
from yearmark.errors import ModelError
from yearmark.llm.chain_crf import ChainModel, pairwise_marginals
from yearmark.llm.main_text import main_text, train_extractor
from yearmark.llm.page_blocks import leaf_blocks
from yearmark.llm.page_examples import SyntheticPageBuilder, generate_synthetic_pages

FIRST, SECOND, OTHER = (f"{prose(seed, 45)}." for seed in range(3))
LINKS = "<ul><li><a href=/>Home</a><li><a href=/>About us</a></ul>"
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short.<p>{SECOND}</p>"

# Synthetic pages written independently of the training data. All contain the same article.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>
        <aside><p>{OTHER}</p></aside></main><footer><p>{OTHER}</p></footer>""",
    "clutter inside": f"""<article><h1>Title</h1><div class="share-bar">Share this</div><p>{FIRST}
        <div class="ad-slot">{OTHER}</div><p>Short.</p><script>x = "<p>no</p>"</script><p>{SECOND}
        <form><p>Join our list.</p><button>Go</button></form><footer>Filed under: misc</footer>""",
    "long comments": f"""<main>{BODY}</main><section id="comments"><h2>9 replies</h2>
        {f"<article><p>{OTHER}</p><p>{OTHER}</p></article>" * 9}</section>""",
    "class names": f"""<div id="cookieBanner"><p>{OTHER}</p></div><div id="top-menu">{LINKS}</div>
        <div class="post-body">{BODY}</div><div class="sidebar"><p>{OTHER}</p></div>
        <div class="comment"><p>{OTHER}</p></div><div id="footer">&copy; Site</div>""",
    "no names": f"<div>{LINKS}</div><div class=a7>{BODY}</div><div>{LINKS}</div><div>&copy; Site",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>&copy; Site</table>",
    "misleading frame": f"""<div class="layout has-sidebar"><nav>{LINKS}</nav>
        <article class="post category-social">{BODY}</article><aside>{OTHER}</aside></div>""",
    "all in a form": f"<form><nav>{LINKS}</nav><article>{BODY}</article><footer>{OTHER}</footer>",
    "teasers": f"""<article>{BODY}</article><div class="related"><h3>More</h3>
        <article><h4><a href=/>Next</a></h4><p>{OTHER}</p></article></div>""",
    "nothing else": BODY,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_synthetic_pages(spark))


def extract_main_texts(spark, model, pages):
    pages_df = spark.createDataFrame(
        [(page, "clash") for page in pages], "html string, text string"
    )
    return [text for (text,) in pages_df.select(main_text("html", model)).collect()]


def test_extracts_article_from_every_layout(spark, model):
    extracted = dict(zip(LAYOUTS, extract_main_texts(spark, model, LAYOUTS.values())))
    assert extracted == dict.fromkeys(LAYOUTS, f"Title\n{FIRST}\nShort.\n{SECOND}")


def test_accuracy_on_held_out_pages(spark, model, unusual_arrow):
    pages = [SyntheticPageBuilder(seed).page() for seed in range(10_000, 10_200)]
    extracted = extract_main_texts(spark, model, [page["html"] for page in pages])
    assert sum(text == page["main_text"] for text, page in zip(extracted, pages)) >= 190


def test_edge_case_pages(spark, model):
    long_html = f"<p>{FIRST}" * 5_000
    nested_html = "<span>" * 20_000 + f"<p>{FIRST}"
    pages = [
        None,
        "",
        " <p",
        f"<nav>{LINKS}</nav>",
        f"<article>{long_html}",
        *[f"<article>{nested_html}"] * 2,
    ]
    assert extract_main_texts(spark, model, pages) == [
        *[""] * 4,
        "\n".join([FIRST] * 5_000),
        FIRST,
        FIRST,
    ]
    assert extract_main_texts(spark, model, []) == []


def test_leaf_blocks_decodes_entities_and_normalises_whitespace():
    page = "<title>no</title>a<b>b</b> &amp;\n c<br>d<div> &lt;e&gt;&nbsp;<!--no--></div>f<p> </p>"
    assert [block.text for block in leaf_blocks(page)] == ["ab & c d", "<e>", "f"]


def test_extractor_learns_from_training_labels(spark):
    def make_labelled_page(seed):
        aside = prose(seed, 20)
        return f"<article><p>{FIRST}</article><aside><p>{aside}</aside>", aside

    rows = [
        *map(make_labelled_page, range(20)),
        make_labelled_page(0),
        (None, "a"),
        ("<p>a", None),
        ("", ""),
    ]
    train_df = spark.createDataFrame(rows, "html string, main_text string")
    html, aside = make_labelled_page(99)
    assert extract_main_texts(
        spark, train_extractor(train_df, max_pages=12, max_blocks=16), [html]
    ) == [aside]
    with pytest.raises(ModelError, match="no blocks"):
        train_extractor(train_df.filter(col("html") == ""))


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    transition_types = [0, 1, 1, 0, 1, 0]
    for _ in range(20):
        emissions = rng.normal(size=6)
        transitions = rng.normal(size=(2, 2, 2))
        potentials = transitions[transition_types] + emissions[:, None, None] * [0, 1]
        paths = np.array([(0, *labels) for labels in product((0, 1), repeat=6)])
        scores = potentials[range(6), paths[:, :-1], paths[:, 1:]].sum(axis=1)

        model = ChainModel(dict(enumerate(emissions.tolist())), transitions.tolist())
        assert model.decode([[i] for i in range(6)], transition_types) == list(
            paths[scores.argmax(), 1:]
        )
        marginals = np.exp(scores) @ paths[:, 1:] / np.exp(scores).sum()
        batch_marginals = pairwise_marginals(
            np.vstack([potentials] * 2), np.array([0, 6, 12])
        )
        assert np.allclose(batch_marginals[:, :, 1].sum(axis=1), [*marginals] * 2)
