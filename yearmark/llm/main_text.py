"""Main text extraction from web pages using a conditional random field (CRF) over leaf blocks.

The CRF learns from labelled pages which ancestor elements and text features indicate article
content, and how the labels of adjacent blocks are correlated. Extraction parses each page once,
labels its blocks with Viterbi decoding, and requires no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, xxhash64

from yearmark.errors import ModelError
from yearmark.llm.chain_crf import Chain, ChainModel, fit_chains
from yearmark.llm.page_blocks import (
    STEPS,
    TextBlock,
    extract_block_features,
    get_block_transitions,
    leaf_blocks,
)
from yearmark.llm.words import map_text_slices, to_numpy

CHAIN_TYPE = (
    "struct<features array<array<string>>, steps array<long>, labels array<boolean>>"
)


def train_extractor(
    labelled_pages: DataFrame, max_pages: int = 2_000, max_blocks: int = 200_000
) -> ChainModel:
    """Train the CRF on rows of ``html`` and ``main_text`` (the expected blocks, one per line).

    Training uses a hash-based sample of at most ``max_pages`` distinct pages and ``max_blocks``
    blocks in total. Rows with nulls are ignored. Raises ``ModelError`` if the sample has no blocks.
    """

    @arrow_udf(CHAIN_TYPE)
    def build_chains(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
        chains = map(
            _build_labelled_chain,
            map(leaf_blocks, to_numpy(pages)),
            to_numpy(main_texts),
        )
        return pa.array([chain._asdict() for chain in chains])

    sample = (
        labelled_pages.select(
            "html", "main_text", xxhash64("html", "main_text").alias("draw")
        )
        .dropna()
        .dropDuplicates(["draw"])
        .orderBy("draw")
        .limit(max_pages)
        .select("draw", build_chains("html", "main_text").alias("chain"))
        .withColumn("blocks", F.sum(size("chain.steps")).over(Window.orderBy("draw")))
        .filter((col("blocks") <= max_blocks) & (size("chain.steps") > 0))
    )
    chains = [Chain(**row) for row in sample.select("chain.*").toArrow().to_pylist()]
    if not chains:
        raise ModelError("the labelled pages have no blocks of text to learn from")
    return fit_chains(chains, len(STEPS))


def main_text(html: Column | str, model: ChainModel) -> Column:
    """Extract the article's blocks in page order, one per line, with HTML entities decoded.

    Returns an empty string for null or empty pages and pages without an article. Malformed markup
    is nested as in a browser, with no depth limit, and long pages are never truncated.
    """

    def extract_page(page: str) -> str:
        blocks = leaf_blocks(page)
        labels = model.decode(
            extract_block_features(blocks), get_block_transitions(blocks)
        )
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(map(extract_page, to_numpy(pages)), pa.string())

    return map_text_slices(html, extract_batch, "string")


def _build_labelled_chain(blocks: list[TextBlock], wanted: str) -> Chain:
    """Build a training chain in which each line of ``wanted`` labels the next matching block."""
    texts = [block.text for block in blocks]
    labels = [False] * len(blocks)
    search_start = 0
    for line in wanted.split("\n"):
        if (text := " ".join(line.split())) in texts[search_start:]:
            search_start = texts.index(text, search_start) + 1
            labels[search_start - 1] = True
    return Chain(extract_block_features(blocks), get_block_transitions(blocks), labels)
