"""Helpers for building small test corpora. All text is synthetic."""

import random
import string

import pyarrow as pa

# Column names that the operators use internally, included to test for name collisions.
CONFLICTING_COLUMNS = """row row_key spans set size score count blob copy text_crc32 length piece offset shard
    group number draw cohort point own window scan features candidates base _salt""".split()

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def prose(seed, n_words, vocab_size=5_000):
    """Generate random lowercase words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def make_word(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(string.ascii_lowercase[6:], k=rng.randint(3, 8)))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = prose(
            rng.random(), rng.randint(0, 1)
        ).split()
    return " ".join(words)


# Null and empty texts, null and duplicate ids, a duplicate row, and very long texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c "),
    (904, "one"),
    (905, "😀 Ünï cödé  大学 \x00 \ufeff İß"),
    (906, prose(906, 30)),
    (906, prose(906, 30)),
    (906, prose(907, 30)),
    (None, prose(908, 30)),
    (None, None),
    (909, prose(909, 60_000)),
    (910, "z" * 100_000),
]


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang, source]) rows.

    Append ``n_chars`` and the columns in ``CONFLICTING_COLUMNS``.
    """
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    lengths = [None if row[1] is None else len(row[1]) for row in rows]
    table = table.append_column("n_chars", pa.array(lengths, pa.int64()))
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def collect_ids_and_texts(filtered_df):
    """Collect (doc_id, text) pairs, asserting that the filter preserved the other columns."""
    assert filtered_df.columns == [*SCHEMA.names, "n_chars", *CONFLICTING_COLUMNS]
    rows = filtered_df.collect()
    assert all(list(row[5:]) == CONFLICTING_COLUMNS for row in rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    return [(row.doc_id, row.text) for row in rows]


def make_random_texts(fragments, count, max_fragments=12):
    """Generate texts by concatenating randomly sampled fragments."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def spans_by_text(spans_df):
    """Map each text to its span tuples, given a DataFrame with ``row`` and ``spans`` columns."""
    rows = spans_df.select("row.text", "spans").collect()
    return {text: [tuple(span) for span in spans] for text, spans in rows}
