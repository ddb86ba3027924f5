"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from yearmark.llm.arrays import (
    lengths_to_bounds,
    bounds_to_parent_indices,
    concat_ranges,
)
from yearmark.llm.words import from_bytes, iter_text_slices, to_bytes, to_numpy

# The byte-level BPE pre-tokenization pattern, and the bytes that its alphabet maps to themselves.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# Chunks longer than this many bytes fall back to the original tokenizer.
MAX_WORD_LENGTH = 256
SLICE_BYTES = 4 * 2**20

TokenIds = tuple[np.ndarray, np.ndarray]


def get_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    spec = json.loads(tokenizer_json)
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            spec["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("dropout")
        )
        and not (
            model.get("end_of_word_suffix") or model.get("continuing_subword_prefix")
        )
        and not any(_spans_whitespace(token) for token in spec["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_decoder = {256 + index: byte for index, byte in enumerate(unprintable_bytes)}
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*PRINTABLE_BYTES, *byte_decoder]), *merged]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _spans_whitespace(added_token: dict) -> bool:
    content = added_token["content"]
    return (
        added_token["lstrip"] or added_token["rstrip"] or content.split() != [content]
    )


class Encoder:
    """Produces exactly the same ids as a ``tokenizers`` definition, without adding special tokens.

    Byte-level BPE never merges across the whitespace before a word. When ``ranks`` are given, the
    words of a slice are therefore deduplicated and encoded in a single call, which takes a fifth
    of the time.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.by_rank = ranks and tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        if ranks:
            self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
            self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the concatenated token ids and the bounds of each text."""
        if not self.by_rank:
            return self._one_by_one(texts)
        data, text_bounds = to_bytes(texts)
        is_boundary = self._opens_word(data, text_bounds)
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = from_bytes(data, chunk_bounds).dictionary_encode()
        ids, starts, stops = self._encode_different(chunks.dictionary)
        starts = starts[chunks.indices]
        stops = stops[chunks.indices]
        return (
            ids[concat_ranges(starts, stops)],
            lengths_to_bounds(stops - starts)[chunk_bounds.searchsorted(text_bounds)],
        )

    def _encode_different(
        self, chunks: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct chunks, returning token ids and each chunk's start and stop offsets."""
        data, bounds = to_bytes(chunks)
        is_word = self._opens_word(data, bounds)[bounds[:-1]] & (
            np.diff(bounds) <= MAX_WORD_LENGTH
        )
        for token in self.added:
            is_word &= ~to_numpy(pc.match_substring(chunks, token))
        word_ids, word_bounds = self._all_at_once(chunks.filter(is_word))
        fallback_ids, fallback_bounds = self._one_by_one(chunks.filter(~is_word))
        id_bounds = np.concatenate([word_bounds, len(word_ids) + fallback_bounds[1:]])
        stop_indices = np.where(
            is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()
        )
        return (
            np.concatenate([word_ids, fallback_ids]),
            id_bounds[stop_indices - 1],
            id_bounds[stop_indices],
        )

    def _all_at_once(self, words: pa.Array) -> TokenIds:
        data, bounds = to_bytes(words)
        ids = self.by_rank.encode_to_numpy(data.tobytes().decode())
        return ids, lengths_to_bounds(self.token_bytes[ids]).searchsorted(bounds)

    def _one_by_one(self, texts: pa.Array) -> TokenIds:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        ids = [encode(text).ids for text in to_numpy(texts)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
            list(map(len, ids))
        )

    def _opens_word(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and newlines that precede an ordinary word in the same text.

        The mask has one entry per byte, plus a trailing entry.
        """
        space_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        next_bytes = data[space_indices + 1]
        is_word_start = np.zeros(len(data) + 1, dtype=bool)
        ambiguous_bytes = [
            *UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self.added),
        ]
        is_word_start[space_indices] = (next_bytes > ord(" ")) & ~np.isin(
            next_bytes, ambiguous_bytes
        )
        is_word_start[bounds - 1] = False
        return is_word_start


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_json: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).
    ``tokenizer_json`` is the content of a tokenizer's JSON file. ``eos_id`` is appended to every
    document, so a null or empty text yields only that id. A document longer than ``max_length`` is
    split into full-length pieces, with any remainder as the first piece. Every input row is
    processed, regardless of its ``doc_id``.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, get_merge_ranks(tokenizer_json))
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer_broadcast.value)
        for batch in batches:
            for row_offset, texts in iter_text_slices(batch["text"], SLICE_BYTES):
                ids, bounds = encoder.encode(texts)
                ids_with_eos = np.insert(ids, bounds[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_offset:],
                    ids_with_eos,
                    np.diff(bounds) + 1,
                    max_length,
                )

    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", "text").mapInArrow(tokenize_partition, schema)


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_bounds = lengths_to_bounds(-(-doc_lengths // max_length))
    doc_indices = bounds_to_parent_indices(piece_bounds)
    piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
    stop = ((doc_lengths - 1) % max_length + 1)[
        doc_indices
    ] + max_length * piece_indices
    start = np.maximum(stop - max_length, 0)
    buffers = [
        None,
        pa.py_buffer(4 * lengths_to_bounds(stop - start)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": stop - start,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_indices), buffers),
        }
    )
