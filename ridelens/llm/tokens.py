"""Tokenize documents with a byte-level BPE vocabulary and split them into pieces that fit the sequence length."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from ridelens.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from ridelens.llm.batches import iter_text_chunks
from ridelens.llm.corpus import select_keyed_texts

# Pre-tokenization pattern for byte-level BPE. The standard pattern also splits off the last whitespace character before
# a word. That needs backtracking, which overflows on long whitespace runs, so ``_find_word_boundaries`` handles it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""

_MULTIBYTE_WHITESPACE = [
    char.encode() for char in map(chr, range(0x80, 0x3001)) if char.isspace()
]

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Larger chunks have a lower fraction of distinct words, so they need fewer BPE merges per byte.
_CHUNK_BYTES = 6 << 20
_BYTES_PER_TOKEN = 3


class BytePairEncoder:
    """Byte-level BPE encoder that matches the output of ``tokenizers`` but encodes each distinct word only once."""

    def __init__(self, tokenizer_json: str | os.PathLike) -> None:
        spec = json.loads(Path(tokenizer_json).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(
                f"{tokenizer_json} is not a byte-level BPE with ids in merge order and a special token"
            )
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        char_to_byte = _byte_alphabet()
        self._ranks = {
            token.translate(char_to_byte).encode("latin-1"): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self._specials
        }
        full_vocab = {
            **self._ranks,
            **{token.encode(): rank for token, rank in self._specials.items()},
        }
        self._token_bytes = np.zeros(max(full_vocab.values()) + 1, np.int32)
        self._token_bytes[list(full_vocab.values())] = list(map(len, full_vocab))
        self._merger = None

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Special token strings in the text are encoded as special tokens."""
        data = Ragged.of_bytes(texts)
        boundaries = _find_word_boundaries(
            data, [token.encode() for token in self._specials]
        )
        words = Ragged(data.values, boundaries).to_binary().dictionary_encode()
        ids = self._merge(words.dictionary).take(words.indices.to_numpy())
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )

    def _merge(self, words: pa.Array) -> Ragged:
        """Encode all words in one call, appending a special token to each as a separator."""
        if self._merger is None:
            self._merger = tiktoken.Encoding(
                "byte_bpe",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens=self._specials,
            )
        separator = next(iter(self._specials)).encode()
        delimited = Ragged.of_bytes(pc.binary_join_element_wise(words, separator, b""))
        ids = self._merger.encode_to_numpy(
            delimited.values.tobytes().decode(), allowed_special="all"
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), delimited.offsets
        )
        return Ragged(
            np.delete(ids, offsets[1:] - 1), offsets - np.arange(len(offsets))
        )


def encode_to_pieces(
    docs: DataFrame, encoder: BytePairEncoder, max_tokens: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of at most ``max_tokens``.

    Only a document's first piece may be shorter than ``max_tokens``. Each output row has ``doc_id``, the ``piece``
    index, its ``start`` and ``length`` in tokens, and its ``ids`` packed as little-endian uint32.

    Null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are
    encoded too. Other columns are ignored, and empty input returns an empty DataFrame.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            ids = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], end_id).astype(
                "<u4", copy=False
            )
            full_pieces, remainder = np.divmod(ids.lengths, max_tokens)
            row = np.repeat(np.arange(len(ids)), full_pieces + 1)
            piece = concat_ranges(0, full_pieces + 1)
            end = remainder[row] + 1 + piece * max_tokens
            start = np.maximum(end - max_tokens, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": Ragged.of_lengths(ids_with_eos, end - start).to_binary(),
                }
            )

    return (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(encode_partition, PIECES_SCHEMA)
    )


def estimate_piece_count(docs: DataFrame, max_tokens: int = 1024) -> int:
    """Estimate the row count of ``encode_to_pieces`` without tokenizing."""
    row_count, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return row_count + (total_bytes or 0) // (_BYTES_PER_TOKEN * max_tokens)


def _find_word_boundaries(texts: Ragged, special_tokens: list[bytes]) -> np.ndarray:
    """Return the byte offsets of text boundaries and of the last whitespace character before non-special text."""
    data = np.append(texts.values, np.uint8(0))

    def find_matches(pattern: bytes, positions: np.ndarray) -> np.ndarray:
        """Return the indices into ``positions`` where ``pattern`` matches without crossing a text boundary."""
        matches = np.flatnonzero(data[positions] == pattern[0])
        for offset, byte in enumerate(pattern[1:], 1):
            matches = matches[data[positions[matches] + offset] == byte]
        return matches[
            texts.row_at(positions[matches])
            == texts.row_at(positions[matches] + len(pattern) - 1)
        ]

    space_lengths = ((data == 0x20) | (data - np.uint8(0x09) <= 4)).view(np.uint8)
    lead_byte_positions = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) <= 2))
    for space in _MULTIBYTE_WHITESPACE:
        space_lengths[lead_byte_positions[find_matches(space, lead_byte_positions)]] = (
            len(space)
        )
    starts = np.flatnonzero(space_lengths > 0)
    ends = starts + space_lengths[starts]

    is_boundary = np.zeros(len(data), bool)
    is_boundary[texts.offsets] = True
    precedes_word = (space_lengths[ends] == 0) & ~is_boundary[ends]
    for token in special_tokens:
        precedes_word[find_matches(token, ends)] = False
    is_boundary[starts[precedes_word]] = True
    return np.flatnonzero(is_boundary)


def _byte_alphabet() -> dict[int, int]:
    """Map the vocabulary's placeholder code points (U+0100 and up) to their blank or unprintable Latin-1 bytes."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {256 + index: byte for index, byte in enumerate(escaped_bytes)}


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or spec["normalizer"] or not spec["added_tokens"]:
        return False
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return merge_ids == sorted(merge_ids)
