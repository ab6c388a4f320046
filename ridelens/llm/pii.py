"""Detection and redaction of personally identifiable information (PII).

A conditional random field (CRF) over word shapes tags every token of every line. It detects PII that can only be
recognized from shape and context, such as names, addresses, secrets and ID numbers. Email addresses, IP addresses, card
numbers and international phone numbers can be validated, so they are matched by regex and always take precedence.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from ridelens.llm import crf
from ridelens.llm.arrays import Ragged, concat_ranges, struct_array
from ridelens.llm.batches import CHUNK_BYTES, text_udf
from ridelens.llm.corpus import with_struct_fields
from ridelens.llm.hashing import word_bounds
from ridelens.llm.pii_patterns import find_pattern_spans
from ridelens.llm.word_shapes import FEATURE_COUNT, features, tokenize

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_PII_RESULT_SCHEMA = "struct<spans: array<struct<kind: string, start: long, end: long, by_pattern: boolean>>, redacted: string>"

# Multi-text chunks never exceed this size, so only a single very long text is decoded in multiple windows.
_STRETCH_BYTES = CHUNK_BYTES
# Words of context on each side of a decoding window. Features look two tokens away, and spans rarely reach ten tokens.
_CONTEXT_WORDS = 256


@dataclass(frozen=True)
class Tagger:
    """CRF tagger with BIO labels: 0 is outside, ``2 * k + 1`` begins ``kinds[k]``, and ``2 * k + 2`` continues it."""

    model: crf.Crf
    kinds: list[str]

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return each text's tagged spans as ``(kind, start, end)``, with offsets in code points."""
        data = Ragged.of_bytes(texts)
        labels, starts, ends = np.hstack(
            [
                self._decode(data, window, context)
                for window, context in _iter_context_windows(data)
            ]
        )
        rows = data.row_at(starts)
        spans = [[] for _ in range(len(data))]
        for row, label, start, end in zip(
            rows,
            labels,
            *(
                _to_code_point_offsets(data, rows, offsets)
                for offsets in (starts, ends)
            ),
        ):
            spans[row].append((self.kinds[label // 2], int(start), int(end)))
        return spans

    def _decode(self, texts: Ragged, window: range, seen: range) -> np.ndarray:
        """Decode byte range ``seen`` and return the begin label, start and end of each span starting in ``window``."""
        start, end = seen.start, seen.stop
        segment = Ragged(
            texts.values[start:end], texts.offsets.clip(start, end) - start
        )
        tokens = tokenize(segment)
        labels = self.model.decode(features(segment.values, tokens), tokens.lines)
        is_begin = labels % 2 == 1
        next_labels = np.append(labels, 0)[1:]
        is_end = (labels > 0) & ((next_labels == 0) | (next_labels % 2 == 1))
        spans = np.array(
            [
                labels[is_begin],
                start + tokens.starts[is_begin],
                start + tokens.ends[is_end],
            ]
        )
        return spans[:, (spans[1] >= window.start) & (spans[1] < window.stop)]


def train(labelled_df: DataFrame, max_examples: int = 20_000) -> Tagger:
    """Train a tagger on short texts labelled with ``spans`` (``kind``, ``start``, ``end``, in code points).

    Uses at most ``max_examples`` distinct rows, sampled by hash. Rows with null text are dropped, and rows without
    spans serve as negative examples. A tagger trained without any spans predicts none.
    """
    distinct_df = labelled_df.select("text", "spans").dropna(subset="text").distinct()
    examples = (
        distinct_df.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    data = Ragged.of_bytes(examples["text"].combine_chunks())
    span_lists = examples["spans"].combine_chunks()
    spans = (
        pa.Table.from_struct_array(span_lists.flatten())
        .append_column("row", span_lists.value_parent_indices())
        .drop_null()
    )
    kinds, kind_ids = np.unique(spans["kind"].to_numpy(), return_inverse=True)

    tokens = tokenize(data)
    rows = data.row_at(tokens.starts)
    starts, ends = (
        (rows << 32) + _to_code_point_offsets(data, rows, offsets)
        for offsets in (tokens.starts, tokens.ends)
    )
    row_prefixes = spans["row"].to_numpy().astype(np.int64) << 32
    first_tokens = np.searchsorted(
        ends, row_prefixes + spans["start"].to_numpy(), side="right"
    )
    token_counts = np.maximum(
        np.searchsorted(starts, row_prefixes + spans["end"].to_numpy()) - first_tokens,
        0,
    )
    token_span_ids = np.full(len(rows), -1)
    token_span_ids[concat_ranges(first_tokens, token_counts)] = np.repeat(
        np.arange(len(spans)), token_counts
    )
    is_continuation = token_span_ids == np.roll(token_span_ids, 1)
    is_continuation[tokens.lines[:-1]] = False
    labels = np.where(
        token_span_ids < 0,
        0,
        2 * np.append(kind_ids, 0)[token_span_ids] + 1 + is_continuation,
    )

    model = crf.fit(
        features(data.values, tokens),
        tokens.lines,
        labels,
        _allowed_transitions(len(kinds)),
        FEATURE_COUNT,
    )
    return Tagger(model, kinds.tolist())


def find_personal_data(docs_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` found in each full text and a ``redacted`` copy, e.g. ``write to [EMAIL]``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag for regex
    matches. Spans are sorted by start. Regex spans may overlap each other, in which case they are redacted as one.
    A tagger span that overlaps a regex span is dropped.

    Null and empty texts have no spans and are left unchanged. All rows are preserved, including duplicates, and
    existing ``spans`` and ``redacted`` columns are overwritten. Empty input returns an empty DataFrame.
    """

    def detect_and_redact(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        spans, redacted = [], []
        for text, is_candidate, tagger_spans in zip(
            texts.to_pylist(), candidate_mask, tagger.spans(texts)
        ):
            spans.append(
                _merge_spans(
                    find_pattern_spans(text) if is_candidate else [], tagger_spans
                )
            )
            redacted.append(_redact(text, spans[-1]) if spans[-1] else text)
        return struct_array(
            spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
            redacted=pa.array(redacted, pa.string()),
        )

    return with_struct_fields(
        docs_df,
        text_udf(detect_and_redact, _PII_RESULT_SCHEMA)(col("text").cast("string")),
    )


def _iter_context_windows(texts: Ragged) -> Iterator[tuple[range, range]]:
    """Yield bounded byte ranges split at word boundaries, each paired with its context-padded range."""
    size = len(texts.values)
    if size <= _STRETCH_BYTES:
        yield range(size), range(size)
        return
    bounds = np.concatenate([[0], word_bounds(texts)[0], [size]])
    for first, last in itertools.pairwise(
        np.unique(np.searchsorted(bounds, [*range(0, size, _STRETCH_BYTES), size]))
    ):
        context_bounds = bounds.take(
            [first - _CONTEXT_WORDS, last + _CONTEXT_WORDS], mode="clip"
        )
        yield range(bounds[first], bounds[last]), range(*context_bounds)


def _allowed_transitions(num_kinds: int) -> np.ndarray:
    """Build the BIO transition mask: an inside label may only follow a begin or inside label of the same kind."""
    allowed = np.ones((2 * num_kinds + 2, 2 * num_kinds + 1), bool)
    for inside_label in range(2, 2 * num_kinds + 1, 2):
        allowed[:, inside_label] = False
        allowed[[inside_label - 1, inside_label], inside_label] = True
    return allowed


def _to_code_point_offsets(
    texts: Ragged, rows: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets to code point offsets relative to the start of each text."""
    continuations = np.flatnonzero(texts.values & 0xC0 == 0x80)
    starts = texts.offsets[rows]
    return (
        offsets
        - starts
        - (
            np.searchsorted(continuations, offsets)
            - np.searchsorted(continuations, starts)
        )
    )


def _merge_spans(pattern_spans: list[tuple], tagger_spans: list[tuple]) -> list[tuple]:
    pattern_mask = bytearray(max((end for _, _, end in pattern_spans), default=0))
    for _, start, end in pattern_spans:
        pattern_mask[start:end] = b"\x01" * (end - start)
    disjoint_spans = [
        (kind, start, end, False)
        for kind, start, end in tagger_spans
        if 1 not in pattern_mask[start:end]
    ]
    return sorted(
        [*((*span, True) for span in pattern_spans), *disjoint_spans],
        key=lambda span: span[1],
    )


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
