"""Distributed search for text windows that also occur in an earlier document.

Shuffling every window would move many times the corpus size. Instead, a match strategy selects *anchors*: short
substrings chosen so that two equal windows always contain one at the same offset. Three passes narrow the search:

1. Group the anchors of all distinct texts by hash. Most occur only once and are dropped.
2. Shuffle each recurring anchor with its *excerpt*, the symbols of all windows that contain it. The strategy compares
   the excerpts of each anchor to find the repeated windows.
3. Group the repeated windows by document and merge them into spans.

Before each shuffle, duplicate records are combined and records are packed into one row per bucket. To avoid skew, a hot
anchor that would fill a bucket by itself, such as part of a boilerplate line, is replaced by its full windows, which
hash to different buckets.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, unhex

from ridelens.llm.arrays import Ragged, spans_to_mask, run_offsets, struct_array
from ridelens.llm.batches import batch_by_row_count, iter_text_chunks, text_udf
from ridelens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    compute_bucket_count,
    select_keyed_texts,
    get_shuffle_partitions,
    materialize_and_cleanup,
    variant,
)
from ridelens.llm.hashing import HASH_BASE, mix64

# These record counts determine per-task memory usage.
_ANCHORS_PER_PARCEL = 600_000
_ANCHORS_PER_BUCKET = 800_000
_EXCERPTS_PER_BATCH = 120_000
_EXCERPTS_PER_BUCKET = 100_000
_SLICE = 1 << 16
# An anchor with fewer occurrences than this is never worth splitting.
_FREQUENT = 1000

_DOCUMENT_KEY_FIELDS = [("doc_id", np.int64), ("variant", np.int32)]
# ``weight`` is the number of occurrences a record represents. Its duplicates are shuffled separately, with weight 0.
_ANCHOR_DTYPE = np.dtype(
    [
        ("key", np.uint64),
        ("position", np.int32),
        ("weight", np.int32),
        *_DOCUMENT_KEY_FIELDS,
    ]
)
# ``site`` is an anchor's position in its text, or the bitwise complement of a full window's position. A match holds
# a repeated span around the site. An empty span means the site has the same excerpt as the site given by ``like``.
_MATCH_DTYPE = np.dtype(
    [
        ("site", np.int32),
        ("like", np.int32),
        ("start", np.int32),
        ("end", np.int32),
        *_DOCUMENT_KEY_FIELDS,
    ]
)
_SPAN_DTYPE = np.dtype([("start", np.int32), ("end", np.int32)])

_BUCKETED_RECORDS_SCHEMA = "bucket long, records binary"
SPANS_SCHEMA = "array<struct<start: long, end: long>>"


class MatchStrategy(ABC):
    """Strategy for converting texts to symbols, selecting anchors and matching excerpts.

    ``window`` and ``anchor`` are lengths in symbols. An excerpt stores the anchor's hash in ``key``, the ``flank``
    preceding symbols in ``before`` (nearest first), and the symbols from the anchor's start in ``after`` (omitting the
    first ``skipped``). ``left`` and ``right`` count the symbols on each side of the anchor that lie within the text;
    the rest are zero padding.
    """

    window: int
    anchor: int
    skipped: int
    symbol: type
    anchors_per_byte: float

    @property
    def flank(self) -> int:
        return self.window - self.anchor

    @property
    def excerpt(self) -> np.dtype:
        context_fields = [
            ("before", self.symbol, (self.flank,)),
            ("after", self.symbol, (self.window - self.skipped,)),
        ]
        return np.dtype(
            [
                ("key", np.uint64),
                *context_fields,
                ("left", np.int16),
                ("right", np.int16),
            ]
        )

    @abstractmethod
    def symbols(self, texts: Ragged) -> Ragged:
        """Convert texts from bytes to symbols."""

    @abstractmethod
    def anchor_mask(self, symbols: Ragged) -> np.ndarray:
        """Return a boolean mask of anchor start positions."""

    @abstractmethod
    def window_classes(self, excerpts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield equivalence class IDs for the windows that start 0, 1, ... ``flank`` symbols before the anchor.

        Equal windows share an ID. ``excerpts`` must be sorted by key.
        """


def remove_repeated_spans(
    docs: DataFrame,
    method: MatchStrategy,
    cut: Callable[..., pa.Array],
    return_type: str,
) -> DataFrame:
    """Find repeated spans, apply ``cut``, and return ``doc_id`` and the resulting struct's fields for every row.

    ``cut`` receives a chunk of texts, plus the ``spans`` and ``is_copy`` arrays to pass to ``repeated_mask``.
    """
    texts = select_keyed_texts(docs)
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    originals = texts_with_id.groupBy(
        unhex(sha2("text", 256)), "variant", octet_length("text").alias("size")
    )
    originals = materialize_and_cleanup(
        originals.agg(F.min("doc_id").alias("doc_id")).select(
            *DOCUMENT_KEY_COLUMNS, "size"
        )
    )
    total_bytes = originals.agg(F.sum("size")).first()[0] or 0
    recurring_anchors = materialize_and_cleanup(
        _find_recurring_anchors(texts_with_id, method, total_bytes)
    )
    repeated_spans = materialize_and_cleanup(
        _find_repeated_spans(texts_with_id, recurring_anchors, method)
    )
    texts_with_spans = texts.join(
        originals.join(repeated_spans, DOCUMENT_KEY_COLUMNS, "left"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    is_copy = col("doc_id").isNotNull() & col("size").isNull()
    result = text_udf(cut, return_type)("text", "spans", is_copy)
    return texts_with_spans.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )


def repeated_mask(
    offsets: np.ndarray, spans: pa.Array, is_copy: pa.Array, window: int
) -> Ragged:
    """Return a mask of the symbols covered by a repeated window. ``offsets`` gives the start of each text's symbols."""
    repeated_spans = Ragged.of_records(spans, _SPAN_DTYPE)
    lengths = np.diff(offsets)
    row_starts = offsets[repeated_spans.rows()]
    mask = spans_to_mask(
        row_starts + repeated_spans.values["start"],
        row_starts + repeated_spans.values["end"],
        offsets[-1],
    )
    return Ragged(
        mask
        | np.repeat(
            is_copy.to_numpy(zero_copy_only=False) & (lengths >= window), lengths
        ),
        offsets,
    )


def mask_to_spans(mask: Ragged) -> pa.Array:
    """Convert each row of a mask to its maximal spans of true values, with exclusive ends."""
    starts, ends = mask.runs()
    row_starts = mask.offsets[mask.row_at(starts)]
    spans = struct_array(start=starts - row_starts, end=ends - row_starts)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, mask.offsets).astype(np.int32), spans
    )


def _find_recurring_anchors(
    texts: DataFrame, method: MatchStrategy, total_bytes: int
) -> DataFrame:
    """Return each document's recurring anchor ``positions``, plus separate rows with frequent anchors' weights."""
    num_buckets = compute_bucket_count(
        texts, total_bytes * method.anchors_per_byte, _ANCHORS_PER_BUCKET
    )

    def partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for anchor_batch in batch_by_row_count(
            _iter_anchors(batches, method), _ANCHORS_PER_PARCEL
        ):
            anchors = np.concatenate(anchor_batch)
            order = np.argsort(anchors["key"])
            runs = run_offsets(anchors["key"][order])
            anchors["weight"][order[runs[:-1]]] = np.diff(runs)
            doc_hashes = _document_partition_hash(
                anchors["doc_id"], anchors["position"]
            )
            yield _partition_by_hash(
                anchors,
                np.where(anchors["weight"] > 0, anchors["key"], doc_hashes),
                num_buckets,
            )

    def filter_recurring(bucket: pa.Table) -> pa.Table:
        anchors = _unpack_records(bucket, _ANCHOR_DTYPE)
        order = np.argsort(anchors["key"])
        runs = Ragged(anchors["weight"][order], run_offsets(anchors["key"][order]))
        weights = runs.sums()
        is_recurring = anchors["weight"] == 0
        is_recurring[order] |= np.repeat(weights > 1, runs.lengths)
        # From here on, only one record per frequent anchor keeps its key, and that record holds the total weight.
        total_weights = np.zeros(len(anchors), np.int32)
        total_weights[order[runs.offsets[:-1]]] = np.where(
            weights < _FREQUENT, 0, weights.clip(max=np.iinfo(np.int32).max)
        )
        anchors = anchors[is_recurring]
        total_weights = total_weights[is_recurring]
        anchors["key"], anchors["weight"] = (
            anchors["key"] * (total_weights > 0),
            total_weights,
        )
        return _partition_by_document(anchors, num_buckets)

    def collect_positions_and_weights(bucket: pa.Table) -> pa.Table:
        anchors = _unpack_records(bucket, _ANCHOR_DTYPE)
        frequent = anchors[anchors["weight"] > 0]
        weights_table = pa.table(
            {"key": frequent["key"].astype(np.int64), "weight": frequent["weight"]}
        )
        documents, doc_indices = _factorize_documents(anchors)
        positions = Ragged.of_lengths(
            anchors["position"][np.argsort(doc_indices)], np.bincount(doc_indices)
        )
        positions_table = documents.append_column("positions", positions.to_binary())
        return pa.concat_tables(
            [positions_table, weights_table], promote_options="default"
        )

    distinct_texts = (
        texts.groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("variant", variant())
    )
    recurring_anchors = _apply_per_bucket(
        distinct_texts.mapInArrow(partition_anchors, _BUCKETED_RECORDS_SCHEMA),
        filter_recurring,
        _BUCKETED_RECORDS_SCHEMA,
    )
    return _apply_per_bucket(
        recurring_anchors,
        collect_positions_and_weights,
        "doc_id long, variant int, positions binary, key long, weight int",
    )


def _iter_anchors(
    batches: Iterable[pa.RecordBatch], method: MatchStrategy
) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(batches):
        symbols = method.symbols(Ragged.of_bytes(chunk["text"]))
        for starts in _iter_valid_window_starts(
            symbols, method.anchor_mask(symbols), method.anchor
        ):
            rows = symbols.row_at(starts)
            anchors = _build_position_records(chunk, rows, _ANCHOR_DTYPE)
            anchors["key"], anchors["position"] = (
                _hash_windows(symbols, starts, method.anchor),
                starts - symbols.offsets[rows],
            )
            yield anchors


def _find_repeated_spans(
    texts: DataFrame, recurring_anchors: DataFrame, method: MatchStrategy
) -> DataFrame:
    """Match the excerpts around recurring anchors. Matches resolved map-side pass through in separate buckets."""
    excerpt_count = (
        recurring_anchors.agg(F.sum(octet_length("positions"))).first()[0] or 0
    ) // 4
    num_buckets = compute_bucket_count(texts, excerpt_count, _EXCERPTS_PER_BUCKET)
    # Safe to collect: each hot key exceeds one bucket's share of the excerpts, so there are fewer of them than buckets.
    hot_key_rows = (
        recurring_anchors.filter(col("weight") > excerpt_count / num_buckets)
        .select("key")
        .collect()
    )
    hot_keys = np.array([row.key for row in hot_key_rows], np.int64).view(np.uint64)
    record_dtype = np.dtype(
        [("excerpt", method.excerpt), ("site", np.int32), *_DOCUMENT_KEY_FIELDS]
    )

    def partition_excerpts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for excerpt_batch in batch_by_row_count(
            _iter_excerpts(batches, method, hot_keys, record_dtype), _EXCERPTS_PER_BATCH
        ):
            distinct, local_matches = _deduplicate_excerpts(
                np.concatenate(excerpt_batch), method
            )
            yield _partition_by_hash(distinct, distinct["excerpt"]["key"], num_buckets)
            yield _partition_by_hash(
                local_matches,
                _document_partition_hash(
                    local_matches["doc_id"], local_matches["site"]
                ),
                num_buckets,
                first_bucket=num_buckets,
            )

    def match_bucket(bucket: pa.Table) -> pa.Table:
        is_resolved = bucket["bucket"][0].as_py() >= num_buckets
        matches = (
            _unpack_records(bucket, _MATCH_DTYPE)
            if is_resolved
            else _match_excerpts(_unpack_records(bucket, record_dtype), method)
        )
        return _partition_by_document(matches, num_buckets)

    positions = recurring_anchors.dropna(subset="positions").select(
        *DOCUMENT_KEY_COLUMNS, "positions"
    )
    bucketed = (
        texts.dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(positions, DOCUMENT_KEY_COLUMNS)
        .mapInArrow(partition_excerpts, _BUCKETED_RECORDS_SCHEMA)
    )
    return _apply_per_bucket(
        _apply_per_bucket(bucketed, match_bucket, _BUCKETED_RECORDS_SCHEMA),
        _merge_repeated_spans,
        "doc_id long, variant int, spans binary",
    )


def _iter_excerpts(
    batches: Iterable[pa.RecordBatch],
    method: MatchStrategy,
    hot_keys: np.ndarray,
    record_dtype: np.dtype,
) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(batches):
        symbols = method.symbols(Ragged.of_bytes(chunk["text"]))
        context_windows = sliding_window_view(
            np.pad(symbols.values, method.flank), method.flank + method.window
        )

        def extract_excerpts(
            at: np.ndarray, keys: np.ndarray, whole_window: bool
        ) -> np.ndarray:
            rows = symbols.row_at(at)
            records = _build_position_records(chunk, rows, record_dtype)
            position = at - symbols.offsets[rows]
            left = np.minimum(position, 0 if whole_window else method.flank)
            right = np.minimum(
                symbols.offsets[rows + 1] - at - method.anchor, method.flank
            )
            columns = np.arange(-method.flank, method.window)
            context = context_windows[at] * (
                (columns >= -left[:, None]) & (columns < method.anchor + right[:, None])
            )
            excerpt = records["excerpt"]
            excerpt["key"], excerpt["left"], excerpt["right"] = keys, left, right
            excerpt["before"] = context[:, : method.flank][:, ::-1]
            excerpt["after"] = context[:, method.flank + method.skipped :]
            records["site"] = ~position if whole_window else position
            return records[left + right >= method.flank]

        positions = Ragged.of_records(chunk["positions"], np.dtype(np.int32))
        is_recurring, has_hot_anchor = np.zeros((2, len(symbols.values)), bool)
        is_recurring[symbols.offsets[positions.rows()] + positions.values] = True
        for starts in _iter_valid_window_starts(symbols, is_recurring, method.anchor):
            keys = _hash_windows(symbols, starts, method.anchor)
            is_hot = np.isin(keys, hot_keys)
            has_hot_anchor[
                np.maximum(starts[is_hot, None] - np.arange(method.flank + 1), 0)
            ] = True
            yield extract_excerpts(starts[~is_hot], keys[~is_hot], whole_window=False)
        for starts in _iter_valid_window_starts(symbols, has_hot_anchor, method.window):
            yield extract_excerpts(
                starts, _hash_windows(symbols, starts, method.window), whole_window=True
            )


def _deduplicate_excerpts(
    records: np.ndarray, method: MatchStrategy
) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest record for each distinct excerpt, and match records for the duplicates.

    An excerpt seen in an earlier document is repeated in full. A duplicate within the same document inherits the
    result of its first occurrence.
    """
    contents = Ragged(
        np.ascontiguousarray(records["excerpt"]), np.arange(len(records) + 1)
    )
    content_ids = contents.to_binary().dictionary_encode().indices.to_numpy()
    order = np.lexsort((records["variant"], records["doc_id"], content_ids))
    content_ids = content_ids[order]
    doc_id = records["doc_id"][order]
    in_later_doc = doc_id > doc_id[_run_start_indices(run_offsets(content_ids))]
    first_in_text = order[
        _run_start_indices(run_offsets(content_ids, doc_id, records["variant"][order]))
    ]
    is_duplicate = in_later_doc | (first_in_text != order)
    duplicates = records[order[is_duplicate]]
    in_later_doc = in_later_doc[is_duplicate]
    matches = _build_match_spans(
        duplicates,
        duplicates["excerpt"]["left"],
        duplicates["excerpt"]["right"],
        method,
    )
    matches["like"] = np.where(
        in_later_doc, duplicates["site"], records["site"][first_in_text[is_duplicate]]
    )
    matches["end"][~in_later_doc] = matches["start"][~in_later_doc]
    return records[order[~is_duplicate]], matches


def _match_excerpts(records: np.ndarray, method: MatchStrategy) -> np.ndarray:
    """Return a match for each excerpt with windows seen in an earlier document. They overlap, so they form one span."""
    records = records[np.argsort(records["excerpt"]["key"])]
    excerpts = records["excerpt"]
    doc_id = records["doc_id"].copy()
    left_lengths = excerpts["left"].copy()
    right_lengths = excerpts["right"].copy()
    left, right = np.full((2, len(records)), -1)
    for anchor_offset, class_ids in enumerate(method.window_classes(excerpts)):
        valid_indices = np.flatnonzero(
            (left_lengths >= anchor_offset)
            & (right_lengths >= method.flank - anchor_offset)
        )
        valid_indices = valid_indices[np.argsort(class_ids[valid_indices])]
        runs = run_offsets(class_ids[valid_indices])
        min_doc_id = np.repeat(
            np.minimum.reduceat(doc_id[valid_indices], runs[:-1]), np.diff(runs)
        )
        repeated_indices = valid_indices[doc_id[valid_indices] > min_doc_id]
        left[repeated_indices] = anchor_offset
        right[repeated_indices] = np.maximum(
            right[repeated_indices], method.flank - anchor_offset
        )
    has_match = left >= 0
    return _build_match_spans(
        records[has_match], left[has_match], right[has_match], method
    )


def _build_match_spans(
    records: np.ndarray, left: np.ndarray, right: np.ndarray, method: MatchStrategy
) -> np.ndarray:
    matches = np.empty(len(records), _MATCH_DTYPE)
    position = _decode_positions(records["site"])
    matches[DOCUMENT_KEY_COLUMNS] = records[DOCUMENT_KEY_COLUMNS]
    matches["site"] = matches["like"] = records["site"]
    matches["start"], matches["end"] = position - left, position + method.anchor + right
    return matches


def _merge_repeated_spans(bucket: pa.Table) -> pa.Table:
    """Merge each document's matches into maximal ``spans``. A site inherits the span of its ``like`` site, if any."""
    matches = _unpack_records(bucket, _MATCH_DTYPE)
    documents, doc_indices = _factorize_documents(matches)
    doc_offsets = doc_indices << 32
    span_indices = np.flatnonzero(matches["end"] > matches["start"])
    span_indices = span_indices[
        np.argsort((doc_offsets + matches["site"])[span_indices])
    ]
    site_keys = (doc_offsets + matches["site"])[span_indices]
    lookup_keys = doc_offsets + matches["like"]
    is_repeated = np.isin(lookup_keys, site_keys)
    source = matches[span_indices[np.searchsorted(site_keys, lookup_keys[is_repeated])]]
    shift = (
        doc_offsets
        + _decode_positions(matches["site"])
        - _decode_positions(matches["like"])
    )[is_repeated]
    starts = np.sort(source["start"] + shift)
    ends = np.sort(source["end"] + shift)
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    starts = np.delete(starts, overlaps + 1)
    ends = np.delete(ends, overlaps)
    merged = np.empty(len(starts), _SPAN_DTYPE)
    merged["start"], merged["end"] = starts & 0xFFFFFFFF, ends & 0xFFFFFFFF
    spans_by_document = Ragged.of_lengths(
        merged, np.bincount(starts >> 32, minlength=len(documents))
    )
    return documents.append_column("spans", spans_by_document.to_binary())


def _decode_positions(sites: np.ndarray) -> np.ndarray:
    return np.where(sites < 0, ~sites, sites)


def _run_start_indices(runs: np.ndarray) -> np.ndarray:
    return np.repeat(runs[:-1], np.diff(runs))


def _iter_valid_window_starts(
    symbols: Ragged, mask: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield bounded batches of the positions set in ``mask`` where ``width`` symbols fit within a single text."""
    for slice_start in range(0, len(mask), _SLICE):
        starts = slice_start + np.flatnonzero(mask[slice_start : slice_start + _SLICE])
        starts = starts[starts + width <= symbols.offsets[symbols.row_at(starts) + 1]]
        if len(starts):
            yield starts


def _hash_windows(symbols: Ragged, at: np.ndarray, width: int) -> np.ndarray:
    powers = np.cumprod(np.full(width, HASH_BASE, np.uint64))
    return mix64(
        sliding_window_view(symbols.values, width)[at] @ powers + np.uint64(width)
    )


def _document_partition_hash(doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Compute a partition hash that co-locates a document's records but splits up very long documents."""
    return mix64(
        mix64(doc_id.astype(np.uint64)) + (position // _SLICE).astype(np.uint64)
    )


def _build_position_records(
    chunk: pa.RecordBatch, rows: np.ndarray, layout: np.dtype
) -> np.ndarray:
    records = np.zeros(len(rows), layout)
    for name in DOCUMENT_KEY_COLUMNS:
        records[name] = chunk[name].to_numpy()[rows]
    return records


def _partition_by_hash(
    records: np.ndarray, hashes: np.ndarray, num_buckets: int, first_bucket: int = 0
) -> pa.RecordBatch:
    bucket = (hashes % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket, kind="stable")
    runs = run_offsets(bucket[order])
    bucket_ids = first_bucket + bucket[order[runs[:-1]]].astype(np.int64)
    return pa.record_batch(
        {"bucket": bucket_ids, "records": Ragged(records.take(order), runs).to_binary()}
    )


def _partition_by_document(records: np.ndarray, num_buckets: int) -> pa.Table:
    """Partition records by document. Text length bounds the skew, as a document has at most two records per symbol."""
    hashes = mix64(
        mix64(records["doc_id"].astype(np.uint64))
        + records["variant"].astype(np.uint64)
    )
    order = np.argsort(hashes)
    return pa.table(_partition_by_hash(records[order], hashes[order], num_buckets))


def _apply_per_bucket(
    bucketed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket. Buckets are partitioned round-robin, as hashing so few keys would cause skew."""
    num_partitions = get_shuffle_partitions(bucketed)
    partitioned = bucketed.withColumn(
        "task", (col("bucket") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", "bucket").applyInArrow(func, schema)


def _unpack_records(bucket: pa.Table, layout: np.dtype) -> np.ndarray:
    return Ragged.of_records(bucket["records"].combine_chunks(), layout).values


def _factorize_documents(records: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Return a table of distinct document keys, and each record's index into that table."""
    order = np.lexsort((records["variant"], records["doc_id"]))
    runs = Ragged(
        order, run_offsets(*(records[name][order] for name in DOCUMENT_KEY_COLUMNS))
    )
    doc_indices = np.empty(len(records), np.int64)
    doc_indices[order] = runs.rows()
    return (
        pa.table(
            {
                name: records[name][order[runs.offsets[:-1]]]
                for name in DOCUMENT_KEY_COLUMNS
            }
        ),
        doc_indices,
    )
