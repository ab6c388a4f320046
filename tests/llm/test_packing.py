import itertools
import json
import math
import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridelens.llm import queries
from ridelens.llm.corpus import get_tokenizer_path
from ridelens.llm.packing import SequenceCapacity, best_fit, pack, assemble_sequences
from ridelens.llm.tokens import BytePairEncoder, encode_to_pieces
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\x00aéà東😀7!",
    "  ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(get_tokenizer_path(queries.BYTE_BPE))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_BPE)))
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def encode_texts(encoder, texts):
    ids = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids.values[start:end].tolist() for start, end in itertools.pairwise(ids.offsets)
    ]


def expected_pieces(rows, library_ids, max_tokens=1024):
    for (doc_id, _), ids in zip(rows, library_ids([text or "" for _, text in rows])):
        boundaries = sorted({0, *range(len(ids) + 1, 0, -max_tokens)})
        for piece, (start, end) in enumerate(itertools.pairwise(boundaries)):
            yield doc_id, piece, start, end - start, np.array(
                [*ids[start:end], 2][: end - start], "<u4"
            ).tobytes()


def assert_gapless(rows, max_tokens=1024):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=6,
    )
)
def test_token_ids_match_tokenizers_library(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == library_ids(texts)


def test_unicode_splitting_matches_tokenizers_library(encoder, library_ids):
    code_points = [
        code_point
        for code_point in range(sys.maxunicode // 5)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in block)
        for block in itertools.batched(code_points, 256)
    ]
    assert encode_texts(encoder, texts) == library_ids(texts)


@pytest.mark.parametrize("space", [" ", "\n", "\u3000"])
def test_long_whitespace_run_matches_tokenizers_library(encoder, library_ids, space):
    texts = [f"a{space * 1_000_001}b", f"{space * 3}<|endof", "text|>"]
    assert encode_texts(encoder, texts) == library_ids(texts)


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(get_tokenizer_path(queries.BYTE_BPE).read_text())
    (tmp_path / "lowering.json").write_text(
        json.dumps({**spec, "normalizer": {"type": "Lowercase"}})
    )
    pytest.raises(ValueError, BytePairEncoder, tmp_path / "lowering.json")


def reference_packing(lengths, capacity):
    limits, bins, placements = capacity.limits(), [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = capacity.demand(lengths[piece])
        candidate_bins = [
            bin_id for bin_id, residual in enumerate(bins) if (residual >= demand).all()
        ]
        if not candidate_bins:
            candidate_bins, bins = [len(bins)], [*bins, limits]
        best_bin = min(
            candidate_bins,
            key=lambda bin_id: ((bins[bin_id] - demand) / limits) ** 2
            @ capacity.weights,
        )
        placements[piece] = best_bin, limits[0] - bins[best_bin][0]
        bins[best_bin] = bins[best_bin] - demand
    return [placements[piece] for piece in range(len(lengths))]


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64),
        SequenceCapacity(64, documents=3),
        SequenceCapacity(64, 8, attention=0.25, weights=(1, 0.5, 2)),
    ],
)
def test_batched_best_fit_matches_sequential_reference(capacity):
    rng = random.Random(1)
    lengths = [min(64, math.ceil(rng.expovariate(1 / 16))) for _ in range(400)]
    sequence_ids, offsets = best_fit(np.array(lengths), capacity)
    assert list(zip(sequence_ids, offsets)) == reference_packing(lengths, capacity)
    used_capacity = np.zeros((sequence_ids.max() + 1, 3), int)
    np.add.at(
        used_capacity, sequence_ids, [capacity.demand(length) for length in lengths]
    )
    assert (used_capacity <= capacity.limits()).all()


def test_each_capacity_limit_is_enforced():
    lengths = np.array([5, 5, 2, 2, 2])
    counts = [
        best_fit(lengths, capacity)[0].max() + 1
        for capacity in (
            SequenceCapacity(16),
            SequenceCapacity(16, 2),
            SequenceCapacity(16, 9, 0.15),
        )
    ]
    assert counts == [1, 3, 2]
    pytest.raises(ValueError, best_fit, lengths, SequenceCapacity(4))


def test_default_attention_weight_can_override_tighter_token_fit():
    lengths = np.array([800, 410, 410, 100])
    assert [
        best_fit(lengths, capacity)[0][-1]
        for capacity in (SequenceCapacity(), SequenceCapacity(weights=(1, 0, 0)))
    ] == [0, 1]


def test_round_trip_with_edge_cases_and_column_name_collisions(
    spark, encoder, library_ids
):
    pieces = encode_to_pieces(
        with_clashing_columns(documents(spark, edge_case_rows())), encoder
    )
    packed = pack(pieces.withColumns({"offset": pieces.start, "_": pieces.piece}))
    rows = packed.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(edge_case_rows(), library_ids)
    )
    assert_gapless(rows)
    ids_by_sequence = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert all(
        ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in rows
    )


def test_splitting_at_max_tokens_boundary(spark, encoder):
    pieces = encode_to_pieces(
        documents(spark, [(n_words, " a" * n_words) for n_words in (2, 3, 4, 7)]),
        encoder,
        max_tokens=4,
    )
    assert sorted(row[:4] for row in pieces.collect()) == [
        *[(2, 0, 0, 3), (3, 0, 0, 4)],
        *[(4, 0, 0, 1), (4, 1, 1, 4)],
        *[(7, 0, 0, 4), (7, 1, 4, 4)],
    ]


def test_empty_input(spark, encoder):
    assert pack(encode_to_pieces(documents(spark, []), encoder)).isEmpty()


def test_duplicate_pieces_are_packed_in_bounded_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    duplicates = documents(
        spark, [(1, 0, 512)] * 1000, "doc_id long, piece int, length long"
    )
    assert assert_gapless(pack(duplicates, shard_pieces=50).collect()) == 500


def test_tie_breaking_is_independent_of_partitioning(spark):
    pieces = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 7 * 100 AS length"
    )
    original, repartitioned = (
        sorted(pack(df, shard_pieces=200).collect())
        for df in (pieces, pieces.repartition(5))
    )
    assert original == repartitioned


def test_sample_is_packed_with_minimal_padding(
    spark, sample_folder, sample_documents, library_ids
):
    rows = queries.packed_pieces(spark, sample_folder).collect()
    expected = expected_pieces(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], library_ids
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert assert_gapless(rows) <= 1.005 * sum(row.length for row in rows) / 1024
