import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from ridelens.llm import lm_scoring, queries
from ridelens.llm.corpus import get_tokenizer_path
from ridelens.llm.lattice import END_OF_TEXT, SubwordModel
from ridelens.llm.lm_scoring import score_documents
from tests.builders import values
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns

PIECE_WEIGHTS = {
    b" ": 5.0,
    b" ka": 3.0,
    b"ka": 2.0,
    b"a": 4.0,
    b"to": 2.0,
    b"ato": 1.5,
    b"kato": 1.0,
    "é".encode(): 0.5,
}
ALL_WEIGHTS = {bytes([byte]): 0.5 for byte in range(256)} | PIECE_WEIGHTS
PROBABILITIES = {
    piece: weight / sum(ALL_WEIGHTS.values()) for piece, weight in ALL_WEIGHTS.items()
}
WORDS = ["kato", "katokato", "a", "éa東", ""]


def segmentations(data: bytes):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in PROBABILITIES:
            yield from ([data[:length], *rest] for rest in segmentations(data[length:]))


def weighted_segmentations(word: str):
    paths = segmentations(b" " + word.encode() if word else END_OF_TEXT)
    return [(path, math.prod(map(PROBABILITIES.get, path))) for path in paths]


def tokens(text):
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def expected_counts_and_base(rows, is_training):
    counts = Counter(
        token for doc_id, text in rows if is_training(doc_id) for token in tokens(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        yield doc_id, is_training(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


def test_forward_algorithm_sums_over_all_segmentations():
    expected = [
        math.log(sum(weight for _, weight in weighted_segmentations(word)))
        for word in WORDS
    ]
    assert SubwordModel.of_pieces(PIECE_WEIGHTS).log_likelihoods(
        pa.array(WORDS)
    ) == pytest.approx(expected)


def test_expected_counts_weight_segmentations_by_posterior():
    expected = Counter()
    for frequency, word in enumerate(WORDS, start=1):
        paths = weighted_segmentations(word)
        for path, weight in paths:
            for piece in path:
                expected[piece] += (
                    frequency * weight / sum(weight for _, weight in paths)
                )
    actual = SubwordModel.of_pieces(PIECE_WEIGHTS).expected_counts(
        pa.array(WORDS), np.arange(1, len(WORDS) + 1)
    )
    assert actual[actual > 0] == pytest.approx(
        [expected[piece] for piece in sorted(expected)]
    )


def test_long_word_does_not_underflow():
    (actual,) = SubwordModel.of_pieces(PIECE_WEIGHTS).log_likelihoods(
        pa.array(["x" * 50_000])
    )
    assert actual == pytest.approx(
        math.log(PROBABILITIES[b" "]) + 50_000 * math.log(PROBABILITIES[b"x"])
    )


@pytest.mark.parametrize(
    "common_words", [1 << 18, 3], ids=["all words broadcast", "most words shuffled"]
)
def test_edge_cases_and_column_name_collisions(spark, monkeypatch, common_words):
    monkeypatch.setattr(lm_scoring, "_COMMON_WORDS", common_words)
    rows = [*edge_case_rows(), (7, "KAto ÉA éA İ\xa0x\x1cy\x0b" + "z" * 99)]
    model = SubwordModel.of_pieces(PIECE_WEIGHTS)
    scores = score_documents(
        with_clashing_columns(documents(spark, rows)),
        model,
        col("doc_id") < 5,
        em_steps=0,
    )
    baseline_rows = expected_counts_and_base(
        rows, lambda doc_id: doc_id is not None and doc_id < 5
    )
    lattice_scores = [
        math.fsum(model.log_likelihoods(pa.array(tokens(text)))) / math.log(10)
        for _, text in rows
    ]
    assert_same_rows(
        scores, [(*row, score) for row, score in zip(baseline_rows, lattice_scores)]
    )


def test_empty_input_and_empty_training_set(spark):
    model = SubwordModel.of_pieces(PIECE_WEIGHTS)
    assert score_documents(documents(spark, []), model, lit(True)).isEmpty()
    scores = score_documents(documents(spark, [(1, "")]), model, lit(False))
    assert_same_rows(
        scores, [(1, False, 1, 0, 0, 0.0, math.log10(PROBABILITIES[END_OF_TEXT]))]
    )


def test_fitted_scores_match_reference_expectation_maximisation(spark):
    def score_segmentations(word):
        return [
            (path, math.prod(map(weights.get, path)))
            for path, _ in weighted_segmentations(word)
        ]

    rows, weights = [
        (1, "kato KAto éa"),
        (2, "katokato a"),
        (3, None),
        (9, "ato 東 kato"),
    ], PROBABILITIES
    for _ in range(2):
        piece_counts = Counter(
            {piece: 3 * weight for piece, weight in PROBABILITIES.items()}
        )
        for paths in (
            score_segmentations(word) for _, text in rows[:3] for word in tokens(text)
        ):
            for path, weight in paths:
                for piece in path:
                    piece_counts[piece] += weight / sum(weight for _, weight in paths)
        weights = {
            piece: count / piece_counts.total() for piece, count in piece_counts.items()
        }
    likelihoods = [
        [
            sum(weight for _, weight in score_segmentations(word))
            for word in tokens(text)
        ]
        for _, text in rows
    ]
    scores = score_documents(
        documents(spark, rows),
        SubwordModel.of_pieces(PIECE_WEIGHTS),
        col("doc_id") < 9,
        2,
        3,
    )
    assert values(scores, "score", by=["doc_id"]) == pytest.approx(
        [sum(map(math.log10, probs)) for probs in likelihoods]
    )


def test_fitting_improves_scores_for_held_out_prose_but_not_noise(spark):
    rows = [
        *((i, prose(80, i)) for i in range(40)),
        (40, prose(80, 40)),
        (41, prose(80, 40)[::-1]),
    ]
    model = SubwordModel.of_sentencepiece(
        get_tokenizer_path(queries.SUBWORD_VOCABULARY)
    )
    scored = (
        score_documents(documents(spark, rows), model, col("doc_id") < 40, em_steps)
        for em_steps in (0, 2)
    )
    before, after = (values(scores, "score", by=["doc_id"]) for scores in scored)
    assert after[40] > 0.7 * before[40]
    assert after[41] < 2 * after[40]


def test_sample_matches_reference_counts(spark, sample_folder, sample_documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    expected = expected_counts_and_base(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1
    )
    scores = queries.document_likelihoods(spark, sample_folder).collect()
    assert_same_rows(
        [row[:-1] for row in scores],
        [(doc_id, not is_training, *rest) for doc_id, is_training, *rest in expected],
    )
    assert all(-math.inf < row.score < 0 for row in scores)
