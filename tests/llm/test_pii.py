"""Test PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm import crf, pii, queries
from ridelens.llm.pii_examples import LABELLED_SCHEMA, generate_labelled_examples
from ridelens.llm.pii_patterns import find_pattern_spans
from tests.builders import values
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+- (a\né٣",
    "b.c",
    "255",
    "256",
    "007",
    "1.2",
    "1.2.3.4",
    "4111",
    "1111",
    "111111111111",
    "+1 555",
]


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train(generate_labelled_examples(spark))


def redacted(spark, tagger, texts):
    return values(
        pii.find_personal_data(documents(spark, enumerate(texts)), tagger),
        "redacted",
        by=["doc_id"],
    )


@settings(deadline=None, max_examples=2000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_runs_take_linear_time():
    assert (
        find_pattern_spans(f"{'a' * 300_000} @ {'1' * 300_000}.5 {'0' * 5000}1.2.3.4")[
            0
        ][0]
        == "ip"
    )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    model = crf.Crf(np.arange(9), rng.normal(size=(9, 3)), rng.normal(size=(4, 3)))
    offsets = np.array([0, 1, 1, 7, 10, 15])
    features = rng.integers(0, 9, (15, 2))
    emissions = model.emissions(features)
    expected = []
    for start, end in itertools.pairwise(offsets):
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        scores = [
            emissions[np.arange(start, end), path].sum()
            + model.transitions[np.append(3, path)[:-1], path].sum()
            for path in paths
        ]
        expected += list(paths[np.argmax(scores)])
    assert list(model.decode(features, offsets)) == expected


def test_training_learns_transitions_with_uninformative_features():
    labels = np.tile([0, 1, 2], 20)
    offsets = np.arange(0, 61, 6)
    model = crf.fit(
        np.zeros((60, 1), int), offsets, labels, np.ones((4, 3), bool), feature_count=1
    )
    assert list(model.decode(np.zeros((9, 1), int), np.array([0, 9]))) == [0, 1, 2] * 3


def test_held_out_precision_and_recall(spark, tagger):
    examples = generate_labelled_examples(spark, count=1500, seed=1).collect()
    predictions = tagger.spans(pa.array([row.text for row in examples]))
    actual = {(i, *span) for i, spans in enumerate(predictions) for span in spans}
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.spans}
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_redacts_handwritten_examples(spark, tagger):
    cases = {
        "Please ask Dr. Élodie Marchand, who knows.": "Please ask Dr. [NAME], who knows.",
        "She moved to 48 Larkspur Road last spring.": "She moved to [ADDRESS] last spring.",
        "😀 call 415-555-0132 or +1 (415) 555-0199": "😀 call [TELEPHONE] or [PHONE]",
        "his number is 078-05-1120\nborn on 03/11/1984": "his number is [ID_NUMBER]\nborn on [BIRTH_DATE]",
        "export API_KEY=9f8e7d6c5b4a39281706f5e4d3c2b1a0": "export API_KEY=[SECRET]",
        "write to jo [at] example [dot] com today": "write to [SPELLED_EMAIL] today",
        "jo@example.org paid by 4111 1111 1111 1111 from 192.0.2.7": "[EMAIL] paid by [CARD] from [IP]",
        "I met John Smith, and Maria Garcia came too.": "I met [NAME], and [NAME] came too.",
        "My name is Zoltan Varga, born on 3 May 1981.": "My name is [NAME], born on [BIRTH_DATE].",
        "mail root@192.0.2.7 now": "mail [EMAIL] now",
    }
    assert redacted(spark, tagger, cases) == list(cases.values())


def test_text_without_pii_is_unchanged(spark, tagger):
    texts = [
        "The Quick Brown Fox Jumps Over The Lazy Dog And Runs Far Away",
        "Version 2.14.1 was released on 2024-05-17 and costs $19.99, about 12% more.",
        "The key is to call early, and the name is on the road sign.",
        "The bridge opened on 3 May 1981 and closed in March 2004.",
        "Order 4111111111111112 went to 300.1.2.3 at 10:45.",
        "See commit 9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c for details.",
    ]
    assert redacted(spark, tagger, texts) == texts


@pytest.mark.parametrize("stretch_bytes", [211, 997])
def test_spans_are_independent_of_chunk_boundaries(tagger, monkeypatch, stretch_bytes):
    line = " ".join(
        f"{prose(i % 3 + 1, i)} Dr. Walker Smithson, é 48 Larkspur Road,"
        for i in range(120)
    )
    texts = pa.array([line, None, f"{'x' * 3000} Mrs. Okafor"])
    expected = tagger.spans(texts)
    monkeypatch.setattr(pii, "_STRETCH_BYTES", stretch_bytes)
    assert tagger.spans(texts) == expected and list(map(len, expected)) == [240, 0, 1]


def test_edge_cases_and_column_name_collisions(spark, tagger):
    rows = [*edge_case_rows(), (9, f"{prose(160_000, 9)} Mrs. Okafor"), (10, "=!=,")]
    actual = pii.find_personal_data(
        with_clashing_columns(documents(spark, rows)), tagger
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        (row.spans, row.redacted) == ([], row.text) for row in actual if row.doc_id != 9
    )
    assert [row.redacted[-11:] for row in actual if row.doc_id == 9] == ["Mrs. [NAME]"]
    assert redacted(spark, tagger, [None]) == [None]
    assert redacted(spark, tagger, []) == []


def test_learns_new_entity_types_from_custom_training_data(spark):
    rows = [
        (f"seat {i}F-{i} {prose(3, i)}", [("seat", 5, 7 + 2 * len(str(i)))])
        for i in range(40)
    ]
    tagger = pii.train(
        documents(
            spark, [*rows, (None, None), ("clean 7", None), ("", [])], LABELLED_SCHEMA
        )
    )
    assert redacted(spark, tagger, ["take 88C-88 or 7"]) == ["take [SEAT] or 7"]
    assert redacted(
        spark, pii.train(documents(spark, [], LABELLED_SCHEMA)), ["Mr. Lee, a@b.c"]
    ) == ["Mr. Lee, [EMAIL]"]


def test_sample_yields_exactly_pattern_spans_and_secrets(
    spark, sample_folder, sample_documents
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_folder).collect()
    }
    for doc in sample_documents:
        row, spans = rows_by_id.pop(doc["doc_id"]), reference_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        secrets = [
            "secret:%d:%d" % match.span(1)
            for match in re.finditer(r'(?i)token = "(\w+)"', doc["text"])
        ]
        assert set(filter(None, row.spans.split(","))) == {*formatted_spans, *secrets}
    assert not rows_by_id
