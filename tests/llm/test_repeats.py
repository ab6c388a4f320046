import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens.llm import queries, repeats
from ridelens.llm.substring_dedup import difference_cover, remove_repeated_words
from ridelens.llm.suffix_dedup import remove_repeated_bytes
from ridelens.llm.suffix_sort import BASES, Suffixes
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns


def brute_force_coverage(rows, tokenize, window):
    """Remove tokens covered by a window that also occurs in a document with a smaller ID.

    Yields (doc_id, token count, removed count, removed spans, remaining tokens) for each row.
    """
    rows = [(doc_id, tokenize(text or "")) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(
        (row for row in rows if row[0] is not None), reverse=True
    ):
        first_doc_ids.update(
            (tokens[start : start + window], doc_id)
            for start in range(len(tokens) - window + 1)
        )
    for doc_id, tokens in rows:
        mask = [False] * len(tokens)
        for start in range(len(tokens) - window + 1 if doc_id is not None else 0):
            if first_doc_ids[tokens[start : start + window]] < doc_id:
                mask[start : start + window] = [True] * window
        spans = tuple(match.span() for match in re.finditer(b"\x01+", bytes(mask)))
        yield doc_id, len(tokens), sum(mask), spans, [
            token for token, removed in zip(tokens, mask) if not removed
        ]


def expected_bytes(rows, window=50):
    return [
        (*row, bytes(kept))
        for *row, kept in brute_force_coverage(rows, str.encode, window)
    ]


def expected_words(rows, window=13):
    def split_words(text):
        return tuple(re.findall(r"[^\x20\x09-\x0D]+", text))

    return [
        (*row, " ".join(kept))
        for *row, kept in brute_force_coverage(rows, split_words, window)
    ]


def assert_repeats_removed(result_df, expected):
    actual = [
        (*row[:3], tuple(map(tuple, row.removed)), row.kept)
        for row in result_df.collect()
    ]
    assert Counter(row[:4] for row in actual) == Counter(row[:4] for row in expected)
    assert Counter(actual) == Counter(expected)


parametrize_operators = pytest.mark.parametrize(
    ("remove", "expected"),
    [(remove_repeated_bytes, expected_bytes), (remove_repeated_words, expected_words)],
)


@parametrize_operators
def test_handles_edge_case_rows_and_column_name_collisions(spark, remove, expected):
    assert_repeats_removed(
        remove(with_clashing_columns(documents(spark, edge_case_rows()))),
        expected(edge_case_rows()),
    )


@parametrize_operators
def test_handles_empty_input(spark, remove, expected):
    assert_repeats_removed(remove(documents(spark, [])), [])


@parametrize_operators
@pytest.mark.parametrize("window", [1, 6, 17])
def test_matches_brute_force_on_small_alphabet(spark, remove, expected, window):
    rng = random.Random(window)
    ids = rng.sample(range(-40, 400), 120)
    rows = [
        (doc_id, "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(150))))
        for doc_id in ids
    ]
    assert_repeats_removed(
        remove(documents(spark, rows), window), expected(rows, window)
    )


@parametrize_operators
def test_handles_frequent_anchors_and_small_batches(
    spark, monkeypatch, remove, expected
):
    for name, value in {
        "_FREQUENT": 5,
        "_ANCHORS_PER_PARCEL": 50,
        "_EXCERPTS_PER_BUCKET": 60,
        "_SLICE": 700,
    }.items():
        monkeypatch.setattr(repeats, name, value)
    boilerplate = prose(11, "boilerplate")
    bodies = [
        f"{prose(2, i % 7)} {boilerplate} {prose(2, -(i % 5))}" for i in range(240)
    ]
    rows = [
        (i, f"{prose(9, i)} {body} {prose(9, -i)}") for i, body in enumerate(bodies)
    ]
    rows += [(300, "x " * 900), (301, "x " * 700 + "y"), (299, "x " * 12)]
    assert_repeats_removed(remove(documents(spark, rows)), expected(rows))


def test_match_requires_full_window_within_one_document(spark):
    shared = prose(40, "edge").replace(" ", "")[:50]
    rows = [
        (1, f"<{shared}>"),
        (2, f"[{shared}]"),
        (3, f"({shared[:49]})"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    results = {
        row.doc_id: (row.n_removed, row.kept)
        for row in remove_repeated_bytes(documents(spark, rows)).collect()
    }
    assert results[2] == (50, b"[]")
    assert [results[doc_id][0] for doc_id in (1, 3, 4, 5)] == [0, 0, 0, 0]


@pytest.mark.parametrize("period", [1, 4, 7, 13])
def test_finds_repeated_13_grams_at_every_offset(spark, period):
    cases = [
        (offset_a, offset_b, prose(13, (offset_a, offset_b)))
        for offset_a in range(13)
        for offset_b in range(13)
    ]
    rows = [
        (2 * i, f"{prose(offset_a, i)} {shared} one")
        for i, (offset_a, _, shared) in enumerate(cases)
    ]
    rows += [
        (2 * i + 1, f"{'x ' * offset_b}{shared} two")
        for i, (_, offset_b, shared) in enumerate(cases)
    ]
    result_df = remove_repeated_words(documents(spark, rows), period=period)
    assert all(row.n_removed == 13 * (row.doc_id % 2) for row in result_df.collect())


def test_queries_match_brute_force_on_sample_data(
    spark, sample_folder, sample_documents
):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_documents]
    assert sorted(
        map(tuple, queries.repeated_bytes(spark, sample_folder).collect())
    ) == sorted(
        (*row, len(spans), hashlib.sha256(kept).hexdigest())
        for *row, spans, kept in expected_bytes(rows)
    )
    assert sorted(
        map(tuple, queries.repeated_words(spark, sample_folder).collect())
    ) == sorted(
        (*row, hashlib.sha256(kept.encode()).hexdigest())
        for *row, _, kept in expected_words(rows)
    )


@pytest.mark.parametrize("period", [*range(1, 22), 32, 50, 64, 101])
def test_difference_cover_is_complete_and_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 2 * period**0.5 + 2


def suffix_array(text: bytes, bases=BASES):
    starts = np.arange(len(text))
    return Suffixes(np.frombuffer(text, np.uint8), starts, len(text) - starts).sort(
        np.array([0, len(text)]), bases
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from(b"\x00\x01\xff"), min_size=1, max_size=90).map(bytes))
def test_builds_suffix_and_lcp_arrays(text):
    order, lcp = suffix_array(text)
    assert list(order) == sorted(range(len(text)), key=lambda start: text[start:])
    for previous, current, length in zip(order, order[1:], lcp[1:]):
        assert text[previous : previous + length] == text[current : current + length]
        assert (
            text[previous : previous + length + 1]
            != text[current : current + length + 1]
        )


def test_suffix_sort_retries_on_hash_collision():
    """With hash base 1, all anagrams collide."""
    text = b"abbabaabbaababbaabab"
    assert list(suffix_array(text, (1, *BASES))[0]) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    with pytest.raises(ArithmeticError):
        suffix_array(text, (1,))
