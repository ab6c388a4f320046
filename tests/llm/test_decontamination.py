"""Tests for benchmark decontamination. The benchmark questions in this module are synthetic."""

import itertools
import random
import re
from collections import defaultdict
from unittest import mock

import pyarrow.parquet as pq
import pytest

from ridelens.llm import decontamination, queries
from ridelens.llm.decontamination import (
    summarize_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{a} walks {x} {unit} to the market and meets {b} there. Then {a} walks {y} {unit} further along the river. "
    "How many {unit} did {a} walk before {b} went home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    a="Mara", b="Tobin", x=3, y="4.5", unit="miles"
)
SHORT_QUESTION = "Which gas do green plants give off?"
NUMBERS = "3 1 4 1 5 9 2 6 5 3 5 8 9 7 9"
CHINESE_QUESTION = "小明有三个苹果，他又买了五个苹果，现在一共有几个苹果？"
PENS_TEMPLATE = "A shop sells {} red pens in one box and {} blue folders in another, so how many things are sold?"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMBERS),
    (4, "too short"),
    (5, None),
    (6, ""),
    (1, ORIGINAL_QUESTION),
]
BENCHMARK += [(7, CHINESE_QUESTION), (8, PENS_TEMPLATE.format(2, 2))]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, (1, False)),
    "upper case": (ORIGINAL_QUESTION.upper(), (1, False)),
    "lower case without punctuation": (
        re.sub(r"[.?](?!\d)", " |", ORIGINAL_QUESTION.lower()),
        (1, False),
    ),
    "title case": (ORIGINAL_QUESTION.title(), (1, False)),
    "other values": (
        QUESTION_TEMPLATE.format(a="Ines", b="Ödön", x="twelve", y="1,250", unit="km"),
        (1, True),
    ),
    "swapped names": (
        QUESTION_TEMPLATE.format(a="Tobin", b="Mara", x=3, y="4.5", unit="miles"),
        (1, True),
    ),
    "longer names": (
        QUESTION_TEMPLATE.format(
            a="Mary Ann", b="Jean-Luc", x=3, y="4.5", unit="miles"
        ),
        (1, True),
    ),
    "a name after a capital": (
        "Exercise " + QUESTION_TEMPLATE.format(a="Ines", b="Jo", x=1, y=2, unit="km"),
        (1, True),
    ),
    "equal numbers made different": (PENS_TEMPLATE.format(4, 7), (8, True)),
    "a script without spaces": (f"题目{CHINESE_QUESTION}答案", (7, False)),
    "one name for two people": (
        QUESTION_TEMPLATE.format(a="Ines", b="Ines", x=8, y=9, unit="km"),
        None,
    ),
    "two names for one person": (
        QUESTION_TEMPLATE.replace("{a}", "Kai", 1).format(
            a="Ines", b="Jo", x=8, y=9, unit="km"
        ),
        None,
    ),
    "a name for a number": (
        QUESTION_TEMPLATE.format(a="Ines", b=7, x="Kai", y="Jo", unit="steps"),
        None,
    ),
    "thirteen words": (" ".join(ORIGINAL_QUESTION.split()[2:15]), (1, False)),
    "twelve words": (" ".join(ORIGINAL_QUESTION.split()[2:14]), None),
    "repeated": (" ".join([ORIGINAL_QUESTION] * 50), (1, False)),
    "a whole short item": (SHORT_QUESTION, (2, False)),
    "part of a short item": (SHORT_QUESTION[6:], None),
    "the same numbers": (NUMBERS, (3, False)),
    "other numbers": (NUMBERS.translate(str.maketrans("123456789", "234567891")), None),
    "an item that proves nothing": ("too short", None),
    "nothing": ("", None),
}


@pytest.fixture(scope="module")
def found(spark):
    rows = [
        (i, f"{prose(30, i)} {text} {prose(30, -i)}")
        for i, (text, _) in enumerate(CASES.values())
    ]
    return find_leaks(
        documents(spark, rows), documents(spark, BENCHMARK, ITEM_SCHEMA)
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_leaks(found, case):
    doc_id, (_, expected) = list(CASES).index(case), CASES[case]
    leaks = [
        (row.item_id, row.reparameterised) for row in found if row.doc_id == doc_id
    ]
    assert leaks == ([expected] if expected else [])


def test_reports_matched_words_and_item_share(found):
    overlap_by_case = {
        list(CASES)[row.doc_id]: (row.matched_words, row.item_share) for row in found
    }
    num_words = len(ORIGINAL_QUESTION.split())
    assert (
        overlap_by_case["other values"]
        == overlap_by_case["repeated"]
        == (num_words, 1.0)
    )
    assert overlap_by_case["thirteen words"] == (13, 13 / num_words)


def test_very_short_item_matches_only_whole_document(spark, caplog):
    docs = documents(spark, [(1, "Too Short!"), (2, "far too short"), (3, "too long")])
    assert_same_rows(
        find_leaks(docs, documents(spark, BENCHMARK, ITEM_SCHEMA)).select(
            "doc_id", "item_id"
        ),
        [(1, 4)],
    )
    assert "1 items have under 5 words" in caplog.text


SLOT_VALUES = {
    "name": ["Mara", "Tobin", "Mary Ann", "Jo"],
    "number": ["3", "4.5", "twelve"],
    "unit": ["km", "miles"],
}
SLOT_KIND_BY_VALUE = {
    value: kind for kind, choices in SLOT_VALUES.items() for value in choices
}


def reference_match(
    item: list[str], doc: list[str], kinds: dict[str, str]
) -> tuple[float, bool, int] | None:
    """Compare all window pairs and return (item share, is verbatim, matched word count), or None if nothing leaked."""
    width = min(len(item), 8)
    windows_by_offset = defaultdict(list)
    for item_start, doc_start in itertools.product(
        range(len(item) - width + 1), range(len(doc) - width + 1)
    ):
        pairs = list(zip(item[item_start : item_start + width], doc[doc_start:]))
        has_enough_literals = 4 * sum(word in kinds for word, _ in pairs) < 3 * width
        if all(
            a == b or has_enough_literals and kinds.get(a, a) == kinds.get(b, b)
            for a, b in pairs
        ):
            windows_by_offset[doc_start - item_start].append(
                (set(range(item_start, item_start + width)), pairs)
            )
    template_positions = set()
    verbatim_positions = set()
    for windows in windows_by_offset.values():
        slots = {
            (a, b)
            for _, pairs in windows
            for a, b in pairs
            if kinds.get(a) in ("name", "unit")
        }
        new_names = [b for a, b in slots if kinds[a] == "name"]
        verbatim_positions.update(
            *(
                positions
                for positions, pairs in windows
                if all(a == b for a, b in pairs)
            )
        )
        if len(dict(slots)) == len(slots) and len(set(new_names)) == len(new_names):
            template_positions.update(*(positions for positions, _ in windows))
    overlap = len(template_positions | verbatim_positions)
    return (
        (overlap / len(item), overlap == len(verbatim_positions), overlap)
        if overlap >= min(len(item), 13)
        else None
    )


def test_random_rewrites_match_reference_implementation(spark):
    def random_phrase(length: int) -> list[str]:
        return rng.choices(
            [*SLOT_KIND_BY_VALUE, *"xa xb xc xd xe xf".split() * 3], k=length
        )

    def rewrite_item(item: list[str]) -> list[str]:
        replacements = {
            old: new
            for choices in SLOT_VALUES.values()
            for old, new in zip(choices, rng.sample(choices, 2))
        }
        words = (
            [replacements.get(word, word) for word in item]
            if rng.random() < 0.7
            else list(item)
        )
        words[rng.randrange(len(words))] = random_phrase(1)[0]
        return (
            random_phrase(3)
            + words[rng.choice([0, 0, 5]) :]
            + rng.choice([*prefixes, *items])
        )

    rng = random.Random(4)
    prefixes = [random_phrase(length) for length in (8, 10, 12)]
    items = [
        rng.choice([*prefixes, []]) + random_phrase(rng.randint(5, 14))
        for _ in range(16)
    ]
    docs = [rewrite_item(item) for item in items for _ in range(8)]
    expected = []
    for (doc_id, doc), (item_id, item) in itertools.product(
        enumerate(docs), enumerate(items)
    ):
        matches = reference_match(item, doc, SLOT_KIND_BY_VALUE), reference_match(
            " ".join(item).split(), " ".join(doc).split(), {}
        )
        if any(matches):
            item_share, is_verbatim, matched_words = max(filter(None, matches))
            expected.append(
                (doc_id, item_id, matched_words, item_share, not is_verbatim)
            )
    texts, questions = (enumerate(map(", ".join, table)) for table in (docs, items))
    assert_same_rows(
        find_leaks(
            documents(spark, texts), documents(spark, questions, ITEM_SCHEMA)
        ).drop("variant"),
        expected,
    )
    assert 10 < sum(row[-1] for row in expected) < len(expected) - 10


def test_common_phrase_does_not_cause_join_explosion(spark):
    def build_table(ids_df, id_column):
        suffix_sql = "translate(concat_ws(' ', id, id + 1, id + 2, id + 3, id + 4, id + 5), '0123456789', 'qxzvwjbcfp')"
        return ids_df.selectExpr(
            f"id AS {id_column}",
            f"'which of the following statements is the most ' || {suffix_sql} AS text",
        )

    def join_and_count(*tables):
        joined_df = original_join(*tables)
        row_counts.append(joined_df.count())
        return joined_df

    original_join = decontamination._shared_windows
    row_counts = []
    with mock.patch.object(decontamination, "_shared_windows", join_and_count):
        leaks = find_leaks(
            build_table(spark.range(2998, 23_000), "doc_id"),
            build_table(spark.range(3000), "item_id"),
        )
    assert_same_rows(
        leaks.select("doc_id", "item_id", "item_share"),
        [(2998, 2998, 1.0), (2999, 2999, 1.0)],
    )
    assert row_counts == [2 * 2 * 7]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [*edge_case_rows(), (9, f"{prose(100_000, 9)} {ORIGINAL_QUESTION}")]
    docs = with_clashing_columns(documents(spark, rows))
    benchmark = with_clashing_columns(
        documents(
            spark, [(None, prose(60, "passage")), (1, ORIGINAL_QUESTION)], ITEM_SCHEMA
        )
    )
    leaks = find_leaks(docs, benchmark)
    summary = sorted(
        (str(row.doc_id), row.contaminated, row.n_items)
        for row in summarize_contamination(docs, leaks).collect()
    )
    expected_flags = [
        prose(60, "passage") in (text or "") or doc_id == 9 for doc_id, text in rows
    ]
    assert summary == sorted(
        (str(doc_id), leaked, int(leaked))
        for (doc_id, _), leaked in zip(rows, expected_flags)
    )
    clean_df = drop_contaminated(docs, leaks)
    assert clean_df.columns == docs.columns
    assert {row[:2] for row in clean_df.collect()} == {
        row for row, leaked in zip(rows, expected_flags) if not leaked
    }


def test_empty_input_has_no_leaks(spark):
    assert find_leaks(
        documents(spark, []), documents(spark, BENCHMARK, ITEM_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        documents(spark, [(1, ORIGINAL_QUESTION)]), documents(spark, [], ITEM_SCHEMA)
    ).isEmpty()


def test_sample_matches_substring_search_without_python_udfs_or_cross_joins(
    spark, sample_folder, sample_documents
):
    items = [
        text.upper()
        for text in pq.read_table(sample_folder / "benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    result = queries.benchmark_leaks(spark, sample_folder)
    assert {row.doc_id: row.n_items for row in result.collect()} == {
        doc["doc_id"]: sum(item in doc["text"].upper() for item in items)
        for doc in sample_documents
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        result._jdf.queryExecution().toString(),
    )
