"""Test fill-in-the-middle against a reference implementation, and the learned index against exact offsets."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ridelens.llm import queries
from ridelens.llm.arrays import Ragged, concat_ranges
from ridelens.llm.infilling import (
    InfillingConfig,
    build_boundary_index,
    fill_in_middle,
    restore_text,
    token_boundaries,
)
from ridelens.llm.rank_index import RankIndex
from ridelens.queries.definitions import build_query_sql
from ridelens.scratch import materialize
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns

TOKEN_PATTERN = "[A-Za-z]+|[^A-Za-z]"
RESULT_COLUMNS = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
EDGE_CASE_TEXTS = [
    "a",
    "😀",
    "has <P> inside",
    "<M>",
    "<<S<P<M>",
    "<P<S<M P>S>M>",
    "@AZ[`az{",
    "é é\x00\n",
    "x" * 70_000,
]


def reference_infill(doc_id, text, config=InfillingConfig()) -> tuple:
    text = text or ""
    tokens = re.findall(TOKEN_PATTERN, text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.rate
    ):
        return doc_id, len(tokens), "plain", None, None, text
    start, end = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    parts = dict(
        zip("psm", map("".join, (tokens[:start], tokens[end:], tokens[start:end])))
    )
    form = "spm" if draws[3] % 100 < config.spm_rate else "psm"
    output = "".join(config.sentinels["psm".index(part)] + parts[part] for part in form)
    return doc_id, len(tokens), form, len(parts["p"]), len(parts["m"]), output


def test_sample_matches_reference_sql(spark, sample_folder):
    sql = build_query_sql("infilling_examples", queries.SQL_FOLDER)
    assert_matches_sql(
        queries.infilling_examples(spark, str(sample_folder)),
        connect(sample_folder),
        sql,
    )


@pytest.mark.parametrize(
    "infilling",
    [InfillingConfig(), InfillingConfig(7, 100, 50, ("[pre]", "[suffix]", "█"))],
)
def test_edge_cases_match_reference_and_round_trip(spark, infilling):
    rows = [*edge_case_rows(), *enumerate(EDGE_CASE_TEXTS * 12, 10)]
    examples = fill_in_middle(with_clashing_columns(documents(spark, rows)), infilling)
    actual = examples.select(
        *RESULT_COLUMNS, restore_text(col("output"), col("form"), infilling)
    )
    assert_same_rows(
        actual, [(*reference_infill(*row, infilling), row[1] or "") for row in rows]
    )


def test_materialized_index_is_reusable_across_epochs(spark):
    rows = [
        *edge_case_rows(),
        *((doc_id, prose(300, doc_id)) for doc_id in range(10, 40)),
    ]
    indexed = materialize(
        documents(spark, rows).withColumn(
            "boundaries", build_boundary_index(max_error=3)
        )
    )
    for epoch_config in map(InfillingConfig, (2, 3)):
        examples = fill_in_middle(indexed, epoch_config, index="boundaries")
        assert_same_rows(
            examples.select(RESULT_COLUMNS),
            [reference_infill(*row, epoch_config) for row in rows],
        )


def test_empty_input(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "sentinels",
    [("<a>", "<a>", "<b>"), ("aa", "b", "c"), ("<p|", "|s>", "m"), ("", "s", "m")],
)
def test_rejects_ambiguous_sentinels(sentinels):
    pytest.raises(ValueError, InfillingConfig, sentinels=sentinels)


@given(st.lists(st.none() | st.text("aZ @[`{é東😀\x00\n"), min_size=1))
def test_token_boundaries_match_regex(texts):
    actual = token_boundaries(pa.array(texts, pa.string()))
    expected = [
        list(
            itertools.accumulate(
                map(len, re.findall(TOKEN_PATTERN, text or "")), initial=0
            )
        )
        for text in texts
    ]
    assert [
        row.tolist() for row in np.split(actual.values, actual.offsets[1:-1])
    ] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([1, 1, 2, 9, 300, 10**6])), min_size=1),
    st.sampled_from([0, 1, 31, 127]),
)
def test_prediction_error_is_bounded_and_lookups_are_exact(gaps, max_error):
    rows = [np.cumsum([0, *row]) for row in gaps]
    offsets = Ragged.of_lengths(np.concatenate(rows), np.array(list(map(len, rows))))
    index = RankIndex.of_arrow(RankIndex.fit(offsets, max_error).to_arrow())
    all_positions = offsets.rows(), concat_ranges(0, offsets.lengths)
    assert np.abs(index.predict(*all_positions) - offsets.values).max() <= max_error
    assert (index.lookup(*all_positions) == offsets.values).all()


def test_index_uses_few_segments_for_prose_and_one_for_uniform_tokens():
    index = RankIndex.fit(
        token_boundaries(pa.array([prose(20_000, "long"), "ab " * 20_000])),
        max_error=31,
    )
    assert index.knots.lengths[0] < index.sizes[0] / 100
    assert index.knots.lengths[1] == 2
