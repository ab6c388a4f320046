"""Test the filter audit against its SQL definition and a brute-force evaluation of every filter order."""

import itertools
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, size

from ridelens.llm import filter_audit, queries
from ridelens.queries.definitions import build_query_sql
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(doc_id, text, rows) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same_text_ids = [
        id_
        for id_, other_text, _ in rows
        if (other_text or "") == text and id_ is not None
    ]
    failure_flags = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        bool(set(text) & set("#$%&*|")),
        doc_id is not None and min(same_text_ids) < doc_id,
    )
    return set(itertools.compress("ABCDE", failure_flags))


def brute_force_audit(rows, labels) -> list[tuple]:
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    report, shapley = [], Counter()
    for partition in {lang or "" for _, _, lang in rows}:
        docs = [
            (id_, failed_filters(id_, text or "", rows))
            for id_, text, lang in rows
            if (lang or "") == partition
        ]
        for order in map("".join, itertools.permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [id_ for id_, failures in remaining if filter_id in failures]
                remaining = [
                    (id_, failures)
                    for id_, failures in remaining
                    if filter_id not in failures
                ]
                redundant = sum(filter_id in failures for _, failures in docs) - len(
                    removed
                )
                unique = sum(failures == {filter_id} for _, failures in docs)
                label_counts = (
                    sum(id_ in labelled_ids for id_ in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                report.append(
                    (
                        partition,
                        order,
                        step,
                        len(remaining),
                        len(removed),
                        redundant,
                        unique,
                        *label_counts,
                    )
                )
                shapley[partition, filter_id] += len(removed)
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in report]


def run_audit(spark, rows, labels=()):
    docs_df = documents(spark, rows, DOCUMENTS)
    labels_df = documents(spark, labels, LABELS)
    return filter_audit.audit_filters(
        *map(with_clashing_columns, (docs_df, labels_df)),
        filter_audit.quality_filters(),
    )


def test_sample_matches_sql_definition(spark, sample_folder):
    sql = build_query_sql("filter_interactions", queries.SQL_FOLDER)
    assert_matches_sql(
        queries.filter_interactions(spark, str(sample_folder)),
        connect(sample_folder),
        sql,
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    distinct_words = [f"w{i}" for i in range(200)]
    boundary_texts = [
        " ".join(distinct_words),
        "\x0b".join(distinct_words[:199]),
        " ".join(distinct_words),
        " ".join(distinct_words[:100] * 2),
        " ".join([*distinct_words[:100] * 2, "w0"]),
        "ABC" + "😀" * 97,
        "ABC" + "É" * 96,
        *(f"{prose(250, symbol)} {symbol}" for symbol in "#$%&*|+"),
    ]
    texts = [*edge_case_rows(), *enumerate(boundary_texts * 2, 10)]
    rows = [
        (*row, lang)
        for row, lang in zip(texts, itertools.cycle(["en", None, "", "de", "de"]))
    ]
    labels = [(4, 1, 0), (4, 0, 1), (1, None, 1), (None, 1, 1), (999, 1, 1)]
    labels += [(id_, 1, id_ % 2) for id_ in range(9, 30)]
    assert_same_rows(run_audit(spark, rows, labels), brute_force_audit(rows, labels))


def test_keeps_first_document_in_large_duplicate_group(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'copy', string(id)) AS text", "'en' AS lang"
    )
    duplicates_df = filter_audit.evaluate_filters(skewed_df, []).filter("failed = 1")
    assert tuple(duplicates_df.agg(F.sum("rows"), F.min("doc_id")).first()) == (
        9_999,
        4,
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    rows = [(1, "one", "en"), (2, "two", "en"), (3, "two", "en"), (4, "six", "en")]
    with mock.patch.object(F, "xxhash64", lambda column: length(column).cast("long")):
        assert_same_rows(run_audit(spark, rows), brute_force_audit(rows, []))


def test_supports_custom_filters_and_partition_column(spark):
    docs = documents(
        spark,
        [(1, "a b", 7), (2, "a b", 7), (3, "c", 7)],
        "doc_id long, text string, crawl int",
    )
    filters = {"s": size("words") > 1}
    report = filter_audit.audit_filters(
        docs, documents(spark, [], LABELS), filters, copy_filter="d", part="crawl"
    )
    expected = [
        ("7", "sd", 1, 2, 3),
        ("7", "sd", 2, 0, 1),
        ("7", "ds", 1, 1, 1),
        ("7", "ds", 2, 1, 3),
    ]
    assert_same_rows(
        report.select("part", "filter_order", "step", "removed", "shapley"), expected
    )


def test_empty_input_returns_empty_report(spark):
    assert run_audit(spark, []).isEmpty()


@pytest.mark.parametrize("letters", [["E"], ["AB"], list("ABCDFGH")])
def test_rejects_invalid_or_too_many_filter_letters(spark, letters):
    with pytest.raises(ValueError, match="letter"):
        filter_audit.audit_filters(
            spark.range(0), spark.range(0), dict.fromkeys(letters, lit(True))
        )
