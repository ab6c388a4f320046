import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from ridelens.llm import fingerprints
from tests.builders import values
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns

VERSION_SCHEMA = "doc_id long, old string, new string"
SPARK_SEED = 42


def hash_lines(text):
    distinct_lines = {line.strip() for line in (text or "").splitlines()} - {""}
    return {xxhash.xxh64_intdigest(line, SPARK_SEED) >> 1 for line in distinct_lines}


def lines(paragraph_ids):
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(6)
    pairs = [
        [lines(rng.sample(range(60), rng.randrange(50))) for _ in "ab"]
        for _ in range(150)
    ]
    pairs += [
        (lines(range(20_000)), lines(range(1, 20_002))),
        (lines(range(3000)), lines(range(2000, 5000))),
        ("a\n\n a \r\nb", "b\na"),
        ("a\nb", None),
        (None, " \n"),
    ]
    versions = with_clashing_columns(
        documents(spark, [(i, *pair) for i, pair in enumerate(pairs)], VERSION_SCHEMA)
    )
    return (
        fingerprints.compare_versions(versions, "old", "new")
        .orderBy("doc_id")
        .collect()
    )


def test_peeling_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = hash_lines(row.old)
        new = hash_lines(row.new)
        assert (row.only_first, row.only_second) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1.0)


def test_width_scales_with_diff_size_not_document_length(compared):
    small_edit, large_edit = compared[150:152]
    assert small_edit.width == fingerprints.DEFAULT_WIDTH
    assert 4000 / 3 < large_edit.width <= 4096


def test_recovers_small_diff_from_stored_fingerprints(spark):
    texts = [lines(range(500)), lines([*range(2, 500), "new"]), lines(range(250, 750))]
    stored = values(
        fingerprints.with_fingerprints(documents(spark, enumerate(texts))),
        "fingerprint",
        by=["doc_id"],
    )
    pairs_df = documents(
        spark,
        [(i, stored[0], fingerprint) for i, fingerprint in enumerate(stored)],
        VERSION_SCHEMA,
    )
    diffs_df = pairs_df.withColumn(
        "found", fingerprints.subtract_fingerprints(col("old"), col("new"))
    )
    empty_diff, small_diff, large_diff = values(diffs_df, "found", by=["doc_id"])
    assert (empty_diff.is_complete, empty_diff.only_first, empty_diff.only_second) == (
        True,
        [],
        [],
    )
    assert (small_diff.is_complete, set(small_diff.only_first)) == (
        True,
        hash_lines(lines([0, 1])),
    )
    assert set(small_diff.only_second) == hash_lines(lines(["new"]))
    assert not large_diff.is_complete


def test_splits_long_line_at_sentence_boundaries(spark):
    sentences = [f"{prose(50, seed)}." for seed in range(4)]
    (digests,) = (
        documents(spark, [(1, " ".join(sentences))])
        .select(fingerprints.paragraph_digests("text"))
        .first()
    )
    assert set(digests) == hash_lines("\n".join(sentences))


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = fingerprints.with_fingerprints(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(edge_case_rows())
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )


def test_handles_empty_input_without_shuffle_or_python_udfs(spark):
    result = fingerprints.compare_versions(
        spark.range(0).selectExpr("string(id) AS old", "'' AS new"), "old", "new"
    )
    assert result.isEmpty()
    assert not re.search(
        "Exchange|Python|Pandas|Arrow",
        result._jdf.queryExecution().executedPlan().toString(),
    )
