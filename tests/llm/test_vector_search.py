"""Test pivot-based nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ridelens.llm import queries
from ridelens.llm.annuli import NO_SCORE, Shard
from ridelens.llm.vector_search import IndexConfig, PivotIndex, quantise
from ridelens.queries.definitions import build_query_sql
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.llm.corpora import documents, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_LAYOUT = IndexConfig(pivots=24, annulus_rows=16, block_components=1024)


def generate_clustered_vectors(count: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 500, (12, 8))[rng.integers(12, size=count)]
    return list(
        enumerate((centres + rng.normal(0, 30, (count, 8))).astype(int).tolist())
    )


def brute_force_knn(rows, query_rows, k, skip_own_id=True) -> list[tuple]:
    def filter_valid(records):
        return [
            (id_, tuple(vector))
            for id_, vector in records
            if None not in (id_, vector, *(vector or []))
        ]

    neighbours = []
    for query_id, query in set(filter_valid(query_rows)):
        candidates = [
            (id_, vector)
            for id_, vector in filter_valid(rows)
            if id_ != query_id or not skip_own_id
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
        )
        neighbours += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        ]
    return neighbours


def assert_exact_knn(
    spark, rows, query_rows, k=10, layout=SMALL_LAYOUT, skip_own_id=True
) -> PivotIndex:
    vectors_df, query_df = (
        with_clashing_columns(documents(spark, data, VECTOR_SCHEMA))
        for data in (rows, query_rows)
    )
    index = PivotIndex.build(vectors_df, layout)
    assert_same_rows(
        index.search(query_df, k, skip_own_id),
        brute_force_knn(rows, query_rows, k, skip_own_id),
    )
    return index


def test_nearest_vectors_matches_reference_sql_on_sample_data(spark, sample_folder):
    sql = build_query_sql("nearest_vectors", queries.SQL_FOLDER)
    assert_matches_sql(
        queries.nearest_vectors(spark, str(sample_folder)), connect(sample_folder), sql
    )


def test_search_is_exact_and_prunes_candidates_on_clustered_data(spark):
    rows = generate_clustered_vectors(2000, seed=1)
    index = assert_exact_knn(spark, rows, rows[::7])
    ids, vectors = map(np.array, zip(*rows[::7]))
    full_shard = Shard(index.annuli.toArrow(), index.pivots.value, index.component)
    assert (
        full_shard.search(vectors, ids, np.full(len(ids), NO_SCORE), 10).compared.mean()
        < len(rows) / 5
    )


def test_duplicate_vectors_spread_across_shards_and_ties_break_by_smaller_id(spark):
    rng = np.random.default_rng(2)
    rows = [
        (id_, [2, 2, 1] if id_ % 3 == 0 else rng.integers(-2, 3, 3).tolist())
        for id_ in range(-1000, 2000)
    ]
    index = assert_exact_knn(spark, rows, rows[::50])
    shard_sizes_df = index.annuli.groupBy("shard").agg(
        F.sum(length("ids") / 8).alias("rows")
    )
    assert tuple(shard_sizes_df.agg(F.sum("rows"), F.max("rows") < 600).first()) == (
        len(rows),
        True,
    )


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_handles_edge_case_rows(spark, skip_own_id):
    rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [5, -1]),
        (4, [5, -1]),
        (4, [-7, 2]),
        (None, [9, 9]),
        (5, [1, None]),
    ]
    rows += [(6, [3]), (-(2**63), [-128, 127, 4]), (2**63 - 1, [128, 1, 1])]
    assert_exact_knn(
        spark, rows, [*rows, (77, [1, 1, 1, 1000])], skip_own_id=skip_own_id
    )


@pytest.mark.parametrize("size", [2**28, 2**31 - 50])
def test_scores_are_exact_beyond_float_precision(spark, size):
    rows = [(id_, [size + id_ % 7, size - id_ % 5]) for id_ in range(40)]
    assert_exact_knn(spark, rows, rows[:5], k=3)


def test_handles_empty_and_single_row_inputs(spark):
    for rows, query_rows in [
        ([], [(0, [1])]),
        ([(0, [1])], []),
        ([(0, [1])], [(0, [1])]),
    ]:
        assert_exact_knn(spark, rows, query_rows, layout=IndexConfig())


def test_saved_index_can_be_loaded_and_extended_with_new_clusters(spark, tmp_path):
    initial_rows = generate_clustered_vectors(600, seed=3)
    new_rows = [
        (id_ + 500, vector) for id_, vector in generate_clustered_vectors(400, seed=4)
    ]
    PivotIndex.build(documents(spark, initial_rows, VECTOR_SCHEMA), SMALL_LAYOUT).save(
        tmp_path / "index"
    )
    loaded = PivotIndex.load(spark, tmp_path / "index")
    extended = loaded.extended(documents(spark, [*new_rows, (7, None)], VECTOR_SCHEMA))
    rows = initial_rows + new_rows
    assert loaded.layout == SMALL_LAYOUT and set(loaded.annuli.inputFiles()) < set(
        extended.annuli.inputFiles()
    )
    assert_same_rows(
        extended.search(documents(spark, rows[::9], VECTOR_SCHEMA)),
        brute_force_knn(rows, rows[::9], 10),
    )


def test_empty_index_rejects_incompatible_vectors(spark, tmp_path):
    index = PivotIndex.build(documents(spark, [], VECTOR_SCHEMA))
    for vector in ([1, 1], [128]):
        with pytest.raises(ValueError, match="no room"):
            index.extended(documents(spark, [(1, vector)], VECTOR_SCHEMA))
    assert index.extended(
        documents(spark, [(1, [127])], VECTOR_SCHEMA)
    ).directory.value["shard"].to_pylist() == [0]
    with pytest.raises(FileNotFoundError):
        PivotIndex.load(spark, tmp_path)


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [
        [0.5, -1e-9, 0.9999],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [0.0, -math.inf],
    ]
    df = documents(spark, enumerate(embeddings), "vec_id long, embedding array<float>")
    assert [row[0] for row in df.select(quantise("embedding")).collect()] == [
        [512, -1, 1023],
        [],
        *[None] * 5,
    ]
