import itertools
import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm import jaccard_join, queries
from ridelens.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from ridelens.llm.minhash import SimilarityConfig, prune_candidate_pairs
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns


def shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def links(shingle_sets):
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in itertools.combinations(postings, 2)
    )
    similarities = {
        (a, b): count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
        for (a, b), count in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def expected_classes(rows):
    ids, texts = zip(
        *sorted({(doc_id, text or "") for doc_id, text in rows if doc_id is not None})
    )
    pairs = links([shingles(text) for text in texts])
    clusters = list(range(len(ids)))
    while unmerged_pairs := [
        pair for pair in pairs if clusters[pair[0]] != clusters[pair[1]]
    ]:
        for a, b in unmerged_pairs:
            clusters[a] = clusters[b] = min(clusters[a], clusters[b])
    link_counts = Counter(itertools.chain(*pairs))
    return [(doc_id, ids[clusters[i]], link_counts[i]) for i, doc_id in enumerate(ids)]


@pytest.fixture(scope="module")
def family():
    """Build chains of near-duplicates, many close to the threshold, plus many exact duplicates of one text."""
    rng = random.Random(8)
    texts = [prose(120, "first"), prose(60, "second")]
    while len(texts) < 200:
        words = rng.choice(texts).split()
        words[rng.randrange(len(words))] = prose(rng.randint(0, 2), len(texts))
        texts.append(" ".join(words))
    texts += (
        [texts[7]] * 100
        + [texts[9].upper().replace(" ", "\n")]
        + [prose(40, i) for i in range(20)]
    )
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("block_nodes", [256, 7])
def test_clusters_and_link_counts_match_brute_force(
    spark, monkeypatch, setting, family, block_nodes
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_NODES", block_nodes)
    monkeypatch.setattr(jaccard_join, "_LOOSE_BLOCKS", 1)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 10 * block_nodes)
    assert_same_rows(
        cluster_near_duplicates(documents(spark, family)), expected_classes(family)
    )


def test_deduplication_keeps_lowest_id_per_cluster_with_oversized_buckets(
    spark, monkeypatch, family
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_NODES", 7)
    expected_ids = {(class_id,) for _, class_id, _ in expected_classes(family)}
    assert_same_rows(
        drop_near_duplicates(documents(spark, family)).select("doc_id"),
        sorted(expected_ids),
    )


def test_counts_links_in_large_cluster_without_all_pairs_comparison(spark):
    """Two outliers link to every near-duplicate, but are too far from the cluster centre and from each other."""
    words = [f"w{i}" for i in range(104)]
    n_duplicates = 30_000
    duplicates = spark.range(n_duplicates).selectExpr(
        "id AS doc_id", f"concat('{' '.join(words)} ', id) AS text"
    )
    outliers = documents(
        spark,
        [
            (n_duplicates, " ".join(words[:88])),
            (n_duplicates + 1, " ".join(words[16:])),
        ],
    )
    with mock.patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        clusters = (
            cluster_near_duplicates(duplicates.union(outliers))
            .groupBy("class_id", "n_links")
            .count()
        )
    assert_same_rows(
        clusters, [(0, n_duplicates + 1, n_duplicates), (0, n_duplicates, 2)]
    )
    assert (
        verify_spy.call_args.args[2].count()
        < 2 * SimilarityConfig().bands * n_duplicates
    )


def test_shared_template_does_not_inflate_candidate_pairs(spark, monkeypatch):
    """Pages share two thirds of their shingles. Every tenth has a near-duplicate, and one is just the template."""
    monkeypatch.setattr(jaccard_join, "_BLOCK_NODES", 16)
    template = " ".join(f"w{i}" for i in range(84))
    n_pages = 6000
    page_words_sql = (
        "array_join(transform(sequence(1, 21), at -> concat(id % 6000, '-', at)), ' ')"
    )
    docs = spark.range(2 * n_pages).filter(f"id < {n_pages} OR id % 10 = 0")
    docs = docs.selectExpr(
        "id AS doc_id", f"concat_ws(' ', '{template}', {page_words_sql}, id) AS text"
    )
    with mock.patch.object(
        jaccard_join, "_verified", wraps=jaccard_join._verified
    ) as verify_spy:
        clusters = cluster_near_duplicates(
            docs.union(documents(spark, [(-1, template)]))
        )
    ids = [*range(n_pages), *range(n_pages, 2 * n_pages, 10)]
    assert_same_rows(
        clusters,
        [
            (-1, -1, 0),
            *((doc_id, doc_id % n_pages, int(doc_id % 10 == 0)) for doc_id in ids),
        ],
    )
    assert (
        verify_spy.call_args.args[2].count()
        <= SimilarityConfig().bands * 2 * n_pages / 10
    )


def test_each_pair_of_distinct_texts_is_listed_once(spark, family):
    min_id_by_shingles = {
        shingles(text): doc_id for doc_id, text in sorted(family, reverse=True)
    }
    ids = list(min_id_by_shingles.values())
    expected = [
        (*sorted((ids[a], ids[b])), similarity)
        for (a, b), similarity in links(list(min_id_by_shingles)).items()
    ]
    assert_same_rows(find_similar_pairs(documents(spark, family)), expected)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    assert_same_rows(find_similar_pairs(documents(spark, rows)), [(1, 2, 0.8)])


def test_edge_cases_and_column_name_collisions(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    assert_same_rows(cluster_near_duplicates(docs), expected_classes(edge_case_rows()))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == {
        None: 2,
        1: 1,
        4: 2,
        5: 1,
        6: 1,
        -(2**63): 1,
    }


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_folder, sample_documents):
    expected = expected_classes(
        (doc["doc_id"], doc["text"]) for doc in sample_documents
    )
    assert_same_rows(queries.similar_documents(spark, sample_folder), expected)


@pytest.mark.parametrize(
    ("agreements", "compared"), [(0, 1), (14, 32), (26, 32), (110, 160)]
)
def test_posterior_matches_numerical_integration(agreements, compared):
    grid = (np.arange(200_000) + 0.5) / 200_000
    density = grid**agreements * (1 - grid) ** (compared - agreements)
    integral = density[grid >= 0.8].sum() / density.sum()
    assert SimilarityConfig().chance(agreements, compared) == pytest.approx(
        integral, rel=1e-4
    )


@pytest.mark.parametrize(("shared", "survivors"), [(160, 300), (60, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    config, texts = SimilarityConfig(words=1), []
    for pair_id in range(300):
        words = [f"{pair_id}-{i}" for i in range(200)]
        texts += [" ".join(words), " ".join(words[:shared])]
    signatures = config.signatures(config.shingles(pa.array(texts)))
    agreements = (signatures[::2] == signatures[1::2]).sum(axis=1)
    jaccard = shared / 200
    assert agreements.mean() == pytest.approx(160 * jaccard, abs=1.5)
    assert agreements.var() == pytest.approx(160 * jaccard * (1 - jaccard), rel=0.3)
    assert (
        len(
            prune_candidate_pairs(
                signatures, np.arange(600).reshape(-1, 2), config.fewest_agreements()
            )
        )
        == survivors
    )
