"""Nearest-centroid language identification.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Spherical k-means fits several
centroids per language to cover multiple scripts or registers. The centroid with the highest cosine similarity gives
the prediction. A text is rejected if that similarity is much lower than for training texts of the same size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    shiftrightunsigned,
    xxhash64,
)

from ridelens.llm.arrays import Ragged, run_offsets, struct_array
from ridelens.llm.batches import text_udf
from ridelens.llm.corpus import (
    materialize_and_cleanup,
    text_or_empty,
    with_struct_fields,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_SPARSE_ENTRY_DTYPE = np.dtype([("feature", np.uint16), ("weight", np.float32)])
_CHUNK_BYTES = 1 << 18
_KMEANS_ITERATIONS = 6
# A cluster below this fraction of its language's examples is treated as mislabelled if closer to another language.
_OUTLIER_FRACTION = 0.15


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with one L2-normalized row in ``centroids`` per entry of ``languages``.

    ``usual_cosines`` holds the 10th percentile cosine similarity of training texts with ``sizes`` distinct n-grams.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    sizes: np.ndarray
    usual_cosines: np.ndarray

    def classify(self, texts: pa.Array, tolerance: float) -> pa.StructArray:
        vectors = _compute_tfidf_vectors(_term_frequencies(texts), self.idf)
        has_letters = vectors.lengths > 0
        cosines = np.vstack(
            [_cosine_similarities(vectors, self.centroids), np.zeros(len(texts))]
        )
        nearest = np.where(has_letters, cosines.argmax(axis=0), len(self.languages))
        score = cosines.max(axis=0).clip(0, 1)
        baseline_score = np.interp(
            np.sqrt(vectors.lengths), np.sqrt(self.sizes), self.usual_cosines
        )
        return struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(nearest),
            score=score,
            rejected=~has_letters | (score < tolerance * baseline_score),
        )


def train(
    labelled_docs: DataFrame, centroids_per_language: int = 4, max_examples: int = 4000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    At most ``max_examples`` full texts are sampled by hash, with an equal quota per language. Every language is
    included, so the number of languages must not exceed ``max_examples``. Duplicate texts count once. Only their
    n-gram vectors are collected to the driver.
    """
    examples = _sample_examples(labelled_docs, max_examples)
    if not len(examples):
        return LanguageModel(
            np.ones(_NUM_FEATURES, np.float32),
            np.empty((0, _NUM_FEATURES)),
            [],
            np.zeros(1),
            np.zeros(1),
        )
    term_frequencies = Ragged.of_records(
        examples["vector"].combine_chunks(), _SPARSE_ENTRY_DTYPE
    )
    doc_frequencies = np.bincount(
        term_frequencies.values["feature"], minlength=_NUM_FEATURES
    )
    idf = (1 + np.log((1 + len(term_frequencies)) / (1 + doc_frequencies))).astype(
        np.float32
    )
    vectors = _compute_tfidf_vectors(term_frequencies, idf)
    languages, centroids = _fit_centroids(
        vectors, examples["lang"].to_numpy(), centroids_per_language
    )
    thresholds = _fit_cosine_thresholds(
        vectors.lengths, _cosine_similarities(vectors, centroids).max(axis=0)
    )
    return LanguageModel(idf, centroids, languages, *thresholds)


def identify_language(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its cosine ``score`` from 0 to 1, and ``rejected``, based only on each row's full text.

    A text is rejected if its score is below ``tolerance`` times the baseline for its size; it is still assigned the
    nearest language, with ties broken alphabetically. Null texts and texts without letters get ``und``, score 0 and
    are rejected. A model trained without labels predicts ``und`` for every text and rejects only those two cases.
    All rows are kept, including duplicates. Existing columns with the output names are overwritten, and empty input
    produces empty output.
    """
    return_type = "struct<lang_pred: string, score: double, rejected: boolean>"
    classify_udf = text_udf(
        lambda texts: model.classify(texts, tolerance), return_type, _CHUNK_BYTES
    )
    return with_struct_fields(docs, classify_udf(text_or_empty()))


def _sample_examples(labelled_docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample and vectorize the texts with the lowest hashes per language. Ranks are estimated to avoid a full sort."""
    labelled_docs = (
        labelled_docs.select(col("lang").cast("string"), "text")
        .dropna()
        .filter(col("text").rlike(r"\p{L}"))
    )
    # Count distinct hashes so that a heavily duplicated text does not shrink the sample for its language.
    labelled_docs = labelled_docs.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    language_stats = labelled_docs.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")
    )
    language_stats = materialize_and_cleanup(language_stats)
    if not (num_languages := language_stats.count()):
        return pa.table({})
    if num_languages > max_examples:
        raise ValueError(
            f"{num_languages} languages cannot be learned from {max_examples} examples"
        )
    # Each language has one text with rank 0, so the limit never drops an entire language.
    ranked = labelled_docs.join(broadcast(language_stats), "lang").selectExpr(
        "lang", "text", "(draw - least) * texts AS rank"
    )
    sampled = ranked.filter(col("rank") < max_examples / num_languages).distinct()
    vectorize_udf = text_udf(
        lambda chunk: _term_frequencies(chunk).to_binary(), "binary", _CHUNK_BYTES
    )
    vectors = sampled.select("lang", "rank", vectorize_udf("text").alias("vector"))
    return vectors.orderBy("rank", "lang").limit(max_examples).toArrow()


def _term_frequencies(texts: pa.Array) -> Ragged:
    """Compute ``1 + log(count)`` for each text's hashed n-grams of lowercase letters and word boundaries."""
    padded = [f" {(text or '').lower()} " for text in texts.to_pylist()]
    code_points = Ragged.of_lengths(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"),
        list(map(len, padded)),
    )
    row_keys = np.repeat(
        np.arange(len(code_points), dtype=np.uint32) << _FEATURE_BITS,
        code_points.lengths,
    )
    chunk_starts = range(0, len(row_keys), 2 * _CHUNK_BYTES)
    chunk_counts = [
        _count_ngrams(
            code_points.values[start:], row_keys[start : start + chunk_starts.step]
        )
        for start in chunk_starts
    ]
    keys, counts = map(np.concatenate, zip(*chunk_counts))
    if len(chunk_counts) > 1:
        keys, inverse_indices = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    entries = np.empty(len(keys), _SPARSE_ENTRY_DTYPE)
    entries["feature"], entries["weight"] = keys, 1 + np.log(counts, dtype=np.float32)
    return Ragged(
        entries,
        np.searchsorted(
            keys, np.arange(len(code_points) + 1, dtype=np.uint32) << _FEATURE_BITS
        ),
    )


def _count_ngrams(
    code_points: np.ndarray, row_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the within-word n-grams starting in the first ``len(row_keys)`` code points, by row and feature."""
    length = len(row_keys)
    code_points = np.pad(
        code_points[: length + _MAX_NGRAM_LENGTH], (0, _MAX_NGRAM_LENGTH)
    )
    is_letter = np.char.isalpha(code_points.view("<U1"))
    letters = np.where(is_letter, code_points, np.uint32(0x20))
    hashes = np.zeros(length, np.uint32)
    is_valid = is_letter[:length]
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes ^ (hashes >> 15) ^ letters[offset : offset + length]
        ) * np.uint32(0x9E3779B1)
        if offset == 1:
            is_valid = is_valid | is_letter[1 : length + 1]
        elif offset > 1:
            is_valid = is_valid & is_letter[offset - 1 : offset - 1 + length]
        keys.append((row_keys | (hashes >> (32 - _FEATURE_BITS)))[is_valid])
    keys = np.sort(np.concatenate(keys))
    key_offsets = run_offsets(keys)
    return keys[key_offsets[:-1]], np.diff(key_offsets)


def _compute_tfidf_vectors(term_frequencies: Ragged, idf: np.ndarray) -> Ragged:
    entries = term_frequencies.values.copy()
    weights = entries["weight"] * idf[entries["feature"]]
    norms = np.sqrt(Ragged(weights**2, term_frequencies.offsets).sums())
    entries["weight"] = weights / np.repeat(norms, term_frequencies.lengths)
    return Ragged(entries, term_frequencies.offsets)


def _cosine_similarities(vectors: Ragged, centroids: np.ndarray) -> np.ndarray:
    """Return the cosine similarity matrix, with one row per centroid and one column per vector."""
    features = vectors.values["feature"].astype(np.intp)
    weights = vectors.values["weight"].copy()
    dot_products = [
        Ragged(centroid.take(features) * weights, vectors.offsets).sums()
        for centroid in centroids
    ]
    return np.reshape(dot_products, (len(centroids), len(vectors)))


def _normalized_group_means(vectors: Ragged, group_ids: np.ndarray) -> np.ndarray:
    """Return the L2-normalized mean vector of each group. Group IDs must be contiguous and start at 0."""
    flat_indices = (
        np.repeat(group_ids, vectors.lengths) * _NUM_FEATURES
        + vectors.values["feature"]
    )
    sums = np.bincount(
        flat_indices, vectors.values["weight"], (group_ids.max() + 1) * _NUM_FEATURES
    ).reshape(-1, _NUM_FEATURES)
    return (sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)).astype(
        np.float32
    )


def _fit_centroids(
    vectors: Ragged, labels: np.ndarray, centroids_per_language: int
) -> tuple[list[str], np.ndarray]:
    unique_labels, language_ids = np.unique(labels, return_inverse=True)
    language_means = _normalized_group_means(vectors, language_ids)
    languages, centroids = [], []
    for language_id, label in enumerate(unique_labels):
        language_vectors = vectors.take(np.flatnonzero(language_ids == language_id))
        cluster_ids = _spherical_kmeans(language_vectors, centroids_per_language)
        cluster_fractions = np.bincount(cluster_ids) / len(language_vectors)
        for centroid, fraction in zip(
            _normalized_group_means(language_vectors, cluster_ids), cluster_fractions
        ):
            if (
                fraction >= min(_OUTLIER_FRACTION, cluster_fractions.max())
                or (language_means @ centroid).argmax() == language_id
            ):
                languages.append(label)
                centroids.append(centroid)
    return languages, np.array(centroids)


def _spherical_kmeans(vectors: Ragged, num_clusters: int) -> np.ndarray:
    """Return each vector's cluster ID. Vectors arrive in hash order, so round-robin initialization is pseudorandom."""
    cluster_ids = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _cosine_similarities(
            vectors, _normalized_group_means(vectors, cluster_ids)
        ).argmax(axis=0)
        cluster_ids = np.unique(nearest, return_inverse=True)[1]
    return cluster_ids


def _fit_cosine_thresholds(
    sizes: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the median size and 10th percentile cosine similarity of each log2 size bin, with (0, 0) prepended."""
    bin_ids = np.log2(1 + sizes).astype(int)
    bin_masks = [bin_ids == bin_id for bin_id in np.unique(bin_ids)]
    points = [
        (0.0, 0.0),
        *(
            (np.median(sizes[mask]), np.quantile(cosines[mask], 0.1))
            for mask in bin_masks
        ),
    ]
    return tuple(np.transpose(points))
