"""Test language identification on synthetic languages generated from syllables."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm import language, queries
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
NORDIC_SYLLABLES = "sk jö rn fj äl hv tr ygg kv øy".split()
CYRILLIC_SYLLABLES = "ко ми ра да ну ст же лю".split()
UNSEEN_SYLLABLES = "xq zu qo ix zy xa".split()


@pytest.fixture(scope="module")
def model(spark):
    """Train a model where ``bb`` uses two scripts, a few texts are mislabelled, and one text is a third of all rows."""
    sources = [
        (SYLLABLES, "aa", 120),
        (NORDIC_SYLLABLES, "bb", 80),
        (CYRILLIC_SYLLABLES, "bb", 40),
        (SYLLABLES, "bb", 6),
    ]
    texts = [
        (prose(2 + 3 * i, (lang, i), syllables), lang)
        for syllables, lang, count in sources
        for i in range(count)
    ]
    texts += [(prose(9, "copied"), "aa")] * 125 + [
        (None, "aa"),
        ("123", "cc"),
        (prose(50, 0, UNSEEN_SYLLABLES), None),
    ]
    return language.train(
        documents(spark, [(i, *row) for i, row in enumerate(texts)], LABELLED_SCHEMA)
    )


def predict_languages(spark, model, texts):
    rows = (
        language.identify_language(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.rejected) for row in rows]


def test_identifies_language_of_unseen_texts_in_either_script(spark, model):
    sources = [(SYLLABLES, "aa"), (NORDIC_SYLLABLES, "bb"), (CYRILLIC_SYLLABLES, "bb")]
    cases = [
        (prose(size, ("new", size), syllables), lang)
        for syllables, lang in sources
        for size in range(3, 300, 9)
    ]
    assert predict_languages(spark, model, [text for text, _ in cases]) == [
        (lang, False) for _, lang in cases
    ]
    assert model.languages.count("bb") > 1 and set(model.languages) == {"aa", "bb"}


def test_ignores_case_punctuation_and_digits(model):
    text = prose(30, "loud")
    clean, noisy = model.classify(
        pa.array([text, "!! 7 ".join(text.upper().split())]), 0.5
    ).to_pylist()
    assert clean == noisy


def test_out_of_distribution_texts_are_rejected_but_assigned_a_known_language(
    spark, model
):
    predictions = predict_languages(
        spark, model, [prose(80, 1, UNSEEN_SYLLABLES), "東京は大きい町です" * 9, "ω"]
    )
    assert all(lang in ("aa", "bb") and rejected for lang, rejected in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + ½ = ²", "😀"])
        == [("und", True)] * 5
    )


def test_edge_cases_and_column_name_collisions(spark, model):
    rows = language.identify_language(
        with_clashing_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert all(0 <= row.score <= 1 and row.variant == "clash" for row in rows)
    assert [(row.lang_pred, row.rejected) for row in rows if row.doc_id == 5] == [
        ("aa", False)
    ]


def test_term_frequencies_do_not_truncate_long_text():
    text = f"{prose(120_000, 'start')} {prose(500, 'end', CYRILLIC_SYLLABLES)}"
    padded = [f" {word} " for word in re.findall(r"\w+", text)]
    ngrams = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    weights = (
        language._term_frequencies(pa.array(["x", text]))
        .take(pa.array([1]).to_numpy())
        .values["weight"]
    )
    assert sum(math.exp(weight - 1) for weight in weights) == pytest.approx(
        ngrams.total() - ngrams[" "], rel=1e-6
    )
    assert len(weights) == pytest.approx(len(ngrams), rel=0.02)


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    empty = documents(spark, [], LABELLED_SCHEMA)
    model = language.train(empty)
    assert language.identify_language(empty, model).isEmpty()
    assert predict_languages(spark, model, ["word", "7"]) == [
        ("und", False),
        ("und", True),
    ]


def test_ties_are_broken_alphabetically(spark):
    model = language.train(
        documents(
            spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
        )
    )
    assert predict_languages(spark, model, ["same"]) == [("yy", False)]


def test_every_labelled_language_is_learned(spark):
    alphabets = {
        f"l{i:03}": [chr(0x4E00 + 6 * i + offset) for offset in range(6)]
        for i in range(205)
    }
    rows = [(i, prose(30, i, alphabets["l000"]), "l000") for i in range(500)]
    labelled = documents(
        spark,
        rows
        + [(0, prose(30, 0, alphabet), lang) for lang, alphabet in alphabets.items()],
        LABELLED_SCHEMA,
    )
    fitted = language.train(labelled, max_examples=410)
    predictions = fitted.classify(
        pa.array([prose(30, "new", alphabet) for alphabet in alphabets.values()]), 0.5
    ).to_pylist()
    assert [(row["lang_pred"], row["rejected"]) for row in predictions] == [
        (lang, False) for lang in alphabets
    ]
    pytest.raises(ValueError, language.train, labelled, max_examples=204)


def test_scores_match_cosine_similarity_to_language_centroids(spark):
    """The syllable set is small enough that its n-grams have no hash collisions."""

    def count_ngrams(text):
        padded = [f" {word} " for word in text.split()]
        ngrams = (
            word[i : i + n]
            for word in padded
            for n in (1, 2, 3)
            for i in range(len(word) - n + 1)
        )
        return Counter(ngram for ngram in ngrams if ngram != " ")

    def normalize(vector):
        return vector / np.linalg.norm(vector)

    def tf_idf(text):
        counts = count_ngrams(text)
        return normalize(
            np.array(
                [
                    1 + math.log(counts[ngram]) if counts[ngram] else 0
                    for ngram in vocabulary
                ]
            )
            * idf
        )

    sources = {"aa": ["ma", "re", "l"], "bb": ["em", "la"], "cc": ["le", "r"]}
    rows = [
        (i, prose(3 + i, i, syllables), lang)
        for lang, syllables in sources.items()
        for i in range(9)
    ]
    texts = [
        prose(2 + i, "new", list(combination))
        for i, combination in enumerate(itertools.product(*sources.values()))
    ]
    doc_frequencies = Counter(
        ngram for _, text, _ in rows for ngram in count_ngrams(text)
    )
    vocabulary = list(doc_frequencies | count_ngrams(" ".join(texts)))
    idf = np.array(
        [
            1 + math.log((1 + len(rows)) / (1 + doc_frequencies[ngram]))
            for ngram in vocabulary
        ]
    )
    centroids = [
        normalize(sum(tf_idf(text) for _, text, label in rows if label == lang))
        for lang in sources
    ]
    similarities = np.array(list(map(tf_idf, texts))) @ np.transpose(centroids)

    actual = language.train(
        documents(spark, rows, LABELLED_SCHEMA), centroids_per_language=1
    ).classify(pa.array(texts), 0.5)
    assert actual.field("lang_pred").to_pylist() == [
        list(sources)[nearest] for nearest in similarities.argmax(axis=1)
    ]
    assert actual.field("score").to_pylist() == pytest.approx(
        similarities.max(axis=1), rel=1e-5
    )


def test_held_out_accuracy_on_sample(spark, sample_folder, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = queries.document_languages(spark, sample_folder).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    ) >= 0.99 * len(held_out)
