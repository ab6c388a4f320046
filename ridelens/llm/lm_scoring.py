"""Document scoring with a unigram subword language model fitted to the corpus.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices, and its marginal
probability is the product of the word and end-of-text probabilities. Each distinct word is therefore scored only
once, and the only steps that scale with corpus size are a word count and a join.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    lit,
    log10,
    octet_length,
    sequence,
    xxhash64,
)

from ridelens.llm.arrays import Ragged
from ridelens.llm.batches import iter_text_chunks, text_udf
from ridelens.llm.corpus import materialize_and_cleanup, text_or_empty
from ridelens.llm.lattice import SubwordModel

_ROW_KEY_COLUMNS = ["doc_id", "digest", "is_training"]
_SCORE_COLUMNS = ["n_known", "base_score", "score"]
_SMOOTHING = 0.5
_TEXT_CHUNK_BYTES = 1 << 23
_WORD_CHUNK_BYTES = 1 << 16

# Limits for the common-word lookup table sent to every task: maximum number of words and maximum bytes per word.
_COMMON_WORDS = 1 << 18
_COMMON_WORD_BYTES = 64


def score_documents(
    docs: DataFrame,
    vocabulary: SubwordModel,
    is_training: Column,
    em_steps: int = 2,
    prior_weight: float = 1000.0,
) -> DataFrame:
    """Score every text with two models trained on all rows where ``is_training`` is true.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. Each input row
    produces one row with ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (total training tokens) and two log10 probabilities. ``base_score`` uses the tokens' training
    counts with additive smoothing of 0.5. ``score`` marginalizes over all segmentations into ``vocabulary`` pieces,
    after ``em_steps`` EM iterations on the training words; with zero iterations it uses the original weights.

    Null text is treated as empty and has only the end-of-text token. Duplicate rows and rows with a null ID are
    counted and scored like any other. A null ``is_training`` is treated as false. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text"),
        is_training.eqNullSafe(True),
        text_or_empty(),
    )
    texts = texts.toDF(*_ROW_KEY_COLUMNS, "text")
    word_counts = materialize_and_cleanup(_count_words(texts))
    train_tokens, train_vocab_size = (
        word_counts.agg(F.sum("trained"), count_if(col("trained") > 0))
        .fillna(0)
        .first()
    )
    model = vocabulary
    for _ in range(em_steps):
        model = vocabulary.refitted(_expected_counts(word_counts, model), prior_weight)

    log_likelihood_udf = text_udf(
        lambda chunk: pa.array(model.log_likelihoods(chunk)),
        "double",
        _WORD_CHUNK_BYTES,
    )
    score_exprs = {
        "n_known": (col("trained") > 0).cast("double"),
        "base_score": log10(
            (col("trained") + _SMOOTHING)
            / (train_tokens + _SMOOTHING * (train_vocab_size + 1))
        ),
        "score": log_likelihood_udf("word") / math.log(10),
    }
    totals = _aggregate_word_scores(
        texts, materialize_and_cleanup(word_counts.withColumns(score_exprs))
    ).withColumn("train_tokens", lit(train_tokens))
    count_columns = (
        col(name).cast("long") for name in ("n_tokens", "n_known", "train_tokens")
    )
    return totals.select("doc_id", "is_training", *count_columns, "base_score", "score")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct words and each text's token IDs. A trailing space produces the empty end-of-text token."""
    padded = pc.ascii_ltrim_whitespace(
        pc.binary_join_element_wise(pc.ascii_lower(texts), " ", "")
    )
    tokens = pc.ascii_split_whitespace(padded)
    encoded = tokens.values.dictionary_encode()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in all texts (``seen``) and in training texts (``trained``)."""

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _TEXT_CHUNK_BYTES):
            words, tokens = _tokenize(chunk["text"])
            train_mask = np.repeat(
                chunk["is_training"].to_numpy(zero_copy_only=False), tokens.lengths
            )
            train_counts = np.bincount(tokens.values[train_mask], minlength=len(words))
            yield pa.record_batch(
                {
                    "word": words,
                    "seen": np.bincount(tokens.values),
                    "trained": train_counts,
                }
            )

    partial_counts = texts.select("text", "is_training").mapInArrow(
        count_partition_words, "word string, seen long, trained long"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("seen", "trained"))
    )


def _expected_counts(words: DataFrame, model: SubwordModel) -> np.ndarray:
    """Compute expected piece counts over all training words, collecting at most one row per piece to the driver."""

    def count_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.log_probs))
        for chunk in iter_text_chunks(batches, _WORD_CHUNK_BYTES):
            counts += model.expected_counts(chunk["text"], chunk["trained"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "use": counts[counts > 0]}
        )

    train_words = words.filter(col("trained") > 0).select(
        col("word").alias("text"), "trained"
    )
    piece_counts = (
        train_words.mapInArrow(count_partition_pieces, "piece long, use double")
        .groupBy("piece")
        .agg(F.sum("use").alias("use"))
        .toArrow()
    )
    return np.bincount(
        piece_counts["piece"].to_numpy(),
        piece_counts["use"].to_numpy(),
        len(model.log_probs),
    )


def _aggregate_word_scores(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute ``n_tokens`` and sum the per-token scores from ``words`` for each row of the corpus.

    Common words are looked up and aggregated map-side. Only rare words are shuffled to join with their scores.
    """
    short_words = words.filter(octet_length("word") <= _COMMON_WORD_BYTES)
    common_words = (
        short_words.orderBy(desc("seen"), "word")
        .limit(_COMMON_WORDS)
        .select("word", *_SCORE_COLUMNS)
        .toArrow()
    )

    def look_up_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, _TEXT_CHUNK_BYTES):
            distinct_words, tokens = _tokenize(chunk["text"])
            common_scores = common_words.take(
                pc.index_in(distinct_words, common_words["word"])
            )
            sums = {
                "copies": np.ones(len(chunk), np.int64),
                "n_tokens": tokens.lengths.astype(np.int64),
            }
            for name in _SCORE_COLUMNS:
                sums[name] = Ragged(
                    common_scores[name].fill_null(0).to_numpy()[tokens.values],
                    tokens.offsets,
                ).sums()
            rare_indices = np.flatnonzero(
                common_scores["word"].is_null().to_numpy()[tokens.values]
            )
            rare_rows = chunk.select(_ROW_KEY_COLUMNS).take(tokens.row_at(rare_indices))
            tables = [
                pa.table({name: chunk[name] for name in _ROW_KEY_COLUMNS} | sums),
                pa.table(
                    {name: rare_rows[name] for name in _ROW_KEY_COLUMNS}
                    | {"word": distinct_words.take(tokens.values[rare_indices])}
                ),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    metrics_ddl = ", ".join(
        ["copies long", "n_tokens long", *(f"{name} double" for name in _SCORE_COLUMNS)]
    )
    partial_scores = materialize_and_cleanup(
        texts.mapInArrow(
            look_up_scores,
            f"doc_id long, digest long, is_training boolean, {metrics_ddl}, word string",
        )
    )
    rare_scores = partial_scores.select(*_ROW_KEY_COLUMNS, "word").join(
        words.select("word", *_SCORE_COLUMNS), "word"
    )
    partial_scores = partial_scores.filter(col("word").isNull()).unionByName(
        rare_scores, allowMissingColumns=True
    )
    # Duplicate rows share a grouping key, so divide their sums by the row count to recover the per-row values.
    per_row_metrics = [
        (F.sum(name) / F.sum("copies")).alias(name)
        for name in ("n_tokens", *_SCORE_COLUMNS)
    ]
    totals = partial_scores.groupBy(_ROW_KEY_COLUMNS).agg(
        F.sum("copies").alias("copies"), *per_row_metrics
    )
    return totals.withColumn("copies", explode(sequence(lit(1), "copies")))
