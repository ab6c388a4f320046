"""Predefined corpus queries. Each takes a SparkSession and a data directory and runs one operator on a full table.

Queries that can be expressed in plain SQL have a reference implementation in ``sql/<name>.sql`` that the tests use.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from ridelens.llm import (
    decontamination,
    extraction,
    filter_audit,
    infilling,
    language,
    packing,
    pii,
    tokens,
)
from ridelens.llm.corpus import read_table, get_tokenizer_path
from ridelens.llm.jaccard_join import cluster_near_duplicates
from ridelens.llm.lattice import SubwordModel
from ridelens.llm.lm_scoring import score_documents
from ridelens.llm.page_examples import generate_labelled_pages
from ridelens.llm.pii_examples import generate_labelled_examples
from ridelens.llm.pii_patterns import PATTERN_KINDS
from ridelens.llm.substring_dedup import remove_repeated_words
from ridelens.llm.suffix_dedup import remove_repeated_bytes
from ridelens.llm.vector_search import PivotIndex, quantise

SQL_FOLDER = Path(__file__).parent / "sql"

BYTE_BPE = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and token ID checksum."""
    encoder = tokens.BytePairEncoder(get_tokenizer_path(BYTE_BPE))
    pieces = tokens.encode_to_pieces(read_table(spark, data_dir, "documents"), encoder)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. One of four folds is ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, folds=4)
    )
    model = language.train(docs.filter(~col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return counts and a hash of the remaining text."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents and return counts and a hash of the remaining text."""
    deduplicated = remove_repeated_words(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of its five-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log10 probability of each document. One of five folds is ``held_out`` from training."""
    vocabulary = SubwordModel.of_sentencepiece(get_tokenizer_path(SUBWORD_VOCABULARY))
    scores = score_documents(
        read_table(spark, data_dir, "documents"), vocabulary, ~_in_fold(1, folds=5)
    )
    return scores.withColumn("is_training", ~col("is_training")).withColumnRenamed(
        "is_training", "held_out"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it holds benchmark items, verbatim or with other numbers, names and units."""
    docs = read_table(spark, data_dir, "documents")
    return decontamination.summarize_contamination(
        docs, decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with counts and a hash of the pattern-matched spans."""
    detections = pii.find_personal_data(
        read_table(spark, data_dir, "documents"),
        pii.train(generate_labelled_examples(spark)),
    )
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    digest = sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extraction.extract_main_text(
        read_table(spark, data_dir, "pages"),
        extraction.train(generate_labelled_pages(spark)),
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of five filters removes per language, at every step of all 120 filter orderings."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return filter_audit.audit_filters(docs, labels, filter_audit.quality_filters())


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with hashes of the example and the text restored from it."""
    examples = infilling.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = infilling.restore_text(col("output"), col("form"))
    digests = sha2("output", 256).alias("output_sha256"), sha2(restored, 256).alias(
        "restored_sha256"
    )
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose ID is divisible by 100, return the top 10 other embeddings by inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``. Rows with a null ID belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)
