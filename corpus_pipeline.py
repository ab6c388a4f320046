"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns. Null ids, null or empty texts, duplicate rows and empty tables are handled as documented by
the stage's operator. Extra columns pass through unchanged, regardless of their names.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from ridelens.llm import decontamination, language, packing, pii, tokens
from ridelens.llm.corpus import read_table, materialize_and_cleanup, get_tokenizer_path
from ridelens.llm.jaccard_join import drop_near_duplicates
from ridelens.llm.pii_examples import generate_labelled_examples
from ridelens.llm.queries import BYTE_BPE
from ridelens.scratch import scratch_scope
from ridelens.session import session_builder

# Each piece includes its token ids (up to 4 KB), so use fewer pieces per shard than usual.
_SHARD_PIECES = 8192
# Limit the document count and attention cost per sequence to keep training step times more uniform.
_SEQUENCE_CAPACITY = packing.SequenceCapacity(documents=16, attention=0.9)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus."""
    classified_df = language.identify_language(
        _nest_input_columns(docs), language.train(docs)
    )
    return classified_df.filter(~col("rejected")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars`` for redacted texts. No rows are dropped."""
    pii_df = pii.find_personal_data(
        _nest_input_columns(docs), pii.train(generate_labelled_examples(spark))
    )
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("redacted")).withField("n_chars", n_chars)
    return pii_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and assign each a position in a sequence of up to 1024 tokens and 16 pieces."""
    pieces = tokens.encode_to_pieces(
        docs, tokens.BytePairEncoder(get_tokenizer_path(BYTE_BPE))
    )
    return packing.pack(
        pieces,
        _SEQUENCE_CAPACITY,
        _SHARD_PIECES,
        expected_pieces=tokens.estimate_piece_count(docs),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_cleanup(stage(spark, docs, sf_dir))
    return docs


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with columns added by an operator."""
    return docs.select("text", struct("*").alias("row"))


@scratch_scope()
def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
