"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ka to mi ra sun vel dor an is em pul ner gat ob li wen".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """variant result size bucket key findings positions score rejected spans redacted piece start length offset
sequence_id class_id n_links word words count item_id fingerprint paragraphs draw vector node copies ids _ __
part failed rows lane lanes text_hash good n form output prefix_chars pivot shard floor rank query_id""".split()


def prose(num_words: int, seed: object, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in rows.columns}
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and very long texts, duplicates, conflicting IDs and extreme IDs."""
    passage = prose(60, "passage")
    long_text = prose(200_000, "long")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, passage),
        (4, passage),
        (4, f"{prose(20, 4)} {passage}"),
        (None, passage),
        (None, None),
        (5, long_text),
        (6, f"{long_text[-900:]} é😀 {passage}\x00"),
        (-(2**63), "naïve 東京 " * 30),
        (2**63 - 1, passage),
    ]
