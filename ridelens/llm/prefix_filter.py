"""Exact prefix filtering for texts that are similar but not near duplicates, such as pages sharing a template.

Each text's shingles are sorted in one global order, rarest first. If r of a text's n shingles remain starting at the
first one it shares with another text, their overlap is at most r. The pair can then reach threshold t only if the other
text has at most r (1 + t) / t - n shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008). This size bound is stored in the ``room`` column. The smaller text of a near-duplicate pair must therefore share
a shingle whose bound is at least its own size, i.e. one in its *indexing prefix*. Template shingles are the most
frequent, so they sort too late to fall in that prefix.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, row_number, struct, xxhash64

from ridelens.llm.batches import iter_text_chunks
from ridelens.llm.corpus import DOCUMENT_KEY_COLUMNS, materialize_and_cleanup
from ridelens.llm.minhash import SimilarityConfig
from ridelens.operators.broadcasts import repartition_for_skew_join
from ridelens.operators.components import with_component

# Larger than any floating-point rounding error in the size bound.
_TOLERANCE = 1e-3


def find_candidate_families(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the near-duplicate candidates among distinct documents, with ``family`` and ``leads`` columns.

    ``family`` identifies the connected component, and ``leads`` flags a shared shingle in the indexing prefix. Two
    documents can be near duplicates only if they have the same ``family`` and at least one has ``leads`` set.
    """
    prefixes_df = materialize_and_cleanup(_extract_prefix_shingles(docs_df, config))
    size = col("size")
    size_bound = col("room")
    node = struct(*DOCUMENT_KEY_COLUMNS)
    is_indexed = size_bound >= size
    index_df = prefixes_df.filter(is_indexed).groupBy("shingle")
    index_df = index_df.agg(
        F.min(node).alias("hub"),
        F.min(size).alias("least_size"),
        F.max(size_bound).alias("most_room"),
    )
    matches_df = prefixes_df.join(
        repartition_for_skew_join(index_df), "shingle"
    ).filter("room >= least_size AND size <= most_room")
    edges_df = materialize_and_cleanup(
        matches_df.groupBy(node.alias("node"), "hub").agg(
            bool_or(is_indexed).alias("leads")
        )
    )
    components_df = with_component(
        edges_df.groupBy("node").agg(bool_or("leads").alias("leads")),
        "node",
        edges_df.drop("leads"),
    )
    return components_df.select(
        "node.*", xxhash64("component").alias("family"), "leads"
    )


def _extract_prefix_shingles(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return a row per shared ``shingle`` in each text's probing prefix, with ``size`` (shingle count) and ``room``."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles = config.shingles(chunk["text"])
            rows = (
                chunk.select(DOCUMENT_KEY_COLUMNS)
                .append_column("size", pa.array(shingles.lengths))
                .take(shingles.rows())
            )
            yield rows.append_column(
                "shingle", pa.array(shingles.values.view(np.int64))
            )

    shingles_df = materialize_and_cleanup(
        docs_df.mapInArrow(
            explode_shingles, "doc_id long, variant int, size long, shingle long"
        )
    )
    shared_df = shingles_df.groupBy("shingle").count().filter(col("count") > 1)
    num_remaining = row_number().over(
        Window.partitionBy(DOCUMENT_KEY_COLUMNS).orderBy(desc("count"), "shingle")
    )
    size_bound = num_remaining * (1 + 1 / config.threshold) - col("size") + _TOLERANCE
    bounds_df = (
        shingles_df.join(repartition_for_skew_join(shared_df), "shingle")
        .withColumn("room", size_bound)
        .drop("count")
    )
    return bounds_df.filter(col("room") >= config.threshold * col("size"))
