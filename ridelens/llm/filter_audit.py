"""Audit how document filters interact: what each filter removes in every ordering, and what it alone removes.

A document's outcome under any ordering depends only on the set of filters it fails, stored as a bitmask. Filters are
therefore evaluated once, documents are counted per bitmask, and all orderings are derived from that small aggregate.

The exact-duplicate filter cannot be evaluated row by row. It uses a left-semi self-join on the hash and the exact text
to check for a document with a smaller id. The module uses only DataFrame operations.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    left,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from ridelens.llm.bloom import bloom_filter_rows
from ridelens.llm.corpus import (
    get_shuffle_partitions,
    materialize_and_cleanup,
    text_or_empty,
)
from ridelens.operators.broadcasts import repartition_for_skew_join

# The report has k * k! rows per part for k filters.
MAX_FILTERS = 7

_ROW_KEY_COLUMNS = ["doc_id", "text_hash", "part"]
_ROW_OVERHEAD_BYTES = 64
_SHARES_PER_TASK = 4


def quality_filters() -> dict[str, Column]:
    """Return the failure conditions: A (too short), B (repetitive), C (too many capitals) and D (contains a symbol)."""
    text, words = col("text"), col("words")
    n_words = size(words).cast("long")
    return {
        "A": n_words < 200,
        "B": 100 * size(array_distinct(words)).cast("long") < 50 * n_words,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 3 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs_df: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, Column],
    copy_filter: str = "E",
    part: str = "lang",
) -> DataFrame:
    """Build the filter order report for ``filters`` plus an exact-duplicate filter named ``copy_filter``.

    Each filter name must be a unique single letter. See ``evaluate_filters`` and ``count_failure_combinations`` for
    null and duplicate handling, and ``build_filter_order_report`` for the output columns.
    """
    filter_names = [*filters, copy_filter]
    if (
        len(set(filter_names)) < len(filter_names)
        or set(map(len, filter_names)) != {1}
        or len(filter_names) > MAX_FILTERS
    ):
        raise ValueError(
            f"give at most {MAX_FILTERS} filters, each with a letter of its own, not {filter_names}"
        )
    return build_filter_order_report(
        count_failure_combinations(
            evaluate_filters(docs_df, list(filters.values()), part), labels_df
        ),
        filter_names,
    )


def evaluate_filters(
    docs_df: DataFrame, conditions: Sequence[Column], part: str = "lang"
) -> DataFrame:
    """Return each document's ``doc_id``, ``part``, row count (``rows``) and bitmask of ``failed`` filters.

    Bit i corresponds to condition i, which may reference ``text`` and ``words``. The next bit is set if a document with
    a smaller id has the same text, regardless of that document's part or filter results.

    A null text or part is treated as empty, and a null condition passes. Repeated rows are all counted but are not
    duplicates of each other, since neither id is smaller. For the same reason, rows with a null id never match in the
    duplicate check. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select(
        col("doc_id").cast("long"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty(col(part).cast("string")).alias("part"),
        text_or_empty().alias("text"),
    )
    failure_bits = (
        when(condition, 1 << i).otherwise(0) for i, condition in enumerate(conditions)
    )
    failure_mask = reduce(Column.bitwiseOR, failure_bits, lit(0)).alias("failed")
    row_bytes = (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("size")
    evaluated_df = materialize_and_cleanup(
        texts_df.withColumn("words", _split_words(col("text"))).select(
            *_ROW_KEY_COLUMNS, failure_mask, row_bytes
        )
    )

    row_failures_df = evaluated_df.select(
        *_ROW_KEY_COLUMNS, "failed", lit(1).alias("rows")
    )
    duplicates_df = _find_exact_duplicates(texts_df, evaluated_df).select(
        *_ROW_KEY_COLUMNS, lit(1 << len(conditions)), lit(0)
    )
    grouped = row_failures_df.union(duplicates_df).groupBy(_ROW_KEY_COLUMNS)
    return grouped.agg(
        F.sum("rows").alias("rows"), bit_or("failed").alias("failed")
    ).drop("text_hash")


def count_failure_combinations(
    failures_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Count all ``documents``, and those labelled ``good`` and ``toxic``, per ``part`` and ``failed`` bitmask.

    ``labels_df`` has ``doc_id``, ``quality`` and ``toxic``. A label applies if it is 1 in any of the document's rows.
    """
    doc_labels_df = labels_df.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    label_counts = (
        F.sum(when(col(label), col("rows")).otherwise(0)).alias(label)
        for label in ("good", "toxic")
    )
    joined_df = failures_df.join(
        repartition_for_skew_join(doc_labels_df), "doc_id", "left"
    )
    return joined_df.groupBy("part", "failed").agg(
        F.sum("rows").alias("documents"), *label_counts
    )


def build_filter_order_report(
    counts_df: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Expand ``count_failure_combinations`` output into document counts per ``part``, ``filter_order`` and ``step``.

    - ``kept``: remaining after this step.
    - ``removed``: removed at this step.
    - ``redundant``: fail this step's filter but were removed earlier.
    - ``unique_fails``: fail only this step's filter.
    - ``good_lost``, ``toxic_lost``: removed at this step and labelled good or toxic, respectively.
    - ``shapley``: removed by this filter, summed over all orderings. Each filter that a document fails comes first
      equally often, so the credit is split evenly among them.
    """
    filter_bit = col("bit")
    earlier_mask = col("earlier")

    def sum_metric(
        metric: str, fail_mask: Column = lit(0), pass_mask: Column = lit(0)
    ) -> Column:
        matching_counts = F.filter(
            "counts",
            lambda entry: entry["failed"].bitwiseAND(fail_mask.bitwiseOR(pass_mask))
            == fail_mask,
        )
        return aggregate(
            matching_counts[metric], lit(0).cast("long"), lambda acc, count: acc + count
        )

    shapley_credit = expr(
        f"documents * ({math.factorial(len(filter_names))} div greatest(bit_count(failed), 1)) AS credit"
    )
    counts_agg = collect_list(
        struct("failed", "documents", "good", "toxic", shapley_credit)
    ).alias("counts")
    return _explode_filter_steps(
        counts_df.groupBy("part").agg(counts_agg), filter_names
    ).select(
        "part",
        "filter_order",
        "step",
        sum_metric("documents", pass_mask=earlier_mask.bitwiseOR(filter_bit)).alias(
            "kept"
        ),
        sum_metric("documents", filter_bit, earlier_mask).alias("removed"),
        (
            sum_metric("documents", filter_bit)
            - sum_metric("documents", filter_bit, earlier_mask)
        ).alias("redundant"),
        sum_metric("documents", filter_bit, bitwise_not(filter_bit)).alias(
            "unique_fails"
        ),
        sum_metric("good", filter_bit, earlier_mask).alias("good_lost"),
        sum_metric("toxic", filter_bit, earlier_mask).alias("toxic_lost"),
        sum_metric("credit", filter_bit).alias("shapley"),
    )


def _split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Splitting on a single literal character is much faster than matching a regex."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _find_exact_duplicates(texts_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
    """Return the rows whose text also appears in a row with a smaller id.

    Only texts with a repeated hash are shuffled, and each is compared only with the minimum id for that text. To limit
    skew, a text that exceeds one share (a target fraction of those rows or bytes) is salted into one bucket per share.
    There are therefore fewer hot keys than shares.
    """
    hash_stats_df = evaluated_df.groupBy("text_hash").agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    repeated_hashes_df = materialize_and_cleanup(hash_stats_df.filter(col("rows") > 1))
    total_rows, total_bytes = repeated_hashes_df.agg(
        F.sum("rows"), F.sum("size")
    ).first()
    load_fraction = greatest(
        col("rows") / (total_rows or 1), col("size") / (total_bytes or 1)
    )
    n_salt_buckets = ceil(
        load_fraction * _SHARES_PER_TASK * get_shuffle_partitions(texts_df)
    )
    hot_keys_df = repeated_hashes_df.select(
        "text_hash", least(n_salt_buckets, "rows").alias("lanes")
    ).filter(col("lanes") > 1)

    candidates_df = bloom_filter_rows(texts_df, repeated_hashes_df, "text_hash")
    candidates_df = candidates_df.join(
        broadcast(hot_keys_df), "text_hash", "left"
    ).fillna({"lanes": 1})
    salted_df = candidates_df.withColumn(
        "lane", pmod(xxhash64("doc_id"), "lanes")
    ).alias("later")
    min_ids_df = candidates_df.groupBy("text_hash", "text", "lanes").agg(
        F.min("doc_id").alias("doc_id")
    )
    replicated_df = min_ids_df.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    ).alias("first")
    key_conditions = [
        col(f"first.{key}") == col(f"later.{key}")
        for key in ("text_hash", "lane", "text")
    ]
    return salted_df.join(
        replicated_df,
        [*key_conditions, col("first.doc_id") < col("later.doc_id")],
        "left_semi",
    )


def _explode_filter_steps(
    parts_df: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Explode rows by ``filter_order`` and ``step``, adding the filter's ``bit`` and a mask of ``earlier`` filters."""

    def to_bitmask(names: Column) -> Column:
        return sum(
            when(names.contains(name), 1 << i).otherwise(0)
            for i, name in enumerate(filter_names)
        )

    concatenated_orders = lit(
        "".join(itertools.chain(*itertools.permutations(filter_names)))
    )
    order, step = col("filter_order"), col("step")
    return (
        parts_df.withColumn(
            "filter_order",
            explode(
                regexp_extract_all(
                    concatenated_orders, lit(f"(?s).{{{len(filter_names)}}}"), 0
                )
            ),
        )
        .withColumn("step", explode(sequence(lit(1), lit(len(filter_names)))))
        .withColumns(
            {
                "bit": to_bitmask(substring(order, step, 1)),
                "earlier": to_bitmask(left(order, step - 1)),
            }
        )
    )
