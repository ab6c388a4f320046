"""A Bloom filter built from DataFrame operations, for pre-filtering joins in which most rows have no match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod

# Maximum filter size in 64-bit words. At a few hundred million hashes it saturates and nearly every row passes.
_FILTER_WORDS = 1 << 21


def bloom_filter_rows(
    probe_df: DataFrame, build_df: DataFrame, hash_expr: str
) -> DataFrame:
    """Return the rows of ``probe_df`` whose hash occurs in ``build_df``, plus some false positives.

    ``hash_expr`` is a SQL expression that produces a 64-bit hash. Only the filter is broadcast, and its size is
    bounded regardless of the size of ``build_df``.
    """
    word_index = pmod(expr(hash_expr), lit(_FILTER_WORDS)).alias("filter_word")
    bit1, bit2, bit3 = (
        expr(f"shiftleft(1L, int({hash_expr} >> {shift} & 63))")
        for shift in (40, 46, 52)
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_df = build_df.groupBy(word_index).agg(bit_or(bitmask).alias("filter_bits"))
    might_contain = (word_index == bloom_df.filter_word) & (
        bitmask.bitwiseAND(bloom_df.filter_bits) == bitmask
    )
    return probe_df.join(broadcast(bloom_df), might_contain, "left_semi")
