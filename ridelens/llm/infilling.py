"""Build fill-in-the-middle (FIM) examples: split a text in three and move the middle to the end for a model to predict.

The formats follow Bavarian et al., "Efficient Training of Language Models to Fill in the Middle", 2022. Texts are split
at token boundaries, where a token is a run of ASCII letters or any other single code point. Each split point is sampled
as a boundary rank, and a learned index over the text's boundaries maps that rank to an offset. The index can be stored
with the texts, so each epoch can resample the splits without tokenising again. Sampling depends only on the seed and
the document id, and no shuffle is needed.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    left,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from ridelens.llm.arrays import Ragged, struct_array
from ridelens.llm.batches import text_udf
from ridelens.llm.corpus import text_or_empty, with_struct_fields
from ridelens.llm.rank_index import RANK_INDEX, RankIndex

MAX_ERROR = 31

_SPLIT_POINTS_SCHEMA = "n long, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``rate`` percent of texts are transformed, and ``spm_rate`` percent of those put the suffix first.

    ``sentinels`` precede the prefix, suffix and middle, respectively. A sentinel must not overlap itself or another,
    or it could appear by accident where the segments are concatenated.
    """

    seed: int = 1
    rate: int = 90
    spm_rate: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.rate <= 100 and 0 <= self.spm_rate <= 100):
            raise ValueError("rates are percentages")
        suffixes = [
            sentinel[start:]
            for sentinel in self.sentinels
            for start in range(1, len(sentinel))
        ]
        is_nested = any(
            sentinel in other
            for sentinel, other in itertools.permutations(self.sentinels, 2)
        )
        if is_nested or any(
            sentinel.startswith(tuple(suffixes)) for sentinel in self.sentinels
        ):
            raise ValueError(f"the sentinels {self.sentinels} overlap")


def build_boundary_index(
    text: Column | str = "text", max_error: int = MAX_ERROR
) -> Column:
    """Build a learned index of token boundaries, using just over a byte per token. Null text is treated as empty."""
    return text_udf(
        lambda texts: RankIndex.fit(token_boundaries(texts), max_error).to_arrow(),
        RANK_INDEX,
    )(text)


def fill_in_middle(
    docs_df: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    index: str | None = None,
) -> DataFrame:
    """Add the FIM columns ``n`` (token count), ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Form ``psm`` is prefix, suffix, middle and ``spm`` is suffix, prefix, middle, each preceded by its sentinel. Texts
    that are not sampled, are empty or contain a sentinel stay ``plain``, with null lengths. Lengths are in code points.
    ``index`` names a column created by ``build_boundary_index``; when it is given, no text is sent to Python workers.

    Null text is treated as empty, and equal split points produce an empty middle. Rows with the same id get the same
    random values, as do all rows with a null id. Texts may be of any length. Existing columns with the same names are
    overwritten, and empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    digest = sha2(
        concat(lit(f"{config.seed}:"), text_or_empty(col("doc_id").cast("string"))), 256
    )
    first_split_rand, second_split_rand, fim_rand, spm_rand = (
        conv(substring(digest, pos, 8), 16, 10).cast("long") for pos in (1, 9, 17, 25)
    )

    def choose_splits_from_texts(texts: pa.Array, *random_values: pa.Array) -> pa.Array:
        return _choose_split_points(
            RankIndex.fit(token_boundaries(texts), MAX_ERROR), *random_values
        )

    def choose_splits_from_index(
        packed_index: pa.Array, first_rand: pa.Array, second_rand: pa.Array
    ) -> pa.Array:
        return _choose_split_points(
            RankIndex.of_arrow(packed_index), first_rand, second_rand
        )

    split_udf = (
        text_udf(choose_splits_from_texts, _SPLIT_POINTS_SCHEMA)
        if index is None
        else arrow_udf(choose_splits_from_index, _SPLIT_POINTS_SCHEMA)
    )
    splits_df = with_struct_fields(
        docs_df, split_udf(index or "text", first_split_rand, second_split_rand)
    )

    prefix_chars = col("prefix_chars")
    middle_chars = col("middle_chars")
    prefix, suffix, middle = (
        concat(lit(sentinel), segment)
        for sentinel, segment in zip(
            config.sentinels, _split_text(text, prefix_chars, middle_chars)
        )
    )
    is_plain = (text == "") | (fim_rand % 100 >= config.rate)
    for sentinel in config.sentinels:
        is_plain |= text.contains(sentinel)
    sampled_form = (
        when(is_plain, "plain")
        .when(spm_rand % 100 < config.spm_rate, "spm")
        .otherwise("psm")
    )
    form = col("form")
    psm = concat(prefix, suffix, middle)
    spm = concat(suffix, prefix, middle)
    return splits_df.withColumn("form", sampled_form).withColumns(
        {
            "prefix_chars": when(form != "plain", prefix_chars),
            "middle_chars": when(form != "plain", middle_chars),
            "output": when(form == "psm", psm).when(form == "spm", spm).otherwise(text),
        }
    )


def restore_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text of a FIM example by splitting on its sentinels."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.sentinels

    def extract_between(start_sentinel: str, end_sentinel: str) -> Column:
        return substring_index(
            substring_index(output, end_sentinel, 1), start_sentinel, -1
        )

    middle = substring_index(output, middle_sentinel, -1)
    restored_psm = concat(
        extract_between(prefix_sentinel, suffix_sentinel),
        middle,
        extract_between(suffix_sentinel, middle_sentinel),
    )
    restored_spm = concat(
        extract_between(prefix_sentinel, middle_sentinel),
        middle,
        extract_between(suffix_sentinel, prefix_sentinel),
    )
    return (
        when(form == "psm", restored_psm)
        .when(form == "spm", restored_spm)
        .otherwise(output)
    )


def token_boundaries(texts: pa.Array) -> Ragged:
    """Return each text's token start offsets followed by its length, all in code points."""
    text_bytes = Ragged.of_bytes(texts)
    is_continuation_byte = text_bytes.values & 0xC0 == 0x80
    ends = text_bytes.offsets[1:] - np.searchsorted(
        np.flatnonzero(is_continuation_byte), text_bytes.offsets[1:]
    )
    # Take the lead byte of each code point, and append a zero to each text to mark its final boundary.
    lead_bytes = np.insert(text_bytes.values[~is_continuation_byte], ends, 0) | 0x20
    starts = np.append(0, ends + np.arange(1, len(ends) + 1))
    is_letter = (lead_bytes >= ord("a")) & (lead_bytes <= ord("z"))
    boundaries = np.flatnonzero(~(is_letter & np.roll(is_letter, 1)))
    offsets = np.searchsorted(boundaries, starts)
    return Ragged(boundaries - np.repeat(starts[:-1], np.diff(offsets)), offsets)


def _choose_split_points(index: RankIndex, *random_values: pa.Array) -> pa.StructArray:
    row_indices = np.arange(len(index.sizes))
    ranks = np.sort(
        [values.to_numpy() % index.sizes for values in random_values], axis=0
    )
    prefix_end, middle_end = (index.lookup(row_indices, rank) for rank in ranks)
    return struct_array(
        n=index.sizes - 1, prefix_chars=prefix_end, middle_chars=middle_end - prefix_end
    )


def _split_text(
    text: Column, prefix_chars: Column, middle_chars: Column
) -> tuple[Column, Column, Column]:
    """Split the text and return its prefix, suffix and middle, in that order."""
    start = prefix_chars.cast("int")
    length = middle_chars.cast("int")
    return (
        left(text, start),
        substr(text, start + length + 1),
        substr(text, start + 1, length),
    )
