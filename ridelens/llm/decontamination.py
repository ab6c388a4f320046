"""Detect benchmark contamination in a corpus, including copies with changed numbers, names or units.

Texts are normalised to *templates*: lower-case words, with a typed placeholder (slot) for each number, name and unit.
Sliding windows over the templates are joined by hash. The windows that a document shares with an item at the same
relative offset form an alignment, which counts if its slot mapping is consistent: each of the item's names and units
maps to a single value, and distinct names stay distinct. Numbers are unconstrained, since two may be equal by chance.

Name detection relies on capitalisation, so every text also has a plain-word representation for case-insensitive
matching. The module uses only DataFrame operations.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from ridelens.llm.bloom import bloom_filter_rows
from ridelens.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    get_unused_column_name,
    materialize_and_cleanup,
    text_or_empty,
    variant,
)
from ridelens.operators.broadcasts import repartition_for_skew_join

log = logging.getLogger(__name__)

# Units of money, length, mass, volume, time and data, in lower case.
UNITS = """
    $ € £ ¥ % dollar dollars cent cents euro euros pound pounds yen percent
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches foot feet yard yards mile miles mph
    mg kg gram grams kilogram kilograms ounce ounces oz lb lbs ton tons tonne tonnes
    ml liter liters litre litres gallon gallons cup cups
    seconds minute minutes hour hours day days week weeks month months year years
    degree degrees kb mb gb tb
""".split()

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen
""".split()

# Common sentence-initial words, which are not treated as names even when capitalised.
SENTENCE_OPENERS = """
    the an this that these those there it he she they we you his her their each every all some if when while after
    before then how what which who where why find calculate compute solve given suppose in on at for from by with of
    to and but or as is are was were do does did der die das ein eine und le la les un une et de el los las en
""".split()

# Scripts written without spaces between words. Each character counts as a word.
_UNSPACED_SCRIPTS = "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()
)
_LETTER_PATTERN = rf"[a-zA-Z[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]]"
_CAPITALISED_WORD_PATTERN = rf"\p{{Lu}}\p{{Ll}}{_LETTER_PATTERN}*+"
_NON_NAME_PATTERN = "|".join(
    filter(str.isalpha, [*UNITS, *NUMBER_WORDS, *SENTENCE_OPENERS])
)
_NAME_PART_PATTERN = (
    rf"(?!(?i:{_NON_NAME_PATTERN})(?!{_LETTER_PATTERN})){_CAPITALISED_WORD_PATTERN}"
)
# The leading lookahead lets most words skip the ``_NON_NAME_PATTERN`` alternation.
_FULL_NAME_PATTERN = rf"(?={_CAPITALISED_WORD_PATTERN}[ -]\p{{Lu}}){_NAME_PART_PATTERN}(?:[ -]{_NAME_PART_PATTERN})++"
_OTHER_TOKEN_PATTERN = rf"{_FULL_NAME_PATTERN}|{_LETTER_PATTERN}++|[0-9]+(?:[.,][0-9]+)*+|[\p{{L}}\p{{Sc}}%]"
# Fast path: lower-case ASCII words and spaces make up most text, so handle them before checking any Unicode class.
_TOKEN_PATTERN = rf"[a-z]++(?= )|(?! )(?:{_OTHER_TOKEN_PATTERN})"
# Slot type codes. Every other word in a template is encoded as its 64-bit hash.
_NUMBER, _NAME, _UNIT = 1, 2, 3

_ITEM_KEY_COLUMNS = ["item", "has_slots"]
_MATCH_KEY_COLUMNS = ["document", *_ITEM_KEY_COLUMNS, "item_words", "width"]


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = 8,
    min_words: int = 13,
    min_passage_words: int = 5,
) -> DataFrame:
    """Return one row per document and item of ``benchmark_df`` (``item_id``, ``text``) that has leaked into it.

    An item has leaked if shared windows cover ``min_words`` of its words, or all of a shorter item. Windows that
    belong to an inconsistent alignment or are mostly placeholders count only if they match verbatim. A multi-word
    name counts as one word in a template. Copies are detected regardless of case and punctuation. The output columns
    are ``doc_id``, ``variant``, ``item_id``, ``matched_words``, ``item_share`` (the fraction of the item matched) and
    the ``reparameterised`` flag.

    Items with fewer than ``min_passage_words`` words are too short to indicate a leak within a longer text, so they
    match only whole documents. Their count is logged. Texts without words never match. Duplicate rows count once,
    and null ids are treated like any other id. Other columns are ignored, and empty input produces no rows.
    """
    items_df = materialize_and_cleanup(
        _flag_seed_windows(
            _build_benchmark_windows(benchmark_df, window_size, min_passage_words),
            min_words,
        )
    )
    width_counts = dict(
        items_df.filter("item_at = 1").groupBy("width").count().collect()
    )
    if n_short_items := sum(
        width_counts.pop(width)
        for width in list(width_counts)
        if width < min(min_passage_words, window_size)
    ):
        log.warning(
            "%d items have under %d words, and match only whole documents",
            n_short_items,
            min_passage_words,
        )

    short_doc_width = when(size("words") < min_passage_words, size("words"))
    texts_df = select_keyed_texts(docs_df).select(
        struct(*DOCUMENT_KEY_COLUMNS).alias("document"), "text"
    )
    windows_df = _build_windows(
        _tokenize_with_templates(texts_df),
        [short_doc_width, *map(lit, sorted(width_counts))],
        ["document"],
    )
    keyed_df = bloom_filter_rows(windows_df, items_df, "template_hash").select(
        "document", "at", "words", _join_key().alias("key")
    )
    shared_df = _shared_windows(
        materialize_and_cleanup(bloom_filter_rows(keyed_df, items_df, "key")), items_df
    )

    matches_df = _count_matched_words(shared_df).filter(
        col("matched_words") >= least("item_words", lit(min_words))
    )
    item_share = (col("matched_words") / col("item_words")).alias("item_share")
    best_match = F.max(struct(item_share, "is_verbatim", "matched_words")).alias("best")
    reparameterised = (~col("best.is_verbatim")).alias("reparameterised")
    leaks_df = matches_df.groupBy("document", "item").agg(best_match)
    return leaks_df.select(
        "document.*",
        "item.item_id",
        "best.matched_words",
        "best.item_share",
        reparameterised,
    )


def summarize_contamination(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and aggregated ``find_leaks`` metrics for each row of ``docs_df``."""
    summary_df = leaks_df.groupBy(struct(*DOCUMENT_KEY_COLUMNS).alias("document")).agg(
        count("*").alias("n_items"),
        F.sum("matched_words").alias("matched_words"),
        F.max("item_share").alias("item_share"),
        count_if("reparameterised").alias("n_reparameterised"),
    )
    joined_df = (
        docs_df.select(document_key().alias("document"))
        .join(summary_df, "document", "left")
        .fillna(0)
    )
    return joined_df.select(
        "document.doc_id",
        (col("n_items") > 0).alias("contaminated"),
        *summary_df.columns[1:],
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    key_col = get_unused_column_name(docs_df)
    contaminated_df = leaks_df.select(
        struct(*DOCUMENT_KEY_COLUMNS).alias(key_col)
    ).distinct()
    return (
        docs_df.withColumn(key_col, document_key())
        .join(contaminated_df, key_col, "left_anti")
        .drop(key_col)
    )


def _tokenize_with_templates(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with its lower-case ``words`` and ``template``.

    Each text produces two rows, one with slots and one without, distinguished by ``has_slots``.
    """

    def encode_token(token: Column, word: Column) -> Column:
        is_capitalised = (token != word) & (token != upper(token))
        return (
            when((word >= "0") & (word < ":"), _NUMBER)
            .when(
                word.isin(NUMBER_WORDS + UNITS),
                when(word.isin(UNITS), _UNIT).otherwise(_NUMBER),
            )
            .when(is_capitalised & ~word.isin(SENTENCE_OPENERS), _NAME)
            .otherwise(xxhash64(word))
        )

    def build_representation(has_slots: bool, words: str, template: Column) -> Column:
        return struct(
            lit(has_slots).alias("has_slots"),
            col(words).alias("words"),
            template.alias("template"),
        )

    # Sharp s upper-cases to "SS", so normalise it to "ss" to let a text match its upper-case copy.
    tokens = regexp_extract_all(
        replace(col("text"), lit("ß"), lit("ss")), lit(_TOKEN_PATTERN), 0
    )
    plain_text = replace(array_join("lowered", " "), lit("-"), lit(" "))
    with_slots = build_representation(True, "lowered", col("codes"))
    without_slots = build_representation(
        False, "plain", transform("plain", lambda word: xxhash64(word))
    )
    return (
        texts_df.withColumn("tokens", tokens)
        .withColumn("lowered", transform("tokens", lambda token: lower(token)))
        .withColumn("codes", zip_with("tokens", "lowered", encode_token))
        .withColumn("plain", when(size("lowered") > 0, split(plain_text, " ")))
        .select(
            *texts_df.drop("text").columns, inline(array(with_slots, without_slots))
        )
    )


def _build_windows(
    tokenized_df: DataFrame, widths: list[Column], keep_cols: list[str]
) -> DataFrame:
    """Explode texts into sliding windows of each width, with start position ``at``, ``words``, ``template`` and hash."""
    sized_df = tokenized_df.withColumn("width", explode(array(*widths)))
    width = col("width")
    starts = when(
        width.between(1, size("words")), sequence(lit(1), size("words") - width + 1)
    )
    slices = (
        F.slice(name, "at", "width").alias(name) for name in ("words", "template")
    )
    windows_df = sized_df.withColumn("at", explode(starts)).select(
        *keep_cols, "has_slots", "at", "width", *slices
    )
    return windows_df.withColumn("template_hash", xxhash64("has_slots", "template"))


def _join_key() -> Column:
    """Return a window's join key: its template hash, or the hash of its words if it is mostly slots.

    Slot-heavy windows, as in tables or headlines, would otherwise match every window with the same slot pattern.
    """
    is_selective = 4 * size(
        F.filter("template", lambda code: code.between(_NUMBER, _UNIT))
    ) < 3 * col("width")
    return when(is_selective, col("template_hash")).otherwise(xxhash64("words"))


def _build_benchmark_windows(
    benchmark_df: DataFrame, window_size: int, min_passage_words: int
) -> DataFrame:
    """Build the windows of each ``item``. Items under ``min_passage_words`` use only the plain-word representation."""
    items_df = _tokenize_with_templates(
        benchmark_df.select(
            struct("item_id", variant()).alias("item"), text_or_empty().alias("text")
        )
    )
    items_df = items_df.withColumn("item_words", size("words"))
    eligible_df = items_df.filter(
        ~col("has_slots") | (col("item_words") >= min_passage_words)
    )
    windows_df = _build_windows(
        eligible_df, [least("item_words", lit(window_size))], ["item", "item_words"]
    )
    keyed_df = windows_df.withColumn("key", _join_key())
    return materialize_and_cleanup(
        keyed_df.withColumnsRenamed(
            {"at": "item_at", "words": "item_values"}
        ).distinct()
    )


def _flag_seed_windows(windows_df: DataFrame, min_words: int) -> DataFrame:
    """Add an ``is_seed`` flag for the windows used to generate candidate pairs.

    A window is a seed unless its key is non-unique and it starts at or shortly after the item's most frequent window.
    Together, non-seed windows cover fewer words than a leak requires, so every leak includes a seed.
    """
    key_counts_df = windows_df.groupBy("key").agg(count("*").alias("shared_by"))
    position = col("item_at")
    is_shared = col("shared_by") > 1
    item_window = Window.partitionBy(_ITEM_KEY_COLUMNS)
    max_offset = least("item_words", lit(min_words)) - col("width") - 1
    hot_key_position = max_by(position, struct("shared_by", -position)).over(
        item_window
    )
    is_common = is_shared & (position - hot_key_position).between(0, max_offset)
    return (
        windows_df.join(repartition_for_skew_join(key_counts_df), "key")
        .withColumn("is_seed", ~is_common)
        .drop("shared_by")
    )


def _shared_windows(windows_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join document windows to item windows. Common phrases (non-seeds) are joined only for pairs that share a seed."""
    seed_matches_df = materialize_and_cleanup(
        windows_df.join(items_df.filter("is_seed"), "key")
    )
    candidates_df = (
        seed_matches_df.select("document", *_ITEM_KEY_COLUMNS)
        .distinct()
        .join(items_df.filter("NOT is_seed"), _ITEM_KEY_COLUMNS)
    )
    return seed_matches_df.unionByName(
        candidates_df.join(windows_df, ["document", "key"])
    )


def _count_matched_words(shared_df: DataFrame) -> DataFrame:
    """Compute ``matched_words`` and ``is_verbatim`` for each document and item representation."""

    def count_covered_words(starts_col: str) -> Column:
        return size(
            array_distinct(
                flatten(transform(starts_col, lambda i: sequence(i, i + width - 1)))
            )
        )

    def collect_union(arrays: Column) -> Column:
        return array_distinct(flatten(collect_set(arrays)))

    width = col("width")
    aligned_tokens = arrays_zip("template", "item_values", "words")
    alignments_df = shared_df.groupBy(
        *_MATCH_KEY_COLUMNS, col("at") - col("item_at")
    ).agg(
        collect_set("item_at").alias("all"),
        collect_set(when(col("words") == col("item_values"), col("item_at"))).alias(
            "verbatim"
        ),
        collect_union(
            F.filter(aligned_tokens, lambda token: token["template"].isin(_NAME, _UNIT))
        ).alias("slots"),
    )
    valid_starts = when(
        _is_slot_mapping_consistent(col("slots")), col("all")
    ).otherwise(col("verbatim"))
    agg_exprs = collect_union(valid_starts).alias("counted"), collect_union(
        col("verbatim")
    ).alias("verbatim")
    matches_df = (
        alignments_df.groupBy(_MATCH_KEY_COLUMNS)
        .agg(*agg_exprs)
        .withColumn("matched_words", count_covered_words("counted"))
    )
    return matches_df.withColumn(
        "is_verbatim", count_covered_words("verbatim") == col("matched_words")
    )


def _is_slot_mapping_consistent(slots: Column) -> Column:
    """Check that each item value maps to a single document value, and that names map one-to-one.

    ``slots`` holds (slot type, item value, document value) structs. A name token may include a preceding capitalised
    word, so target values are compared by their last word.
    """

    def has_unique_targets(mappings: Column, source: str, target: str) -> Column:
        sources = transform(
            mappings, lambda slot: xxhash64(slot["template"], slot[source])
        )
        pairs = zip_with(
            sources,
            mappings[target],
            lambda src, dst: xxhash64(src, substring_index(dst, " ", -1)),
        )
        return size(array_distinct(sources)) == size(array_distinct(pairs))

    name_slots = F.filter(slots, lambda slot: slot["template"] == _NAME)
    return has_unique_targets(slots, "item_values", "words") & has_unique_targets(
        name_slots, "words", "item_values"
    )
