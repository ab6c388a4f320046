"""Document fingerprints that identify exactly which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT; Goodrich and Mitzenmacher, 2011) of paragraph digests. Each
digest maps to one cell in each of three rows, and a cell stores a count, the XOR of its digests and the XOR of their
checksums. Subtracting two tables cancels their shared digests (Eppstein et al., "What's the Difference?", 2011).
A pure cell (one with a single digest left) can be decoded, and removing that digest from its other cells exposes more
pure cells. If this peeling process stalls, the tables are rebuilt at three times the width.

Everything runs as per-row column expressions, with no shuffle and near-linear cost in the number of paragraphs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    lit,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ridelens.llm.corpus import text_or_empty, with_struct_fields

# A paragraph is a non-blank line. It also ends at the first sentence boundary after 256 characters, so that texts
# without line breaks can still match partially.
PARAGRAPH_PATTERN = r"\S[^\r\n]{0,255}+[^\r\n.!?]*+[.!?]*+"

DEFAULT_WIDTH = 8

_TABLE_ROWS = 3
_GROWTH_FACTOR = 3
_CELL_FIELDS = ("count", "digests", "checksums")
_PEEL_RESULT_SCHEMA = "struct<only_first: array<bigint>, only_second: array<bigint>, width: int, is_complete: boolean>"
_INDEX_BITS = 32
# Loops run for at most _TURNS ** 2 iterations. A decodable table needs far fewer peeling passes.
_TURNS = 5


def paragraph_digests(
    text: Column | str, paragraph_pattern: str = PARAGRAPH_PATTERN
) -> Column:
    """Return the distinct 63-bit digests of a text's paragraphs, or an empty array for null or blank text."""
    paragraphs = regexp_extract_all(text_or_empty(text), lit(paragraph_pattern), 0)
    return array_distinct(
        transform(
            paragraphs,
            lambda paragraph: shiftrightunsigned(xxhash64(rtrim(paragraph)), 1),
        )
    )


def build_sketch(
    text: Column | str,
    width: int = DEFAULT_WIDTH,
    paragraph_pattern: str = PARAGRAPH_PATTERN,
) -> Column:
    """Build a struct of a text's IBLT ``cells`` (``width`` per row) and the ``digests`` needed to build wider tables."""

    def build_from_digests(digests: Column) -> Column:
        cells = _let(
            _digests_to_items(digests, 1), lambda items: _build_table(items, lit(width))
        )
        return struct(cells.alias("cells"), digests.alias("digests"))

    return _let(paragraph_digests(text, paragraph_pattern), build_from_digests)


def fingerprint(sketch: Column) -> Column:
    """Serialize the table from ``build_sketch`` to a string whose length does not grow with the text."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(":", *(F.hex(cell[name]) for name in _CELL_FIELDS))

    return array_join(transform(sketch["cells"], serialize_cell), ",")


def subtract_fingerprints(first: Column, second: Column) -> Column:
    """Decode the difference between two fingerprints of equal width, without the original texts.

    Returns a struct with the ``only_first`` and ``only_second`` digests, which are exhaustive if ``is_complete``.
    """
    return _peel(
        zip_with(_parse_fingerprint(first), _parse_fingerprint(second), _subtract_cells)
    )


def diff_sketches(first: Column, second: Column) -> Column:
    """Compare two ``build_sketch`` results, retrying with wider tables if decoding is incomplete.

    Returns a struct with the sorted ``only_first`` and ``only_second`` digests, the final table ``width``, and
    ``likeness``: the Jaccard similarity of the paragraph sets, defined as 1 if both are empty.
    """

    def try_decode(prev_result: Column) -> Column:
        signed_items = concat(
            _digests_to_items(first["digests"], 1),
            _digests_to_items(second["digests"], -1),
        )
        wider_table = _let(
            signed_items,
            lambda items: _build_table(items, _GROWTH_FACTOR * prev_result["width"]),
        )
        return _peel(
            when(
                prev_result.isNull(),
                zip_with(first["cells"], second["cells"], _subtract_cells),
            ).otherwise(wider_table)
        )

    def finalize_result(result: Column) -> Column:
        intersection_size = size(first["digests"]) - size(result["only_first"])
        similarity = try_divide(
            intersection_size, size(first["digests"]) + size(result["only_second"])
        )
        return result.dropFields("is_complete").withField(
            "likeness", coalesce(similarity, lit(1.0))
        )

    return _let(
        _repeat(
            lit(None).cast(_PEEL_RESULT_SCHEMA),
            try_decode,
            lambda result: result["is_complete"],
        ),
        finalize_result,
    )


def with_fingerprints(docs_df: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full text, overwriting any existing column with that name.

    Texts with the same paragraphs have the same fingerprint, and null text is treated as empty.
    All rows are preserved, including duplicates, and empty input returns an empty DataFrame.
    """
    return docs_df.withColumn("fingerprint", fingerprint(build_sketch("text", width)))


def compare_versions(
    versions_df: DataFrame, first_col: str, second_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns and add the ``diff_sketches`` fields, overwriting any columns with the same names.

    Null text is treated as empty, and a paragraph repeated within a text counts once. All rows are preserved, including
    duplicates, and empty input returns an empty DataFrame.
    """
    sketches = transform(
        array(first_col, second_col), lambda text: build_sketch(text, width)
    )
    return with_struct_fields(
        versions_df, _let(sketches, lambda pair: diff_sketches(pair[0], pair[1]))
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per reference."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _repeat(
    initial_state: Column,
    step: Callable[[Column], Column],
    is_done: Callable[[Column], Column],
) -> Column:
    """Apply ``step`` until ``is_done``. A fold cannot exit early, so two are nested to limit no-op iterations."""

    def iterate(state: Column, body: Callable[[Column], Column]) -> Column:
        iterations = sequence(lit(1), lit(_TURNS))
        return aggregate(
            iterations,
            state,
            lambda acc, _: when(is_done(acc), acc).otherwise(body(acc)),
        )

    return iterate(initial_state, lambda state: iterate(state, step))


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_CELL_FIELDS, (count, digests, checksums))
        )
    )


def _add_cells(cell: Column, other: Column) -> Column:
    return _make_cell(
        cell["count"] + other["count"],
        *(cell[name].bitwiseXOR(other[name]) for name in _CELL_FIELDS[1:])
    )


def _subtract_cells(cell: Column, other: Column) -> Column:
    return _make_cell(
        cell["count"] - other["count"],
        *(cell[name].bitwiseXOR(other[name]) for name in _CELL_FIELDS[1:])
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 1)


def _digests_to_items(digests: Column, count: int) -> Column:
    """Convert each digest to an *item*: a cell that contains only that digest."""
    return transform(
        digests, lambda digest: _make_cell(lit(count), digest, _checksum(digest))
    )


def _cell_indices(item: Column, width: Column) -> list[Column]:
    """Return the item's cell index for each table row. Its digest and checksum are already hashes, so they are reused."""
    hashes = (
        item["digests"],
        item["checksums"],
        shiftright(item["digests"].bitwiseXOR(item["checksums"]), 31),
    )
    return [row * width + value % width for row, value in enumerate(hashes)]


def _build_table(items: Column, width: Column) -> Column:
    zero = lit(0).cast("long")
    return _update_cells(
        array_repeat(_make_cell(lit(0), zero, zero), _TABLE_ROWS * width),
        items,
        width,
        _add_cells,
    )


def _update_cells(
    cells: Column,
    items: Column,
    width: Column,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine each item with its three cells. ``items`` and ``width`` must be cheap to evaluate repeatedly.

    Each sort key packs a cell index into the high bits and a 1-based item index into the low bits. Item index 0 marks
    the start of a cell, so after sorting, a cell's items lie between two consecutive markers.
    """
    stride = lit(1 << _INDEX_BITS)

    def build_row_keys(row: int) -> Column:
        return transform(
            items, lambda item, i: _cell_indices(item, width)[row] * stride + i + 1
        )

    def apply_updates(item_indices: Column, offsets: Column) -> Column:
        def update_cell(cell: Column, cell_idx: Column) -> Column:
            n_items = offsets[cell_idx + 1] - offsets[cell_idx] - 1
            cell_item_indices = F.slice(item_indices, offsets[cell_idx] + 2, n_items)
            merged_cell = aggregate(
                cell_item_indices,
                cell,
                lambda acc, item_idx: combine(acc, element_at(items, item_idx)),
            )
            return when(n_items == 0, cell).otherwise(merged_cell)

        return transform(cells, update_cell)

    def group_and_update(item_indices: Column) -> Column:
        offsets = F.filter(
            sequence(lit(0), size(item_indices) - 1), lambda i: item_indices[i] == 0
        )
        return _let(
            offsets, lambda bound_offsets: apply_updates(item_indices, bound_offsets)
        )

    start_markers = sequence(lit(0).cast("long"), _TABLE_ROWS * width * stride, stride)
    sorted_keys = sort_array(
        concat(start_markers, *map(build_row_keys, range(_TABLE_ROWS)))
    )
    return _let(
        transform(sorted_keys, lambda key: (key % stride).cast("int")), group_and_update
    )


def _parse_fingerprint(fingerprint_text: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            *(
                conv(fields[i], 16, 10).cast(dtype)
                for i, dtype in enumerate(("int", "long", "long"))
            )
        )

    return transform(
        transform(split(fingerprint_text, ","), lambda text: split(text, ":")),
        parse_cell,
    )


def _peel(table: Column) -> Column:
    """Decode a table by repeatedly removing the digests of pure cells until no pure cell remains."""

    def make_state(cells: Column, decoded_items: Column, is_complete: Column) -> Column:
        return struct(
            cells.alias("cells"),
            decoded_items.alias("found"),
            is_complete.alias("is_complete"),
        )

    def find_pure_cells(cells: Column, width: Column) -> Column:
        """Return the pure cells, keeping only the first when a digest is pure in several rows."""

        def is_first_pure_cell(cell: Column, cell_idx: Column) -> Column:
            first_idx, second_idx, _ = (
                idx.cast("int") for idx in _cell_indices(cell, width)
            )
            is_pure = (F.abs(cell["count"]) == 1) & (
                cell["checksums"] == _checksum(cell["digests"])
            )
            has_no_earlier_match = (cells[first_idx] != cell) & (
                (cell_idx == second_idx) | (cells[second_idx] != cell)
            )
            return is_pure & ((cell_idx == first_idx) | has_no_earlier_match)

        return F.filter(cells, is_first_pure_cell)

    def peel_once(state: Column, width: Column) -> Column:
        def remove_items(items: Column) -> Column:
            updated_cells = _update_cells(state["cells"], items, width, _subtract_cells)
            next_state = make_state(
                updated_cells, concat(state["found"], items), lit(False)
            )
            terminal_state = make_state(
                lit(None), state["found"], array_max(state["cells"]["checksums"]) == 0
            )
            return when(size(items) > 0, next_state).otherwise(terminal_state)

        return _let(find_pure_cells(state["cells"], width), remove_items)

    def build_result(final_state: Column, width: Column) -> Column:
        def get_digests_by_sign(sign: int) -> Column:
            return sort_array(
                F.filter(final_state["found"], lambda item: item["count"] == sign)[
                    "digests"
                ]
            )

        return struct(
            get_digests_by_sign(1),
            get_digests_by_sign(-1),
            width,
            final_state["is_complete"],
        ).cast(_PEEL_RESULT_SCHEMA)

    def decode_table(cells: Column) -> Column:
        def decode_with_width(width: Column) -> Column:
            initial_state = make_state(cells, F.slice(cells, 1, 0), lit(False))
            final_state = _repeat(
                initial_state,
                lambda state: peel_once(state, width),
                lambda state: state["cells"].isNull(),
            )
            return _let(final_state, lambda state: build_result(state, width))

        return _let((size(cells) / _TABLE_ROWS).cast("int"), decode_with_width)

    return _let(table, decode_table)
