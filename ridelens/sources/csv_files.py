"""Read CSV files from different producers with Spark's CSV reader, resolving columns from each file's header.

A first pass reads the files as text to validate their encoding, extract their headers and detect multiline records.
Files with the same layout are then read together with an explicit schema. Spark splits a file across tasks unless it
has multiline records, so how a file is read depends on its content and never on its size.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    bool_and,
    bool_or,
    btrim,
    coalesce,
    col,
    concat,
    count,
    instr,
    is_valid_utf8,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from ridelens.functions.literals import string_array_literal
from ridelens.locations import Location
from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.shaping import union_all
from ridelens.scratch import materialize, materialize_union
from ridelens.sources import csv_dialect
from ridelens.sources.file_scans import batched, relative_path_column, scan_files

# File statuses. Empty files and marker files contain no records, so they are not reported as errors.
READABLE = "readable"
EMPTY = "empty"
MARKER = "marker"
NOT_UTF8 = "not_utf8"
BAD_HEADER = "bad_header"
MISSING_COLUMNS = "missing_columns"

_QUOTED_PATTERN = r'"(?:[^"\r]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!")[^,\r]*+)'
_COMPLETE_RECORD_PATTERN = rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
# Success markers and checksum files that Hadoop and Spark write alongside their output.
_MARKER_FILE_PATTERN = r"^(_SUCCESS|\..*\.crc)\z"
_LAYOUTS_PER_JOB = 16


class _Layout(NamedTuple):
    places: tuple[int | None, ...]
    width: int
    spans_lines: bool
    ends_in_return: bool


class CsvFiles:
    """Validates and reads a subset of the files that ``list_files`` returns for a folder.

    ``header_variants`` are alternative lists of header names for the same columns; the first provides the output names.
    A file uses the first variant whose name for the first ``required`` column is in its header, or else the last one.
    """

    def __init__(
        self,
        folder: Location,
        files: DataFrame,
        header_variants: Sequence[Sequence[str]],
        required: Sequence[str],
    ) -> None:
        self._folder = folder
        self._columns = list(header_variants[0])
        required_indices = [self._columns.index(name) for name in required]
        file_info = _inspect_files(
            folder,
            files,
            [variant[i] for variant in header_variants for i in required_indices],
        )
        self._files = materialize(
            _validate_files(
                files.join(file_info, "path", "left"), header_variants, required_indices
            )
        )

    def statuses(self) -> DataFrame:
        """Return each file's ``path``, ``size``, ``modified`` time and ``status``, and its ``problem`` if rejected."""
        return self._files.drop(*_Layout._fields)

    def records(self, parsers: Mapping[str, Callable[[str], Column]]) -> DataFrame:
        """Return the records of all readable files, with their ``path`` and 1-based ``source_row`` number.

        Columns without a parser remain strings. Unknown columns are ignored, and missing or empty ones are null. Blank
        lines are skipped.
        """
        paths_by_layout = defaultdict(list)
        for file in self._files.filter(col("status") == READABLE).toLocalIterator():
            paths_by_layout[
                _Layout(
                    tuple(file.places),
                    file.width,
                    file.spans_lines,
                    file.ends_in_return,
                )
            ].append(file.path)
        paths_by_layout = paths_by_layout or {
            _Layout((None,) * len(self._columns), 1, False, False): []
        }
        scans = (
            self._as_written(layout, paths, parsers)
            for layout, paths in paths_by_layout.items()
        )
        parsed_cols = {name: parse(name) for name, parse in parsers.items()}
        df = materialize_union(
            union_all(batch).withColumns(parsed_cols)
            for batch in batched(scans, _LAYOUTS_PER_JOB)
        )
        return (
            self._numbered(df)
            .select("path", "source_row", *self._columns)
            .filter("source_row > 0")
        )

    def _as_written(
        self, layout: _Layout, paths: list[str], parsers: Mapping[str, object]
    ) -> DataFrame:
        """Read all records as strings, including the header, with a ``serial`` that is consecutive within a split."""

        def read_csv(reader: DataFrameReader, input_paths: list[str]) -> DataFrame:
            schema_ddl = ", ".join(
                f"field_{index} string" for index in range(layout.width)
            )
            # Set lineSep explicitly: with auto-detection, the parser also normalizes line endings inside quotes.
            line_options = (
                {"lineSep": "\n"} if layout.spans_lines else {"multiLine": False}
            )
            return reader.csv(
                input_paths, schema_ddl, **csv_dialect.READ_OPTIONS | line_options
            )

        def build_field_expr(name: str, index: int | None) -> str:
            if index is None:
                return f"string(NULL) AS {name}"
            value = f"field_{index}"
            if layout.spans_lines and (layout.ends_in_return or name in parsers):
                null_checks = (
                    f" AND field_{i} IS NULL"
                    for i in sorted({index + 1, layout.width - 1})
                )
                ends_line = rf"endswith({value}, '\r')" + (
                    "".join(null_checks) if index < layout.width - 1 else ""
                )
                value = f"if({ends_line}, nullif(left({value}, length({value}) - 1), ''), {value})"
            return f"{value} AS {name}"

        not_null_checks = [
            f"field_{index} IS NOT NULL" for index in layout.places if index
        ]
        df = scan_files(self._folder, paths, read_csv).filter(
            " OR ".join([*not_null_checks, r"field_0 RLIKE '[^\\x00-\\x20]'"])
        )
        field_exprs = map(build_field_expr, self._columns, layout.places)
        return df.selectExpr(
            "uri",
            "block_start",
            "monotonically_increasing_id() AS serial",
            *field_exprs,
        )

    def _numbered(self, df: DataFrame) -> DataFrame:
        """Number each file's records using cumulative split offsets, so only the per-split counts are shuffled."""
        split_keys = ["uri", "block_start"]
        splits = df.groupBy(split_keys).agg(
            F.min("serial").alias("first"), count("*").alias("records")
        )
        rows_before = F.sum("records").over(
            Window.partitionBy("uri").orderBy("block_start")
        ) - col("records")
        offsets = materialize(
            splits.select(
                *split_keys,
                relative_path_column(self._folder),
                (rows_before - col("first")).alias("shift"),
            )
        )
        return df.join(broadcast_if_small(offsets), split_keys).withColumn(
            "source_row", col("serial") + col("shift")
        )


def _inspect_files(
    folder: Location, files: DataFrame, header_names: Sequence[str]
) -> DataFrame:
    """Return the ``header`` and the ``is_utf8`` and ``spans_lines`` (multiline) flags of each non-blank file.

    Only lines containing one of ``header_names`` are shuffled, so the header is null if it contains none of them.
    """
    paths = [
        file.path for file in files.filter("size > 0").select("path").toLocalIterator()
    ]
    lines = scan_files(
        folder,
        paths,
        lambda reader, input_paths: reader.text(input_paths, lineSep="\n"),
    )
    line = col("value")
    is_simple_line = ~line.contains('"') & instr(line, "\r").isin(0, length(line))
    header_candidate = coalesce(
        *(when(line.contains(name), line) for name in header_names)
    ).alias("header")
    split_stats = (
        lines.filter(line.rlike(r"[^\x00-\x20]"))
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("uri", "block_start", header_candidate)
        .agg(
            F.min("serial").alias("serial"),
            bool_and(is_valid_utf8(line)).alias("is_utf8"),
            bool_or(~(is_simple_line | line.rlike(_COMPLETE_RECORD_PATTERN))).alias(
                "spans_lines"
            ),
        )
    )
    return split_stats.groupBy(relative_path_column(folder)).agg(
        min_by("header", struct("block_start", "serial")).alias("header"),
        bool_and("is_utf8").alias("is_utf8"),
        bool_or("spans_lines").alias("spans_lines"),
    )


def _validate_files(
    file_info: DataFrame,
    header_variants: Sequence[Sequence[str]],
    required_indices: Sequence[int],
) -> DataFrame:
    """Determine each file's ``status``, ``problem`` and ``_Layout`` fields."""
    header = coalesce("header", lit(""))
    header_names = col("titles")
    status = col("status")
    fields = regexp_extract_all(
        concat(lit(","), header), lit(rf",({_QUOTED_PATTERN}|[^,\r]*+)"), 1
    )
    variant_matches = (
        when(
            array_contains(header_names, variant[required_indices[0]]),
            string_array_literal(variant),
        )
        for variant in header_variants
    )
    expected_names = coalesce(
        *variant_matches, string_array_literal(header_variants[-1])
    )
    missing_cols = array_except(
        array(*(col("names")[i] for i in required_indices)), header_names
    )
    failure_status = (
        when(col("is_utf8").isNull(), EMPTY)
        .when(~col("is_utf8"), NOT_UTF8)
        .when(~header.rlike(_COMPLETE_RECORD_PATTERN), BAD_HEADER)
        .when(size(missing_cols) > 0, MISSING_COLUMNS)
    )
    error_message = (
        when(status == NOT_UTF8, "not UTF-8")
        .when(status == BAD_HEADER, "the header is not one line of CSV")
        .when(
            status == MISSING_COLUMNS,
            concat(lit("missing columns: "), array_join(missing_cols, ", ")),
        )
    )
    status_expr = (
        when(failure_status.isNull(), READABLE)
        .when(col("file_name").rlike(_MARKER_FILE_PATTERN), MARKER)
        .otherwise(failure_status)
    )
    return (
        file_info.withColumn(
            "titles", transform(fields, lambda field: btrim(field, lit('"')))
        )
        .withColumn("names", expected_names)
        .withColumn("status", status_expr)
        .select(
            *(
                "path",
                "size",
                "modified",
                "status",
                error_message.alias("problem"),
                "spans_lines",
            ),
            transform(
                "names",
                lambda name: nullif(array_position(header_names, name), lit(0)) - 1,
            ).alias("places"),
            size(header_names).alias("width"),
            header.endswith("\r").alias("ends_in_return"),
        )
    )
