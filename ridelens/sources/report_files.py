"""Reports as small files for a spreadsheet, such as ``<folder>/2026/MAR/route=HX/1-Headway-MAR-2026.csv``."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    element_at,
    format_string,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    to_csv,
    url_decode,
)

from ridelens import standards
from ridelens.functions.bands import Band
from ridelens.functions.literals import string_array_literal
from ridelens.locations import AnyPath, Location, ManagedFolder, parallel_map
from ridelens.months import MONTH_ABBREVIATIONS, Month
from ridelens.operators.shaping import union_all
from ridelens.sources import safe_folder


@dataclass(frozen=True)
class Section:
    """A monthly report section: its file name prefix, bands, metrics and the subset of metrics that are counts."""

    file: str
    bands: Sequence[Band]
    metrics: Sequence[str]
    counts: Sequence[str] = ()


_LOAD_METRICS = ("loops", *(band.label for band in standards.REPORT_LOAD_CLASSES))
TABLE_SECTIONS = {
    "headway": Section(
        "1-Headway", standards.HEADWAY_BANDS, ("met", "p50", "p75", "p90")
    ),
    "capacity": Section(
        "2-Capacity", standards.CAPACITY_BANDS, _LOAD_METRICS, _LOAD_METRICS
    ),
    "travel_time": Section(
        "3-TravelTime",
        standards.TRAVEL_TIME_BANDS,
        ("loops", "inbound_min", "outbound_min"),
        ["loops"],
    ),
}
TOTAL_SECTION = Section(
    "TotalBoardings", [Band("all", None, None)], ["boardings"], ["boardings"]
)
SECTIONS = {**TABLE_SECTIONS, "total": TOTAL_SECTION}

# The partition value that Spark writes for an empty route code.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_report(
    sections: Mapping[str, DataFrame], months: Iterable[Month], folder: AnyPath
) -> None:
    """Write the four report files for each route and month, replacing all existing output for those months.

    Each section has ``route``, ``year_month``, ``band``, ``band_order`` and its metrics. ``total`` has a row for every
    route and month.
    """
    year = substring_index("year_month", "-", 1)
    month = element_at(
        string_array_literal(MONTH_ABBREVIATIONS),
        substring_index("year_month", "-", -1).cast("int"),
    )

    def build_path(prefix: str, extension: str) -> Column:
        return format_string(f"%1$s %2$s {prefix}-%2$s-%1$s.{extension}", year, month)

    totals = sections["total"]
    total_line = format_string(
        "Total boardings of %s %s: %d passengers", month, year, "boardings"
    )
    lines = [
        _build_output_lines(
            totals, build_path(TOTAL_SECTION.file, "txt"), lit(0), total_line
        )
    ]
    for name, section in TABLE_SECTIONS.items():
        columns = ["band", *section.metrics]
        lines.append(
            _csv_lines(
                totals,
                sections[name],
                build_path(section.file, "csv"),
                col("band_order"),
                columns,
            )
        )
    _overwrite_files(
        union_all(lines), folder, [_month_folder(month) for month in months]
    )


def read_metrics(folder: Location, months: Iterable[Month]) -> DataFrame:
    """Read the months' published values, one row per ``route``, ``month``, ``section``, ``band`` and ``metric``."""
    safe_folder.require_complete(folder)
    month_folders = [folder / _month_folder(month) for month in months]
    paths = [
        f"{month_folder}/route=*"
        for month_folder in month_folders
        if month_folder.exists()
    ]
    tables = {
        name: folder.spark.read.csv(
            paths,
            _section_schema(section),
            header=True,
            enforceSchema=False,
            mode="FAILFAST",
            pathGlobFilter=f"{section.file}-*",
        )
        for name, section in TABLE_SECTIONS.items()
    }
    total_lines = folder.spark.read.text(
        paths, pathGlobFilter=f"{TOTAL_SECTION.file}-*"
    )
    boardings = regexp_extract("value", ": (-?[0-9]+) passengers$", 1).cast("double")
    tables["total"] = total_lines.select(
        lit("all").alias("band"), boardings.alias("boardings"), "_metadata"
    )
    # The route is percent-encoded twice: in the partition name, then in the file URI. Neither encodes a space as "+".
    encoded_route = regexp_extract(
        col("_metadata.file_path"), "/route=([^/]*)/[^/]*$", 1
    )
    route = url_decode(url_decode(replace(encoded_route, lit("+"), lit("%252B"))))
    path_columns = {
        "route": replace(route, lit(_HIVE_DEFAULT_PARTITION)),
        "month": regexp_extract(col("_metadata.file_name"), "-([A-Z]{3})-", 1),
    }
    return union_all(
        unpivot_section(name, df.withColumns(path_columns), "month")
        for name, df in tables.items()
    )


def unpivot_section(name: str, section: DataFrame, *keys: str) -> DataFrame:
    """Unpivot a section's metrics into ``route``, any extra keys, ``section``, ``band``, ``metric`` and ``value``."""
    return section.unpivot(
        ["route", *keys, "band"], list(SECTIONS[name].metrics), "metric", "value"
    ).select(
        "route",
        *keys,
        lit(name).alias("section"),
        "band",
        "metric",
        col("value").cast("double"),
    )


def write_dashboards(dashboard: DataFrame, year: int, folder: AnyPath) -> None:
    """Write ``<year>/dashboard/route=HX/Dashboard-<year>.csv`` for every route, sorted by section and band."""
    row_keys = [
        f"{name} {band.label} {metric}"
        for name, section in SECTIONS.items()
        for band in section.bands
        for metric in section.metrics
    ]
    sort_key = array_position(
        string_array_literal(row_keys), concat_ws(" ", "section", "band", "metric")
    )
    routes = dashboard.filter("section = 'total'")
    path = lit(f"{year} dashboard Dashboard-{year}.csv")
    lines = _csv_lines(
        routes, dashboard, path, sort_key, dashboard.drop("route").columns
    )
    _overwrite_files(lines, folder, [f"{year}/dashboard"])


def _month_folder(month: Month) -> str:
    return f"{month.year}/{month.abbreviation}"


def _section_schema(section: Section) -> str:
    return ", ".join(
        ["band string", *(f"{metric} double" for metric in section.metrics)]
    )


def _csv_lines(
    files: DataFrame,
    rows: DataFrame,
    path: Column,
    sort_key: Column,
    columns: Sequence[str],
) -> DataFrame:
    headers = _build_output_lines(files, path, lit(0), lit(",".join(columns)))
    return headers.union(
        _build_output_lines(rows, path, sort_key, to_csv(struct(*columns)))
    )


def _build_output_lines(
    df: DataFrame, path: Column, sort_key: Column, text: Column
) -> DataFrame:
    """Build one row per line. ``path`` holds the route's parent folders and the file name, separated by spaces."""
    return df.select(
        "route", path.alias("path"), sort_key.alias("place"), text.alias("text")
    )


def _overwrite_files(lines: DataFrame, folder: AnyPath, parts: list[str]) -> None:
    """Write one part file per route and path, then rename them in parallel, since Spark cannot set file names."""
    change = safe_folder.begin_change(Location(lines.sparkSession, folder))
    temp_folder = ManagedFolder(change.folder)
    by_route = lines.repartition(
        lines.sparkSession.sparkContext.defaultParallelism, "route"
    )
    sorted_lines = by_route.sortWithinPartitions("route", "path", "place").drop("place")
    sorted_lines.write.partitionBy("route", "path").text(str(temp_folder.location))

    def rename_part_file(part_file: str) -> None:
        route, path, _ = part_file.split("/")
        *parents, file_name = path.removeprefix("path=").split()
        (temp_folder.location / part_file).move_to(
            change.staged / "/".join([*parents, route, file_name])
        )

    parallel_map(rename_part_file, temp_folder.location.entries(depth=3))
    temp_folder.discard()
    change.commit(parts)
