"""Tests for the report and study CLI commands and the files and auxiliary tables they publish."""

import csv
from datetime import date

import pytest
from pyspark.sql.functions import lit

from ridelens import cli
from ridelens.functions.clock import at
from ridelens.locations import Location
from ridelens.months import Month
from ridelens.operators.network import Network
from ridelens.plans import demand_studies, report
from ridelens.queries.definitions import build_query_sql
from ridelens.schemas import VISITS
from ridelens.scratch import get_checkpoint_dir
from ridelens.sources.dated_table import DatePartitionedTable
from ridelens.sources.ping_store import PingStore
from tests.builders import (
    HUB_A,
    LOT,
    TERMINAL,
    device_archive,
    ping,
    pings,
    raw_record,
    table,
    values,
    visit,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect

APRIL = date(2026, 4, 6)


@pytest.fixture
def run(spark, awkward_folder, tmp_path):
    """Provide a runner that executes a CLI command on the synthetic tables and returns a reader for its outputs."""

    def run_command(command: str):
        cli.main(
            [
                *command.split(),
                "--tables",
                str(awkward_folder),
                "--output",
                str(tmp_path),
            ]
        )
        return lambda name: spark.read.parquet(str(tmp_path / name))

    return run_command


def test_report_files_match_reference_sql(run, awkward_folder, tmp_path):
    run("report --year 26 --month 03")
    sections = {
        "1-Headway": "headway",
        "2-Capacity": "capacity",
        "3-TravelTime": "travel_time",
    }
    metrics = []
    for folder in (tmp_path / "2026/MAR").iterdir():
        route = folder.name.removeprefix("route=")
        for stem, section in sections.items():
            for row in csv.DictReader(
                (folder / f"{stem}-MAR-2026.csv").read_text().splitlines()
            ):
                band = row.pop("band")
                metrics += [
                    (route, section, band, name, float(text) if text else None)
                    for name, text in row.items()
                ]
        total = (folder / "TotalBoardings-MAR-2026.txt").read_text().split()[-2]
        metrics.append((route, "total", "all", "boardings", float(total)))
    assert_same_rows(
        metrics,
        connect(awkward_folder).sql(build_query_sql("monthly_report")).fetchall(),
    )


def test_rerun_overwrites_only_target_month(spark, network, tmp_path):
    first_loop = [
        ping(TERMINAL, at(9, 50)),
        ping(HUB_A, at(9, 55), boardings=12),
        ping(TERMINAL, at(9, 59)),
    ]
    second_loop = [ping(HUB_A, at(10, 5)), ping(TERMINAL, at(10, 12))]
    pings_df = pings(
        spark, *first_loop, *second_loop, ping(LOT, at(8), event_date=APRIL)
    )
    report.publish_report(pings_df, network, Month(2026, 3), tmp_path)
    report.publish_report(pings_df, network, Month(2026, 4), tmp_path)
    no_loops_csv = tmp_path / "2026/APR/route=R/3-TravelTime-APR-2026.csv"
    assert no_loops_csv.read_text() == "band,loops,inbound_min,outbound_min\n"

    assert report.publish_report(
        pings_df.limit(0), network, Month(2026, 4), tmp_path
    ).isEmpty()
    march_dir = tmp_path / "2026/MAR/route=R"
    assert not (tmp_path / "2026/APR").exists()
    assert (
        march_dir / "TotalBoardings-MAR-2026.txt"
    ).read_text() == "Total boardings of MAR 2026: 12 passengers\n"
    assert (march_dir / "3-TravelTime-MAR-2026.csv").read_text().splitlines()[1:] == [
        "7-10a,1,5.0,4.0",
        "10a-4p,1,6.0,7.0",
    ]


def test_republishing_month_updates_only_its_dashboard_column(spark, network, tmp_path):
    special_char_route = lit("R+1 %41/é")
    route_dfs = (
        df.withColumn("route", special_char_route)
        for df in (network.profiles, network.patterns)
    )
    renamed_network = Network(*route_dfs, network.inventory)
    PingStore(spark, tmp_path / "store").merge(
        pings(
            spark,
            ping(LOT, at(8), boardings=5),
            ping(LOT, at(8), boardings=7, event_date=APRIL),
        )
    )
    columns = "route", "value_feb", "value_mar", "value_apr", "year_total"
    dashboard = report.yearly_dashboard(
        spark, "26", tmp_path / "store", renamed_network, tmp_path
    )
    assert values(dashboard.filter("section = 'total'"), *columns) == [
        ("R+1 %41/é", None, 5, 7, 12)
    ]
    pytest.raises(
        ValueError,
        report.yearly_dashboard,
        spark,
        "2026",
        tmp_path / "store",
        renamed_network,
        tmp_path,
    )

    report.publish_report(
        pings(spark, ping(LOT, at(8), boardings=6)),
        renamed_network,
        Month(2026, 3),
        tmp_path,
    )
    cli.main(
        f"dashboard --year 26 --gather-only --tables {tmp_path} --output {tmp_path}".split()
    )
    (file,) = tmp_path.glob("2026/dashboard/route=*/Dashboard-2026.csv")
    lines = file.read_text().splitlines()
    assert [line.rstrip(",") for line in lines[1:6:4]] == [
        "headway,5-6a,met",
        "headway,6-7a,met",
    ]
    assert lines[-1] == "total,all,boardings,,,6.0,7.0,,,,,,,,,13.0"
    assert report.publish_dashboards(spark, 2025, tmp_path).isEmpty()


def test_report_runs_from_stored_visits_and_retains_only_metric_tables(
    spark, run, network, tmp_path
):
    visits_df = table(spark, VISITS, [visit(LOT, at(8), visit_seq=1, boardings=4)])
    DatePartitionedTable(spark, tmp_path / "visits", VISITS).append(visits_df)
    run(f"report --year 26 --month 03 --visits {tmp_path}/visits")
    assert (
        (tmp_path / "2026/MAR/route=R/TotalBoardings-MAR-2026.txt")
        .read_text()
        .endswith(": 4 passengers\n")
    )

    checkpoint_dir = Location(spark, get_checkpoint_dir(spark))
    entries_before = set(checkpoint_dir.entries())
    report.publish_from_visits(visits_df, network, [Month(2026, 3)], tmp_path)
    (new_entry,) = set(checkpoint_dir.entries()) - entries_before
    assert (checkpoint_dir / new_entry).entries() == [
        "capacity",
        "headway",
        "total",
        "travel_time",
    ]


def test_store_audit_reports_missing_records_per_upload(spark, tmp_path):
    stored = raw_record("260430235900")
    missing = raw_record("260501000100")
    (tmp_path / "stored260430.txt.zip").write_bytes(device_archive(stored))
    cli.main(
        f"ingest --year 26 --month 04 --source {tmp_path} --store {tmp_path}/store".split()
    )
    for status, records in {
        "partial": [stored, missing, missing],
        "absent": [missing],
        "no_rows": [raw_record("x")],
    }.items():
        (tmp_path / f"{status}260430.txt.zip").write_bytes(device_archive(*records))
    (tmp_path / "unreadable260430.txt.zip").touch()
    cli.main(
        f"audit-store --year 26 --source {tmp_path} --store {tmp_path}/store --output {tmp_path}/audit".split()
    )
    counts = {
        "stored": (1, 0),
        "partial": (3, 2),
        "absent": (1, 1),
        "no_rows": (0, 0),
        "unreadable": (None, None),
    }
    expected = [
        (f"{status}260430.txt.zip", date(2026, 4, 30), *counts[status], status)
        for status in counts
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/audit/files"), expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit/months_to_ingest"), [("2026-05", 3)]
    )


@pytest.mark.parametrize(
    ("line", "defined", "others"),
    [
        ("study hub-peak", ["peak_buckets", "cumulative_flow"], ["daily_totals"]),
        ("study afternoon-crowding", [], ["rates"]),
        ("study afternoon-fence", ["outlier_rates"], ["fences"]),
        ("study morning-crowding", ["lot_boardings"], []),
        ("study annex-load", ["top_runs", "top_run_breakdown", "top_loads"], []),
        ("study consolidation", ["worst_consolidations"], []),
        ("study ping-usage", ["ping_usage_counts"], ["unrouted_runs"]),
        ("peak-hours --start 2026-03-02 --end 2026-04-17", [], ["sample"]),
        ("ridership", [], ["monthly"]),
        (
            "roadworks --start 2026-02-25 --change 2026-03-26 --end 2026-04-24",
            ["travel_time_before_after", "bunching_cv"],
            ["hourly_effects", "regression", "headway_variance_test"],
        ),
    ],
)
def test_studies_publish_auxiliary_tables(run, awkward_folder, line, defined, others):
    read_output = run(line)
    for name in defined:
        assert_matches_sql(
            read_output(name), connect(awkward_folder), build_query_sql(name)
        )
    assert not any(read_output(name).isEmpty() for name in others)


def test_merged_visit_counts_match_pairing_audit(run):
    read_output = run("pairing-audit")
    merged_df = read_output("fused_sheet")
    assert_same_rows(
        merged_df.groupBy("route").count(),
        read_output("audit").select("route", "rows_after"),
    )
    assert values(
        merged_df.filter("fused").select("stop_id").distinct(), "stop_id"
    ) == [999]


def test_service_review_processes_each_month_independently(
    spark, run, network, awkward_folder, tmp_path
):
    demand_studies.monthly_service_review(
        pings(spark, ping(LOT, 0), ping(LOT, 0, event_date=APRIL)), network, tmp_path
    )
    read_output = run("service-review --months 2026-03")
    march_db = connect(awkward_folder)
    march_db.execute(
        f"CREATE OR REPLACE VIEW pings AS FROM '{awkward_folder}/pings.parquet' WHERE month(event_date) = 3"
    )
    planning_queries = [
        "demand_profile",
        "weekday_profile",
        "stop_hour_matrix",
        "trip_load_profile",
        "load_class_matrix",
    ]
    for name in [*planning_queries, "headway_vs_target", "volume_fleet_size"]:
        assert_matches_sql(
            read_output(f"{name}/year_month=2026-03"), march_db, build_query_sql(name)
        )
    assert values(read_output("demand_profile/year_month=2026-04"), "bucket") == [
        "00:00"
    ]


def test_store_round_trips_through_csv(spark, tmp_path):
    (tmp_path / "b260504.txt.zip").write_bytes(
        device_archive(raw_record("260504080000"), raw_record("260504080100"))
    )
    cli.main(
        f"ingest --year 26 --month 05 --source {tmp_path} --store {tmp_path}/a".split()
    )
    cli.main(f"export-csv --store {tmp_path}/a --output {tmp_path}/csv".split())
    cli.main(
        f"import-csv --months 2026-05 --source {tmp_path}/csv --store {tmp_path}/b".split()
    )
    original, imported = (
        PingStore(spark, tmp_path / name).read().drop("source_file", "source_row")
        for name in "ab"
    )
    assert original.count() == 2
    assert_same_rows(imported, original)


def test_batch_and_streaming_loads_produce_same_visits(spark, awkward_folder, tmp_path):
    (tmp_path / "b260504.txt.zip").write_bytes(
        device_archive(raw_record("260504080000"), raw_record("260504100000"))
    )
    source_arg = f"--source {tmp_path}"
    tables_arg = f"--tables {awkward_folder}"
    for command in (
        f"backfill --first 2026-05 --last 2026-05 {source_arg} --store {tmp_path}/batch",
        f"build-visits --store {tmp_path}/batch {tables_arg} --output {tmp_path}/built",
        f"refresh-visits --year 26 --store {tmp_path}/batch {tables_arg} --output {tmp_path}/built",
        f"compact --store {tmp_path}/batch",
        f"rebuild-visits --store {tmp_path}/batch {tables_arg} --output {tmp_path}/built",
        f"stream-ingest --year 26 {source_arg} --store {tmp_path}/live",
        f"monitor stop-visits --source {tmp_path}/live/year=2026/month=5 {tables_arg} --output {tmp_path}/kept",
    ):
        cli.main(command.split())
    batch_df, stream_df = (
        spark.read.parquet(str(tmp_path / name)).filter("month = 5")
        for name in ("built", "kept")
    )
    assert values(batch_df, "hour") == values(stream_df, "hour") == [8, 10]
    assert not spark.read.parquet(
        str(tmp_path / "built/_reports/last_refresh")
    ).isEmpty()
    assert spark.read.parquet(str(tmp_path / "built/_reports/last_rebuild")).isEmpty()
    disk_usage = spark.read.parquet(str(tmp_path / "batch/_reports/disk_use"))
    assert values(disk_usage, "rows_on_disk") == values(disk_usage, "pings") != []


def test_saved_model_scores_requested_month(run, tmp_path):
    run("forecast --score-from 2026-04-01 --trees 2")
    predictions = run(f"score --model {tmp_path} --months 2026-02")("predictions")
    assert {day.month for day in values(predictions, "event_date")} == {2}


def test_catalog_query_output_is_written_under_query_name(run, awkward_folder):
    assert_matches_sql(
        run("query route_stops")("route_stops"),
        connect(awkward_folder),
        build_query_sql("route_stops"),
    )


@pytest.mark.parametrize("mistake", ["--year 2026", "--month 13", "--overlap-days -1"])
def test_invalid_period_exits_with_usage_error(capsys, mistake):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            f"ingest --year 26 --month 05 --source uploads --store pings {mistake}".split()
        )
    assert "must" in capsys.readouterr().err
