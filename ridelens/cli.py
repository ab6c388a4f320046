"""Run the ridelens jobs: ingest device archives, publish reports and studies, and maintain streaming tables."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelens.functions.clock import in_months
from ridelens.months import Month, full_year
from ridelens.operators.cleaning import clean_pings, is_in_year
from ridelens.operators.fleet_model import BoostingParams
from ridelens.operators.network import Network
from ridelens.operators.roadworks import RoadChange
from ridelens.operators.visits import between_dates
from ridelens.plans import (
    audits,
    crowding_studies,
    demand_studies,
    fleet_forecast,
    ingest,
    report,
    visit_table,
)
from ridelens.plans.compaction import compact_store
from ridelens.plans.csv_import import import_csv
from ridelens.plans.roadworks_study import roadworks_impact_study
from ridelens.queries.catalog import QUERIES
from ridelens.scratch import scratch_scope
from ridelens.session import session_builder
from ridelens.sources import archives, ping_csv
from ridelens.sources.ping_store import PingStore
from ridelens.sources.results import publish
from ridelens.sources.tables import Tables
from ridelens.standards import OVERLAP_DAYS
from ridelens.streaming import batches, monitors
from ridelens.streaming.ingest import ingest_archives

Command = Callable[[SparkSession, Namespace], object]

# Studies that require only pings, the network and an output directory.
STUDIES = {
    "hub-peak": demand_studies.hub_peak_study,
    "afternoon-crowding": crowding_studies.afternoon_crowding_study,
    "afternoon-fence": crowding_studies.afternoon_fence_study,
    "morning-crowding": crowding_studies.morning_crowding_study,
    "annex-load": crowding_studies.annex_load_study,
    "consolidation": audits.consolidation_audit,
    "ping-usage": audits.ping_usage_audit,
}
MONITORS = {
    "stop-visits": monitors.stop_visits,
    "activity": monitors.activity,
    "overload-alerts": monitors.overload_alerts,
    "headway-compliance": monitors.headway_compliance,
}

_DATE_OPTION = {"type": date.fromisoformat, "required": True, "metavar": "YYYY-MM-DD"}
_MONTH_OPTION = {"type": Month.from_iso, "metavar": "YYYY-MM"}

# Shared option definitions that commands reference by name. A trailing "?" makes the option optional.
OPTIONS = {
    "--year": {"required": True, "help": "two digits, such as 26"},
    "--month": {"required": True, "help": "two digits, such as 05"},
    "--months": {
        **_MONTH_OPTION,
        "nargs": "+",
        "required": True,
        "help": "the months to work on",
    },
    "--first": {**_MONTH_OPTION, "required": True},
    "--last": {**_MONTH_OPTION, "required": True},
    "--start": _DATE_OPTION,
    "--change": _DATE_OPTION,
    "--end": _DATE_OPTION,
    "--score-from": _DATE_OPTION,
    "--trees": {
        "type": int,
        "default": BoostingParams.trees,
        "help": "boosting steps; each takes a few Spark jobs",
    },
    "--overlap-days": {
        "type": int,
        "default": OVERLAP_DAYS,
        "help": "file dates taken on both sides of a month",
    },
    "--redo": {
        "action": "store_true",
        "help": "also take the months or files that are noted as done",
    },
    "--source": {"required": True, "help": "folder of the input files"},
    "--store": {
        "required": True,
        "help": "the ping store; where optional, pings.parquet in --tables stands in",
    },
    "--tables": {
        "required": True,
        "help": "folder of the route and stop tables, and of any other input tables",
    },
    "--visits": {
        "help": "a table from build-visits to start from, instead of the pings"
    },
    "--gather-only": {
        "action": "store_true",
        "help": "use the reports that are already published",
    },
    "--model": {"required": True, "help": "output folder of an earlier forecast"},
    "--output": {"required": True, "help": "folder to write to"},
    "--files-per-batch": {"type": int, "default": 10_000},
    "--every": {
        "help": "keep running with this interval, such as '1 minute'; otherwise end after the backlog"
    },
    "study": {"choices": STUDIES},
    "monitor": {"choices": MONITORS},
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "one of those listed below",
    },
}

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        _validate_period(options)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ridelens").setLevel(logging.INFO)
    with scratch_scope():
        options.run(
            session_builder(f"ridelens {options.command}").getOrCreate(), options
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ridelens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (func, option_names) in _COMMANDS.items():
        formatter = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__, formatter_class=formatter
        )
        subparser.set_defaults(run=func)
        for option in option_names:
            overrides = {"required": False} if option.endswith("?") else {}
            subparser.add_argument(
                option.rstrip("?"), **{**OPTIONS[option.rstrip("?")], **overrides}
            )
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:28}{query.__doc__}" for name, query in QUERIES.items()
    )
    return parser


def _validate_period(options: Namespace) -> None:
    """Validate the date options before starting a Spark session."""
    if "year" in options:
        month = Month.parse(options.year, getattr(options, "month", "01"))
        archives.get_file_date_range(
            month, getattr(options, "overlap_days", OVERLAP_DAYS)
        )
    if "start" in options and (options.start is None) != (options.end is None):
        raise ValueError("--start and --end must be given together")


def _register_command(name: str, *option_names: str) -> Callable[[Command], Command]:
    def register(func: Command) -> Command:
        _COMMANDS[name] = func, option_names
        return func

    return register


def _load_network(spark: SparkSession, options: Namespace) -> Network:
    return Tables(spark, options.tables).network


def _load_telemetry(
    spark: SparkSession, options: Namespace, months: Sequence[Month] | None = None
) -> tuple[DataFrame, Network]:
    tables = Tables(spark, options.tables)
    if options.store:
        return PingStore(spark, options.store).read(months), tables.network
    pings = tables.pings
    return (
        pings.filter(in_months(pings.event_date, months)) if months else pings
    ), tables.network


def _load_study_telemetry(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, Network]:
    """Load the network and the pings from ``--start`` to ``--end`` (all if unset), reading only the months in range."""
    if options.start is None:
        return _load_telemetry(spark, options)
    pings, network = _load_telemetry(
        spark, options, Month.of(options.start).through(Month.of(options.end))
    )
    return between_dates(pings, options.start, options.end), network


@_register_command(
    "ingest", "--year", "--month", "--source", "--store", "--overlap-days"
)
def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Merge one month of zipped device files into the ping store."""
    ingest.ingest_month(
        spark,
        options.year,
        options.month,
        options.source,
        options.store,
        options.overlap_days,
    )


@_register_command(
    "backfill", "--first", "--last", "--source", "--store", "--overlap-days", "--redo"
)
def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a range of months, skipping those already completed."""
    ingest.backfill(
        spark,
        options.first,
        options.last,
        options.source,
        options.store,
        options.overlap_days,
        options.redo,
    )


@_register_command(
    "report", "--year", "--month", "--tables", "--store?", "--visits", "--output"
)
def _report(spark: SparkSession, options: Namespace) -> None:
    """Write a month's service report for every route."""
    month = Month.parse(options.year, options.month)
    if options.visits:
        visits = visit_table.read_visits(spark, options.visits, [month])
        report.publish_from_visits(
            visits, _load_network(spark, options), [month], options.output
        )
    else:
        report.publish_report(
            *_load_telemetry(spark, options, [month]), month, options.output
        )


@_register_command(
    "dashboard", "--year", "--tables", "--store?", "--gather-only", "--output"
)
def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write a year's monthly reports and combine them into a dashboard for every route."""
    if options.gather_only:
        report.publish_dashboards(spark, full_year(options.year), options.output)
    elif options.store:
        report.yearly_dashboard(
            spark,
            options.year,
            options.store,
            _load_network(spark, options),
            options.output,
        )
    else:
        report.publish_year(
            *_load_telemetry(spark, options), full_year(options.year), options.output
        )


@_register_command("audit-store", "--year", "--source", "--store", "--output")
def _audit_store(spark: SparkSession, options: Namespace) -> None:
    """Check each uploaded file for records missing from the store and list the months to re-ingest."""
    audits.archive_store_audit(
        spark, full_year(options.year), options.source, options.store, options.output
    )


@_register_command(
    "close-month",
    "--year",
    "--month",
    "--source",
    "--store",
    "--tables",
    "--output",
    "--overlap-days",
)
def _close_month(spark: SparkSession, options: Namespace) -> None:
    """Ingest a month, then write its report from the updated store."""
    job_args = (
        options.source,
        options.store,
        _load_network(spark, options),
        options.output,
    )
    report.close_month(
        spark, options.year, options.month, *job_args, options.overlap_days
    )


@_register_command("import-csv", "--months?", "--source", "--store", "--redo")
def _import_csv(spark: SparkSession, options: Namespace) -> None:
    """Import historical monthly CSV files into the ping store, using each file's own header."""
    import_csv(spark, options.source, options.store, options.months, options.redo)


@_register_command("compact", "--store")
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the store, sorting each date by time, and report current versus on-disk row counts per month."""
    publish(
        {"disk_use": compact_store(spark, options.store)}, f"{options.store}/_reports"
    )


@_register_command("export-csv", "--months?", "--store", "--output")
def _export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export months from the ping store as CSV."""
    ping_csv.write_months(
        PingStore(spark, options.store).read(options.months), options.output
    )


@_register_command("build-visits", "--months?", "--store", "--tables", "--output")
def _build_visits(spark: SparkSession, options: Namespace) -> None:
    """Build the visit table from the ping store."""
    visit_table.build_visits(
        spark,
        options.store,
        _load_network(spark, options),
        options.output,
        options.months,
    )


@_register_command("refresh-visits", "--year", "--store", "--tables", "--output")
def _refresh_visits(spark: SparkSession, options: Namespace) -> None:
    """Merge late-arriving records from raw_pings into the store, update the visit table, and report the changes."""
    tables = Tables(spark, options.tables)
    late_pings = clean_pings(tables.raw_pings).filter(
        is_in_year(full_year(options.year))
    )
    changes = visit_table.refresh_visits(
        spark, late_pings, options.store, tables.network, options.output
    )
    publish({"last_refresh": changes}, f"{options.output}/_reports")


@_register_command("rebuild-visits", "--store", "--tables", "--output")
def _rebuild_visits(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the visit table after stop or route edits and list the stops whose metrics changed."""
    changes = visit_table.rebuild_visits(
        spark, options.store, _load_network(spark, options), options.output
    )
    publish({"last_rebuild": changes}, f"{options.output}/_reports")


@_register_command(
    "study", "study", "--start?", "--end?", "--tables", "--store?", "--output"
)
def _run_study(spark: SparkSession, options: Namespace) -> None:
    """Run a peak demand study, crowding study or count audit."""
    STUDIES[options.study](*_load_study_telemetry(spark, options), options.output)


@_register_command("service-review", "--months?", "--tables", "--store?", "--output")
def _service_review(spark: SparkSession, options: Namespace) -> None:
    """Write each month's hourly weekday service review and planning tables."""
    demand_studies.monthly_service_review(
        *_load_telemetry(spark, options, options.months), options.output, options.months
    )


@_register_command("peak-hours", "--start", "--end", "--tables", "--store?", "--output")
def _peak_hours(spark: SparkSession, options: Namespace) -> None:
    """Find each route's peak and off-peak hours over a period."""
    demand_studies.peak_hours_study(
        *_load_study_telemetry(spark, options),
        options.output,
        options.start,
        options.end,
    )


@_register_command(
    "ridership", "--start?", "--end?", "--tables", "--store?", "--output"
)
def _ridership(spark: SparkSession, options: Namespace) -> None:
    """Report boardings per service day and month."""
    holidays = Tables(spark, options.tables).holidays
    demand_studies.ridership_trends(
        *_load_study_telemetry(spark, options), options.output, holidays
    )


@_register_command(
    "roadworks", "--start", "--change", "--end", "--tables", "--store?", "--output"
)
def _roadworks(spark: SparkSession, options: Namespace) -> None:
    """Assess the effect of a road change on run times and bunching."""
    road_change = RoadChange(options.start, options.change, options.end)
    roadworks_impact_study(
        *_load_study_telemetry(spark, options), options.output, road_change
    )


@_register_command("pairing-audit", "--tables", "--output")
def _pairing_audit(spark: SparkSession, options: Namespace) -> None:
    """Merge and reconcile the hub rows in exported stop sheets."""
    tables = Tables(spark, options.tables)
    audits.hub_pairing_audit(
        tables.visit_exports, tables.route_profiles, options.output
    )


@_register_command(
    "forecast",
    "--score-from",
    "--trees",
    "--months?",
    "--tables",
    "--store?",
    "--output",
)
def _forecast(spark: SparkSession, options: Namespace) -> None:
    """Train and save the fleet model on dates before --score-from, then score the remaining dates."""
    inputs = _load_telemetry(spark, options, options.months)
    fleet_forecast.forecast_daily(
        *inputs, options.output, options.score_from, BoostingParams(trees=options.trees)
    )


@_register_command("score", "--model", "--months?", "--tables", "--store?", "--output")
def _score(spark: SparkSession, options: Namespace) -> None:
    """Recommend bus counts per day and hour using a saved fleet model."""
    predictions = fleet_forecast.score_days(
        *_load_telemetry(spark, options, options.months), options.model
    )
    publish({"predictions": predictions}, options.output)


@_register_command(
    "stream-ingest", "--year", "--source", "--store", "--files-per-batch", "--every"
)
def _stream_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest device files as they are uploaded."""
    trigger_args = options.files_per_batch, options.every
    ingest_archives(
        spark, options.source, options.store, full_year(options.year), *trigger_args
    ).awaitTermination()


@_register_command(
    "monitor",
    "monitor",
    "--source",
    "--tables",
    "--output",
    "--files-per-batch",
    "--every",
)
def _run_monitor(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table by streaming pings from a directory of Parquet files."""
    pings = batches.stream_pings(spark, options.source, options.files_per_batch)
    MONITORS[options.monitor](
        pings, _load_network(spark, options), options.output, options.every
    ).query.awaitTermination()


@_register_command("query", "query", "--tables", "--output?")
def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of tables, then write the result or show its first rows."""
    result = QUERIES[options.query](spark, options.tables)
    if options.output:
        publish({options.query: result}, options.output)
    else:
        result.show(truncate=False)
