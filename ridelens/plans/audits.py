"""Audit the steps that can drop or collapse rows: ingestion, ping matching and consolidation, and stop merging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.operators import accounting, quality, sheets
from ridelens.operators.network import Network
from ridelens.operators.visits import sessionize_pings
from ridelens.plans.ingest import parse_archives, storable_pings
from ridelens.scratch import materialize, scratch_scope
from ridelens.sources import archives
from ridelens.sources.dated_table import collect_distinct_dates
from ridelens.sources.ping_store import PingStore
from ridelens.sources.results import Results, publish


@scratch_scope()
def archive_store_audit(
    spark: SparkSession, year: int, source: AnyPath, store: AnyPath, output: AnyPath
) -> Results:
    """Reconcile each upload's records for the year with the store. Publish file statuses and months to re-ingest."""
    source_dir = Location(spark, source)
    files = materialize(archives.list_uploads(source_dir))
    parsed = parse_archives(archives.open_uploads(files, source_dir))
    uploaded = storable_pings(parsed, year)
    stored = PingStore(spark, store).read(
        map(Month.of, collect_distinct_dates(uploaded))
    )
    missing = materialize(accounting.missing_records(uploaded, stored))
    tables = {
        "files": accounting.archive_statuses(
            files, archives.select_unreadable(parsed), uploaded, missing
        ),
        "months_to_ingest": missing.groupBy("year_month").agg(
            F.sum("missing").alias("missing")
        ),
    }
    return publish(tables, output)


@scratch_scope()
def ping_usage_audit(pings: DataFrame, network: Network, output: AnyPath) -> Results:
    """Publish daily counts of pings used in visits or excluded (by reason), and the runs that match no route."""
    run_counts = materialize(accounting.run_day_ping_counts(pings))
    tables = {
        "ping_usage_counts": accounting.ping_usage_counts(pings, run_counts, network),
        "unrouted_runs": accounting.unrouted_runs(run_counts, network.profiles),
    }
    return publish(tables, output)


@scratch_scope()
def consolidation_audit(pings: DataFrame, network: Network, output: AnyPath) -> Results:
    """Publish how much summing each visit's pings would overcount ridership, and the worst visits with their pings."""
    overcounts = materialize(quality.visit_overcounts(sessionize_pings(pings, network)))
    tables = {
        "audit": quality.consolidation_audit(overcounts),
        "worst_consolidations": quality.worst_consolidations(
            overcounts, pings, network
        ),
    }
    return publish(tables, output)


@scratch_scope()
def hub_pairing_audit(
    stop_sheets: DataFrame, profiles: DataFrame, output: AnyPath
) -> Results:
    """Publish exported stop sheets with their hub pairs merged, and reconcile the rows before and after merging."""
    merged = materialize(sheets.fuse_sheet_pairs(stop_sheets, profiles))
    return publish(
        {"audit": sheets.pairing_audit(merged), "fused_sheet": merged}, output
    )
