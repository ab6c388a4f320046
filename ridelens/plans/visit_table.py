"""Keep the visit table, partitioned by year and month, in sync with the ping store and the stop list.

Each month stores a digest of every route as of its last build. Visits and digests are committed together, so the
digests identify the stale routes in each month after any network edit or interrupted run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, lit, trunc

from ridelens.functions.aggregates import total
from ridelens.locations import AnyPath
from ridelens.months import Month
from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.hot_days import oversized_days, ensure_bus_day_bounds
from ridelens.operators.matching import pings_at_stops
from ridelens.operators.network import Network, route_digests
from ridelens.operators.shaping import PER_ROUTE_MONTH
from ridelens.operators.visits import consolidate_visits, stop_visits, with_year_month
from ridelens.schemas import DATE, TEXT, VISITS, schema
from ridelens.scratch import (
    materialize,
    materialize_all,
    new_scratch_folder,
    scratch_scope,
)
from ridelens.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from ridelens.sources.ping_store import PingStore

DIGESTS_FOLDER = "_routes"

_DIGESTS_SCHEMA = schema(route=TEXT, digest=TEXT, event_date=DATE)
_PER_DAY = ["route", "event_date"]
_PER_STOP_MONTH = [*PER_ROUTE_MONTH, "stop_id"]


@scratch_scope()
def build_visits(
    spark: SparkSession,
    store: AnyPath,
    network: Network,
    table: AnyPath,
    months: Sequence[Month] | None = None,
) -> None:
    """Build visits for the given months (default: all stored months) and overwrite their partitions."""
    ping_store = PingStore(spark, store)
    days = [
        month.first_day for month in (ping_store.months() if months is None else months)
    ]
    digests = {DIGESTS_FOLDER: _daily_route_digests(network, days)}
    DatePartitionedTable(spark, table, VISITS).replace(
        stop_visits(ping_store.read(months), network), days, digests
    )


def read_visits(
    spark: SparkSession, table: AnyPath, months: Sequence[Month]
) -> DataFrame:
    """Read the stored visits for the given months, so reports can run without scanning pings."""
    visit_table = DatePartitionedTable(spark, table, VISITS)
    if not visit_table.root.exists():
        raise FileNotFoundError(f"there is no visit table at {table}")
    return visit_table.read(month.first_day for month in months)


def refresh_visits(
    spark: SparkSession,
    late_pings: DataFrame,
    store: AnyPath,
    network: Network,
    table: AnyPath,
) -> DataFrame:
    """Merge late-arriving pings into the store, rebuild their months' visits, and return the daily totals that changed.

    Whole months are rebuilt because the merge also deduplicates them, which can reorder pings within the same second.
    The affected months depend only on the late pings, so a rerun recovers from a failure between the two steps.
    """
    months = list(PingStore(spark, store).merge(late_pings))
    days = [month.first_day for month in months]
    visit_table = DatePartitionedTable(spark, table, VISITS)
    visit_table.recover()
    totals_before = materialize(
        _visit_totals(visit_table.read(days), _PER_DAY, "before")
    )
    build_visits(spark, store, network, table, months)
    return _diff_totals(
        totals_before,
        _visit_totals(visit_table.read(days), _PER_DAY, "after"),
        _PER_DAY,
    )


def rebuild_visits(
    spark: SparkSession, store: AnyPath, network: Network, table: AnyPath
) -> DataFrame:
    """Sync the full visit history with an edited ``network`` and return the stops whose totals changed.

    The result has visits and boardings before and after, per route, month and stop. Only pings on stale routes
    are reconsolidated, and only months with changed visits are rewritten. The ping store is not modified.
    """
    ping_store = PingStore(spark, store)
    visit_table = DatePartitionedTable(spark, table, VISITS)
    result_dir = new_scratch_folder(spark)
    visit_table.recover()
    with scratch_scope():
        new_digests = materialize(
            _daily_route_digests(
                network,
                sorted(
                    {*ping_store.table.partition_days(), *visit_table.partition_days()}
                ),
            )
        )
        old_digests = DatePartitionedTable(
            spark, visit_table.root / DIGESTS_FOLDER, _DIGESTS_SCHEMA
        ).read()
        stale_days = collect_distinct_dates(
            _symmetric_difference(new_digests, old_digests)
        )
        unchanged_routes = broadcast_if_small(
            materialize(
                with_year_month(new_digests.intersect(old_digests)).select(
                    *PER_ROUTE_MONTH
                )
            )
        )

        def join_unchanged_routes(df: DataFrame, how: str) -> DataFrame:
            return (
                with_year_month(df)
                .join(unchanged_routes, list(PER_ROUTE_MONTH), how)
                .select(*df.columns)
            )

        stored_pings = ensure_bus_day_bounds(ping_store.read(map(Month.of, stale_days)))
        matched_pings = join_unchanged_routes(
            pings_at_stops(stored_pings, network), "left_anti"
        )
        after = materialize(
            consolidate_visits(matched_pings, oversized_days(stored_pings))
        )
        before = join_unchanged_routes(visit_table.read(stale_days), "left_anti")
        snapshots = {"before": before, "after": after}
        totals = (
            _visit_totals(with_year_month(df), _PER_STOP_MONTH, suffix)
            for suffix, df in snapshots.items()
        )
        changes = materialize_all(
            {"changes": _diff_totals(*totals, _PER_STOP_MONTH)}, result_dir
        )["changes"]
        if stale_days:
            changed_months = {
                day.replace(day=1)
                for day in collect_distinct_dates(_symmetric_difference(before, after))
            }
            rebuilt_visits = after.filter(
                trunc("event_date", "month").isin(changed_months)
            )
            visits = join_unchanged_routes(
                visit_table.read(changed_months), "left_semi"
            ).unionByName(rebuilt_visits)
            visit_table.replace(
                visits,
                changed_months,
                {
                    DIGESTS_FOLDER: new_digests.filter(
                        new_digests.event_date.isin(stale_days)
                    )
                },
            )
    return changes


def _daily_route_digests(network: Network, days: Sequence[date]) -> DataFrame:
    return route_digests(network).withColumn(
        "event_date", explode(lit(list(days)).cast("array<date>"))
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Assumes neither input contains duplicates."""
    return left.unionByName(right).groupBy(left.columns).count().filter("count = 1")


def _visit_totals(visits: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    return visits.groupBy(keys).agg(
        count("*").alias(f"visits_{suffix}"),
        total("boardings").alias(f"boardings_{suffix}"),
    )


def _diff_totals(
    before: DataFrame, after: DataFrame, join_keys: list[str]
) -> DataFrame:
    return (
        before.join(after, join_keys, "full")
        .fillna(0)
        .filter("visits_before != visits_after OR boardings_before != boardings_after")
        .select(
            *join_keys,
            "visits_before",
            "visits_after",
            "boardings_before",
            "boardings_after",
        )
    )
