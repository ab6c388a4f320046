"""Tables maintained from a stream of pings: visits, fleet activity, overloads and headway compliance.

Each function starts a query that writes to ``output`` and resumes from its checkpoint there on restart. After every
micro-batch the table matches the batch operator's result for all pings so far. The network is assumed to be static.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelens import schemas
from ridelens.locations import AnyPath
from ridelens.months import Month
from ridelens.operators import compliance
from ridelens.operators.capacity import overloaded_loops
from ridelens.operators.fleet import fleet_activity, with_window_start
from ridelens.operators.hot_days import oversized_days, with_computed_day_bounds
from ridelens.operators.matching import assign_routes, pings_at_stops
from ridelens.operators.network import Network, with_stop_roles
from ridelens.operators.pairing import merge_stop_pairs
from ridelens.operators.visits import VISIT_INPUTS, consolidate_visits
from ridelens.scratch import materialize
from ridelens.sources.dated_table import (
    DAY_PARTITION_COLUMNS,
    DatePartitionedTable,
    collect_distinct_dates,
)
from ridelens.streaming import batches
from ridelens.streaming.live_table import IncrementalTable

# Run pairing and headways both depend on visits by other buses on the same route and date.
_ROUTE_DAY_KEY = ("route", "event_date")
_ACTIVITY_INPUTS = (
    *_ROUTE_DAY_KEY,
    "event_time",
    *schemas.PING_LINEAGE_COLUMNS,
    "bus_id",
    "run_id",
    "passenger_load",
)


@dataclass(frozen=True)
class Monitor:
    """A running streaming query and its output table."""

    query: StreamingQuery
    table: DatePartitionedTable

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its table."""
        self.query.awaitTermination()
        return self.table.read()


def stop_visits(
    pings: DataFrame, network: Network, output: AnyPath, every: str | None = None
) -> Monitor:
    """Maintain the date-partitioned visit table. Each batch recomputes only the affected bus-days."""
    table = DatePartitionedTable(
        pings.sparkSession, output, schemas.VISITS, DAY_PARTITION_COLUMNS
    )
    return _start_monitor(
        _select_stop_pings(pings, network),
        IncrementalTable(table, schemas.BUS_DAY_KEY, _build_visits).update,
        table,
        every,
    )


def activity(
    pings: DataFrame, network: Network, output: AnyPath, every: str | None = None
) -> Monitor:
    """Track active bus counts and loads per route and half hour. Each batch recomputes only the affected windows."""
    table = DatePartitionedTable(
        pings.sparkSession, output, schemas.FLEET_ACTIVITY, DAY_PARTITION_COLUMNS
    )
    route_pings = with_window_start(
        assign_routes(pings, network.profiles).select(*_ACTIVITY_INPUTS)
    )
    return _start_monitor(
        route_pings,
        IncrementalTable(
            table, (*_ROUTE_DAY_KEY, "window_start"), fleet_activity
        ).update,
        table,
        every,
    )


def overload_alerts(
    pings: DataFrame, network: Network, output: AnyPath, every: str | None = None
) -> Monitor:
    """Track loops that exceeded capacity. Alerts are updated or retracted if later pings change or invalidate them."""

    def compute_alerts(stop_pings: DataFrame) -> DataFrame:
        return overloaded_loops(
            merge_stop_pairs(
                with_stop_roles(_build_visits(stop_pings), network.profiles)
            )
        )

    table = DatePartitionedTable(
        pings.sparkSession, output, schemas.OVERLOAD_ALERTS, DAY_PARTITION_COLUMNS
    )
    return _start_monitor(
        _select_stop_pings(pings, network),
        IncrementalTable(table, _ROUTE_DAY_KEY, compute_alerts).update,
        table,
        every,
    )


def headway_compliance(
    pings: DataFrame, network: Network, output: AnyPath, every: str | None = None
) -> Monitor:
    """Track the share of headways that met the target, per route, date and band.

    A day's first headway depends on the stop's previous service day. Each batch therefore updates a small summary
    per stop and day, recomputes the affected months from those summaries, and overwrites only the days that changed.
    """

    def summarize(stop_pings: DataFrame) -> DataFrame:
        return compliance.daily_stop_summaries(
            with_stop_roles(_build_visits(stop_pings), network.profiles)
        )

    table = DatePartitionedTable(
        pings.sparkSession, output, schemas.HEADWAY_COMPLIANCE, DAY_PARTITION_COLUMNS
    )
    summaries = DatePartitionedTable(
        pings.sparkSession,
        table.root / "_stop_days",
        schemas.STOP_DAYS,
        DAY_PARTITION_COLUMNS,
    )

    def on_batch(stop_pings: DataFrame, batch_id: int) -> None:
        if days := IncrementalTable(summaries, _ROUTE_DAY_KEY, summarize).update(
            stop_pings, batch_id
        ):
            month_days = [
                day for month in set(map(Month.of, days)) for day in month.days
            ]
            recomputed = materialize(
                compliance.daily_compliance(summaries.read(month_days))
            )
            table.recover()
            existing = table.read(month_days)
            changed_days = collect_distinct_dates(
                recomputed.exceptAll(existing).union(existing.exceptAll(recomputed))
            )
            table.replace(
                recomputed.filter(recomputed.event_date.isin(changed_days)),
                changed_days,
            )

    return _start_monitor(_select_stop_pings(pings, network), on_batch, table, every)


def _start_monitor(
    stream: DataFrame,
    on_batch: batches.BatchHandler,
    table: DatePartitionedTable,
    every: str | None,
) -> Monitor:
    return Monitor(batches.start(stream, on_batch, table.root, every), table)


def _select_stop_pings(pings: DataFrame, network: Network) -> DataFrame:
    return pings_at_stops(pings, network).select(*VISIT_INPUTS)


def _build_visits(stop_pings: DataFrame) -> DataFrame:
    pings_with_bounds = with_computed_day_bounds(stop_pings)
    return consolidate_visits(pings_with_bounds, oversized_days(pings_with_bounds))
