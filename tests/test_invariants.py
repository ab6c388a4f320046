"""Invariants that must hold for any input, checked on the synthetic edge-case tables."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from ridelens.functions.aggregates import passenger_totals
from ridelens.operators import demand, flow, trips
from ridelens.operators.pairing import merge_stop_pairs
from ridelens.operators.visits import (
    labelled_visits,
    service_days_only,
    materialize_labelled_visits,
    stop_visits,
)
from ridelens.sources.stop_files import PATTERN_FIELD_COUNT, PATTERN_FIELDS
from ridelens.sources.tables import Tables
from ridelens.standards import STOP_ROLES
from tests.comparing import assert_same_rows


@pytest.fixture
def visits(awkward_tables):
    return materialize_labelled_visits(awkward_tables.pings, awkward_tables.network)


def test_duplicates_and_row_order_do_not_change_visits(awkward_tables):
    pings = awkward_tables.pings
    network = awkward_tables.network
    assert_same_rows(
        stop_visits(pings.union(pings).repartition(5), network),
        stop_visits(pings.distinct(), network),
    )


def test_merging_stop_pairs_preserves_passenger_totals_and_drops_one_row_per_pair(
    visits,
):
    filled_df = visits.fillna(0, ["boardings", "alightings"])
    merged_totals = merge_stop_pairs(filled_df).agg(
        count("*") + count_if("fused"), *passenger_totals()
    )
    assert_same_rows(merged_totals, filled_df.agg(count("*"), *passenger_totals()))


def test_each_visit_with_direction_belongs_to_one_trip_without_duplicate_stops(visits):
    trip_stops = trips.explode_trip_visits(trips.split_into_trips(visits)).select(
        *trips.TRIP_KEY, "stop_id"
    )
    assert (
        trip_stops.distinct().count()
        == trip_stops.count()
        == visits.dropna(subset="direction").count()
    )


def test_boarding_totals_match_across_grains(visits):
    total_boardings = (
        demand.bucket_stop_matrix(visits)
        .agg(F.sum(expr(" + ".join(STOP_ROLES))))
        .first()[0]
    )
    totals_by_grain = flow.flow_totals(visits).groupBy("grain").sum("boardings")
    assert_same_rows(
        totals_by_grain,
        [(grain, total_boardings) for grain in ("bucket", "stop", "date_bucket")],
    )


def test_csv_and_parquet_reference_tables_produce_same_visits(
    spark, awkward_folder, awkward_tables, tmp_path
):
    for name in ("route_profiles", "pattern_stops", "stop_inventory", "holidays"):
        table = pq.read_table(awkward_folder / f"{name}.parquet")
        if name == "pattern_stops":
            fields = [PATTERN_FIELDS.get(index) for index in range(PATTERN_FIELD_COUNT)]
            csv_rows = [
                map(row.get, fields) for row in table.sort_by("line_no").to_pylist()
            ]
        else:
            csv_rows = [
                table.column_names,
                *(row.values() for row in table.to_pylist()),
            ]
        with (tmp_path / f"{name}.csv").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(csv_rows)

    from_csv, from_parquet = (
        service_days_only(
            labelled_visits(awkward_tables.pings, tables.network), tables.holidays
        )
        for tables in (Tables(spark, tmp_path), awkward_tables)
    )
    assert_same_rows(from_csv, from_parquet)
