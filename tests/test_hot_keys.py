"""Test that splitting skewed groups gives the same results as processing each group sequentially."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lag, lead, size, struct

from ridelens import schemas
from ridelens.operators import broadcasts, headway, hot_days, sequences, trips
from ridelens.operators.components import with_component
from ridelens.operators.matching import match_stops
from ridelens.operators.network import with_stop_roles
from ridelens.operators.pairing import merge_stop_pairs
from ridelens.operators.sequences import with_close_neighbours, with_neighbours
from ridelens.operators.stop_upkeep import overlapping_stop_groups
from ridelens.operators.visits import (
    labelled_visits,
    sessionize_pings,
    materialize_labelled_visits,
    stop_visits,
)
from ridelens.queries.catalog import QUERIES
from ridelens.queries.definitions import build_query_sql
from ridelens.sources.ping_store import PingStore
from tests.builders import (
    HUB_A,
    HUB_B,
    LOT,
    TERMINAL,
    ping,
    pings,
    table,
    values,
    visit,
    visits,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect


@pytest.mark.parametrize("operator", [sessionize_pings, stop_visits])
@pytest.mark.parametrize("limit", [0, 150], ids=["all days sliced", "some days sliced"])
def test_sliced_sessionization_matches_unsliced(
    awkward_tables, setting, operator, limit
):
    expected_df = operator(awkward_tables.pings, awkward_tables.network)
    setting(hot_days.MAX_PINGS_SETTING, limit)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert hot_days.oversized_days(awkward_tables.pings) is not None
    assert_same_rows(
        operator(awkward_tables.pings, awkward_tables.network).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_oversized_day_detection_is_exact_with_many_hot_keys(spark, setting):
    setting(hot_days.MAX_PINGS_SETTING, 1)
    df = spark.range(4000).selectExpr(
        "id % 61 AS bus_id", "date_from_unix_date(int(id div 61)) AS event_date", "id"
    )
    duplicates_df = df.filter("id % 2 = 0")
    assert_same_rows(
        hot_days.oversized_days(df.union(duplicates_df)), duplicates_df.drop("id")
    )


def test_visit_numbering_continues_across_full_slice_boundary(spark, network, setting):
    setting(hot_days.MAX_PINGS_SETTING, 10)
    setting("spark.sql.shuffle.partitions", 1)
    lengths = [2**15 - 5, 10, 2**15 - 5, 7]
    rows = [
        ping(stop, 500, boardings=n)
        for stop, length in zip([LOT, TERMINAL] * 2, lengths)
        for n in range(length)
    ]
    result_df = stop_visits(pings(spark, *rows), network)
    assert values(result_df, "visit_seq", "boardings") == [
        (i + 1, length - 1) for i, length in enumerate(lengths)
    ]


def test_visit_can_span_multiple_slices(spark, network, setting):
    setting(hot_days.MAX_PINGS_SETTING, 10)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    same_time_pings = [
        ping(stop, 500, boardings=count)
        for stop in (TERMINAL, LOT, TERMINAL)
        for count in range(100)
    ]
    result_df = stop_visits(pings(spark, *same_time_pings), network)
    assert values(result_df, "visit_seq", "stop_id", "boardings") == [
        (1, TERMINAL, 99),
        (2, LOT, 99),
        (3, TERMINAL, 99),
    ]


def test_stop_matching_falls_back_to_shuffle_join(awkward_tables, setting):
    expected = match_stops(awkward_tables.pings, awkward_tables.network).collect()
    setting(broadcasts.MAX_BYTES_SETTING, 100)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_df = match_stops(awkward_tables.pings, awkward_tables.network)
    assert_same_rows(shuffled_df, expected)
    assert (
        "Broadcast" not in shuffled_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture
def sequence(spark):
    rng = random.Random(2)
    rows = [
        {"id": i, "group": rng.randrange(3), "at": rng.randrange(900)}
        for i in range(400)
    ]
    window = Window.partitionBy("group").orderBy("at", "id")
    expected = {
        "before": lag(struct("id", "at")).over(window),
        "after": lead(struct("id", "at")).over(window),
    }
    return table(
        spark, schemas.schema(id=schemas.LONG, group=schemas.LONG, at=schemas.INT), rows
    ).withColumns(expected)


@pytest.mark.parametrize("piece_length", [1, 25, 10_000])
def test_neighbours_match_lag_and_lead_across_buckets(sequence, piece_length):
    bucket = floor(col("at") / piece_length)
    result_df = with_neighbours(
        sequence, ["group"], ["at", "id"], bucket, ["id", "at"], ["id", "at"]
    )
    assert_same_rows(
        result_df.select("id", "previous", "following"),
        sequence.select("id", "before", "after"),
    )


def test_neighbours_match_lag_and_lead_when_hot_timestamp_is_split(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 2 AS group", "if(id % 5 < 3, 40, id % 97) AS at"
    )
    window = Window.partitionBy("group").orderBy("at", "id")
    expected_df = df.select(
        "id", lag(struct("id")).over(window), lead(struct("id")).over(window)
    )
    bucket = floor(col("at") / 25)
    sub_bucket = struct("at", floor(col("id") / 32))
    result_df = with_neighbours(
        df, ["group"], ["at", "id"], bucket, ["id"], ["id"], sub_bucket
    )
    assert_same_rows(result_df.select("id", "previous", "following"), expected_df)


def test_headways_with_hot_timestamp_use_bounded_slices(spark, network, setting):
    """A third of the visits, from several buses, have the same stop and arrival time."""
    exprs = (
        "id AS visit_seq",
        "id % 7 AS bus_id",
        "int(if(id % 3 = 0, 30000, id * 7 % 86400)) AS arrival",
    )
    base_df = visits(spark, visit(LOT, 0)).drop("visit_seq", "bus_id", "arrival")
    skewed_df = (
        spark.range(24_000)
        .selectExpr(*exprs)
        .crossJoin(base_df)
        .withColumn("hour", expr("int(arrival div 3600)"))
    )
    expected_df = headway.headways(skewed_df)
    setting(hot_days.MAX_PINGS_SETTING, 5000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    sliced_df = headway.headways(skewed_df)
    assert_same_rows(sliced_df, expected_df)
    assert (
        max(
            values(
                spark.read.parquet(*sliced_df.inputFiles()).groupBy("slice").count(),
                "count",
            )
        )
        < 5000
    )


def test_hub_pairs_with_hot_timestamp_are_merged_across_slices(
    spark, network, setting, monkeypatch
):
    base_df = (
        visits(spark, visit(LOT, 30_000))
        .select(*schemas.VISITS.names)
        .drop("visit_seq", "stop_id")
    )
    visits_df = (
        spark.range(1, 1200)
        .selectExpr("id AS visit_seq", "id % 6 + 1 AS stop_id")
        .crossJoin(base_df)
    )
    skewed_df = with_stop_roles(visits_df, network.profiles)
    expected = merge_stop_pairs(skewed_df).collect()
    setting(hot_days.MAX_PINGS_SETTING, 500)
    monkeypatch.setattr(sequences, "_SLICE_BITS", 4)
    sliced_df = merge_stop_pairs(skewed_df)
    assert sum(row.fused for row in expected) == 200
    assert_same_rows(sliced_df, expected)
    assert (
        max(
            values(
                spark.read.parquet(*sliced_df.inputFiles()).groupBy("slice").count(),
                "count",
            )
        )
        == 16
    )


@pytest.fixture
def frozen_fleet(spark):
    """Return three pings for each of 60 buses, all with the same run ID and timestamp."""
    return pings(
        spark,
        *(
            ping(stop, 30_000, bus_id=bus)
            for bus in range(60)
            for stop in (LOT, HUB_A, HUB_B)
        ),
    )


@pytest.mark.parametrize(
    "is_stored", [False, True], ids=["plain table", "indexed store"]
)
def test_hot_timestamp_shared_by_many_small_bus_days_is_sliced(
    spark, network, frozen_fleet, setting, monkeypatch, tmp_path, is_stored
):
    if is_stored:
        PingStore(spark, tmp_path / "store").append(frozen_fleet)
        frozen_fleet = PingStore(spark, tmp_path / "store").read()
    setting(hot_days.MAX_PINGS_SETTING, 20)
    monkeypatch.setattr(sequences, "_SLICE_BITS", 3)
    visits_df = labelled_visits(frozen_fleet, network)
    headways_df = headway.headways(visits_df)
    merged_df = merge_stop_pairs(visits_df)

    assert hot_days.days_fit_one_task(visits_df, "bus_id")
    expected_headways = [
        (stop, bus, 0) for stop in (LOT, HUB_A, HUB_B) for bus in range(1, 60)
    ]
    assert values(headways_df, "stop_id", "bus_id", "headway_sec") == expected_headways
    assert values(merged_df, "bus_id", "fused") == [
        (bus, merged) for bus in range(60) for merged in (False, True)
    ]
    for result_df in (headways_df, merged_df):
        assert (
            max(
                values(
                    spark.read.parquet(*result_df.inputFiles())
                    .groupBy("slice")
                    .count(),
                    "count",
                )
            )
            == 8
        )


def test_materialized_visits_reuse_group_sizes_for_large_dates(
    network, frozen_fleet, setting
):
    setting(hot_days.MAX_PINGS_SETTING, 100)
    visits_df = materialize_labelled_visits(frozen_fleet, network)
    assert [
        hot_days.days_fit_one_task(visits_df, key)
        for key in ("bus_id", "stop_id", "run_id")
    ] == [True, True, False]
    assert set(headway.headways(visits_df).inputFiles()) == set(visits_df.inputFiles())


def test_small_daily_row_counts_in_store_bound_group_sizes(
    spark, network, frozen_fleet, tmp_path
):
    store = PingStore(spark, tmp_path / "store")
    store.append(frozen_fleet)
    assert hot_days.days_fit_one_task(labelled_visits(store.read(), network), "stop_id")


@pytest.mark.parametrize("piece_length", [3, 25])
def test_close_neighbours_are_correct_and_omitted_only_beyond_max_gap(
    sequence, piece_length
):
    columns = ["id", "at"]
    rows = with_close_neighbours(
        sequence, ["group"], ["at", "id"], 5, piece_length, columns, columns
    ).collect()
    assert sorted(row.id for row in rows) == list(range(400))
    for row in rows:
        for actual, expected in (
            (row.previous, row.before),
            (row.following, row.after),
        ):
            assert actual == expected or (
                actual is None and abs(expected.at - row.at) > 5
            )


@pytest.fixture(params=[1_000_000, 100], ids=["whole days", "sliced days"])
def day_limit(request, setting):
    setting(hot_days.MAX_PINGS_SETTING, request.param)


def reference_trip_numbers(stops):
    seen_stops, trip_no = set(), 0
    for stop in stops:
        if stop in seen_stops:
            seen_stops, trip_no = set(), trip_no + 1
        seen_stops.add(stop)
        yield trip_no


@pytest.mark.parametrize(
    "steps",
    [(0, 1, 2, 3), (1, 1, 1, 2)],
    ids=["stops repeat", "no stop follows itself"],
)
def test_trip_numbers_match_reference_for_large_run_day(spark, day_limit, steps):
    rng, stops = random.Random(3), [1]
    while len(stops) < 20_000:
        stops.append((stops[-1] + rng.choice(steps) - 1) % 4 + 1)
    trips_df = trips.split_into_trips(
        visits(spark, *(visit(stop, second) for second, stop in enumerate(stops)))
    )
    assert values(
        trips.explode_trip_visits(trips_df), "trip_no", by=["arrival"]
    ) == list(reference_trip_numbers(stops))


def test_trip_numbers_match_reference_across_task_boundaries(spark, network):
    """The run visits four stops per second all day.

    It starts at the second stop, so every trip spans two seconds and some span two tasks.
    """
    exprs = "id AS visit_seq", "id % 4 + 1 AS stop_id", "int(id div 4) AS arrival"
    base_df = (
        visits(spark, visit(LOT, 0))
        .select(*schemas.VISITS.names)
        .drop("visit_seq", "stop_id", "arrival")
    )
    visits_df = with_stop_roles(
        spark.range(1, 340_001).selectExpr(*exprs).crossJoin(base_df), network.profiles
    )
    trip_visits = (
        trips.explode_trip_visits(trips.split_into_trips(visits_df))
        .select("visit_seq", "stop_id", "trip_no")
        .toArrow()
    )
    sorted_visits = trip_visits.sort_by("visit_seq").to_pydict()
    assert len(trip_visits) == 340_000
    assert sorted_visits["trip_no"] == list(
        reference_trip_numbers(sorted_visits["stop_id"])
    )


def test_trip_splitting_with_hot_timestamp_uses_bounded_blocks(
    spark, network, setting, monkeypatch
):
    """A third of the visits have the same run ID and arrival time, each from a different bus."""
    arrival_expr = "int(if(id % 3 = 0, 30000, id)) AS arrival"
    exprs = (
        "id AS bus_id",
        "if(id % 3 = 0, 101, 102 + id % 50) AS run_id",
        "pmod(xxhash64(id), 6) + 1 AS stop_id",
    )
    base_df = (
        visits(spark, visit(LOT, 0))
        .select(*schemas.VISITS.names)
        .drop("bus_id", "run_id", "stop_id", "arrival")
    )
    skewed_df = with_stop_roles(
        spark.range(9000).selectExpr(*exprs, arrival_expr).crossJoin(base_df),
        network.profiles,
    )
    expected_df = trips.explode_trip_visits(trips.split_into_trips(skewed_df))
    setting(hot_days.MAX_PINGS_SETTING, 1000)
    monkeypatch.setattr(sequences, "_SLICE_BITS", 8)
    sliced_df = trips.explode_trip_visits(trips.split_into_trips(skewed_df))
    assert_same_rows(sliced_df, expected_df)
    blocks_df = spark.read.parquet(*sliced_df.inputFiles(), mergeSchema=True)
    assert blocks_df.agg(F.max(size("visits"))).first()[0] == 256


def test_computed_day_bounds_are_recorded_only_if_no_run_is_oversized(
    spark, network, setting
):
    single_run_df = pings(spark, *(ping(LOT, 500, bus_id=bus) for bus in range(5)))
    visits_df = labelled_visits(
        hot_days.with_computed_day_bounds(single_run_df), network
    )
    assert hot_days.days_fit_one_task(
        visits_df, "run_id"
    ) and not hot_days.has_oversized_run(visits_df)
    setting(hot_days.MAX_PINGS_SETTING, 4)
    assert hot_days.has_oversized_run(
        labelled_visits(hot_days.with_computed_day_bounds(single_run_df), network)
    )


@pytest.mark.parametrize(
    "slice_bits", [0, 2], ids=["blocks of one visit", "blocks of four"]
)
def test_trip_numbers_match_reference_when_buses_share_run_and_timestamp(
    spark, setting, monkeypatch, slice_bits
):
    setting(hot_days.MAX_PINGS_SETTING, 100)
    monkeypatch.setattr(sequences, "_SLICE_BITS", slice_bits)
    rng = random.Random(5)
    input_rows = [
        visit(
            rng.randint(1, 6),
            7170 + rng.randrange(60),
            bus_id=rng.randrange(9),
            run_id=101 + i % 2,
        )
        for i in range(1500)
    ]
    trip_visits_df = trips.explode_trip_visits(
        trips.split_into_trips(visits(spark, *input_rows))
    )
    rows = trip_visits_df.orderBy(
        "run_id", "direction", "arrival", "stop_id", "bus_id", "visit_seq"
    ).collect()
    runs = [
        list(run)
        for _, run in itertools.groupby(rows, lambda row: (row.run_id, row.direction))
    ]
    assert len(rows) == len(input_rows)
    assert [row.trip_no for row in rows] == [
        n for run in runs for n in reference_trip_numbers(row.stop_id for row in run)
    ]


@pytest.mark.parametrize(
    "name",
    ["trip_pair_loads", "travel_time_report", "worst_consolidations", "headway_report"],
)
def test_queries_match_reference_sql_with_oversized_days(
    spark, awkward_folder, setting, name
):
    setting(hot_days.MAX_PINGS_SETTING, 150)
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_folder)),
        connect(awkward_folder),
        build_query_sql(name),
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(300), 300)
    chains = [nodes[:200], nodes[200:299], nodes[299:]]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    edges_df = table(spark, schemas.schema(a=schemas.LONG, b=schemas.LONG), edges)
    components_df = with_component(spark.range(300), "id", edges_df)
    assert_same_rows(
        components_df, [(node, min(chain)) for chain in chains for node in chain]
    )


def test_dense_stop_cluster_is_counted_without_pairwise_join(spark):
    stops_df = spark.range(50_000).selectExpr(
        "id AS stop_id", "(id - 25000) * 1e-9 AS latitude", "0d AS longitude"
    )
    groups_df = (
        overlapping_stop_groups(stops_df)
        .groupBy("neighbours", "group_id", "group_size")
        .count()
    )
    assert_same_rows(groups_df, [(49_999, 0, 50_000, 50_000)])
