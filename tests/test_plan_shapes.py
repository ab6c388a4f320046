"""Tests for the physical plan properties that the library relies on to scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from ridelens.operators.cleaning import clean_pings, is_in_year
from ridelens.queries.catalog import QUERIES


@pytest.fixture
def plan_of(spark, sample_folder, setting):
    """Provide a function that returns a query's executed plan, followed by the plans of its intermediate writes."""
    setting("spark.sql.maxMetadataStringLength", 10_000)

    def collect_plans(name: str) -> str:
        with mock.patch.object(
            DataFrameWriter,
            "parquet",
            autospec=True,
            side_effect=DataFrameWriter.parquet,
        ) as spy:
            result_df = QUERIES[name](spark, str(sample_folder))
        dfs = [result_df, *(call.args[0]._df for call in spy.call_args_list)]
        return "".join(map(final_plan, dfs))

    return collect_plans


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final plan. Shuffle reuse is only known after execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def ping_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/pings.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stop_visits",
        "headway_report",
        "headway_vs_target",
        "capacity_report",
        "travel_time_report",
        "load_class_matrix",
        "demand_profile",
        "weekday_profile",
        "stop_hour_matrix",
        "boarding_box_summary",
        "top_run_breakdown",
        "run_time_histogram",
        "intervention_regression",
        "headway_variance_test",
        "demand_features",
    ],
)
def test_query_scans_pings_once_and_runs_in_parallel_in_jvm(plan_of, name):
    plan = plan_of(name)
    assert len(ping_scans(plan)) == 1
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas|Arrow", plan
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("match_stops", 0),
        ("stop_visits", 1),
        ("headway_report", 5),
        ("capacity_report", 4),
        ("travel_time_report", 5),
    ],
)
def test_ping_shuffle_count(plan_of, name, shuffles):
    plan_above_scan = plan_of(name).partition("/pings.parquet")[0]
    assert plan_above_scan.count("Exchange hashpartitioning") == shuffles


def test_typical_trip_segmentation_shuffles_visits_once_without_materializing(plan_of):
    plan = plan_of("segment_trips")
    assert plan.partition("/pings.parquet")[0].count("Exchange hashpartitioning") == 2
    assert plan.count("AdaptiveSparkPlan") == 1


def test_only_chunk_boundary_rows_are_reshuffled(plan_of):
    boundary_plan, interior_plan = plan_of("leg_run_times").split("/pings.parquet")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*Project.*\n.*Filter.*= 1\) OR", boundary_plan
    )
    assert "ReusedExchange" in interior_plan.rpartition("Window")[2]


def test_scan_pushes_down_date_filter_and_prunes_columns(plan_of):
    (scan,) = ping_scans(plan_of("bunching_cv"))
    assert "GreaterThanOrEqual(event_date,2026-02-25)" in scan
    assert "dest_sign_route_text" not in scan and "boardings" not in scan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of("top_loads"))


def test_record_parsing_codegen_stays_below_jit_method_size_limit(awkward_tables):
    """The JVM does not JIT-compile methods larger than 8000 bytes, so exceeding the limit halves ingest throughput."""
    cleaned_df = clean_pings(awkward_tables.raw_pings).where(is_in_year(2026))
    codegen = cleaned_df.sparkSession._jvm.PythonSQLUtils.explainString(
        cleaned_df._jdf.queryExecution(), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen))) < 8000
