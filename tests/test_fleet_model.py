"""Test the fleet model, using few boosting iterations to keep the tests fast."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, nullifzero

from ridelens.operators import fleet_model
from ridelens.operators.fleet_model import FEATURES, BoostingParams
from ridelens.plans import fleet_forecast
from ridelens.sources.tables import Tables
from tests.comparing import assert_same_rows

FAST_BOOSTING = BoostingParams(trees=8, learning_rate=0.3)
APRIL = date(2026, 4, 1)


@pytest.fixture(scope="module")
def tables(spark, sample_folder):
    return Tables(spark, sample_folder)


def test_model_explains_at_least_half_of_variance(tables):
    scored_pdf = fleet_forecast.recommend_fleet(
        tables.pings, tables.network, FAST_BOOSTING
    ).toPandas()
    assert (
        (scored_pdf.prediction - scored_pdf.active_runs) ** 2
    ).mean() <= scored_pdf.active_runs.var(ddof=0) / 2
    assert (
        (scored_pdf.predicted_buses - scored_pdf.prediction.clip(lower=1))
        .between(0, 1, inclusive="left")
        .all()
    )


def test_forecast_beats_baseline_without_data_leakage(tables, tmp_path):
    results = fleet_forecast.forecast_daily(
        tables.pings, tables.network, tmp_path / "all", APRIL, FAST_BOOSTING
    )
    metrics = results["errors"].first()
    assert metrics.model_mse < metrics.training_mean_mse

    is_training = col("event_date") < APRIL
    fleet_forecast.forecast_daily(
        tables.pings.where(is_training),
        tables.network,
        tmp_path / "earlier",
        APRIL,
        FAST_BOOSTING,
    )
    predictions_df = fleet_forecast.score_days(
        tables.pings.where(~is_training), tables.network, tmp_path / "earlier"
    )
    assert_same_rows(predictions_df, results["predictions"])


def test_empty_training_set_returns_no_predictions(tables, tmp_path):
    result_df = fleet_forecast.forecast_daily(
        tables.pings, tables.network, tmp_path, date(2020, 1, 1)
    )["predictions"]
    assert result_df.columns == [
        "route",
        "event_date",
        "hour",
        "active_runs",
        "prediction",
        "predicted_buses",
    ]
    assert result_df.isEmpty()


def test_null_features_are_treated_as_zero(spark):
    features = {
        **dict.fromkeys(FEATURES, lit(1.0)),
        "flow_ratio": nullifzero(col("id") % 3 - 1),
    }
    train_df = spark.range(60).withColumns(
        {**features, "active_runs": col("id") % 3 * 5}
    )
    model = fleet_model.train(train_df, BoostingParams(trees=1))
    assert_same_rows(
        fleet_model.score(model, train_df), fleet_model.score(model, train_df.fillna(0))
    )
    predictions_df = (
        fleet_model.score(model, train_df)
        .select("active_runs", "predicted_buses")
        .distinct()
    )
    assert_same_rows(predictions_df, [(0, 1), (5, 5), (10, 10)])
