"""Train the fleet model and recommend buses per route and hour."""

import logging
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridelens.locations import AnyPath, Location
from ridelens.operators import fleet_model
from ridelens.operators.fleet_model import BoostingParams
from ridelens.operators.network import Network
from ridelens.operators.visits import stop_visits, weekdays_only
from ridelens.scratch import materialize, scratch_scope
from ridelens.sources import safe_folder
from ridelens.sources.results import Results, publish

log = logging.getLogger(__name__)

MODEL_FOLDER = "model"
_PER_DAY = ("route", "event_date")


def recommend_fleet(
    pings: DataFrame, network: Network, params: BoostingParams = BoostingParams()
) -> DataFrame:
    """Fit one model to all routes' weekday hours, pooled across dates, and return in-sample predictions."""
    examples = materialize(
        fleet_model.demand_features(stop_visits(weekdays_only(pings), network))
    )
    return fleet_model.score(fleet_model.train(examples, params), examples)


@scratch_scope()
def forecast_daily(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    score_from: date,
    params: BoostingParams = BoostingParams(),
) -> Results:
    """Train on the weekdays before ``score_from`` and score the remaining weekdays as a holdout set.

    Publishes ``predictions`` and their ``errors``, and saves the model for ``score_days``.
    """
    examples = materialize(_daily_examples(pings, network))
    is_training = col("event_date") < score_from
    training_set = examples.filter(is_training)
    model = fleet_model.train(training_set, params)
    if model is None:
        log.warning(
            "no weekday visits before %s, so there is nothing to train on", score_from
        )
    else:
        transaction = safe_folder.begin_change(Location(pings.sparkSession, output))
        model.save(str(transaction.staged / MODEL_FOLDER))
        transaction.commit([MODEL_FOLDER])

    scored = materialize(fleet_model.score(model, examples.filter(~is_training)))
    results = publish(
        {
            "predictions": scored,
            "errors": fleet_model.evaluate_predictions(scored, training_set),
        },
        output,
    )
    log.info("errors on the scored days: %s", results["errors"].first().asDict())
    return results


def score_days(
    pings: DataFrame, network: Network, forecast_folder: AnyPath
) -> DataFrame:
    """Score the weekdays in ``pings`` with the model saved by ``forecast_daily``."""
    model = PipelineModel.load(f"{forecast_folder}/{MODEL_FOLDER}")
    return fleet_model.score(model, _daily_examples(pings, network))


def _daily_examples(pings: DataFrame, network: Network) -> DataFrame:
    return fleet_model.demand_features(
        stop_visits(weekdays_only(pings), network), _PER_DAY
    )
