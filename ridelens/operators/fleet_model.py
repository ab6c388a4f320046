"""Gradient-boosted tree model that predicts active runs per hour from demand."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    cos,
    count,
    greatest,
    lit,
    log1p,
    sin,
    try_divide,
)

from ridelens.operators.demand import hourly_demand
from ridelens.operators.shaping import PER_ROUTE
from ridelens.operators.visits import net_flow
from ridelens.scratch import reliable_checkpoint

FEATURES = (
    "avg_boardings_per_day",
    "total_alightings",
    "avg_dwell_sec",
    "hour_sin",
    "hour_cos",
    "net_flow",
    "flow_ratio",
    "dwell_log",
)
TARGET = "active_runs"

# Boosting runs one Spark job per tree level, so very small tasks only add scheduling overhead.
_EXAMPLES_PER_TASK = 25_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. Training runs about ``trees * depth`` Spark jobs."""

    trees: int = 400
    learning_rate: float = 0.05
    depth: int = 4
    row_share: float = 0.9
    feature_share: float = 0.9
    seed: int = 42


def demand_features(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Build one example per group and hour, with the model features and the observed run count as the label."""
    angle = 2 * math.pi * col("hour") / 24
    features = {
        "avg_boardings_per_day": col("boardings") / col("days"),
        "total_alightings": col("alightings"),
        "hour_sin": sin(angle),
        "hour_cos": cos(angle),
        "net_flow": net_flow(),
        "flow_ratio": try_divide("boardings", col("alightings") + 1),
        "dwell_log": log1p("avg_dwell_sec"),
    }
    return (
        hourly_demand(visits, by)
        .withColumns(features)
        .select(*by, "hour", *FEATURES, TARGET)
    )


def train(
    examples: DataFrame, params: BoostingParams = BoostingParams()
) -> PipelineModel | None:
    """Fit the model, or return None for empty input. Pass a materialized table, as it is scanned several times."""
    num_examples = examples.count()
    if num_examples == 0:
        return None
    imputed_cols = [f"{name}_or_zero" for name in FEATURES]
    impute_sql = ", ".join(
        f"zeroifnull({name}) AS {alias}" for name, alias in zip(FEATURES, imputed_cols)
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {impute_sql} FROM __THIS__"),
        VectorAssembler(inputCols=imputed_cols, outputCol="features"),
    ]
    regressor = GBTRegressor(
        labelCol=TARGET,
        lossType="squared",
        maxIter=params.trees,
        stepSize=params.learning_rate,
        maxDepth=params.depth,
        subsamplingRate=params.row_share,
        featureSubsetStrategy=str(params.feature_share),
        seed=params.seed,
    )
    # Rows are sampled by position, so the seed is only reproducible with deterministic partitioning and ordering.
    sorted_examples = examples.repartition(
        math.ceil(num_examples / _EXAMPLES_PER_TASK), *FEATURES
    ).sortWithinPartitions(*FEATURES, TARGET)
    # Checkpoint to truncate the lineage, which each of the many small jobs would otherwise send to its tasks.
    vectors = reliable_checkpoint(
        PipelineModel(feature_stages)
        .transform(sorted_examples)
        .select("features", TARGET)
    )
    return PipelineModel([*feature_stages, regressor.fit(vectors)])


def score(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Replace the feature columns with ``prediction`` and ``predicted_buses``. Return no rows if ``model`` is None."""
    if model is None:
        predictions = examples.withColumn("prediction", lit(0.0)).filter(lit(False))
    else:
        predictions = model.transform(examples)
    buses = greatest(ceil("prediction"), lit(1))
    return predictions.select(
        *examples.drop(*FEATURES).columns, "prediction", buses.alias("predicted_buses")
    )


def evaluate_predictions(
    predictions: DataFrame, training_examples: DataFrame
) -> DataFrame:
    """Return one row with the mean squared error of the model and of a baseline that predicts the training mean."""
    training_mean = lit(training_examples.agg(avg(TARGET)).first()[0]).cast("double")
    return predictions.agg(
        count("*").alias("examples"),
        avg((col("prediction") - col(TARGET)) ** 2).alias("model_mse"),
        avg((training_mean - col(TARGET)) ** 2).alias("training_mean_mse"),
    )
