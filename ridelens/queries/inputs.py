"""Input loaders shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.network import Network
from ridelens.operators.pairing import merge_stop_pairs
from ridelens.operators.visits import labelled_visits, stop_visits, weekdays_only
from ridelens.sources.tables import Tables


def load_pings_and_network(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Network]:
    tables = Tables(spark, folder)
    return tables.pings, tables.network


def load_unlabelled_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Load visits without stop roles."""
    return stop_visits(*load_pings_and_network(spark, folder))


def load_labelled_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Load visits with stop roles. No analysis uses the headsign, so drop ``dest`` to keep it out of scratch tables."""
    return labelled_visits(*load_pings_and_network(spark, folder)).drop("dest")


def load_weekday_visits(spark: SparkSession, folder: str) -> DataFrame:
    pings, network = load_pings_and_network(spark, folder)
    return labelled_visits(weekdays_only(pings), network).drop("dest")


def load_merged_visits(spark: SparkSession, folder: str) -> DataFrame:
    return merge_stop_pairs(load_labelled_visits(spark, folder))
