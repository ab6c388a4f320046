"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ridelens.queries import (
    crowding,
    demand,
    fleet,
    flow,
    ingest,
    quality,
    roadworks,
    service,
    stops,
    trips,
    visits,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        stops,
        visits,
        service,
        trips,
        demand,
        flow,
        crowding,
        roadworks,
        fleet,
        quality,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
