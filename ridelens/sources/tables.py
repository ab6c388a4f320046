"""A folder of input tables, each named ``<table>.parquet`` and read with its declared schema."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelens import schemas
from ridelens.locations import AnyPath, Location
from ridelens.operators.network import Network
from ridelens.sources import stop_files


class Tables:
    """Lazily loaded tables; unused ones need not exist. The four reference tables may be ``<table>.csv`` instead."""

    def __init__(self, spark: SparkSession, folder: AnyPath) -> None:
        self.spark = spark
        self.folder = Location(spark, folder)

    @cached_property
    def pings(self) -> DataFrame:
        return self._parquet("pings", schemas.PINGS)

    @cached_property
    def raw_pings(self) -> DataFrame:
        return self._parquet("raw_pings", schemas.RAW_PINGS)

    @cached_property
    def bus_archives(self) -> DataFrame:
        return self._parquet("bus_archives", schemas.BUS_ARCHIVES)

    @cached_property
    def visit_exports(self) -> DataFrame:
        return self._parquet("visit_exports", schemas.VISIT_EXPORTS)

    @cached_property
    def route_profiles(self) -> DataFrame:
        return self._hand_kept(
            "route_profiles", schemas.ROUTE_PROFILES, stop_files.read_route_profiles
        )

    @cached_property
    def pattern_stops(self) -> DataFrame:
        return self._hand_kept(
            "pattern_stops", schemas.PATTERN_STOPS, stop_files.read_pattern_file
        )

    @cached_property
    def stop_inventory(self) -> DataFrame:
        return self._hand_kept(
            "stop_inventory", schemas.STOP_INVENTORY, stop_files.read_stop_inventory
        )

    @cached_property
    def holidays(self) -> DataFrame:
        return self._hand_kept("holidays", schemas.HOLIDAYS, stop_files.read_holidays)

    @property
    def network(self) -> Network:
        return Network(self.route_profiles, self.pattern_stops, self.stop_inventory)

    def _parquet(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            str(self.folder / f"{name}.parquet")
        )

    def _hand_kept(
        self, name: str, schema: StructType, read_csv: Callable[..., DataFrame]
    ) -> DataFrame:
        csv_file = self.folder / f"{name}.csv"
        return (
            read_csv(self.spark, csv_file)
            if csv_file.exists()
            else self._parquet(name, schema)
        )
