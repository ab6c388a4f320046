"""Data quality checks and audits of the filtering and aggregation steps."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import pairing, quality
from ridelens.operators.network import with_stop_names
from ridelens.operators.visits import sessionize_pings
from ridelens.plans import audits
from ridelens.queries.inputs import (
    load_labelled_visits,
    load_merged_visits,
    load_unlabelled_visits,
    load_pings_and_network,
)
from ridelens.scratch import new_scratch_folder
from ridelens.sources.tables import Tables


def ping_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """For each date, count the stored pings used in a visit, and the excluded pings by reason."""
    return audits.ping_usage_audit(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["ping_usage_counts"]


def coverage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the visit table by route: row counts, date coverage and missing values."""
    return quality.coverage_profile(load_unlabelled_visits(spark, folder))


def describe_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each visit measure."""
    return quality.describe_measures(load_unlabelled_visits(spark, folder))


def stop_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count visits per stop to identify skipped or poorly matched stops."""
    counts = quality.stop_frequencies(load_unlabelled_visits(spark, folder))
    counts_with_names = with_stop_names(counts, Tables(spark, folder).stop_inventory)
    return counts_with_names.select("route", "stop_id", "stop_name", "visits")


def flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare monthly boardings and alightings to detect passenger counter drift."""
    return quality.flow_balance(load_unlabelled_visits(spark, folder))


def consolidation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much ridership would be overcounted by summing the counts across each visit's pings."""
    return audits.consolidation_audit(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["audit"]


def worst_consolidations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pings of the three visits per route whose summed and maximum counts differ most."""
    pings, network = load_pings_and_network(spark, folder)
    return quality.worst_consolidations(
        quality.visit_overcounts(sessionize_pings(pings, network)), pings, network
    )


def unpaired_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return hub visits with no matching visit at the paired stop."""
    return pairing.unpaired_visits(load_labelled_visits(spark, folder))


def merge_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each route's hub visits before and after merging, with paired and unpaired counts."""
    return pairing.merge_reconciliation(load_merged_visits(spark, folder))


def hub_pairing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the hub rows of exported stop sheets, and reconcile the rows before and after the merge."""
    tables = Tables(spark, folder)
    return audits.hub_pairing_audit(
        tables.visit_exports, tables.route_profiles, new_scratch_folder(spark)
    )["audit"]
