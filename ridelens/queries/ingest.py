"""Queries that ingest device archives and produce cleaned pings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ridelens.months import Month
from ridelens.operators import cleaning, store_summaries
from ridelens.plans.ingest import report_unreadable
from ridelens.scratch import materialize, new_scratch_folder
from ridelens.sources import archives, ping_csv
from ridelens.sources.tables import Tables

STORE_YEAR = 2026
INGEST_MONTH = Month(STORE_YEAR, 5)


def select_archives(
    spark: SparkSession, folder: str, month: Month = INGEST_MONTH
) -> DataFrame:
    """Select the device archives to ingest for a month, based on the date in each file name."""
    selected = archives.select_archives(Tables(spark, folder).bus_archives, month)
    return selected.select(
        "file_name", "file_date", length("zip_bytes").cast("bigint").alias("size_bytes")
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw records with lineage columns from all readable archives, and report the unreadable ones."""
    unpacked = materialize(archives.unpack(Tables(spark, folder).bus_archives))
    report_unreadable(
        archives.select_unreadable(unpacked), new_scratch_folder(spark), "unreadable"
    )
    return archives.records(unpacked)


def unreadable_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the archives that must be re-uploaded, with the failure reason for each."""
    return archives.validate_archives(Tables(spark, folder).bus_archives)


def clean_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw records into typed pings, dropping diagnostic and unassigned records."""
    return cleaning.clean_pings(Tables(spark, folder).raw_pings)


def raw_reject_counts(
    spark: SparkSession, folder: str, year: int = STORE_YEAR
) -> DataFrame:
    """Count each device file's valid records, and its rejected records by reason."""
    return cleaning.reject_counts(Tables(spark, folder).raw_pings, year)


def write_monthly(
    spark: SparkSession, folder: str, year: int = STORE_YEAR
) -> DataFrame:
    """Write a year's cleaned pings as monthly CSV, then read them back and summarize each month."""
    output_folder = new_scratch_folder(spark)
    months = ping_csv.write_months(
        clean_pings(spark, folder).filter(cleaning.is_in_year(year)), output_folder
    )
    return store_summaries.summarize_by_month(
        ping_csv.read_months(spark, output_folder, months)
    )
