"""Queries over the raw directory listing and landing file tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from balancete.sources import landing, listings
from balancete.sources.tables import Tables


def extract_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links of each directory listing, numbered in page order."""
    return listings.extract_links(Tables(spark, data_dir).listing_pages())


def latest_listing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest year folder."""
    return listings.find_latest_years(extract_listing_links(spark, data_dir))


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read status of every landing file and archive member, with a reason for unreadable ones."""
    return landing.open_quarter_folders(
        Tables(spark, data_dir).landing_files()
    ).report()


def latest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank standalone ledger files by recency and flag the latest three as `selected`."""
    return landing.rank_files_by_recency(Tables(spark, data_dir).landing_files())
