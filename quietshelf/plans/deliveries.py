"""File ingestion queries. ``data_dir`` holds a ``file_lines`` table or the raw delivered files."""

from pyspark.sql import DataFrame, SparkSession

from quietshelf.cleaning.community import clean_users
from quietshelf.jobs import deliveries
from quietshelf.jobs.workspace import Workspace
from quietshelf.sources import layouts
from quietshelf.sources.delimited import Delivery


def _records(spark: SparkSession, data_dir: str, layout: layouts.Layout) -> DataFrame:
    delivery = Delivery.open(spark, data_dir, [layout])
    delivery.report_refused()
    return delivery.records(layout).drop("absent_columns")


def read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the comma-separated UTF-8 catalog files, mapping columns by header name."""
    return _records(spark, data_dir, layouts.CATALOG)


def read_community_book_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-separated Latin-1 community book files."""
    return _records(spark, data_dir, layouts.COMMUNITY_BOOKS)


def read_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the semicolon-separated Latin-1 rating files into typed rows."""
    return _records(spark, data_dir, layouts.RATINGS)


def clean_reader_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the reader files, including files without an age or location column."""
    return clean_users(_records(spark, data_dir, layouts.READERS))


def clean_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean catalog files with differing schemas and save them as a single books table."""
    delivery = Delivery.open(spark, data_dir, [layouts.CATALOG])
    return deliveries.save_delivered_catalog(delivery, Workspace(spark, output_dir))


def file_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the load of every delivered file and quarantine the skipped lines."""
    return deliveries.audit_delivery(
        Delivery.open(spark, data_dir), Workspace(spark, output_dir)
    )


def raw_files_to_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the master dataset directly from delivered catalog and rating files."""
    delivery = Delivery.open(spark, data_dir, [layouts.CATALOG, layouts.RATINGS])
    return deliveries.save_delivered_master(delivery, Workspace(spark, output_dir))
