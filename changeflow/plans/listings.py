"""Reports and maintenance jobs based on the object store's file listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import CAPTURED_TABLES, MERGED_TABLES
from changeflow.jobs.catalog import crawl, publish_tables
from changeflow.operators import listing
from changeflow.sources.lake import FILES_PER_BATCH, Lake
from changeflow.storage.layout import TARGET_FILE_BYTES
from changeflow.storage.warehouse import Warehouse


def full_load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each bronze folder has a full load newer than the last one processed."""
    lake = Lake(spark, data_dir)
    return listing.check_full_load_freshness(lake.files("bronze"), lake.control())


def pending_change_files(
    spark: SparkSession, data_dir: str, batch_files: int = FILES_PER_BATCH
) -> DataFrame:
    """List each folder's unprocessed change files, in batches of at most `batch_files` files."""
    lake = Lake(spark, data_dir)
    return listing.find_pending_change_files(
        lake.files("bronze"), lake.control(), batch_files
    )


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the change files that introduce schema drift: an added column, a dropped column or a type change."""
    return listing.detect_schema_drift(Lake(spark, data_dir).files("bronze"))


def capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unusually long gaps between change files in each bronze folder."""
    return listing.capture_gaps(Lake(spark, data_dir).files("bronze"))


def compaction_plan(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack each silver folder's data files into groups that can each be compacted to one file of the target size."""
    data_files = (
        Lake(spark, data_dir)
        .files("silver")
        .filter("endswith(file_name, '.parquet') AND size_bytes > 0")
    )
    return listing.plan_compaction_groups(data_files, target_bytes)


def file_manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the bronze and silver file listings with the rows actually read from each file."""
    lake = Lake(spark, data_dir)
    bronze = {source.bronze_folder: lake.bronze(source) for source in CAPTURED_TABLES}
    silver = {source.silver_folder: lake.silver(source) for source in MERGED_TABLES}
    return listing.audit_manifest(lake.files(), bronze | silver)


def silver_catalog_crawl(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "silver",
) -> DataFrame:
    """Update the catalog from the silver files' footers, register the folders as tables, and report on each column."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    catalog = warehouse.table("catalog_columns", initial=lake.catalog())
    comparison = crawl(lake.files("silver"), catalog)
    publish_tables(catalog.read(), warehouse.location, database)
    return comparison
