"""Table maintenance and repair jobs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.banking import (
    BANK_ACCOUNTS,
    CAPTURED_TABLES,
    MERGED_TABLES,
    TRANSACTIONS,
)
from changeflow.jobs.erasure import erase_deleted_customers
from changeflow.jobs.merge import silver_table
from changeflow.jobs.repair import remove_duplicates, rollback_batch
from changeflow.operators import impact
from changeflow.operators.change_log import compact_log
from changeflow.operators.latest import get_current_rows
from changeflow.schema import union_per_table
from changeflow.sources.lake import Lake
from changeflow.storage.layout import BUCKETS, Layout
from changeflow.storage.warehouse import Warehouse


def bucket_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the small transaction files into hash buckets, and return the rows with their `bucket_no`."""
    table = silver_table(
        Warehouse(spark, out_dir),
        TRANSACTIONS,
        Lake(spark, data_dir).silver_rows(TRANSACTIONS),
    )
    return table.overwrite(table.read()).read(folder_columns=True)


def bucket_balance(
    spark: SparkSession, data_dir: str, buckets: int = BUCKETS
) -> DataFrame:
    """Report each silver table's row distribution across buckets; a single hot key can cause skew."""
    lake = Lake(spark, data_dir)
    return union_per_table(
        MERGED_TABLES,
        lambda source: impact.compute_bucket_balance(
            lake.silver(source), source.bucket_by, buckets
        ),
    )


def bronze_log_compaction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Compact account changes older than the retention period to the latest per id, preserving the current state."""
    log = Lake(spark, data_dir).bronze(BANK_ACCOUNTS)
    table = Warehouse(spark, out_dir).table("compacted/bank_accounts", initial=log)
    return (
        table.overwrite(compact_log(table.read(), retention)).read().drop("file_name")
    )


def silver_duplicate_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Move superseded versions, duplicates and empty rows from the accounts table to a separate table."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    files = lake.files().filter(F.col("folder") == BANK_ACCOUNTS.silver_folder)
    table = warehouse.table("repaired/bank_accounts")
    dropped_table = warehouse.table("dropped/bank_accounts")
    remove_duplicates(
        lake.silver(BANK_ACCOUNTS),
        files,
        ["balance", "account_number", "customer_id"],
        table,
        dropped_table,
    )
    return table.read()


def withdraw_bad_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = date(2024, 3, 4),
) -> DataFrame:
    """Roll back one day's transaction changes in a new table version, keep later changes, and return the repairs."""
    changes = Lake(spark, data_dir).bronze(TRANSACTIONS)
    warehouse = Warehouse(spark, out_dir)
    current_rows = get_current_rows(changes).select(*TRANSACTIONS.columns)
    table = warehouse.table(
        "current/transactions", Layout(cluster_by=TRANSACTIONS.keys), current_rows
    )
    repairs = warehouse.table("repairs/transactions")
    rollback_batch(changes, day, table.create(), repairs)
    return repairs.read()


def customer_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the CDC history without deleted customers or their related records, and return the purge log."""
    lake = Lake(spark, data_dir)
    logs = {source.name: lake.bronze(source) for source in CAPTURED_TABLES}
    return erase_deleted_customers(logs, Warehouse(spark, out_dir))
