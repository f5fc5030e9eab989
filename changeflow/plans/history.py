"""Change history and point-in-time snapshots of customers, accounts and transactions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.banking import BANK_ACCOUNTS, CUSTOMERS, MERGED_TABLES, TRANSACTIONS
from changeflow.functions.changes import in_load_file
from changeflow.functions.times import time_literal
from changeflow.jobs.refresh import refresh_changed_keys
from changeflow.operators import history
from changeflow.operators.ledger import with_owners
from changeflow.schema import SourceTable, union_per_table
from changeflow.sources.lake import Lake
from changeflow.storage.layout import Layout
from changeflow.storage.warehouse import Warehouse


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history: one row per version, with its validity period."""
    changes = Lake(spark, data_dir).bronze(CUSTOMERS)
    warehouse = Warehouse(spark, out_dir)
    return refresh_changed_keys(
        changes, history.version_history, warehouse, "customer_history"
    )


def customer_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of customer updates: one row per changed column, with its old and new value."""
    return history.compute_column_changes(Lake(spark, data_dir).bronze(CUSTOMERS))


def accounts_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = datetime(2024, 3, 4, 12)
) -> DataFrame:
    """Reconstruct the source database's accounts and their owners as of `instant`."""
    lake = Lake(spark, data_dir)
    changes = lake.bronze(BANK_ACCOUNTS)
    accounts = history.get_rows_as_of(changes, instant).select(
        *BANK_ACCOUNTS.columns,
        F.col("cdc_timestamp").alias("changed_at"),
        (F.col("dms_timestamp") > time_literal(instant)).alias("arrived_later"),
    )
    return with_owners(
        accounts, history.get_rows_as_of(lake.bronze(CUSTOMERS), instant), like=changes
    )


def daily_closing_balances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every open account's end-of-day balance and owner, including days with no changes."""
    snapshots = history.build_daily_snapshots(
        Lake(spark, data_dir).bronze(BANK_ACCOUNTS), ["balance", "customer_id"]
    )
    balances = snapshots.withColumnRenamed("day", "balance_date")
    return Warehouse(spark, out_dir).store(
        "daily_closing_balances", balances, Layout(partition_by=("balance_date",))
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive change records by diffing the silver transactions against their new full load."""
    lake = Lake(spark, data_dir)
    columns = TRANSACTIONS.columns
    full_load = lake.bronze(TRANSACTIONS).filter(in_load_file())
    return history.diff_snapshots(
        lake.silver(TRANSACTIONS).select(*columns), full_load.select(*columns)
    )


def range_checksums(
    spark: SparkSession, data_dir: str, range_size: int = 64
) -> DataFrame:
    """Compare each silver table with its new full load by checksum per id range, without shuffling individual rows."""
    lake = Lake(spark, data_dir)

    def compare_table(source: SourceTable) -> DataFrame:
        silver = lake.silver(source)
        full_load = lake.bronze(source).filter(in_load_file())
        return history.compare_range_checksums(
            silver.select(*source.columns),
            full_load.select(*source.columns),
            "id",
            range_size,
        )

    return union_per_table(MERGED_TABLES, compare_table)
