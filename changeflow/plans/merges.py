"""CDC merges ordered by commit time, including variants that handle late, invalid and partial changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.banking import BANK_ACCOUNTS, CUSTOMERS, MERGED_TABLES, TRANSACTIONS
from changeflow.jobs import daily
from changeflow.jobs import merge as merge_jobs
from changeflow.jobs.catalog_merge import SPARK_CATALOG, CatalogDatabase
from changeflow.jobs.refresh import refresh_changed_keys
from changeflow.jobs.runner import run_tables
from changeflow.jobs.tombstones import merge_expiring_tombstones
from changeflow.operators.history import diff_snapshots, compute_net_changes_per_batch
from changeflow.operators.latest import get_latest_with_ties
from changeflow.operators.merge import (
    find_ambiguous_keys,
    apply_soft_deletes,
    apply_sparse_updates,
    drop_tombstones,
    merge_effects,
)
from changeflow.schema import SourceTable, union_per_table
from changeflow.session import create_small_df, union_all
from changeflow.sources.lake import Lake, consolidated_schema
from changeflow.storage.layout import Layout
from changeflow.storage.warehouse import Warehouse

# The bank's merges insert every unmatched change, so a delete for an unknown id leaves a row with that id.
BANK_POLICY = merge_jobs.MergePolicy(unknown_deletes="insert")


def _merge_table(
    lake: Lake,
    source: SourceTable,
    out_dir: str | None,
    policy: merge_jobs.MergePolicy = BANK_POLICY,
) -> DataFrame:
    changes = lake.bronze_stream(source, files_per_batch=None)
    warehouse = Warehouse(lake.spark, out_dir)
    return merge_jobs.merge_new_files(
        changes, source, warehouse, policy=policy, initial=lake.silver_rows(source)
    )


def merge_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each customer's latest change into the bucketed customers table, preserving `branch_code`."""
    return _merge_table(Lake(spark, data_dir), CUSTOMERS, out_dir)


def merge_bank_accounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each account's latest change into the accounts table, rebucketing accounts whose owner changed."""
    return _merge_table(Lake(spark, data_dir), BANK_ACCOUNTS, out_dir)


def merge_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each transaction's latest change into the bucketed transactions table."""
    return _merge_table(Lake(spark, data_dir), TRANSACTIONS, out_dir)


def merge_ignoring_unknown_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge accounts, ignoring unmatched deletes so an account opened and closed between runs leaves no empty row."""
    return _merge_table(
        Lake(spark, data_dir), BANK_ACCOUNTS, out_dir, merge_jobs.MergePolicy()
    )


def merge_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that a merge would insert, update and delete in each table, without writing anything."""
    lake = Lake(spark, data_dir)

    def preview_merge(source: SourceTable) -> DataFrame:
        latest_changes = BANK_POLICY.winners(lake.bronze(source), source.keys)
        return merge_effects(
            lake.silver(source),
            latest_changes,
            source.keys,
            BANK_POLICY.unknown_deletes,
        )

    return union_per_table(MERGED_TABLES, preview_merge)


def daily_merge_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Sequence[SourceTable] = MERGED_TABLES,
) -> DataFrame:
    """Merge each table independently, one batch per arrival day, and return per-batch metrics."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def merge_table(source: SourceTable) -> list[dict]:
        table = merge_jobs.silver_table(warehouse, source, lake.silver_rows(source))
        return daily.merge_daily(lake.bronze(source), table, source.keys, BANK_POLICY)

    reports = run_tables(
        spark, {source.name: partial(merge_table, source) for source in sources}
    )
    rows = [
        (
            name,
            date.fromisoformat(report["batch_date"]),
            *(report[column] for column in daily.REPORT_COUNT_COLUMNS),
        )
        for name, batch_reports in reports.items()
        for report in batch_reports
    ]
    counts_ddl = ", ".join(f"{column} bigint" for column in daily.REPORT_COUNT_COLUMNS)
    return create_small_df(
        spark, rows, f"table_name string, batch_date date, {counts_ddl}"
    )


def merge_guard_late(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge transactions in daily batches without letting late changes overwrite newer rows or restore deleted ids."""
    lake = Lake(spark, data_dir)
    table = merge_jobs.guarded_table(
        Warehouse(spark, out_dir), TRANSACTIONS, lake.silver_rows(TRANSACTIONS)
    )
    daily.guarded_merge_daily(lake.bronze(TRANSACTIONS), table)
    return drop_tombstones(table.read())


def validated_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine transaction changes that violate a constraint, merge the rest, and return the union of both tables."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(
        "validated/transactions",
        Layout(cluster_by=("id",)),
        lake.silver_rows(TRANSACTIONS),
    )
    quarantine = warehouse.table("quarantine/transactions")
    parent_keys = {
        "unknown_account": lake.bronze(BANK_ACCOUNTS).select("account_number")
    }
    merge_jobs.validated_merge(
        lake.bronze(TRANSACTIONS), TRANSACTIONS, parent_keys, table, quarantine
    )
    rejected = quarantine.read().select(*TRANSACTIONS.columns, "reject_reason", "seq")
    return (
        drop_tombstones(table.read())
        .select(*TRANSACTIONS.columns)
        .unionByName(rejected, allowMissingColumns=True)
    )


def merge_sparse_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the customers table from partial updates that contain only the changed columns."""
    changes = Lake(spark, data_dir).bronze(CUSTOMERS)
    warehouse = Warehouse(spark, out_dir)
    return refresh_changed_keys(
        changes, apply_sparse_updates, warehouse, "customers_from_sparse_updates"
    )


def merge_soft_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an accounts table with soft deletes: closed accounts are flagged and keep their last values."""
    changes = Lake(spark, data_dir).bronze(BANK_ACCOUNTS)
    warehouse = Warehouse(spark, out_dir)
    return refresh_changed_keys(
        changes, apply_soft_deletes, warehouse, "bank_accounts_with_deleted"
    )


def merge_change_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each daily batch's net transaction changes, with before and after images."""
    feed = compute_net_changes_per_batch(Lake(spark, data_dir).bronze(TRANSACTIONS))
    return Warehouse(spark, out_dir).store(
        "transactions_change_feed", feed, Layout(partition_by=("batch_date",))
    )


def merge_version_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge customer changes, and return the diff against the initial silver table for review."""
    lake = Lake(spark, data_dir)
    merged = _merge_table(lake, CUSTOMERS, out_dir, merge_jobs.MergePolicy())
    return diff_snapshots(lake.silver_rows(CUSTOMERS), merged, CUSTOMERS.keys)


def catalog_driven_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    catalog: str = SPARK_CATALOG,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register an input and an output catalog table per source, merge them by name, and return the outputs.

    The default database name is derived from the output location to avoid collisions between warehouses.
    """
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    database = database or f"bank_{crc32(warehouse.location.encode()):08x}"
    catalog_db = CatalogDatabase(warehouse, database, catalog, properties or {})
    merge_tasks = {}
    output_tables = {}
    for source in MERGED_TABLES:
        location = lake.location(f"bronze_{source.name}")
        input_table = catalog_db.declare_input(
            f"{source.name}_input", location, consolidated_schema(source)
        )
        output_tables[source] = catalog_db.declare_output(
            f"{source.name}_output", source
        )
        merge_tasks[source.name] = partial(
            catalog_db.merge,
            input_table,
            output_tables[source],
            source.keys,
            BANK_POLICY,
        )
    run_tables(spark, merge_tasks)
    return union_per_table(
        MERGED_TABLES, lambda source: spark.table(output_tables[source])
    )


def tombstone_expiry(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    retention: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Merge daily transaction batches with tombstone expiry, and return live rows, tombstones and rejected late changes."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table(
        "expiring/transactions",
        Layout(cluster_by=("id",)),
        lake.silver_rows(TRANSACTIONS),
    )
    late_changes_table = warehouse.table("too_late/transactions")
    merge_expiring_tombstones(
        lake.bronze(TRANSACTIONS), table, late_changes_table, retention
    )
    merged = table.read().withColumn(
        "row_state", F.expr("IF(is_deleted, 'tombstone', 'live')")
    )
    value_exprs = (
        f"IF(row_state = 'tombstone', NULL, {name}) AS {name}"
        for name in TRANSACTIONS.value_columns
    )
    combined = union_all(
        [merged, late_changes_table.read().withColumn("row_state", F.lit("too_late"))]
    )
    return combined.selectExpr(
        "row_state", "id", *value_exprs, "changed_at", "change_seq AS seq"
    )


def latest_changes_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a transactions merge by returning all changes at each id's latest commit time, including ties."""
    latest_changes = get_latest_with_ties(Lake(spark, data_dir).bronze(TRANSACTIONS))
    return latest_changes.select(
        "seq", *TRANSACTIONS.columns, "cdc_timestamp", "cdc_operation"
    )


def merge_ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids whose tied latest changes would make a strict MERGE fail or insert duplicates."""
    lake = Lake(spark, data_dir)
    return union_per_table(
        MERGED_TABLES,
        lambda source: find_ambiguous_keys(lake.bronze(source), lake.silver(source)),
    )
