"""Full and incremental loads driven by control records. Change files are applied in file order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.banking import (
    ACTIVITY_LOG,
    BANK_ACCOUNTS,
    CAPTURED_TABLES,
    CUSTOMERS,
    MERGED_TABLES,
    TRANSACTIONS,
)
from changeflow.functions.changes import LOAD_FILE_PREFIX, in_load_file
from changeflow.functions.control import SelectionRule
from changeflow.functions.times import month_start
from changeflow.jobs.file_load import FolderLoad, load_folders
from changeflow.jobs.runner import run_tables
from changeflow.jobs.snapshot import capture_snapshot
from changeflow.operators import impact
from changeflow.schema import SourceTable
from changeflow.session import create_small_df, union_all
from changeflow.sources.bronze import BronzeFolder, BronzeTable
from changeflow.sources.lake import Lake
from changeflow.storage.control import ControlRecord, build_control_records
from changeflow.storage.warehouse import Warehouse


def _create_folder_load(
    changes: DataFrame,
    source: SourceTable,
    out_dir: str | None,
    initial: DataFrame | None = None,
    **keys: str,
) -> FolderLoad:
    warehouse = Warehouse(changes.sparkSession, out_dir)
    record = ControlRecord.new(source.bronze_folder, **keys)
    load = FolderLoad(
        BronzeTable(changes), warehouse, warehouse.control(), record, initial
    )
    load.table.declare(source.capture_schema)
    return load


def _run_full_load(
    lake: Lake, source: SourceTable, out_dir: str | None, **keys: str
) -> DataFrame:
    load = _create_folder_load(
        lake.bronze(source).filter(F.col("file_name").endswith(".parquet")),
        source,
        out_dir,
        **keys,
    )
    load.take_full_load()
    return load.table.read()


def full_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the customers table with its full load, if that is newer than the last one processed."""
    return _run_full_load(Lake(spark, data_dir), CUSTOMERS, out_dir)


def full_load_partitioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the transactions table with its full load, partitioned by transaction type."""
    return _run_full_load(
        Lake(spark, data_dir), TRANSACTIONS, out_dir, partition_key="txn_type"
    )


def reload_then_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the accounts' full load, then upsert their change files in file order."""
    load = _create_folder_load(
        Lake(spark, data_dir).bronze(BANK_ACCOUNTS),
        BANK_ACCOUNTS,
        out_dir,
        primary_key="id",
    )
    load.run()
    return load.table.read()


def file_upsert_partitioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert change files into the partitioned transactions table, rewriting only the files with changed ids."""
    lake = Lake(spark, data_dir)
    changes = lake.bronze(TRANSACTIONS)
    initial_rows = lake.silver_rows(TRANSACTIONS)
    load = _create_folder_load(
        changes,
        TRANSACTIONS,
        out_dir,
        initial_rows,
        primary_key="id",
        partition_key="txn_type",
    )
    load.table.create()
    load.apply_change_files()
    return load.table.read().select(*TRANSACTIONS.columns)


def insert_only_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the activity log without a primary key: apply its full load, then append the inserts from its change files."""
    load = _create_folder_load(
        Lake(spark, data_dir).bronze(ACTIVITY_LOG), ACTIVITY_LOG, out_dir
    )
    load.run()
    return load.table.read()


def upsert_schema_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert customer changes with schema evolution, keeping the columns of both source and target."""
    lake = Lake(spark, data_dir)
    load = _create_folder_load(
        lake.bronze(CUSTOMERS),
        CUSTOMERS,
        out_dir,
        lake.silver_rows(CUSTOMERS),
        primary_key="id",
    )
    load.apply_change_files()
    return load.table.create().read()


def upsert_composite_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the activity log on a composite key, keeping the latest row per customer and activity type."""
    changes = Lake(spark, data_dir).bronze(ACTIVITY_LOG)
    load = _create_folder_load(
        changes, ACTIVITY_LOG, out_dir, primary_key="customer_id,activity_type"
    )
    load.apply_change_files()
    return load.table.create().read().select(*ACTIVITY_LOG.columns, "op")


def control_driven_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Sequence[SourceTable] = CAPTURED_TABLES,
) -> DataFrame:
    """Load each table independently according to its control record, and return per-table load metrics."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    control = warehouse.control(initial=lake.control())

    def load_table(source: SourceTable) -> tuple:
        folder = source.bronze_folder
        bronze = BronzeTable(
            lake.bronze(source), listing=lake.files().filter(F.col("folder") == folder)
        )
        initial_rows = lake.silver_rows(source) if source in MERGED_TABLES else None
        load = FolderLoad(
            bronze, warehouse, control, ControlRecord.new(folder), initial_rows
        )
        report = load.run()
        return (
            source.name,
            *astuple(report),
            load.table.declare(source.schema).create().read().count(),
        )

    reports = run_tables(
        spark, {source.name: partial(load_table, source) for source in sources}
    )
    schema = "table_name string, reloaded boolean, files_read long, rows_read long, new_mark string, rows_after long"
    return create_small_df(spark, reports.values(), schema)


def register_source_folders(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: SelectionRule = SelectionRule(),
) -> DataFrame:
    """Create a control record for each selected bronze folder that doesn't already have one."""
    lake = Lake(spark, data_dir)
    return (
        Warehouse(spark, out_dir)
        .control(initial=lake.control())
        .register(build_control_records(lake.files(), rule))
    )


def snapshot_capture(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: SelectionRule = SelectionRule(),
) -> DataFrame:
    """Export the selected silver tables as full-load files with CDC metadata, simulating a database snapshot."""
    lake = Lake(spark, data_dir)
    root = Warehouse(spark, out_dir).location
    sources = {source.name: source for source in MERGED_TABLES}
    tables = create_small_df(
        spark,
        [("public", name) for name in sources],
        "schema_name string, table_name string",
    )
    folders = capture_snapshot(
        tables, lambda _, name: lake.silver_rows(sources[name]), root, rule
    )
    snapshots = (
        BronzeFolder(spark, f"{root}/{folder}", source.capture_schema)
        .read(in_load_file())
        .withColumn("folder", F.lit(folder))
        for source in MERGED_TABLES
        if (folder := source.bronze_folder) in folders
    )
    schema = """folder string, file_name string, id bigint, cdc_operation string,
                 cdc_timestamp timestamp_ntz, dms_timestamp timestamp_ntz"""
    empty_df = create_small_df(spark, [], schema)
    return union_all([empty_df, *snapshots]).select(*empty_df.columns)


def snapshot_any_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: SelectionRule = SelectionRule(),
) -> DataFrame:
    """Export whole tables with a numeric, string, composite or no primary key, and return a subset of their columns."""
    lake = Lake(spark, data_dir)
    root = Warehouse(spark, out_dir).location
    keys = {
        "customer": ["c_custkey"],
        "load_control": ["folder"],
        "lake_files": ["folder", "file_name"],
    }
    names = [("public", name) for name in (*keys, "activity_stream")]
    tables = create_small_df(spark, names, "schema_name string, table_name string")
    folders = capture_snapshot(
        tables,
        lambda _, name: spark.read.parquet(lake.location(name)),
        root,
        rule,
        keys,
    )

    def read_snapshot(folder: str) -> DataFrame:
        rows = spark.read.parquet(
            f"{root}/{folder}", pathGlobFilter=f"{LOAD_FILE_PREFIX}*"
        )
        return rows.withColumn("table_name", F.lit(folder.rsplit("/", 1)[-1]))

    schema = """table_name string, c_custkey bigint, c_name string, folder string, out_folder string, file_name string,
                 size_bytes bigint, record_id string, payload string,
                 cdc_operation string, cdc_timestamp timestamp_ntz, dms_timestamp timestamp_ntz"""
    empty_df = create_small_df(spark, [], schema)
    return union_all([empty_df, *map(read_snapshot, folders)]).select(*empty_df.columns)


def bootstrap_lake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bootstrap a lake: export full loads, discover and load their folders, and count exported and loaded rows."""
    warehouse = Warehouse(spark, out_dir)
    exported = snapshot_capture(spark, data_dir, warehouse.location).selectExpr(
        "folder", "1 AS exported"
    )
    loaded = (
        warehouse.plain_folder(ControlRecord.new(folder).out_folder)
        .read()
        .select(F.lit(folder).alias("folder"))
        for folder in load_folders(warehouse.location, warehouse)
    )
    return (
        union_all([exported, *loaded])
        .groupBy("folder")
        .agg(
            F.expr("count(exported) AS rows_exported"),
            F.expr("count_if(exported IS NULL) AS rows_loaded"),
        )
    )


def impacted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transaction files that an upsert must rewrite, with counts of changed and unchanged rows."""
    lake = Lake(spark, data_dir)
    return impact.find_impacted_files(
        lake.silver(TRANSACTIONS), lake.bronze(TRANSACTIONS)
    )


def impacted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an upsert would remove and add, per transaction type and month."""
    lake = Lake(spark, data_dir)
    partition_exprs = {
        "txn_type": F.col("txn_type"),
        "txn_month": month_start("txn_date"),
    }
    return impact.find_impacted_partitions(
        lake.silver(TRANSACTIONS), lake.bronze(TRANSACTIONS), partition_exprs
    )
