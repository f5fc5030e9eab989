"""Cleaning and normalization of CDC change logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.banking import BANK_ACCOUNTS, CAPTURED_TABLES, TRANSACTIONS
from changeflow.operators import change_log
from changeflow.schema import SourceTable
from changeflow.session import run_in_parallel, union_all
from changeflow.sources.lake import Lake
from changeflow.storage.warehouse import Warehouse


def normalize_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the change metadata of all tables into one log with standardized operation names."""
    log = change_log.normalize_change_metadata(
        Lake(spark, data_dir).change_log(CAPTURED_TABLES)
    )
    return log.select(
        "table_name", "seq", "id", "phase", "change_kind", "at_odds", "changed_at"
    )


def change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each account's changes in file order, showing the source of each and flagging the latest."""
    changes = Lake(spark, data_dir).bronze(BANK_ACCOUNTS)
    return change_log.sequence_changes(changes.select("seq", "id", "file_name", "op"))


def resent_change_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction changes redelivered after a CDC restart, keeping the first arrival of each."""
    deduplicated = change_log.deduplicate_changes(
        Lake(spark, data_dir).bronze(TRANSACTIONS)
    )
    change_columns = ["op", *TRANSACTIONS.columns, "cdc_timestamp", "cdc_operation"]
    return deduplicated.select(
        "seq", "file_name", *change_columns, "copies", "last_arrival"
    )


def apply_source_defaults(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accounts and transactions with decimal amounts and source defaults, and return the affected columns."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)

    def write_conformed(source: SourceTable, money_column: str) -> DataFrame:
        stored = warehouse.store(
            f"conformed/{source.name}",
            change_log.conform_to_source(lake.bronze(source), source),
        )
        return stored.withColumns(
            {"table_name": F.lit(source.name), "money_value": F.col(money_column)}
        )

    conformed_dfs = run_in_parallel(
        spark,
        partial(write_conformed, BANK_ACCOUNTS, "balance"),
        partial(write_conformed, TRANSACTIONS, "amount"),
    )
    return union_all(conformed_dfs).select(
        "table_name", "seq", "id", "money_value", "txn_date", "defaulted", "unfit"
    )
