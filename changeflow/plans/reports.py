"""Reporting tables for customers, accounts, balances and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import BANK_ACCOUNTS, CAPTURED_TABLES, CUSTOMERS, TRANSACTIONS
from changeflow.jobs.totals import maintain_totals
from changeflow.operators import ledger
from changeflow.operators.identity import cluster_by_contact
from changeflow.sources.lake import Lake
from changeflow.storage.warehouse import Warehouse


def transactions_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to its account and owner as of the transaction's first commit time."""
    lake = Lake(spark, data_dir)
    return ledger.join_owners_at_commit(
        lake.bronze(TRANSACTIONS), lake.bronze(BANK_ACCOUNTS), lake.bronze(CUSTOMERS)
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's balance change with its net transaction amount since the full load."""
    lake = Lake(spark, data_dir)
    return ledger.reconcile_balances(
        lake.bronze(BANK_ACCOUNTS), lake.bronze(TRANSACTIONS)
    )


def customer_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per current customer, summarizing their accounts, balance, transactions and activity."""
    overview = ledger.customer_overview(
        *map(Lake(spark, data_dir).bronze, CAPTURED_TABLES)
    )
    return Warehouse(spark, out_dir).store("customer_overview", overview)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's current transactions in booking order, with a running total."""
    return ledger.build_statements(Lake(spark, data_dir).bronze(TRANSACTIONS))


def incremental_account_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain monthly account totals in daily batches, retracting updated and deleted transactions."""
    return maintain_totals(
        Lake(spark, data_dir).bronze(TRANSACTIONS), Warehouse(spark, out_dir)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records into connected components linked by shared emails or phone numbers, past or present."""
    return cluster_by_contact(Lake(spark, data_dir).bronze(CUSTOMERS))
