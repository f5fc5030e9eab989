"""Reporting tables built from the bank's change logs: owners, statements, totals and reconciliations.

The data may be heavily skewed towards one account or customer. The large side is therefore either aggregated per
account or customer before it is joined, or used as the left side of a `lookup_join`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import (
    COMMIT_ORDER,
    in_load_file,
    is_delete,
    is_valid_change,
)
from changeflow.functions.money import (
    MONEY_TOTAL_TYPE,
    sum_money,
    signed_amount,
    to_money,
)
from changeflow.operators.joins import lookup_join
from changeflow.operators.latest import get_current_rows, current_values
from changeflow.operators.ordered import (
    SkewAwareWindow,
    as_of_join,
    position,
    sum_preceding,
)
from changeflow.session import union_all
from changeflow.storage.scratch import stage


def with_owners(
    accounts: DataFrame, customers: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add `owner_found` and the owner's `full_name` and `email`. `customers` must have one row per id."""
    owners = customers.selectExpr(
        "id AS customer_id", "true AS owner_found", "full_name", "email"
    )
    joined = lookup_join(accounts, owners, ["customer_id"], like=like)
    return joined.withColumn("owner_found", F.expr("owner_found IS NOT NULL"))


def join_owners_at_commit(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each current transaction to its account and that account's owner as of the transaction's first commit."""
    valid_changes = transactions.filter(is_valid_change())
    current_txns = (
        valid_changes.groupBy("id")
        .agg(
            current_values(["account_number", "amount"]).alias("state"),
            F.min("cdc_timestamp").alias("committed_at"),
        )
        .filter("state IS NOT NULL")
        .select("id", "state.*", "committed_at")
    )
    is_version = is_valid_change() & ~is_delete()
    with_account = as_of_join(
        current_txns,
        accounts.filter(is_version).withColumnRenamed("id", "account_id"),
        ["account_number"],
        row_time="committed_at",
        version_order=COMMIT_ORDER,
        columns=["account_id", "balance", "customer_id"],
        like=valid_changes.selectExpr(
            "seq", "account_number", "cdc_timestamp AS committed_at"
        ),
    )
    # Hot customer keys are only known after the first join. Stage its result, as it is both sampled and scanned.
    return as_of_join(
        stage(with_account),
        customers.filter(is_version).withColumnRenamed("id", "customer_id"),
        ["customer_id"],
        row_time="committed_at",
        version_order=COMMIT_ORDER,
        columns=["full_name"],
    )


def build_statements(transactions: DataFrame) -> DataFrame:
    """Return each account's current transactions with a line number and running net amount in booking order."""
    lines = (
        get_current_rows(transactions)
        .filter("account_number IS NOT NULL AND txn_date IS NOT NULL")
        .select(
            "id",
            "account_number",
            "txn_date",
            _signed_txn_amount().alias("signed_amount"),
        )
    )
    amount = F.col("signed_amount")
    return (
        SkewAwareWindow(
            transactions.filter("account_number IS NOT NULL"),
            ["account_number"],
            ["txn_date", "id"],
        )
        .scan(
            lines,
            lines_before=sum_preceding(F.lit(1)),
            net_before=sum_preceding(amount),
        )
        .select(
            "id",
            "account_number",
            "txn_date",
            position("lines_before").alias("line_no"),
            amount,
            F.coalesce(F.col("net_before") + amount, amount)
            .cast(MONEY_TOTAL_TYPE)
            .alias("running_net"),
        )
    )


def reconcile_balances(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compare each current account's balance change since the full load with the net change in its transactions."""
    balances = _get_current_and_opening_values(
        accounts, ["account_number", to_money(F.col("balance")).alias("money")]
    )
    balance_changes = balances.filter("now.account_number IS NOT NULL").selectExpr(
        "id",
        "now.account_number",
        "CAST(now.money - IF(opening IS NULL, 0, opening.money) AS DECIMAL(38, 2)) AS balance_change",
    )
    ledger_changes = (
        _get_current_and_opening_values(
            transactions, ["account_number", _signed_txn_amount().alias("money")]
        )
        .filter("NOT now <=> opening")
        .selectExpr(
            "stack(2, now.account_number, now.money, opening.account_number, -opening.money) AS (account_number, money)"
        )
        .groupBy("account_number")
        .agg(sum_money(F.col("money")).alias("ledger_change"))
    )
    return (
        lookup_join(balance_changes, ledger_changes, ["account_number"], like=accounts)
        .withColumn(
            "ledger_change", F.zeroifnull("ledger_change").cast(MONEY_TOTAL_TYPE)
        )
        .withColumn(
            "unexplained",
            F.expr("balance_change - ledger_change").cast(MONEY_TOTAL_TYPE),
        )
    )


def customer_overview(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    activity: DataFrame,
) -> DataFrame:
    """Summarise each current customer: accounts, total balance, and transaction and activity counts and recency."""
    txn_stats = (
        get_current_rows(transactions)
        .groupBy("account_number")
        .agg(F.count("*").alias("txn_count"), F.max("txn_date").alias("last_txn_date"))
    )
    # Also group by account number, to avoid double-counting transactions when two of a customer's accounts share it.
    account_stats = (
        get_current_rows(accounts)
        .groupBy(F.col("customer_id").alias("id"), "account_number")
        .agg(
            F.count("*").alias("account_count"),
            sum_money(to_money(F.col("balance"))).alias("total_balance"),
        )
    )
    activity_events = get_current_rows(activity).selectExpr(
        "customer_id AS id",
        "1 AS activity_count",
        "activity_timestamp AS last_activity",
    )
    metrics = (
        union_all(
            [
                lookup_join(
                    account_stats, txn_stats, ["account_number"], like=accounts
                ),
                activity_events,
            ]
        )
        .groupBy("id")
        .agg(
            F.sum("account_count").alias("account_count"),
            F.sum("total_balance").alias("total_balance"),
            F.sum("txn_count").alias("txn_count"),
            F.max("last_txn_date").alias("last_txn_date"),
            F.sum("activity_count").alias("activity_count"),
            F.max("last_activity").alias("last_activity"),
        )
    )
    zero_fill_columns = [
        "account_count",
        "total_balance",
        "txn_count",
        "activity_count",
    ]
    return (
        get_current_rows(customers)
        .select("id", "full_name")
        .join(metrics, "id", "left")
        .fillna(0, zero_fill_columns)
    )


def _signed_txn_amount() -> Column:
    return signed_amount(F.col("txn_type"), F.col("amount"))


def _get_current_and_opening_values(changes: DataFrame, columns: list) -> DataFrame:
    """Return each id's current (`now`) and full-load (`opening`) values of `columns` as structs; null if absent."""
    return (
        changes.filter(is_valid_change())
        .groupBy("id")
        .agg(
            current_values(columns).alias("now"),
            current_values(columns, among=in_load_file()).alias("opening"),
        )
    )
