"""Incrementally maintain monthly totals per account from daily batches of transaction CDC events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import DEFAULT_KEYS, is_delete
from changeflow.functions.money import sum_money, to_money
from changeflow.functions.times import month_start
from changeflow.jobs.daily import daily_batches
from changeflow.operators.joins import join_on
from changeflow.operators.latest import get_latest_changes
from changeflow.session import run_in_parallel, union_all
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import Table, TableGroup, TableVersion
from changeflow.storage.warehouse import Warehouse


def maintain_totals(transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply unprocessed batches to `account_totals`, committing after each one, and return the table.

    CDC events have no before-image, so a state table holds the latest change per transaction and is committed together
    with the totals. Each new change retracts the previous contribution and adds its own. Late or replayed changes that
    are not newer than the stored one have no effect. Committed batches are never reread, even after a restart.
    """
    contributions = _to_contributions(transactions)
    totals = warehouse.table("account_totals", Layout(cluster_by=("txn_month",)))
    state = warehouse.table("account_totals_state", Layout(cluster_by=DEFAULT_KEYS))
    table_group = TableGroup(
        totals.declare(
            _sum_contributions(_signed_contributions(contributions, 1)).schema
        ),
        state.declare(contributions.schema),
    )

    def get_latest_daily_changes(dated_changes: DataFrame) -> DataFrame:
        return get_latest_changes(
            _to_contributions(dated_changes, "batch_date"),
            [*DEFAULT_KEYS, "batch_date"],
        )

    with daily_batches(transactions, totals, get_latest_daily_changes) as batches:
        for batch in batches:
            table_group.commit(
                _stage_versions(batch.rows, totals, state), batch.progress
            )
    return totals.read()


def _stage_versions(
    changes: DataFrame, totals: Table, state: Table
) -> list[TableVersion]:
    """Stage new versions of the totals and state tables with `changes` applied. Expects one change per id."""
    changed_ids = changes.select(*DEFAULT_KEYS)
    state_to_rewrite = state.narrowed(state.part_to_rewrite(changed_ids), changed_ids)
    with ScratchSpace(totals.spark) as scratch:
        previous_state = scratch.sized(
            join_on(state_to_rewrite.rows, changed_ids, DEFAULT_KEYS, "left_semi")
        )
        updated_state = scratch.sized(
            get_latest_changes(previous_state.unionByName(changes))
        )

        def write_totals() -> TableVersion:
            deltas = scratch.sized(
                _sum_contributions(
                    union_all(
                        [
                            _signed_contributions(updated_state, 1),
                            _signed_contributions(previous_state, -1),
                        ]
                    )
                )
            )
            affected_keys = deltas.select("txn_month", "account_number")
            totals_to_rewrite = totals.narrowed(
                totals.part_to_rewrite(affected_keys, match_nulls=True), affected_keys
            )
            return totals.prepare(
                totals_to_rewrite,
                _sum_contributions(totals_to_rewrite.rows.unionByName(deltas)).filter(
                    "txn_count > 0"
                ),
            )

        def write_state() -> TableVersion:
            return state.prepare(
                state_to_rewrite,
                join_on(
                    state_to_rewrite.rows, changed_ids, DEFAULT_KEYS, "left_anti"
                ).unionByName(updated_state),
            )

        return run_in_parallel(totals.spark, write_totals, write_state)


def _to_contributions(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the changes to the columns needed to compute the totals, plus `extra_columns`."""
    amount = F.col("amount")
    txn_type = F.col("txn_type")
    return transactions.select(
        "id",
        "account_number",
        month_start("txn_date").alias("txn_month"),
        F.when(txn_type == "deposit", amount).alias("deposits"),
        F.when(txn_type == "withdrawal", amount).alias("withdrawals"),
        "seq",
        "cdc_timestamp",
        "cdc_operation",
        *extra_columns,
    )


def _signed_contributions(contributions: DataFrame, sign: int) -> DataFrame:
    """Return each non-deleted transaction's contribution to the totals, multiplied by `sign`."""
    signed_amounts = (
        (sign * to_money(F.col(name))).alias(name)
        for name in ("deposits", "withdrawals")
    )
    return contributions.filter(~is_delete()).select(
        "account_number", "txn_month", F.lit(sign).alias("txn_count"), *signed_amounts
    )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("account_number", "txn_month").agg(
        F.sum("txn_count").alias("txn_count"),
        sum_money(F.col("deposits")).alias("deposits"),
        sum_money(F.col("withdrawals")).alias("withdrawals"),
    )
