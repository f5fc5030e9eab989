"""Purge deleted customers and their accounts, transactions and activity from the CDC history."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import is_delete
from changeflow.operators.joins import lookup_join
from changeflow.operators.latest import get_latest_changes
from changeflow.session import run_in_parallel, union_all
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.warehouse import Warehouse


def erase_deleted_customers(
    change_logs: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write the four `change_logs` to `bronze/<name>` without deleted customers' rows. Return the stored purge log.

    The purge log identifies rows only by table, `seq` and `id`, so it contains no personal data. The input is not
    modified: erasure is complete only once the owner of the original files removes them.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        deleted_customers = (
            get_latest_changes(change_logs["customers"])
            .filter(is_delete())
            .select("id")
        )
        customer_ids = deleted_customers.withColumnRenamed("id", "customer_id")
        latest_accounts = get_latest_changes(
            change_logs["bank_accounts"].filter(~is_delete())
        )
        accounts_to_purge = scratch.stage(
            _filter_matching(latest_accounts, customer_ids).select(
                "id", "account_number"
            )
        )
        account_numbers = accounts_to_purge.select("account_number").distinct()
        rows_to_purge = {
            "customers": _filter_matching(change_logs["customers"], deleted_customers),
            "bank_accounts": _filter_matching(
                change_logs["bank_accounts"], accounts_to_purge.select("id")
            ),
            "transactions": _expand_to_full_history(
                change_logs["transactions"], account_numbers
            ),
            "activity_log": _expand_to_full_history(
                change_logs["activity_log"], account_numbers, customer_ids
            ),
        }
        entries = union_all(
            df.select(F.lit(name).alias("table_name"), "seq", "id")
            for name, df in rows_to_purge.items()
        )
        purge_log = warehouse.store("purge_log", entries)

    def write_retained_rows(name: str) -> None:
        purged_seqs = purge_log.filter(F.col("table_name") == name).select("seq")
        warehouse.table(f"bronze/{name}").overwrite(
            change_logs[name].join(purged_seqs, "seq", "left_anti")
        )

    run_in_parallel(
        warehouse.spark, *(partial(write_retained_rows, name) for name in rows_to_purge)
    )
    return purge_log


def _filter_matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return lookup_join(df, keys_df, keys_df.columns, "left_semi")


def _expand_to_full_history(change_log: DataFrame, *purge_keys: DataFrame) -> DataFrame:
    """Return `seq` and `id` for rows matching any of `purge_keys`, and for all other rows with the same ids."""
    matched_rows = union_all(
        _filter_matching(change_log, keys_df).select("seq", "id")
        for keys_df in purge_keys
    )
    full_history = _filter_matching(
        change_log, matched_rows.select("id").distinct()
    ).select("seq", "id")
    return full_history.unionByName(matched_rows.filter("id IS NULL").distinct())
