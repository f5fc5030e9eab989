"""Incrementally maintain tables and a materialized join view from streams of CDC files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import DEFAULT_KEYS
from changeflow.jobs.merge import prepare_guarded_merge
from changeflow.operators.joins import join_on, lookup_join, prefilter_by_keys
from changeflow.operators.ledger import with_owners
from changeflow.operators.merge import to_versioned_rows, drop_tombstones
from changeflow.session import union_all
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import Table, TableVersion
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches


def merge_stream(
    changes: DataFrame,
    table: Table,
    checkpoint: str,
    keys: Sequence[str] = DEFAULT_KEYS,
    every: str | None = None,
) -> None:
    """Merge each micro-batch into the version-guarded `table`. Idempotent and independent of file order."""
    versioned_rows = to_versioned_rows(changes, keys)
    table.declare(versioned_rows.schema)

    def merge_batch(batch: MicroBatch) -> None:
        batch.write({table: lambda: prepare_guarded_merge(table, batch.rows, keys)})

    run_micro_batches(versioned_rows, checkpoint, merge_batch, every)


def maintain_owner_view(
    accounts: DataFrame,
    customers: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return `account_owners`, a materialized view of current accounts and their current owners.

    Each feed is merged into its own version-guarded state table. The view is then recomputed for changed accounts
    and for the accounts of changed customers. The latter are looked up in an ownership history table clustered by
    customer, so each batch can prune every table read by key.
    """
    feeds = {
        "account": to_versioned_rows(accounts),
        "customer": to_versioned_rows(
            customers.drop("address", "phone", "registration_datetime")
        ),
    }
    layout = Layout(cluster_by=DEFAULT_KEYS)
    state_tables = {
        name: warehouse.table(f"account_owners_state/{name}", layout).declare(
            feed.schema
        )
        for name, feed in feeds.items()
    }
    ownership_history = warehouse.table(
        "account_owners_state/holdings", Layout(cluster_by=("customer_id",))
    )
    ownership_history.declare(accounts.select("customer_id", "id").schema)
    empty_view = with_owners(
        drop_tombstones(state_tables["account"].initial).drop("changed_at"),
        state_tables["customer"].initial,
    )
    view = warehouse.table("account_owners", layout).declare(empty_view.schema)

    def prepare_history_append(changed_accounts: DataFrame) -> TableVersion:
        pairs = (
            changed_accounts.select("customer_id", "id")
            .filter("customer_id IS NOT NULL")
            .distinct()
        )
        with ScratchSpace(warehouse.spark) as scratch:
            return ownership_history.prepare_append(
                scratch.sized(pairs.subtract(ownership_history.read_around(pairs)))
            )

    def prepare_view_refresh(changes: dict[str, DataFrame]) -> TableVersion:
        customer_ids = changes["customer"].selectExpr("id AS customer_id").distinct()
        owned_accounts = lookup_join(
            ownership_history.read_around(customer_ids),
            customer_ids,
            ["customer_id"],
            "left_semi",
        )
        with ScratchSpace(warehouse.spark) as scratch:
            account_ids = scratch.stage(
                owned_accounts.select("id")
                .union(changes["account"].select("id"))
                .distinct()
            )
            affected = scratch.sized(
                join_on(
                    drop_tombstones(state_tables["account"].read_around(account_ids)),
                    account_ids,
                    DEFAULT_KEYS,
                    "left_semi",
                )
            )
            owner_ids = affected.selectExpr("customer_id AS id")
            owners = prefilter_by_keys(
                drop_tombstones(state_tables["customer"].read_around(owner_ids)),
                owner_ids,
            )
            joined = scratch.sized(with_owners(affected.drop("changed_at"), owners))
            selection = view.part_to_rewrite(account_ids)
            return view.prepare(
                selection,
                join_on(
                    selection.rows, account_ids, DEFAULT_KEYS, "left_anti"
                ).unionByName(joined),
            )

    def process_batch(batch: MicroBatch) -> None:
        changes = {
            name: batch.rows.filter(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in feeds
        }
        merges = {
            state_tables[name]: partial(
                prepare_guarded_merge, state_tables[name], changes[name]
            )
            for name in feeds
        }
        batch.write(
            {
                **merges,
                ownership_history: partial(prepare_history_append, changes["account"]),
            }
        )
        batch.write({view: partial(prepare_view_refresh, changes)})

    combined_stream = union_all(
        feed.select(F.struct(*feed.columns).alias(name)) for name, feed in feeds.items()
    )
    run_micro_batches(
        combined_stream, warehouse.checkpoint("account_owners"), process_batch, every
    )
    return view.read()
