"""Match transfer requests in the activity stream to subsequent withdrawals in the transaction stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import is_insert
from changeflow.functions.text import all_not_null
from changeflow.operators.joins import join_on, lookup_join
from changeflow.operators.ordered import as_of_join
from changeflow.session import union_all
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import Table, TableVersion
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches

MATCH_WINDOW_SECONDS = 10 * 60

# Both tables are clustered by `day` so that each micro-batch only scans the dates near its own rows.
_REQUEST_COLUMNS = ("day", "activity_id", "account_number", "activity_timestamp")
_MATCH_COLUMNS = ("txn_id", "txn_date", "amount")
_WITHDRAWAL_COLUMNS = ("day", "account_number", *_MATCH_COLUMNS, "seq")


def match_requests(
    requests: DataFrame, withdrawals: DataFrame, within_seconds: int
) -> DataFrame:
    """Join each request to the next withdrawal from the same account within `within_seconds`.

    Unmatched requests are retained with null withdrawal columns.
    """
    joined_df = as_of_join(
        requests,
        withdrawals,
        ["account_number"],
        row_time="activity_timestamp",
        version_order=["txn_date", "txn_id", "seq"],
        columns=_MATCH_COLUMNS,
        forward=True,
    )
    is_within_window = F.expr(
        f"txn_date <= activity_timestamp + INTERVAL '{within_seconds:d}' SECOND"
    )
    return joined_df.withColumns(
        {name: F.when(is_within_window, F.col(name)) for name in _MATCH_COLUMNS}
    )


def maintain_transfer_matches(
    activity: DataFrame,
    transactions: DataFrame,
    warehouse: Warehouse,
    within_seconds: int = MATCH_WINDOW_SECONDS,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return `transfer_matches`, which has one row per request, matched or not.

    Either stream can have late-arriving data, so each micro-batch matches its new requests and also
    reprocesses stored requests that fall shortly before one of its withdrawals.
    """
    requests = (
        activity.filter(is_insert() & (F.col("activity_type") == "transfer_funds"))
        .withColumns(
            {
                "activity_id": F.col("id"),
                "day": F.col("activity_timestamp").cast("date"),
            }
        )
        .filter(all_not_null(_REQUEST_COLUMNS))
        .select(*_REQUEST_COLUMNS)
    )
    withdrawals = (
        transactions.filter(is_insert() & (F.col("txn_type") == "withdrawal"))
        .withColumns({"txn_id": F.col("id"), "day": F.col("txn_date").cast("date")})
        .filter(all_not_null(["txn_id", "account_number", "txn_date"]))
        .select(*_WITHDRAWAL_COLUMNS)
    )
    events = union_all([requests, withdrawals])
    layout = Layout(cluster_by=("day",))
    state = warehouse.table("transfer_matches_state", layout).declare(
        withdrawals.schema
    )
    matches = warehouse.table("transfer_matches", layout).declare(
        events.select(*_REQUEST_COLUMNS, *_MATCH_COLUMNS).schema
    )

    def prepare_upsert(
        new_requests: DataFrame, new_withdrawals: DataFrame
    ) -> TableVersion:
        with ScratchSpace(warehouse.spark) as scratch:
            affected = _read_match_candidates(
                matches,
                "activity_timestamp",
                new_withdrawals,
                "txn_date",
                -within_seconds,
            )
            pending = scratch.sized(
                new_requests.unionByName(affected.select(*_REQUEST_COLUMNS)).distinct()
            )
            candidates = scratch.sized(
                _read_match_candidates(
                    state, "txn_date", pending, "activity_timestamp", within_seconds
                )
            )
            updates = match_requests(
                pending, candidates.unionByName(new_withdrawals), within_seconds
            )
            target = matches.part_to_rewrite(pending)
            return matches.prepare(
                target,
                join_on(
                    target.rows, pending, _REQUEST_COLUMNS, "left_anti"
                ).unionByName(updates),
            )

    def process_batch(batch: MicroBatch) -> None:
        new_requests = batch.rows.filter("activity_id IS NOT NULL").select(
            *_REQUEST_COLUMNS
        )
        new_withdrawals = batch.rows.filter("txn_id IS NOT NULL").select(
            *_WITHDRAWAL_COLUMNS
        )
        batch.write(
            {
                matches: lambda: prepare_upsert(new_requests, new_withdrawals),
                state: lambda: state.prepare_append(new_withdrawals),
            }
        )

    run_micro_batches(
        events,
        warehouse.checkpoint("transfer_matches"),
        process_batch,
        trigger_interval,
    )
    return matches.read().drop("day")


def _read_match_candidates(
    table: Table, time_col: str, events: DataFrame, event_time_col: str, seconds: int
) -> DataFrame:
    """Return a superset of the rows in `table` that occur up to `seconds` after an event on the same account.

    A negative `seconds` searches backward. Timestamps are bucketed into intervals of that length, which turns the
    range join into an equi-join on the account and one of two time buckets.
    """

    def time_bucket(timestamp_expr: str) -> Column:
        return F.expr(
            f"({timestamp_expr} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL '{abs(seconds):d}' SECOND"
        )

    bound = f"{event_time_col} + INTERVAL '{seconds:d}' SECOND"
    days = events.selectExpr(f"explode(sequence(day, CAST({bound} AS DATE))) AS day")
    buckets = events.select(
        "account_number",
        F.explode(F.array(time_bucket(event_time_col), time_bucket(bound))).alias(
            "slot"
        ),
    ).distinct()
    stored_df = table.read_around(days).withColumn("slot", time_bucket(time_col))
    return lookup_join(stored_df, buckets, buckets.columns, "left_semi").drop("slot")
