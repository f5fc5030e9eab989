"""Incrementally sessionize customer activity from the activity log stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.changes import is_insert
from changeflow.functions.text import all_not_null
from changeflow.functions.times import floor_time
from changeflow.operators.joins import join_on, prefilter_by_keys
from changeflow.storage.layout import Layout
from changeflow.storage.table import TableVersion
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches

SESSION_GAP_SECONDS = 30 * 60


def events_to_intervals(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate events by customer and tumbling window of `gap_seconds`, since such events always share a session.

    This yields at most one row per customer and window, regardless of event volume.
    """
    return (
        events.groupBy(
            "customer_id", floor_time("activity_timestamp", gap_seconds).alias("slot")
        )
        .agg(
            F.expr("min(activity_timestamp) AS session_start"),
            F.expr("max(activity_timestamp) AS session_end"),
            F.expr("count(*) AS event_count"),
            F.expr("count_if(activity_type = 'transfer_funds') AS transfer_count"),
        )
        .drop("slot")
    )


def merge_intervals(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.expr(
        f"(session_start <= reach + INTERVAL '{gap_seconds:d}' SECOND) IS NOT TRUE"
    )
    return (
        intervals.withColumn("reach", max_previous_end)
        .withColumn("session", F.count_if(is_new_session).over(window))
        .groupBy("customer_id", "session")
        .agg(
            F.expr("min(session_start) AS session_start"),
            F.expr("max(session_end) AS session_end"),
            F.expr("sum(event_count) AS event_count"),
            F.expr("sum(transfer_count) AS transfer_count"),
        )
        .drop("session")
    )


def maintain_sessions(
    activity: DataFrame,
    warehouse: Warehouse,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return `activity_sessions`, including open sessions, from the activity log change stream.

    New events are merged with stored sessions, so a late event can extend a session or merge two. Files whose
    sessions all ended more than `gap_seconds` before the batch's earliest event are skipped.
    """
    stream = activity.filter(
        is_insert() & all_not_null(["id", "customer_id", "activity_timestamp"])
    ).select("id", "customer_id", "activity_type", "activity_timestamp")
    state_table = warehouse.table(
        "activity_sessions_state", Layout(cluster_by=("id",))
    ).declare(stream.schema)
    sessions = warehouse.table("activity_sessions", Layout(cluster_by=("session_end",)))
    sessions.declare(events_to_intervals(state_table.read(), gap_seconds).schema)

    def prepare_session_merge(
        incoming: DataFrame, new_events: DataFrame
    ) -> TableVersion:
        cutoff = incoming.selectExpr(
            f"min(activity_timestamp) - INTERVAL '{gap_seconds:d}' SECOND"
        ).scalar()
        selection = sessions.part_to_rewrite(
            incoming.select("customer_id"), among=F.col("session_end") >= cutoff
        )
        return sessions.prepare(
            selection,
            merge_intervals(
                selection.rows.unionByName(
                    events_to_intervals(new_events, gap_seconds)
                ),
                gap_seconds,
            ),
        )

    def process_batch(batch: MicroBatch) -> None:
        event_ids = batch.rows.select("id")
        existing = prefilter_by_keys(state_table.read_around(event_ids), event_ids)
        new_events = join_on(
            batch.rows.distinct(),
            existing,
            stream.columns,
            "left_anti",
            match_nulls=True,
        )
        batch.write(
            {
                sessions: lambda: prepare_session_merge(batch.rows, new_events),
                state_table: lambda: state_table.prepare_append(new_events),
            }
        )

    run_micro_batches(
        stream, warehouse.checkpoint("activity_sessions"), process_batch, every
    )
    return sessions.read()
