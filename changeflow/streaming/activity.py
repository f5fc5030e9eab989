"""Tables maintained from the activity stream: deduplicated events, hourly counts and ownership findings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.banking import ACTIVITY_LOG
from changeflow.functions.text import all_not_null
from changeflow.functions.times import floor_time
from changeflow.operators.joins import (
    flag_matches,
    join_on,
    lookup_join,
    prefilter_by_keys,
)
from changeflow.operators.latest import first_per_key
from changeflow.operators.records import parse_records
from changeflow.session import union_all
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import TableVersion
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches


def events_to_silver(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Maintain and return `silver/activity_log`, deduplicated by event id, keeping the earliest arrival.

    Invalid records go to `rejects/activity_log`. A duplicate that was sent earlier but is processed later
    replaces the stored row, so the result is independent of processing order.
    """
    missing_id_reason = F.when(F.col("id").isNull(), "no_id")
    parsed = parse_records(records, ACTIVITY_LOG).withColumns(
        {
            "reject_reason": F.coalesce("reject_reason", missing_id_reason),
            "payload": F.when(F.col("id").isNull(), F.col("payload")),
            "activity_date": F.coalesce("activity_timestamp", "arrival_timestamp").cast(
                "date"
            ),
        }
    )

    def select_valid(df: DataFrame) -> DataFrame:
        output_columns = [
            *ACTIVITY_LOG.columns,
            "activity_date",
            "record_id",
            "arrival_timestamp",
        ]
        return df.filter("reject_reason IS NULL").select(*output_columns)

    def select_rejected(df: DataFrame) -> DataFrame:
        return df.filter("reject_reason IS NOT NULL").select(
            *records.columns, "reject_reason"
        )

    layout = Layout(partition_by=("activity_date",), cluster_by=("id",))
    events = warehouse.table("silver/activity_log", layout).declare(
        select_valid(parsed).schema
    )
    rejects = warehouse.table("rejects/activity_log")

    def prepare_event_upsert(incoming: DataFrame) -> TableVersion:
        selection = events.part_to_rewrite(incoming.select("id"))
        deduplicated = first_per_key(
            selection.rows.unionByName(incoming),
            ["id"],
            ["arrival_timestamp", "record_id"],
        )
        return events.prepare(selection, deduplicated)

    def process_batch(batch: MicroBatch) -> None:
        batch.write(
            {
                events: lambda: prepare_event_upsert(select_valid(batch.rows)),
                rejects: lambda: rejects.prepare_append(select_rejected(batch.rows)),
            }
        )

    run_micro_batches(
        parsed, warehouse.checkpoint("activity_log"), process_batch, every, cache=True
    )
    return events.read()


def maintain_hourly_counts(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> DataFrame:
    """Maintain and return `activity_hourly`: distinct event and customer counts per hour and activity type.

    Distinct events are stored in a state table clustered by hour. Each batch prunes its state reads by hour, appends
    the new events and increments the counts accordingly.
    """
    group_keys = ["hour_no", "hour_start", "activity_type"]
    layout = Layout(cluster_by=("hour_no",))
    stream = (
        parse_records(records, ACTIVITY_LOG)
        .select("id", "activity_timestamp", "activity_type", "customer_id")
        .withColumn("hour_start", floor_time("activity_timestamp", 3600))
        .withColumn(
            "hour_no",
            F.expr(
                "(hour_start - TIMESTAMP_NTZ '2020-01-01') DIV INTERVAL '3600' SECOND"
            ),
        )
    )

    def sum_counts(*dfs: DataFrame) -> DataFrame:
        sums = (
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("event_count", "customer_count")
        )
        return union_all(dfs).groupBy(*group_keys).agg(*sums)

    def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
        existing_keys = existing.select(*df.columns).distinct()
        return join_on(
            df.distinct(), existing_keys, df.columns, "left_anti", match_nulls=True
        )

    state_table = warehouse.table("activity_hourly_state", layout).declare(
        stream.schema
    )
    schema = sum_counts(
        state_table.initial.selectExpr(
            *group_keys, "0 AS event_count", "0 AS customer_count"
        )
    ).schema
    counts = warehouse.table("activity_hourly", layout).declare(schema)

    def process_batch(batch: MicroBatch) -> None:
        events = batch.rows.filter(all_not_null(["id", "activity_timestamp"]))
        existing = state_table.read_around(events.select("hour_no"))
        with ScratchSpace(warehouse.spark) as scratch:
            new_events = scratch.stage(find_new_rows(events, existing))

            def prepare_count_update() -> TableVersion:
                new_customers = find_new_rows(
                    new_events.select(*group_keys, "customer_id").filter(
                        "customer_id IS NOT NULL"
                    ),
                    existing,
                )
                increments = new_events.withColumn(
                    "event_count", F.lit(1)
                ), new_customers.withColumn("customer_count", F.lit(1))
                deltas = scratch.sized(sum_counts(*increments))
                selection = counts.part_to_rewrite(
                    deltas.select(*group_keys), match_nulls=True
                )
                return counts.prepare(selection, sum_counts(selection.rows, deltas))

            batch.write(
                {
                    counts: prepare_count_update,
                    state_table: lambda: state_table.prepare_append(new_events),
                }
            )

    run_micro_batches(
        stream,
        warehouse.checkpoint("activity_hourly"),
        process_batch,
        every,
        cache=True,
    )
    return counts.read().drop("hour_no")


def audit_account_ownership(
    records: DataFrame,
    accounts: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> DataFrame:
    """Append records that fail the ownership check to `ownership_findings`, as `unknown_account` or `not_owner`.

    `accounts` holds the current accounts and is read once per run. Returns the findings, one per record id.
    """
    required_columns = ["record_id", "id", "account_number", "customer_id"]
    stream = parse_records(records, ACTIVITY_LOG).select(*required_columns)
    findings = warehouse.table("ownership_findings", Layout(cluster_by=("id",)))
    findings.declare(stream.withColumn("finding", F.lit("")).schema)

    with ScratchSpace(warehouse.spark) as scratch:
        account_owners = scratch.stage(
            accounts.select("account_number", "customer_id").distinct()
        )

        def process_batch(batch: MicroBatch) -> None:
            events = batch.rows.filter(all_not_null(required_columns))
            candidate_owners = prefilter_by_keys(
                account_owners, events.select("account_number")
            )
            unmatched = lookup_join(
                events, candidate_owners, candidate_owners.columns, "left_anti"
            ).distinct()
            new_findings = (
                flag_matches(
                    unmatched,
                    candidate_owners.select("account_number"),
                    "known",
                    like=events,
                )
                .selectExpr(
                    *required_columns,
                    "IF(known, 'not_owner', 'unknown_account') AS finding",
                )
                .join(
                    findings.read_around(events.select("id")).select("record_id"),
                    "record_id",
                    "left_anti",
                )
            )
            batch.write({findings: lambda: findings.prepare_append(new_findings)})

        run_micro_batches(
            stream,
            warehouse.checkpoint("ownership_findings"),
            process_batch,
            every,
            cache=True,
        )
    return findings.read()
