"""Streaming plans for the activity stream and CDC feeds. Each plan stops after processing all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import ACTIVITY_LOG, BANK_ACCOUNTS, CUSTOMERS, TRANSACTIONS
from changeflow.jobs.records import backfill_records, store_parsed_records
from changeflow.operators.latest import get_current_rows
from changeflow.sources.lake import Lake
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming import activity
from changeflow.streaming.delivery import Hook, deliver, mask_json_field, unchanged
from changeflow.streaming.merges import maintain_owner_view
from changeflow.streaming.sessions import maintain_sessions
from changeflow.streaming.transfers import maintain_transfer_matches


def activity_parse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse stream records into typed activity rows, writing invalid records to a reject table with the reason."""
    warehouse = Warehouse(spark, out_dir)
    parsed_table = warehouse.table("parsed/activity_log")
    reject_table = warehouse.table("parsed/activity_log_rejects")
    store_parsed_records(
        Lake(spark, data_dir).records(), ACTIVITY_LOG, parsed_table, reject_table
    )
    return parsed_table.read().select(
        "record_id", "reject_reason", *ACTIVITY_LOG.columns
    )


def stream_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build ready-to-publish stream records for activity events found only in the CDC files."""
    lake = Lake(spark, data_dir)
    backfill_df = backfill_records(
        lake.records(), lake.bronze(ACTIVITY_LOG), ACTIVITY_LOG
    )
    return Warehouse(spark, out_dir).store("backfill/activity_stream", backfill_df)


def _deliver_to_bronze(
    lake: Lake, out_dir: str | None, name: str, hook: Hook
) -> DataFrame:
    warehouse = Warehouse(lake.spark, out_dir)
    return deliver(
        lake.record_stream(),
        warehouse.path(f"bronze/{name}"),
        warehouse.checkpoint(name),
        hook,
    )


def activity_stream_delivery(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    hook: Hook = unchanged,
) -> DataFrame:
    """Write each stream record to the bronze layer, or to its error folder if the payload isn't valid JSON."""
    return _deliver_to_bronze(
        Lake(spark, data_dir), out_dir, "activity_stream", hook
    ).select("record_id", "outcome", "payload")


def stream_record_hook(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deliver the stream through a hook that masks account numbers before they are written."""
    hook = mask_json_field("account_number", column="masked_number")
    delivered_df = _deliver_to_bronze(
        Lake(spark, data_dir), out_dir, "masked_activity_stream", hook
    )
    return delivered_df.select("record_id", "outcome", "masked_number", "payload")


def stream_activity_to_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the stream to a typed, deduplicated silver table partitioned by date."""
    events_df = activity.events_to_silver(
        Lake(spark, data_dir).record_stream(), Warehouse(spark, out_dir)
    )
    return events_df.drop("arrival_timestamp")


def stream_activity_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the stream's distinct events and customers per hour and activity type."""
    return activity.maintain_hourly_counts(
        Lake(spark, data_dir).record_stream(), Warehouse(spark, out_dir)
    )


def stream_activity_owner_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag activity events whose account is unknown or isn't owned by the event's customer."""
    lake = Lake(spark, data_dir)
    accounts_df = get_current_rows(lake.bronze(BANK_ACCOUNTS))
    return activity.audit_account_ownership(
        lake.record_stream(), accounts_df, Warehouse(spark, out_dir)
    )


def stream_activity_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each customer's activity, closing a session after more than 30 minutes of inactivity."""
    return maintain_sessions(
        Lake(spark, data_dir).bronze_stream(ACTIVITY_LOG), Warehouse(spark, out_dir)
    )


def stream_transfer_matching(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each transfer request with the first withdrawal from its account in the next ten minutes."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return maintain_transfer_matches(
        lake.bronze_stream(ACTIVITY_LOG), lake.bronze_stream(TRANSACTIONS), warehouse
    )


def stream_account_owner_view(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of accounts and their owners from the account and customer CDC feeds."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    return maintain_owner_view(
        lake.bronze_stream(BANK_ACCOUNTS), lake.bronze_stream(CUSTOMERS), warehouse
    )
