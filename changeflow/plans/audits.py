"""Data quality audits for source database constraints and CDC feed health."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import (
    ACTIVITY_LOG,
    BANK_ACCOUNTS,
    CAPTURED_TABLES,
    CUSTOMERS,
    MERGED_TABLES,
    TRANSACTIONS,
)
from changeflow.functions.changes import is_insert
from changeflow.operators import audits, feed_health
from changeflow.operators.records import parse_records
from changeflow.schema import SourceTable, union_per_table
from changeflow.sources.lake import Lake


def _audit_stored_rows(
    lake: Lake, audit: Callable[[DataFrame, SourceTable], DataFrame]
) -> DataFrame:
    """Audit each silver table. The activity log has no silver table, so audit its bronze inserts instead."""

    def read_stored_rows(source: SourceTable) -> DataFrame:
        return (
            lake.silver(source)
            if source in MERGED_TABLES
            else lake.bronze(source).filter(is_insert())
        )

    return union_per_table(
        CAPTURED_TABLES, lambda source: audit(read_stored_rows(source), source)
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List violations of the source database's NOT NULL constraints."""
    return _audit_stored_rows(Lake(spark, data_dir), audits.not_null_violations)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null and duplicate ids, distinguishing exact duplicates from conflicting versions."""
    return _audit_stored_rows(Lake(spark, data_dir), audits.primary_key_violations)


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List string and monetary values that don't fit the source database's column types."""
    return _audit_stored_rows(Lake(spark, data_dir), audits.domain_violations)


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List emails and account numbers shared by more than one id."""
    lake = Lake(spark, data_dir)
    return union_per_table(
        (CUSTOMERS, BANK_ACCOUNTS),
        lambda source: audits.find_unique_violations(lake.silver(source), source),
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List current rows that reference a missing customer or account, and whether that parent was ever captured."""
    lake = Lake(spark, data_dir)
    orphans = audits.find_foreign_key_violations(
        {source: lake.bronze(source) for source in CAPTURED_TABLES}
    )
    return orphans.select(
        "table_name", "id", "column_name", "missing_value", "parent_seen"
    )


def change_lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid transitions between consecutive changes to an id, which indicate lost records."""
    log = Lake(spark, data_dir).change_log(CAPTURED_TABLES)
    anomalies = feed_health.find_lifecycle_anomalies(log, feed_health.LOG_KEYS)
    return anomalies.select(
        "table_name", "seq", "id", "cdc_operation", "previous_operation", "anomaly"
    )


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CDC volume, lag, and counts of invalid or out-of-order changes per table and day."""
    return feed_health.compute_daily_health(
        Lake(spark, data_dir).change_log(CAPTURED_TABLES)
    )


def load_order_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transactions whose final state differs between loading in file order and merging by commit time."""
    return feed_health.find_order_divergence(Lake(spark, data_dir).bronze(TRANSACTIONS))


def stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List activity events that are missing or duplicated in either the stream or the CDC files."""
    lake = Lake(spark, data_dir)
    return feed_health.reconcile_stream(
        parse_records(lake.records(), ACTIVITY_LOG), lake.bronze(ACTIVITY_LOG)
    )


def constraint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the silver rows that violate each source constraint, returning one row per constraint for alerting."""
    lake = Lake(spark, data_dir)
    return audits.summarize_constraints(
        {source: lake.silver(source) for source in MERGED_TABLES}
    )
