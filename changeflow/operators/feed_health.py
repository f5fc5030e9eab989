"""Check the completeness, latency and ordering of the CDC feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import (
    COMMIT_ORDER,
    FILE_ORDER,
    DEFAULT_KEYS,
    batch_date,
    capture_lag,
    commit_position,
    in_change_file,
    is_delete,
    is_insert,
    is_valid_change,
    value_columns,
)
from changeflow.operators.ordered import SkewAwareWindow, max_preceding, previous
from changeflow.session import union_all

# Composite key for a change log that unions multiple tables.
LOG_KEYS = ("id", "table_name")


def find_lifecycle_anomalies(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return changes that are invalid after their key's previous operation, which suggests a missing record.

    Duplicate changes are counted once.
    """
    valid_changes = changes.filter(is_valid_change(keys))
    window = SkewAwareWindow(valid_changes, keys, COMMIT_ORDER)
    deduped = (
        window.gather(valid_changes)
        .groupBy(*keys, "cdc_timestamp", "cdc_operation")
        .agg(F.min("seq").alias("seq"))
    )
    anomaly = F.expr(
        """CASE WHEN cdc_operation = 'INSERT' THEN IF(previous_operation <> 'DELETE', 'inserted_twice', NULL)
                WHEN previous_operation IS NULL THEN 'never_inserted'
                WHEN previous_operation = 'DELETE' THEN 'after_delete' END"""
    )
    return (
        window.scan(deduped, previous_operation=previous(F.col("cdc_operation")))
        .withColumn("anomaly", anomaly)
        .filter("anomaly IS NOT NULL")
    )


def compute_daily_health(log: DataFrame) -> DataFrame:
    """Return file, operation, invalid-row and out-of-order counts and the maximum lag per table and daily batch."""
    is_valid = is_valid_change()
    rows = log.filter(in_change_file()).select(
        *LOG_KEYS,
        "seq",
        "file_name",
        batch_date().alias("batch_date"),
        F.when(is_valid, F.col("cdc_operation")).alias("operation"),
        F.when(is_valid, F.col("cdc_timestamp")).alias("committed"),
        F.when(is_valid, capture_lag()).alias("lag"),
    )
    return (
        SkewAwareWindow(rows, LOG_KEYS, ["seq"])
        .scan(rows, newest_so_far=max_preceding(F.col("committed")))
        .groupBy("table_name", "batch_date")
        .agg(
            F.expr("count(DISTINCT file_name) AS file_count"),
            F.expr("count_if(operation = 'INSERT') AS inserts"),
            F.expr("count_if(operation = 'UPDATE') AS updates"),
            F.expr("count_if(operation = 'DELETE') AS deletes"),
            F.expr("count_if(operation IS NULL) AS unusable"),
            F.expr("count_if(newest_so_far > committed) AS out_of_order"),
            F.expr("max(lag) AS max_lag_us"),
        )
    )


def find_order_divergence(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return keys that end up `revived`, `lost` or `stale` when loaded in file order instead of commit order."""
    outcome = F.struct(
        "seq",
        F.when(~is_delete(), F.struct(*value_columns(changes, keys))).alias("state"),
    )
    return (
        changes.filter(in_change_file() & is_valid_change(keys))
        .groupBy(*keys)
        .agg(
            F.max_by(outcome, F.struct(*FILE_ORDER)).alias("by_file"),
            F.max_by(outcome, commit_position()).alias("by_time"),
        )
        .filter("NOT by_file.state <=> by_time.state")
        .selectExpr(
            *keys,
            "by_file.seq AS file_seq",
            "by_time.seq AS time_seq",
            """CASE WHEN by_time.state IS NULL THEN 'revived' WHEN by_file.state IS NULL THEN 'lost'
                    ELSE 'stale' END AS divergence""",
        )
    )


def reconcile_stream(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ids that were not delivered exactly once in the stream and exactly once in the files."""
    stream_records = events.select("id", "record_id").distinct()
    file_inserts = changes.filter(is_insert()).select("id", F.lit(1).alias("in_file"))
    return (
        union_all([stream_records, file_inserts])
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.count("record_id").alias("stream_records"),
            F.count("in_file").alias("file_rows"),
        )
        .filter("stream_records <> 1 OR file_rows <> 1")
        .selectExpr(
            "*",
            """CASE WHEN stream_records = 0 THEN 'missing_in_stream' WHEN file_rows = 0 THEN 'missing_in_files'
                    ELSE 'repeated' END AS finding""",
        )
    )
