"""Route CDC messages from shared broker topics and merge them into their target tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType

from changeflow.functions.changes import OPERATIONS
from changeflow.functions.payloads import (
    is_json_object,
    get_nested_object,
    parse_strict_json,
    get_typed_field,
)
from changeflow.functions.rows import any_of, evaluate_once
from changeflow.jobs.merge import prepare_guarded_merge
from changeflow.operators.joins import join_on
from changeflow.schema import SourceTable
from changeflow.storage.layout import Layout
from changeflow.storage.table import Table, TableVersion
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches
from changeflow.streaming.broker import MESSAGE_KEY

_METADATA_FIELDS = ("timestamp", "operation", "schema-name", "table-name")


def get_topic_table(
    warehouse: Warehouse, source: SourceTable, initial: DataFrame | None = None
) -> Table:
    """Return the version-guarded replica of `source` that uses topic, partition and offset as its change sequence."""
    return warehouse.table(
        f"from_topics/{source.name}", Layout(cluster_by=source.keys), initial
    )


def apply_change_messages(
    messages: DataFrame,
    tables: Mapping[SourceTable, Table],
    warehouse: Warehouse,
    every: str | None = None,
) -> None:
    """Update each source's table (see `get_topic_table`) in one pass over `messages`, which has the connector's schema.

    The latest message per key wins, ordered by commit time, topic, partition and offset, so redelivery, late data and
    batch boundaries don't affect the result. Each invalid message is written to `rejects/topics` once, with a reason.
    """
    decoded = decode_messages(messages, list(tables))
    for source, table in tables.items():
        table.declare(_extract_versions(decoded, source).schema)
    rejects = warehouse.table("rejects/topics", Layout(cluster_by=("offset",))).declare(
        _select_rejected(decoded).schema
    )

    def prepare_rejects_append(df: DataFrame) -> TableVersion:
        incoming = _select_rejected(df).dropDuplicates(MESSAGE_KEY)
        existing_keys = rejects.read_around(incoming.select("offset")).select(
            *MESSAGE_KEY
        )
        return rejects.prepare_append(
            join_on(incoming, existing_keys, MESSAGE_KEY, "left_anti")
        )

    def process_batch(batch: MicroBatch) -> None:
        routes = {route for (route,) in batch.rows.select("route").distinct().collect()}
        writes = {
            table: partial(
                prepare_guarded_merge,
                table,
                _extract_versions(batch.rows, source),
                source.keys,
            )
            for source, table in tables.items()
            if source.bronze_folder in routes
        }
        batch.write(
            writes
            | (
                {rejects: partial(prepare_rejects_append, batch.rows)}
                if None in routes
                else {}
            )
        )

    run_micro_batches(
        decoded, warehouse.checkpoint("from_topics"), process_batch, every, cache=True
    )


def decode_messages(messages: DataFrame, sources: Sequence[SourceTable]) -> DataFrame:
    """Parse each message and assign either a `route` (its source table's bronze folder) or a `reject_reason`.

    The value must be a single strict JSON object, with the commit time, operation, schema and table in `metadata`
    and the row in `data`. The row must include at least the key columns.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    columns = sorted({name for source in sources for name in source.columns})
    parsed = (
        messages.select(
            *MESSAGE_KEY,
            "value",
            evaluate_once(parse_strict_json(text, ["data", "metadata"])).alias("read"),
        )
        .withColumn(
            "data", evaluate_once(get_nested_object(F.col("read"), "data", columns))
        )
        .withColumn(
            "metadata",
            evaluate_once(
                get_nested_object(F.col("read"), "metadata", _METADATA_FIELDS)
            ),
        )
    )
    changed_at = get_typed_field(F.col("metadata"), "timestamp", TimestampNTZType())
    operation, schema, table = (
        get_typed_field(F.col("metadata"), name, StringType())
        for name in _METADATA_FIELDS[1:]
    )

    route, is_missing_key = F.lit(None), F.lit(False)
    for source in sources:
        matches_source = (schema == source.database_schema) & (table == source.name)
        keys = (
            get_typed_field(F.col("data"), key, source.schema[key].dataType)
            for key in source.keys
        )
        route = F.when(matches_source, source.bronze_folder).otherwise(route)
        is_missing_key |= matches_source & any_of(key.isNull() for key in keys)
    reason = (
        F.when(~is_json_object(F.col("read")), "not_object")
        .when(route.isNull(), "unknown_table")
        .when(changed_at.isNull(), "bad_time")
        .when(
            ~operation.isin(*map(str.lower, OPERATIONS)).eqNullSafe(True),
            "unknown_operation",
        )
        .when(is_missing_key, "no_key")
    )
    return parsed.withColumn("reject_reason", reason).select(
        *MESSAGE_KEY,
        F.when(F.col("reject_reason").isNull(), route).alias("route"),
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        "data",
        changed_at.alias("changed_at"),
        (operation == "delete").alias("is_deleted"),
    )


def _extract_versions(decoded: DataFrame, source: SourceTable) -> DataFrame:
    values = (
        get_typed_field(F.col("data"), field.name, field.data_type).alias(field.name)
        for field in source.fields
    )
    source_messages = decoded.filter(F.col("route") == source.bronze_folder)
    return source_messages.select(
        *values, "changed_at", F.struct(*MESSAGE_KEY).alias("change_seq"), "is_deleted"
    )


def _select_rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reject_reason IS NOT NULL").select(
        *MESSAGE_KEY, "value", "reject_reason"
    )
