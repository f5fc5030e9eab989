"""Tests for the broker jobs against a pure-Python reference implementation."""

import json
import re
from datetime import datetime
from operator import itemgetter

import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, LongType, StringType

from changeflow.banking import MERGED_TABLES
from changeflow.operators.offsets import audit_offsets
from changeflow.plans.brokers import broker_changes_to_silver, broker_stream_ingest
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    stop_before_commit,
)
from tests.odd_lake import EdgeCaseLakeGenerator, add_to_lake

SOURCES = {source.name: source for source in MERGED_TABLES}


def cast_value(value, data_type):
    if data_type == LongType():
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if data_type == DoubleType():
        return float(value) if type(value) in (int, float) else None
    if data_type == StringType() or not isinstance(value, str):
        return value if isinstance(value, str) else None
    try:
        return datetime.fromisoformat(
            re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?)Z", value)[1]
        )
    except (TypeError, ValueError):
        return None


def parse_change_message(text):
    """Parse a message into (table, commit time, operation, row), or return None if it is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(text, parse_constant=reject_constant)
        metadata = message["metadata"]
        source = SOURCES[metadata["table-name"]]
        commit_time = cast_value(metadata["timestamp"], None)
        row = {
            field.name: cast_value(message["data"].get(field.name), field.data_type)
            for field in source.fields
        }
        is_change = metadata["schema-name"] == "public" and metadata["operation"] in (
            "insert",
            "update",
            "delete",
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return None
    return (
        (source.name, commit_time, metadata["operation"], row)
        if is_change and commit_time and row["id"] is not None
        else None
    )


def assert_changes_applied(merged_df, warehouse, lake):
    messages = pq.read_table(f"{lake}/broker_messages.parquet").to_pylist()
    get_position = itemgetter("topic", "partition_no", "offset_no")
    changes = {
        get_position(message): parse_change_message(message["message_value"])
        for message in messages
    }
    sorted_changes = sorted(
        (change[1], position, change) for position, change in changes.items() if change
    )
    latest_by_key = {
        (table, row["id"]): (operation, row)
        for _, _, (table, _, operation, row) in sorted_changes
    }
    expected = [
        row | {"table_name": table}
        for (table, _), (operation, row) in latest_by_key.items()
        if operation != "delete"
    ]
    for table in SOURCES:
        silver_rows = pq.read_table(f"{lake}/silver_{table}.parquet").to_pylist()
        expected += [
            row | {"table_name": table}
            for row in silver_rows
            if (table, row["id"]) not in latest_by_key
        ]
    assert_same_rows(
        merged_df, [tuple(map(row.get, merged_df.columns)) for row in expected]
    )
    if expected_rejects := [
        position for position, change in changes.items() if not change
    ]:
        assert_same_rows(
            warehouse.table("rejects/topics")
            .read()
            .select("topic", "partition", "offset"),
            expected_rejects,
        )


def test_each_message_is_routed_to_its_table_or_rejected(spark, any_lake, warehouse):
    assert_changes_applied(
        broker_changes_to_silver(spark, any_lake, warehouse.location),
        warehouse,
        any_lake,
    )


def test_merge_tolerates_cross_batch_redelivery_and_failure_between_table_commits(
    spark, tmp_path, warehouse
):
    tables = EdgeCaseLakeGenerator(seed=5).tables()
    messages = tables["broker_messages"]
    lake = add_to_lake(tmp_path, tables | {"broker_messages": messages[::2]})
    broker_changes_to_silver(spark, lake, warehouse.location)
    add_to_lake(tmp_path, {"broker_messages": messages[1::2]}, part=1)
    with stop_before_commit(3):
        broker_changes_to_silver(spark, lake, warehouse.location)
    assert_changes_applied(
        broker_changes_to_silver(spark, lake, warehouse.location), warehouse, lake
    )


def test_ingests_each_message_exactly_once_from_committed_offsets(spark, any_lake):
    expected_sql = """SELECT DISTINCT topic, partition_no AS "partition", offset_no AS "offset", message_key AS record_id,
                         broker_timestamp AS arrival_timestamp, base64(encode(message_value)) AS payload
                  FROM broker_messages LEFT JOIN broker_commits USING (topic, partition_no)
                  WHERE next_offset IS NULL OR offset_no >= next_offset"""
    assert_matches_sql(
        broker_stream_ingest(spark, any_lake).drop("arrival_date", "outcome"),
        expected_sql,
        any_lake,
    )


def test_offset_ranges_span_blocks_and_extend_to_committed_offsets(spark):
    boundary = 2**20
    offsets = [
        boundary - 2,
        boundary - 1,
        boundary - 1,
        boundary,
        boundary,
        boundary,
        boundary + 1,
        2**40,
    ]
    messages = create_df(
        spark,
        "topic string, partition_no long, offset_no long",
        *(("t", 0, offset) for offset in offsets),
    )
    messages = messages.union(
        create_df(spark, messages.schema, ("t", 1, 5), ("t", 2, 5))
    )
    commits = create_df(
        spark,
        "topic string, partition_no long, next_offset long",
        ("t", 0, 10),
        ("t", 1, 9),
        ("t", 2, 6),
    )
    expected = [
        ("t", 0, 10, boundary - 3, "missing", boundary - 12, 0),
        ("t", 0, boundary - 1, boundary, "redelivered", 2, 3),
        ("t", 0, boundary + 2, 2**40 - 1, "missing", 2**40 - boundary - 2, 0),
        ("t", 1, 6, 8, "commit_ahead", 3, 0),
    ]
    assert_same_rows(audit_offsets(messages, commits), expected)
