"""Encode and decode stream records: a `record_id`, an `arrival_timestamp` and a `payload` of base64-encoded JSON.

Every function is a projection, so it works on both batch and streaming DataFrames, and a malformed record can't
cause other records to fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from changeflow.functions.payloads import (
    is_json,
    is_json_object,
    is_strict_base64,
    parse_strict_json,
    to_payload,
    get_typed_member,
)
from changeflow.functions.rows import evaluate_once
from changeflow.schema import SourceTable

RECORD_SCHEMA = "record_id string, arrival_timestamp timestamp_ntz, payload string"


def encode(changes: DataFrame, source: SourceTable, record_id: Column) -> DataFrame:
    """Encode each captured change as a stream record. `parse_records` restores its source columns exactly."""
    payload = to_payload(F.struct(*source.columns))
    return changes.select(record_id, "dms_timestamp", payload).toDF(
        "record_id", "arrival_timestamp", "payload"
    )


def decode(records: DataFrame, fields: Sequence[StructField] = ()) -> DataFrame:
    """Add the payload's decoded `text`, a `reject_reason` (null for a JSON object), and that object's `fields`.

    The reason is the first that applies of `empty`, `bad_base64`, `bad_utf8`, `bad_json` and `not_object`.
    """
    payload = F.col("payload")
    text = F.col("text")
    parsed = F.col("_read")
    decoded = (
        records.withColumn("_bytes", F.try_to_binary(payload, F.lit("base64")))
        .withColumn("_is_base64", is_strict_base64(payload, F.col("_bytes")))
        .withColumn(
            "text",
            F.expr("IF(_is_base64, try_validate_utf8(CAST(_bytes AS STRING)), NULL)"),
        )
        .withColumn(
            "_read",
            evaluate_once(parse_strict_json(text, [field.name for field in fields])),
        )
    )
    reject_reason = (
        F.when(F.expr("payload IS NULL OR payload = ''"), "empty")
        .when(F.expr("NOT _is_base64"), "bad_base64")
        .when(text.isNull(), "bad_utf8")
        .when(~is_json(parsed), "bad_json")
        .when(~is_json_object(parsed), "not_object")
    )
    typed_columns = {
        field.name: get_typed_member(parsed, field.name, field.dataType)
        for field in fields
    }
    return decoded.withColumns({"reject_reason": reject_reason, **typed_columns}).drop(
        "_bytes", "_is_base64", "_read"
    )


def parse_records(records: DataFrame, source: SourceTable) -> DataFrame:
    """Add `reject_reason` and the columns of `source`. Missing or wrongly typed payload fields become null."""
    return decode(records, source.schema.fields).drop("text")
