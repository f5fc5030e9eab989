"""Validate stream records, apply a transformation hook and write them to the bronze layer."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changeflow.functions.payloads import (
    parse_strict_json,
    replace_string_member,
    to_base64,
    get_typed_member,
)
from changeflow.functions.rows import evaluate_once
from changeflow.functions.text import mask_all_but_last
from changeflow.operators.records import decode
from changeflow.streaming.batches import run_stream

# Values of the `outcome` column.
OK = "Ok"
FAILED = "ProcessingFailed"

# A hook receives the records after validation, with `outcome` and the columns from `decode`, and returns one row
# per input row. It may modify `payload` and `outcome`, and add columns.
Hook = Callable[[DataFrame], DataFrame]


def unchanged(records: DataFrame) -> DataFrame:
    return records


def mask_json_field(field_name: str, column: str, visible_chars: int = 4) -> Hook:
    """Build a hook that masks all but the last `visible_chars` of a string field and copies the result to `column`.

    A payload that isn't a JSON object can't be masked, so the record is marked as failed and its payload set to null.
    """

    def hook(records: DataFrame) -> DataFrame:
        is_object = F.col("reject_reason").isNull()
        masked = F.col(column)
        masked_payload = to_base64(
            replace_string_member(F.col("text"), field_name, masked)
        )
        unmasked = get_typed_member(F.col("_read"), field_name, StringType())
        return (
            records.withColumn(
                "_read", evaluate_once(parse_strict_json(F.col("text"), [field_name]))
            )
            .withColumn(column, mask_all_but_last(unmasked, visible_chars))
            .withColumn("outcome", F.when(is_object, OK).otherwise(FAILED))
            .withColumn(
                "payload",
                F.when(masked.isNotNull(), masked_payload).when(
                    is_object, F.col("payload")
                ),
            )
            .drop("_read")
        )

    return hook


def python_hook(transform: Callable[[object], object]) -> Hook:
    """Build a hook that applies `transform` to the parsed JSON in a UDF, for logic column expressions can't handle.

    An exception fails only the affected record, which keeps its payload and reports the error in `hook_error`.
    """

    def apply_transform(text: str | None) -> tuple[str | None, str | None]:
        try:
            return (
                None
                if text is None
                else json.dumps(transform(json.loads(text)), allow_nan=False)
            ), None
        except Exception as error:
            return None, ascii(error)

    def hook(records: DataFrame) -> DataFrame:
        valid_text = F.when(F.col("outcome") == OK, F.col("text"))
        udf_result = F.udf(apply_transform, "text string, error string", useArrow=True)(
            valid_text
        )
        text = F.col("_applied.text")
        output_columns = {
            "text": text,
            "outcome": F.when(text.isNull(), FAILED).otherwise(OK),
            "payload": F.coalesce(to_base64(text), "payload"),
            "hook_error": F.col("_applied.error"),
        }
        return (
            records.withColumn("_applied", udf_result)
            .withColumns(output_columns)
            .drop("_applied")
        )

    return hook


def process_records(records: DataFrame, hook: Hook = unchanged) -> DataFrame:
    """Add an `outcome` to each record: Ok if its payload is a single strict JSON value and the hook accepts it."""
    outcome = F.when(F.col("reject_reason") != "not_object", FAILED).otherwise(OK)
    return hook(decode(records).withColumn("outcome", outcome)).drop(
        "text", "reject_reason"
    )


def deliver(
    records: DataFrame,
    location: str,
    checkpoint: str,
    hook: Hook = unchanged,
    every: str | None = None,
) -> DataFrame:
    """Append the `records` stream to `location` exactly once and return all records delivered there so far.

    Valid records go to the `outcome=Ok` partition and failed records to `outcome=ProcessingFailed`.
    """
    processed = process_records(records, hook)
    writer = (
        processed.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", location)
    )
    run_stream(writer, checkpoint, every)
    return records.sparkSession.read.schema(processed.schema).parquet(location)
