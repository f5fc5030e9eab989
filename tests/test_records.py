"""Tests of payload decoding and hooks against Python's parsers. Payloads are synthetic, many deliberately malformed."""

import base64
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from changeflow.banking import BANK_ACCOUNTS
from changeflow.operators.records import RECORD_SCHEMA, decode, parse_records
from changeflow.plans import read_plain_sql
from changeflow.plans.streams import (
    activity_parse,
    activity_stream_delivery,
    stream_activity_to_silver,
    stream_backfill,
    stream_record_hook,
)
from changeflow.sources.broker import MESSAGE_SCHEMA, build_topic_options
from changeflow.sources.files import stream_files
from changeflow.sources.lake import Lake
from changeflow.streaming.broker import BRONZE_LAYOUT, ingest_topics
from changeflow.streaming.delivery import process_records, python_hook
from tests.helpers import assert_same_rows, create_df, stop_before_commit
from tests.odd_lake import MALFORMED_BASE64, MALFORMED_JSON, DAYS


def encoded(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def validate_payload(payload: str | None) -> tuple[str | None, object]:
    """Return the reject reason and parsed JSON. Floats are kept as raw characters because some fit no numeric type."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    if not payload:
        return "empty", None
    if not re.fullmatch(
        "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", payload
    ):
        return "bad_base64", None
    try:
        value = json.loads(
            base64.b64decode(payload).decode(),
            parse_constant=reject_constant,
            parse_float=tuple,
        )
    except UnicodeDecodeError:
        return "bad_utf8", None
    except ValueError:
        return "bad_json", None
    return (None if isinstance(value, dict) else "not_object"), value


def corrupt_text(text: str, alphabet: str, rng: random.Random) -> str:
    index = rng.randrange(len(text) + 1)
    return text[:index] + rng.choice(["", *alphabet]) + text[index + rng.randrange(2) :]


def test_reject_reasons_match_python_on_fuzzed_payloads(spark):
    rng = random.Random(0)
    json_strings = [
        corrupt_text(rng.choice(MALFORMED_JSON), '{}[]",:\\ \n\0\x7f-.0eu/', rng)
        for _ in range(8000)
    ]
    payloads = [*MALFORMED_BASE64, *map(encoded, json_strings)]
    payloads += [
        corrupt_text(encoded(rng.choice(MALFORMED_JSON)), "=A/ \r\n-é", rng)
        for _ in range(4000)
    ]
    decoded_df = decode(create_df(spark, "payload string", *zip(payloads)))
    assert_same_rows(
        decoded_df.select("payload", "reject_reason"),
        [(payload, validate_payload(payload)[0]) for payload in payloads],
    )


def test_json_fields_are_not_type_coerced(spark):
    json_strings = [
        '{"id":1,"account_number":"a","balance":2,"customer_id":-0}',
        '{"id":"1","account_number":7,"balance":"2","customer_id":1.0}',
        '{"id":[1],"account_number":{"a":1},"balance":2.5e1,"customer_id":true}',
    ]
    parsed_df = parse_records(
        create_df(spark, "payload string", *zip(map(encoded, json_strings))),
        BANK_ACCOUNTS,
    )
    expected = [(1, "a", 2.0, 0), (None, None, None, None), (None, None, 25.0, None)]
    assert_same_rows(parsed_df.select(*BANK_ACCOUNTS.columns), expected)


def test_long_numbers_are_valid_and_digit_strings_are_not_truncated(spark):
    digits = "1234567890" * 120
    json_strings = [
        f'{{"id":1,"extra":-{digits}.{digits}e{digits},"account_number":"{digits}","balance":0.{digits}}}',
        f'{{"id":{digits}}}',
        f'{{"id":0{digits}}}',
    ]
    parsed_df = parse_records(
        create_df(spark, "payload string", *zip(map(encoded, json_strings))),
        BANK_ACCOUNTS,
    )
    expected = [
        (1, digits, float(f"0.{digits}"), None),
        (None, None, None, None),
        (None, None, None, "bad_json"),
    ]
    assert_same_rows(
        parsed_df.select("id", "account_number", "balance", "reject_reason"), expected
    )


def test_masking_changes_only_account_number(spark, any_lake):
    records = Lake(spark, any_lake).records().collect()
    input_payloads = {record.record_id: record.payload for record in records}
    output_rows = stream_record_hook(spark, any_lake).collect()
    assert sorted(row.record_id for row in output_rows) == sorted(
        record.record_id for record in records
    )
    for row in output_rows:
        reason, value = validate_payload(input_payloads[row.record_id])
        if reason:
            assert row[1:] == ("ProcessingFailed", None, None)
        elif isinstance(account_number := value.get("account_number"), str):
            masked = "*" * (len(account_number) - 4) + account_number[-4:]
            assert (row.outcome, row.masked_number) == ("Ok", masked)
            assert validate_payload(row.payload) == (
                None,
                value | {"account_number": masked},
            )
            assert b"secret" not in base64.b64decode(row.payload)
        else:
            assert row[1:] == ("Ok", None, input_payloads[row.record_id])


def test_python_hook_exception_fails_only_affected_record(spark):
    payloads = {"good": encoded('{"n":1}'), "raises": encoded("{}"), "broken": "?"}
    records_df = create_df(
        spark,
        RECORD_SCHEMA,
        *((record_id, DAYS[0], payload) for record_id, payload in payloads.items()),
    )
    processed_df = process_records(
        records_df, python_hook(lambda event: {"n": event["n"] + 1})
    )
    failed_rows = [
        (record_id, "ProcessingFailed", payloads[record_id])
        for record_id in ("raises", "broken")
    ]
    expected = [("good", "Ok", encoded('{"n": 2}')), *failed_rows]
    assert_same_rows(processed_df.select("record_id", "outcome", "payload"), expected)
    assert_same_rows(
        processed_df.select("record_id", "hook_error").dropna(),
        [("raises", "KeyError('n')")],
    )


def test_delivered_records_are_partitioned_by_outcome(spark, odd_lake, warehouse):
    delivered_df = activity_stream_delivery(spark, odd_lake, warehouse.location)
    for outcome in ("Ok", "ProcessingFailed"):
        partition_df = spark.read.parquet(
            warehouse.path(f"bronze/activity_stream/outcome={outcome}")
        )
        assert_same_rows(
            partition_df.select("record_id"),
            delivered_df.filter(F.col("outcome") == outcome).select("record_id"),
        )


def test_reject_tables_keep_payload_and_reason(spark, odd_lake, warehouse):
    activity_parse(spark, odd_lake, warehouse.location)
    stream_activity_to_silver(spark, odd_lake, warehouse.location)
    malformed_rows, missing_id_rows = [], []
    for record in Lake(spark, odd_lake).records().collect():
        reason, value = validate_payload(record.payload)
        if reason:
            malformed_rows.append((*record, reason))
        elif type(value.get("id")) is not int or not -(2**63) <= value["id"] < 2**63:
            missing_id_rows.append((*record, "no_id"))
    assert_same_rows(
        warehouse.table("parsed/activity_log_rejects").read(), set(malformed_rows)
    )
    assert_same_rows(
        warehouse.table("rejects/activity_log").read(), malformed_rows + missing_id_rows
    )


@pytest.mark.parametrize("second_checkpoint", ["topics", "lost"])
def test_broker_ingestion_is_exactly_once_even_after_checkpoint_loss(
    spark, warehouse, tmp_path, second_checkpoint
):
    messages_dir = str(tmp_path / "messages")
    table = warehouse.table("bronze/topics", BRONZE_LAYOUT)

    def publish(*messages: tuple) -> None:
        rows = (
            (b"key", value, topic, partition, offset, DAYS[0])
            for topic, partition, offset, value in messages
        )
        create_df(spark, MESSAGE_SCHEMA, *rows).write.mode("append").parquet(
            messages_dir
        )

    def ingest(checkpoint: str) -> None:
        ingest_topics(
            stream_files(spark, messages_dir, MESSAGE_SCHEMA),
            table,
            warehouse.checkpoint(checkpoint),
        )

    publish(("a", 0, 0, b"{}"), ("a", 0, 1, b"\xff"), ("b", 0, 0, None))
    ingest("topics")
    publish(("a", 0, 2, b"{}"), ("a", 0, 2, b"{}"), ("a", 1, 0, b"[]"))
    with stop_before_commit():
        ingest("topics")
    ingest(second_checkpoint)

    assert_same_rows(
        table.read().select(
            "topic", "partition", "offset", "payload", F.expr("outcome = 'Ok'")
        ),
        [
            ("a", 0, 0, "e30=", True),
            ("a", 0, 1, "/w==", False),
            ("a", 0, 2, "e30=", True),
            ("a", 1, 0, "W10=", True),
            ("b", 0, 0, None, False),
        ],
    )
    assert table.progress["offsets"] == [["a", 0, 2], ["a", 1, 0], ["b", 0, 0]]


def test_topic_options_limit_batch_size_and_fail_on_data_loss():
    options = build_topic_options(["one:1", "two:2"], ["a", "b"], 500)
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "one:1,two:2",
        "a,b",
    )
    assert (options["maxOffsetsPerTrigger"], options["failOnDataLoss"]) == (
        "500",
        "true",
    )
