import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.functions.buckets import bucket_id
from changeflow.functions.control import (
    parse_column_list,
    last_full_load_time,
    last_file_watermark,
)
from changeflow.functions.money import to_money
from changeflow.functions.times import floor_time, format_time, microseconds_between
from changeflow.session import session_settings
from changeflow.storage.control import ControlRecord
from tests.helpers import assert_same_rows, create_df

hypothesis_settings = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)
half_cents = st.integers(-(10**15), 10**15).map(
    lambda cents: float(Decimal(cents) / 100 + Decimal("0.005"))
)


@hypothesis_settings
@given(st.lists(half_cents | st.floats(), min_size=100, max_size=200))
@example(
    [
        1.005,
        -1.005,
        2.675,
        0.005,
        9999999999999.994,
        9999999999999.996,
        math.nan,
        math.inf,
        5e-324,
    ]
)
def test_to_money_rounds_shortest_decimal_repr_to_nearest_cent(spark, amounts):
    def round_to_cents(amount: float) -> Decimal | None:
        is_in_range = math.isfinite(amount) and abs(Decimal(repr(amount))) < Decimal(
            "9999999999999.995"
        )
        return (
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if is_in_range
            else None
        )

    result_df = create_df(spark, "amount double", *zip(amounts)).select(
        "amount", to_money(F.col("amount"))
    )
    assert_same_rows(
        result_df, [(amount, round_to_cents(amount)) for amount in amounts]
    )


@hypothesis_settings
@given(st.lists(st.datetimes(), min_size=20, max_size=50))
@example(
    [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 45, 0, 120000),
        datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
)
def test_timestamp_arithmetic_ignores_session_time_zone(spark, times):
    start = datetime(2024, 3, 10)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = create_df(
            spark,
            "start timestamp_ntz, time timestamp_ntz",
            *((start, time) for time in times)
        )
        result_df = df.select(
            floor_time("time", 1800),
            format_time(F.col("time")),
            microseconds_between("start", "time"),
        )
        expected = [
            (
                time.replace(minute=time.minute // 30 * 30, second=0, microsecond=0),
                time.isoformat(" ", "microseconds"),
                (time - start) // timedelta(microseconds=1),
            )
            for time in times
        ]
        assert_same_rows(result_df, expected)


def test_bucket_id_matches_published_hash_of_34_for_int_and_long(spark):
    df = create_df(spark, "narrow int, wide long", (34, 34), (None, None))
    buckets_df = df.select(
        bucket_id(F.col("narrow"), 2**31 - 1), bucket_id(F.col("wide"), 16)
    )
    assert_same_rows(buckets_df, [(2017239379, 3), (None, None)])


def test_control_record_parses_identically_in_python_and_spark(spark):
    dates = ["2024-02-29 23:31:00", "2023-02-29 00:00:00", "2024-2-9 1:1:1"]
    dates += ["2024-02-29 24:00:00", "2024-02-29 23:59:60"]
    dates += [
        "2024-02-29T23:31:00",
        "2024-02-29 23:31:00\n",
        "0000-01-01 00:00:00",
        "２０２４-02-29 23:31:00",
        "",
        None,
    ]
    watermarks = ["a/b/2.parquet", "2.parquet", "a/", "", None]
    records = [
        ControlRecord("f", None, None, date, watermark, None)
        for date in dates
        for watermark in watermarks
    ]
    raw_values = [
        (record.last_full_load_date, record.last_incremental_file) for record in records
    ]
    df = create_df(
        spark, "last_full_load_date string, last_incremental_file string", *raw_values
    )
    assert df.select(last_full_load_time(), last_file_watermark()).collect() == [
        (r.load_time, r.mark) for r in records
    ]


def test_parses_comma_separated_key_columns():
    assert parse_column_list("customer_id, activity_type") == (
        "customer_id",
        "activity_type",
    )
    assert (
        parse_column_list("null")
        == parse_column_list(None)
        == parse_column_list("")
        == ()
    )


def test_overlapping_session_settings_are_restored_regardless_of_exit_order(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    first_ctx = session_settings(spark, {config_key: "1"})
    second_ctx = session_settings(spark, {config_key: "2"})
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "2"
    assert spark.conf.get(config_key, None) is None
