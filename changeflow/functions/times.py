"""Arithmetic and parsing for timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone, which shifts
those that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from changeflow.functions.text import quoted

# Accepted timestamp formats for control records and stream payloads.
CONTROL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
PAYLOAD_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?Z\z"
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_time(time_col: str) -> Column:
    """Convert a TIMESTAMP column to TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({quoted(time_col)}) * INTERVAL '0.000001' SECOND"
    )


def utc_instant(time_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to TIMESTAMP, interpreting it as UTC."""
    return F.expr(
        f"timestamp_micros(({quoted(time_col)} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL '0.000001' SECOND)"
    )


def parse_time(text: Column, pattern: str) -> Column:
    """Parse `text` as TIMESTAMP_NTZ. Returns null unless it matches the regex `pattern` and is a valid timestamp."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS.ffffff."""
    text = timestamp.cast("string")
    return F.rpad(
        F.when(text.contains("."), text).otherwise(F.concat(text, F.lit("."))), 26, "0"
    )


def microseconds_between(start_col: str, end_col: str) -> Column:
    return F.expr(
        f"({quoted(end_col)} - {quoted(start_col)}) DIV INTERVAL '0.000001' SECOND"
    )


def floor_time(time_col: str, window_seconds: int) -> Column:
    """Round `time_col` down to the start of its tumbling window. Windows restart at midnight each day."""
    midnight = f"CAST(CAST({quoted(time_col)} AS DATE) AS TIMESTAMP_NTZ)"
    interval = f"INTERVAL '{window_seconds}' SECOND"
    return F.expr(
        f"{midnight} + (({quoted(time_col)} - {midnight}) DIV {interval}) * {interval}"
    )


def month_start(time_col: str) -> Column:
    return F.trunc(F.col(time_col).cast("date"), "month")
