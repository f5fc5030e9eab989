"""Constants and expressions for the CDC metadata columns added to every row.

`op` (I, U, D) and `cdc_operation` (INSERT, UPDATE, DELETE) both identify the operation. `cdc_timestamp` is the
commit time and `dms_timestamp` is the arrival time. `file_name` and `seq` give the row's position in its folder.
`seq` is unique, so `COMMIT_ORDER` and `FILE_ORDER` are both total orderings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.text import all_not_null
from changeflow.functions.times import microseconds_between

# Maps each `cdc_operation` value to its `op` code.
OPERATIONS = {"INSERT": "I", "UPDATE": "U", "DELETE": "D"}

# Full-load file names are a fixed prefix plus a number; change files are named by write timestamp.
LOAD_FILE_PREFIX = "LOAD"
CHANGE_FILE_PREFIX = "2"
# Marker file indicating that a bronze folder's load files are being replaced, so its full load is incomplete.
INCOMPLETE_LOAD_MARKER = "_LOAD_UNFINISHED"

DEFAULT_KEYS = ("id",)
COMMIT_ORDER = ("cdc_timestamp", "seq")
FILE_ORDER = ("file_name", "seq")
CAPTURE_COLUMNS = (
    "seq",
    "file_name",
    "op",
    "cdc_timestamp",
    "cdc_operation",
    "dms_timestamp",
)


def value_columns(
    changes_df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> list[str]:
    """Return the columns of `changes_df` that are neither keys nor CDC metadata."""
    return [
        name
        for name in changes_df.columns
        if name not in keys and name not in CAPTURE_COLUMNS
    ]


def has_known_operation() -> Column:
    return F.col("cdc_operation").isin(*OPERATIONS)


def is_insert() -> Column:
    return F.expr("cdc_operation <=> 'INSERT'")


def is_delete() -> Column:
    return F.expr("cdc_operation <=> 'DELETE'")


def is_valid_change(keys: Sequence[str] = DEFAULT_KEYS) -> Column:
    """Check for non-null keys, a commit time and a known operation. Returns null if only the operation is null."""
    return all_not_null([*keys, "cdc_timestamp"]) & has_known_operation()


def is_upsert_op() -> Column:
    """Check whether the latest change in file order is an upsert, meaning `op` is neither null nor D."""
    return F.expr("op IS NOT NULL AND op <> 'D'")


def in_load_file() -> Column:
    return F.col("file_name").startswith(LOAD_FILE_PREFIX)


def in_change_file() -> Column:
    return F.col("file_name").startswith(CHANGE_FILE_PREFIX)


def commit_position() -> Column:
    return F.struct(*COMMIT_ORDER)


def batch_date() -> Column:
    """Return a row's arrival date, which determines its daily batch."""
    return F.expr("CAST(dms_timestamp AS DATE)")


def capture_lag() -> Column:
    """Return the lag from commit to arrival in microseconds."""
    return microseconds_between("cdc_timestamp", "dms_timestamp")
