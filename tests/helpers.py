"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.banking import BANK_ACCOUNTS
from changeflow.functions.changes import OPERATIONS
from changeflow.operators.skew import HOT_KEY_ROWS_SETTING
from changeflow.session import create_small_df
from changeflow.storage.journal import Journal
from changeflow.storage.layout import SMALL_TABLE_SETTING

# Force small tables through the large-table code paths, in a time zone with daylight saving time.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "10",
    SMALL_TABLE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}
# Maps each data lake fixture to the session settings used to read it.
SETTINGS_BY_LAKE = {
    "sample_lake": {},
    "odd_lake": LARGE_SCALE_SETTINGS,
    "empty_lake": {},
}


def run_cases_in_parallel(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` for each `name` parameter of the selected tests that use the calling fixture.

    Cases run concurrently because small jobs spend most of their time waiting.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_case, name)
            for name in {test.callspec.params["name"] for test in tests}
        }


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    return value


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset, treating NaN values as equal."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (len(extra), len(missing)) == (
        0,
        0,
    ), f"surplus: {extra[:3]!r:.900}; missing: {missing[:3]!r:.900}"


def connect_to_lake(directory: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in the data lake."""
    connection = duckdb.connect()
    for path in Path(directory).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, directory: str) -> None:
    with connect_to_lake(directory) as connection:
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def create_df(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    return create_small_df(spark, rows, schema)


def write_account_file(
    directory: Path,
    filename: str,
    *changes: tuple,
    written: datetime | None = None,
    **extra_columns,
) -> None:
    """Write a CDC file of account changes, each given as (op, id, balance, customer_id, commit minute)."""
    op_names = {code: op_name for op_name, code in OPERATIONS.items()}
    rows = [
        {
            "Op": op,
            "id": account_id,
            "account_number": f"acct-{account_id}",
            "balance": balance,
            "customer_id": customer_id,
            "cdc_timestamp": datetime(2024, 3, 1, 0, minute),
            "cdc_operation": op_names.get(op or "I", op),
            "dms_timestamp": datetime(2024, 3, 2),
        }
        for op, account_id, balance, customer_id, minute in changes
    ]
    schema = to_arrow_schema(BANK_ACCOUNTS.capture_schema).set(
        0, pa.field("Op", pa.string())
    )
    table = pa.Table.from_pylist(rows, schema)
    for column, value in extra_columns.items():
        table = table.append_column(column, pa.array([value] * len(rows)))
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table.drop_columns("Op") if filename.startswith("LOAD") else table,
        directory / filename,
    )
    if written:
        os.utime(
            directory / filename,
            (written.replace(tzinfo=timezone.utc).timestamp(),) * 2,
        )


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_commit(number: int = 1) -> Iterator[None]:
    """Crash the enclosed job just before its `number`th commit, after that commit's data files have been written."""
    commit_counter = count(1)
    original_add = Journal.add

    def add_or_crash(journal, *args):
        if next(commit_counter) >= number:
            raise SimulatedCrash("stopped on purpose")
        original_add(journal, *args)

    with patch.object(Journal, "add", add_or_crash), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
