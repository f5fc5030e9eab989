"""Test the merge with tombstone expiry against a pure Python reference implementation."""

from datetime import datetime, timedelta
from itertools import groupby

import pyarrow.parquet as pq

from changeflow.banking import TRANSACTIONS
from changeflow.functions.changes import OPERATIONS
from changeflow.plans.merges import tombstone_expiry
from tests.helpers import assert_same_rows, stop_before_commit


def replay(lake_path: str) -> list[tuple]:
    changes = (
        pq.read_table(f"{lake_path}/bronze_transactions.parquet")
        .sort_by("dms_timestamp")
        .to_pylist()
    )
    silver = pq.read_table(f"{lake_path}/silver_transactions.parquet").to_pylist()
    unchanged_ids, latest, late_rows, watermark = (
        {row["id"] for row in silver},
        {},
        [],
        datetime.min,
    )
    for _, batch in groupby(changes, lambda row: row["dms_timestamp"].date()):
        known_ids = unchanged_ids | latest.keys()
        for row in batch:
            if (
                None in (row["id"], row["cdc_timestamp"])
                or row["cdc_operation"] not in OPERATIONS
            ):
                continue
            if row["cdc_timestamp"] < watermark and row["id"] not in known_ids:
                late_rows.append(row)
            else:
                unchanged_ids.discard(row["id"])
                latest[row["id"]] = max(
                    row,
                    latest.get(row["id"], row),
                    key=lambda r: (r["cdc_timestamp"], r["seq"]),
                )
        watermark = row["dms_timestamp"] - timedelta(hours=48)
        latest = {
            key: row
            for key, row in latest.items()
            if not is_delete(row) or row["cdc_timestamp"] >= watermark
        }

    states = [("live", row) for row in silver if row["id"] in unchanged_ids] + [
        ("too_late", row) for row in late_rows
    ]
    null_values = dict.fromkeys(TRANSACTIONS.value_columns)
    states += [
        ("tombstone", row | null_values) if is_delete(row) else ("live", row)
        for row in latest.values()
    ]
    return [
        (state, *map(row.get, [*TRANSACTIONS.columns, "cdc_timestamp", "seq"]))
        for state, row in states
    ]


def is_delete(row: dict) -> bool:
    return row["cdc_operation"] == "DELETE"


def test_expires_tombstones_and_rejects_late_changes(spark, any_lake):
    assert_same_rows(tombstone_expiry(spark, any_lake), replay(any_lake))


def test_restart_between_table_and_quarantine_commits_is_exactly_once(
    spark, odd_lake, warehouse
):
    with stop_before_commit(8):
        tombstone_expiry(spark, odd_lake, warehouse.location)
    expected = replay(odd_lake)
    assert {state for state, *_ in expected} == {"live", "tombstone", "too_late"}
    assert_same_rows(tombstone_expiry(spark, odd_lake, warehouse.location), expected)
