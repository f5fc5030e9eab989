"""Property-based tests of the merge operators against plain Python references, on generated change logs and batches."""

from collections import namedtuple
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.functions.changes import OPERATIONS
from changeflow.operators.latest import get_latest_by_commit_order
from changeflow.operators.merge import (
    apply_sparse_updates,
    to_versioned_rows,
    merge_if_newer,
    drop_tombstones,
    merge,
    merge_effects,
    get_latest_versions,
)
from changeflow.session import union_all
from tests.helpers import assert_same_rows, create_df

Change = namedtuple("Change", "seq id value cdc_timestamp cdc_operation")
CHANGE_SCHEMA = (
    "seq long, id long, value int, cdc_timestamp timestamp_ntz, cdc_operation string"
)
TARGET_SCHEMA = "id long, value int"

keys = st.sampled_from([1, 2, 3, 4, None])
values = st.sampled_from([10, 20, None])
timestamps = st.sampled_from([*(datetime(2024, 3, day) for day in (1, 2, 3)), None])
operations = st.sampled_from([*OPERATIONS, "TRUNCATE", None])
tables = st.lists(st.tuples(keys, values), max_size=6)
change_logs = st.lists(
    st.tuples(keys, values, timestamps, operations), min_size=4, max_size=20
).map(lambda rows: [Change(seq, *row) for seq, row in enumerate(rows)])
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


def sort_by_commit_order(changes: list[Change]) -> list[Change]:
    sortable_changes = [
        change for change in changes if change.id is not None and change.cdc_timestamp
    ]
    return sorted(
        sortable_changes, key=lambda change: (change.cdc_timestamp, change.seq)
    )


def filter_valid_changes(changes: list[Change]) -> list[Change]:
    return [
        change
        for change in sort_by_commit_order(changes)
        if change.cdc_operation in OPERATIONS
    ]


@hypothesis_settings
@given(tables, change_logs)
def test_merge_applies_latest_change_per_key_and_is_idempotent(
    spark, target_rows, changes
):
    expected = list(target_rows)
    for key, change in {
        change.id: change for change in sort_by_commit_order(changes)
    }.items():
        if change.cdc_operation in OPERATIONS:
            num_copies = (
                0
                if change.cdc_operation == "DELETE"
                else max(1, sum(row[0] == key for row in target_rows))
            )
            expected = [row for row in expected if row[0] != key] + [
                (key, change.value)
            ] * num_copies

    target_df = create_df(spark, TARGET_SCHEMA, *target_rows)
    latest_df = get_latest_by_commit_order(create_df(spark, CHANGE_SCHEMA, *changes))
    assert_same_rows(merge(target_df, latest_df), expected)
    assert merge_effects(target_df, latest_df).first().growth == len(expected) - len(
        target_rows
    )
    assert_same_rows(
        merge(create_df(spark, TARGET_SCHEMA, *expected), latest_df), expected
    )


@hypothesis_settings
@given(tables, change_logs, st.randoms())
def test_merge_if_newer_is_independent_of_batch_order_and_overlap(
    spark, target_rows, changes, rng
):
    latest_by_id = {change.id: change for change in filter_valid_changes(changes)}
    expected = [row for row in target_rows if row[0] not in latest_by_id]
    expected += [
        (change.id, change.value)
        for change in latest_by_id.values()
        if change.cdc_operation != "DELETE"
    ]

    shuffled_changes = rng.sample(changes, len(changes))
    split_index = rng.randrange(len(changes))
    target_df = union_all(
        [
            create_df(spark, TARGET_SCHEMA, *target_rows),
            to_versioned_rows(create_df(spark, CHANGE_SCHEMA)),
        ]
    )
    for batch in (shuffled_changes[: split_index + 2], shuffled_changes[split_index:]):
        merged_df = merge_if_newer(
            target_df,
            get_latest_versions(
                to_versioned_rows(create_df(spark, CHANGE_SCHEMA, *batch))
            ),
        )
        target_df = create_df(spark, merged_df.schema, *merged_df.collect())
    assert_same_rows(drop_tombstones(target_df).select("id", "value"), expected)


@hypothesis_settings
@given(change_logs)
def test_sparse_updates_match_sequential_replay(spark, changes):
    expected = {}
    for change in filter_valid_changes(changes):
        if change.cdc_operation == "DELETE":
            expected.pop(change.id, None)
        elif (
            change.cdc_operation == "INSERT"
            or change.value is not None
            or change.id not in expected
        ):
            expected[change.id] = change.value
    assert_same_rows(
        apply_sparse_updates(create_df(spark, CHANGE_SCHEMA, *changes)).select(
            "id", "value"
        ),
        expected.items(),
    )
