"""Select the latest record for each key in a change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.changes import (
    COMMIT_ORDER,
    FILE_ORDER,
    DEFAULT_KEYS,
    commit_position,
    has_known_operation,
    in_change_file,
    is_delete,
    is_valid_change,
)
from changeflow.functions.text import all_not_null
from changeflow.operators.joins import lookup_join
from changeflow.operators.skew import find_hot_keys


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`.

    Spark plans a filter on `row_number` as a group limit that also runs before the shuffle, so each task
    shuffles only one row per key regardless of how many it reads.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`. Nulls sort lowest."""
    return first_per_key(rows, keys, [F.desc(name) for name in order_by])


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the latest valid change per key by commit time, including deletes. Invalid rows are ignored."""
    return last_per_key(changes.filter(is_valid_change(keys)), keys, COMMIT_ORDER)


def get_current_rows(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the rows that exist after applying all valid changes."""
    return get_latest_changes(changes, keys).filter(~is_delete())


def current_values(
    columns: Sequence[str | Column], among: Column | None = None
) -> Column:
    """Aggregate a key's valid changes into a struct of its current `columns`, or null if it has no current row.

    The optional `among` condition filters the changes, so several states of a key can be computed in one pass.
    """
    position = commit_position() if among is None else F.when(among, commit_position())
    return F.max_by(F.when(~is_delete(), F.struct(*columns)), position)


def get_latest_by_commit_order(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the latest row per key by commit time, breaking ties by arrival order.

    Unlike `get_latest_changes`, this omits a key if its latest row has an unknown operation.
    """
    timestamped = changes.filter(all_not_null([*keys, "cdc_timestamp"]))
    return last_per_key(timestamped, keys, COMMIT_ORDER).filter(has_known_operation())


def get_latest_with_ties(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return all rows with a known operation at their key's latest commit time. Null keys form a separate group.

    `rank` shuffles a key's tied rows to one task, so if any key is hot, rows are joined to the maximum timestamp
    per key instead.
    """
    timestamped = changes.filter("cdc_timestamp IS NOT NULL")
    if not find_hot_keys(timestamped, keys):
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("cdc_timestamp")))
        return (
            timestamped.withColumn("_place", rank)
            .filter("_place = 1")
            .drop("_place")
            .filter(has_known_operation())
        )
    latest = timestamped.groupBy(*keys).agg(
        F.max("cdc_timestamp").alias("cdc_timestamp")
    )
    return lookup_join(
        timestamped.filter(has_known_operation()),
        latest,
        latest.columns,
        "left_semi",
        match_nulls=True,
    )


def get_change_file_rows(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the change-file rows with non-null keys."""
    return changes.filter(in_change_file() & all_not_null(keys))


def get_latest_by_file_order(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the last change-file row per key by file name and position in the file, ignoring timestamps."""
    return last_per_key(get_change_file_rows(changes, keys), keys, FILE_ORDER)
