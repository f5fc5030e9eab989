"""Reconstruct and compare historical states of a table from its change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from changeflow.functions.changes import (
    COMMIT_ORDER,
    DEFAULT_KEYS,
    batch_date,
    commit_position,
    is_delete,
    is_valid_change,
    value_columns,
)
from changeflow.functions.rows import explode_structs
from changeflow.functions.text import all_not_null, quoted
from changeflow.functions.times import format_time, time_literal
from changeflow.operators.joins import lookup_join
from changeflow.operators.latest import get_current_rows, current_values, last_per_key
from changeflow.operators.ordered import (
    SkewAwareWindow,
    following,
    position,
    previous,
    sum_preceding,
    sum_over_key,
)
from changeflow.session import union_all
from changeflow.storage.scratch import sized


def _after_image(value_cols: Sequence[str]) -> Column:
    """Return a struct of the row's values after a change, or null for a delete."""
    return F.when(~is_delete(), F.struct(*value_cols))


def get_rows_as_of(
    changes: DataFrame, as_of: datetime, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the rows that existed in the database at `as_of`, regardless of when their changes arrived."""
    return get_current_rows(
        changes.filter(F.col("cdc_timestamp") <= time_literal(as_of)), keys
    )


def version_history(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged values.

    Only a key's last change at each commit time is used, so no period is empty. `valid_to` is exclusive.
    """
    valid_changes = changes.filter(is_valid_change(keys))
    window = SkewAwareWindow(
        valid_changes.withColumnRenamed("cdc_timestamp", "valid_from"),
        keys,
        ["valid_from"],
    )
    states = last_per_key(
        window.gather(valid_changes), [*keys, "cdc_timestamp"], ["seq"]
    ).select(
        *keys,
        F.expr("cdc_timestamp AS valid_from"),
        _after_image(value_columns(changes, keys)).alias("state"),
    )
    transitions = window.scan(states, earlier=previous(F.struct("state"))).filter(
        "NOT state <=> earlier.state"
    )
    periods = window.scan(
        transitions.drop("earlier"),
        versions_before=sum_preceding(F.expr("CAST(state IS NOT NULL AS INT)")),
        valid_to=following(F.col("valid_from")),
    )
    return periods.filter("state IS NOT NULL").select(
        *keys,
        "state.*",
        position("versions_before").alias("version_no"),
        "valid_from",
        "valid_to",
        F.expr("valid_to IS NULL AS is_current"),
    )


def compute_column_changes(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return one row per column changed by an update to an existing row, with old and new values as strings."""
    value_cols = value_columns(changes, keys)
    valid_changes = changes.filter(is_valid_change(keys)).select(
        *keys, *COMMIT_ORDER, "cdc_operation", _after_image(value_cols).alias("state")
    )
    updates = (
        SkewAwareWindow(valid_changes, keys, COMMIT_ORDER)
        .scan(valid_changes, earlier=previous(F.struct("state")))
        .filter("cdc_operation = 'UPDATE' AND earlier.state IS NOT NULL")
    )

    def diff_column(name: str) -> Column:
        old = F.col("earlier.state")[name]
        new = F.col("state")[name]
        is_timestamp = changes.schema[name].dataType == TimestampNTZType()
        old_text, new_text = (
            format_time(value) if is_timestamp else value.cast("string")
            for value in (old, new)
        )
        diff = F.struct(
            F.lit(name).alias("column_name"),
            old_text.alias("old_value"),
            new_text.alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), diff)

    return explode_structs(
        updates, ["seq", *keys, "cdc_timestamp"], map(diff_column, value_cols)
    )


def build_daily_snapshots(
    changes: DataFrame, columns: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return an end-of-day snapshot of every existing key's `columns` for each `day` with at least one commit.

    The log is first aggregated to one row per key and day, so no window partition has more rows than there
    are days. The size of the collected list of days is bounded by the date range.
    """
    valid_changes = changes.filter(is_valid_change(keys)).withColumn(
        "day", F.expr("CAST(cdc_timestamp AS DATE)")
    )
    commit_dates = (
        valid_changes.select("day").distinct().agg(F.collect_list("day")).scalar()
    )
    end_of_day_states = (
        valid_changes.groupBy(*keys, F.col("day").alias("since"))
        .agg(current_values(columns).alias("state"), F.count("*").alias("changes"))
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy(*keys).orderBy("since"))
        )
        .filter("state IS NOT NULL")
    )
    return (
        end_of_day_states.withColumn("calendar", commit_dates)
        .withColumn(
            "day",
            F.expr(
                "explode(filter(calendar, day -> day >= since AND (day < until) IS NOT FALSE))"
            ),
        )
        .select(
            "day",
            *keys,
            "state.*",
            F.expr("IF(day = since, changes, 0) AS change_count"),
        )
    )


def compute_net_changes_per_batch(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return each daily batch's net changes as `insert`, `delete`, `update_before` and `update_after` images.

    Each window partition has at most one row per batch. A change that arrives after a newer one has no effect.
    """
    valid_changes = changes.filter(is_valid_change(keys)).withColumn(
        "batch_date", batch_date()
    )
    change = F.struct(
        commit_position().alias("position"),
        _after_image(value_columns(changes, keys)).alias("state"),
    )
    partitioned = SkewAwareWindow(valid_changes, keys, ["batch_date"]).gather(
        valid_changes
    )
    latest = last_per_key(partitioned, [*keys, "batch_date"], COMMIT_ORDER).select(
        "batch_date", *keys, change.alias("new")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("batch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    net_changes = latest.withColumn("old", F.max("new").over(preceding_window)).filter(
        "(old IS NULL OR new.position > old.position) AND NOT new.state <=> old.state"
    )
    images = F.expr(
        """stack(2, IF(new.state IS NULL, 'delete', 'update_before'), old.state,
                    IF(old.state IS NULL, 'insert', 'update_after'), new.state) AS (image, state)"""
    )
    return (
        net_changes.select("batch_date", *keys, images)
        .filter("state IS NOT NULL")
        .select("batch_date", "image", *keys, "state.*")
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the distinct rows found in only one snapshot, with the change type from `old` to `new` in `image`."""
    combined = union_all(
        [old.withColumn("_old", F.lit(1)), new.withColumn("_new", F.lit(1))]
    ).filter(all_not_null(keys))
    window = SkewAwareWindow(
        combined, keys, [name for name in combined.columns if name not in keys]
    )
    rows = (
        window.gather(combined)
        .groupBy(*old.columns)
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    )
    image = F.expr(
        """CASE WHEN _old_rows IS NULL THEN 'insert' WHEN _new_rows IS NULL THEN 'delete'
                WHEN _old IS NULL THEN 'update_after' ELSE 'update_before' END"""
    )
    return (
        window.scan(
            rows,
            _old_rows=sum_over_key(F.col("_old")),
            _new_rows=sum_over_key(F.col("_new")),
        )
        .filter("_old IS NULL OR _new IS NULL")
        .select(image.alias("image"), *old.columns)
    )


def compare_range_checksums(
    old: DataFrame, new: DataFrame, key: str, range_size: int
) -> DataFrame:
    """Compare the row counts and checksums of two snapshots for each range of an integer `key`.

    Each range is aggregated map-side to a count and a sum of 64-bit row hashes, so no input rows are shuffled. Use
    this to find the ranges that need `diff_snapshots`. Null keys form a separate range.
    """
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns)).cast(
        "decimal(20,0)"
    )
    range_no = F.expr(
        f"{quoted(key)} DIV {range_size:d} - CAST({quoted(key)} % {range_size:d} < 0 AS INT)"
    )
    combined = union_all(
        [old.withColumn("_sign", F.lit(-1)), new.withColumn("_sign", F.lit(1))]
    )
    return combined.groupBy(range_no.alias("range_no")).agg(
        F.expr("count_if(_sign < 0) AS old_rows"),
        F.expr("count_if(_sign > 0) AS new_rows"),
        ((F.sum("_sign") == 0) & (F.sum(F.col("_sign") * row_hash) == 0)).alias(
            "agrees"
        ),
    )


def compute_batch_rollback(
    changes: DataFrame, excluded_date: date, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the action per key needed to roll back one daily batch: `remove`, `restore` or `revert`.

    Only the histories of that batch's keys are evaluated.
    """
    valid_changes = changes.filter(is_valid_change(keys))
    value_cols = value_columns(changes, keys)
    affected_keys = sized(
        valid_changes.filter(batch_date() == F.lit(excluded_date))
        .select(*keys)
        .distinct()
    )
    states = (
        lookup_join(valid_changes, affected_keys, keys, "left_semi")
        .groupBy(*keys)
        .agg(
            current_values(value_cols).alias("stored"),
            current_values(
                value_cols, among=batch_date() != F.lit(excluded_date)
            ).alias("repaired"),
        )
    )
    action = F.expr(
        "CASE WHEN repaired IS NULL THEN 'remove' WHEN stored IS NULL THEN 'restore' ELSE 'revert' END"
    )
    return states.filter("NOT stored <=> repaired").select(
        action.alias("repair"), *keys, "repaired.*"
    )
