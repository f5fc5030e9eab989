"""Normalize, sequence, deduplicate and compact CDC logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import (
    COMMIT_ORDER,
    FILE_ORDER,
    DEFAULT_KEYS,
    OPERATIONS,
    in_change_file,
    in_load_file,
    is_delete,
    is_valid_change,
    value_columns,
)
from changeflow.functions.money import MONEY_TYPE, is_invalid_amount, to_money
from changeflow.operators.latest import get_change_file_rows, last_per_key
from changeflow.operators.ordered import (
    SkewAwareWindow,
    position,
    previous,
    sum_preceding,
    sum_over_key,
)
from changeflow.schema import ColumnDefault, SourceTable


def normalize_change_metadata(changes: DataFrame) -> DataFrame:
    """Add normalized metadata columns: `phase`, `change_kind` (I, U, D), `at_odds` and `changed_at`.

    Full-load rows are inserts. Other rows use `cdc_operation`, falling back to `op` if it is null or
    unrecognized. `at_odds` flags rows where the two conflict.
    """
    cdc_code = F.coalesce(
        *(
            F.when(F.col("cdc_operation") == name, code)
            for name, code in OPERATIONS.items()
        )
    )
    op_code = F.when(F.col("op").isin(*OPERATIONS.values()), F.col("op"))
    return changes.withColumns(
        {
            "phase": F.when(in_load_file(), "load")
            .when(in_change_file(), "change")
            .otherwise("stray"),
            "change_kind": F.when(in_load_file(), "I").otherwise(
                F.coalesce(cdc_code, op_code)
            ),
            "at_odds": F.coalesce(cdc_code != op_code, F.lit(False)),
            "changed_at": F.coalesce("cdc_timestamp", "dms_timestamp"),
        }
    )


def conform_to_source(changes: DataFrame, source: SourceTable) -> DataFrame:
    """Cast amounts to the source's money type and fill nulls with its column defaults.

    A default of "now" uses the change timestamp, so reruns are deterministic. Defaults are not applied to deletes.
    `defaulted` flags rows where a null was filled; `unfit` flags rows where an amount was lost in the narrowing cast.
    """
    defaults = {
        ColumnDefault.ZERO: F.lit(0),
        ColumnDefault.NOW: F.coalesce("cdc_timestamp", "dms_timestamp"),
    }
    columns = {}
    is_defaulted = F.lit(False)
    has_invalid_amount = F.lit(False)
    for field in source.fields:
        value = F.col(field.name)
        if field.money:
            columns[field.name], has_invalid_amount = to_money(
                value
            ), has_invalid_amount | is_invalid_amount(value)
        if field.default:
            needs_default = value.isNull() & ~is_delete()
            default_value = defaults[field.default].cast(
                MONEY_TYPE if field.money else field.data_type
            )
            columns[field.name] = F.when(needs_default, default_value).otherwise(
                columns.get(field.name, value)
            )
            is_defaulted = is_defaulted | needs_default
    return changes.withColumns(
        {**columns, "defaulted": is_defaulted, "unfit": has_invalid_amount}
    )


def sequence_changes(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Number each key's change-file rows, adding their count, the previous row's file and a latest-row flag."""
    rows = get_change_file_rows(changes, keys)
    numbered = SkewAwareWindow(rows, keys, FILE_ORDER).scan(
        rows,
        change_no=sum_preceding(F.lit(1)),
        change_count=sum_over_key(F.lit(1)),
        previous_file=previous(F.col("file_name")),
    )
    return numbered.withColumn("change_no", position("change_no")).withColumn(
        "is_winner", F.expr("change_no = change_count")
    )


def deduplicate_changes(
    changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Deduplicate redelivered changes, keeping the first arrival and counting deliveries in `copies`."""
    return changes.groupBy(
        *keys, "op", *value_columns(changes, keys), "cdc_timestamp", "cdc_operation"
    ).agg(
        F.min("seq").alias("seq"),
        F.min_by("file_name", "seq").alias("file_name"),
        F.count("*").alias("copies"),
        F.max("dms_timestamp").alias("last_arrival"),
    )


def compact_log(
    changes: DataFrame, retention: timedelta, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Compact rows that arrived more than `retention` before the newest row to the latest valid change per key.

    Deletes are kept as tombstones so they still supersede late-arriving changes. Invalid rows are kept for repair.
    """
    latest_arrival = changes.agg(F.max("dms_timestamp")).scalar()
    is_expired = F.col("dms_timestamp") < latest_arrival - F.make_dt_interval(
        secs=F.lit(retention.total_seconds())
    )
    can_compact = F.coalesce(is_expired & is_valid_change(keys), F.lit(False))
    return changes.filter(~can_compact).unionByName(
        last_per_key(changes.filter(can_compact), keys, COMMIT_ORDER)
    )
