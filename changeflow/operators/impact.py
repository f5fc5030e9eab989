"""Estimate the cost of an upsert before running it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.buckets import bucket_id
from changeflow.functions.changes import DEFAULT_KEYS, is_upsert_op
from changeflow.operators.joins import flag_matches
from changeflow.operators.latest import get_change_file_rows, get_latest_by_file_order
from changeflow.session import union_all


def _flag_changed(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return flag_matches(
        target, get_change_file_rows(changes, keys).select(*keys), "_changed"
    )


def find_impacted_files(
    target: DataFrame, changes: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> DataFrame:
    """Return the target files that contain a changed key, with the number of unchanged rows a rewrite must copy."""
    return (
        _flag_changed(target, changes, keys)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_if("_changed").alias("hit_rows"),
            F.count_distinct(
                *(F.when(F.col("_changed"), F.col(key)) for key in keys)
            ).alias("hit_ids"),
        )
        .filter("hit_rows > 0")
        .withColumn("carried_rows", F.expr("stored_rows - hit_rows"))
    )


def compute_bucket_balance(
    target: DataFrame, column: str, num_buckets: int
) -> DataFrame:
    """Return the row count per hash bucket of `column` and its ratio to an even split. Nulls get a separate bucket."""
    counts = target.groupBy(
        bucket_id(F.col(column), num_buckets).alias("bucket_no")
    ).agg(F.count("*").alias("row_count"))
    # The single window partition holds only one row per bucket.
    total_rows = F.sum("row_count").over(Window.partitionBy("bucket_column"))
    return counts.select(F.lit(column).alias("bucket_column"), "*").withColumn(
        "load_factor", F.col("row_count") * num_buckets / total_rows
    )


def find_impacted_partitions(
    target: DataFrame,
    changes: DataFrame,
    partition_exprs: Mapping[str, Column],
    keys: Sequence[str] = DEFAULT_KEYS,
) -> DataFrame:
    """Count the rows that an upsert would remove from and add to each partition defined by `partition_exprs`."""
    partition_cols = [expr.alias(name) for name, expr in partition_exprs.items()]
    existing_rows = _flag_changed(target, changes, keys).select(
        *partition_cols, "_changed"
    )
    upserts = (
        get_latest_by_file_order(changes, keys)
        .filter(is_upsert_op())
        .select(*partition_cols)
    )
    return (
        union_all([existing_rows, upserts])
        .groupBy(*partition_exprs)
        .agg(
            F.expr("count(_changed) AS stored_rows"),
            F.expr("count_if(_changed) AS leaving_rows"),
            F.expr("count_if(_changed IS NULL) AS arriving_rows"),
            F.expr("count_if(_changed IS NOT TRUE) AS rows_after"),
        )
    )
