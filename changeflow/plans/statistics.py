"""Approximate statistics and indexes for sizing merges and detecting skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import CAPTURED_TABLES, MERGED_TABLES, TRANSACTIONS
from changeflow.jobs.statistics import extend_key_sketches
from changeflow.operators import sketches
from changeflow.operators.key_index import build_key_index, locate_keys
from changeflow.operators.latest import get_change_file_rows
from changeflow.schema import SourceTable, union_per_table
from changeflow.sources.lake import Lake
from changeflow.storage.warehouse import Warehouse

_JOIN_COLUMNS = ("id", "account_number", "customer_id")


def approx_changed_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily and cumulative distinct id counts from stored sketches."""
    log = Lake(spark, data_dir).change_log(CAPTURED_TABLES)
    return sketches.estimate_changed_keys(
        extend_key_sketches(log, Warehouse(spark, out_dir).table("key_sketches"))
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p95 and p99 lag from commit to arrival, per table and day."""
    return sketches.estimate_lag_percentiles(
        Lake(spark, data_dir).change_log(CAPTURED_TABLES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, account numbers and customer ids that appear in at least 1% of a feed's rows."""
    lake = Lake(spark, data_dir)

    def find_hot_keys(source: SourceTable) -> DataFrame:
        return sketches.find_heavy_hitters(
            lake.bronze(source),
            [name for name in _JOIN_COLUMNS if name in source.columns],
        )

    return union_per_table(CAPTURED_TABLES, find_hot_keys)


def approx_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the row count, null count, maximum length and approximate distinct count of every silver column."""
    lake = Lake(spark, data_dir)
    profile = union_per_table(
        MERGED_TABLES, lambda source: sketches.profile_columns(lake.silver_rows(source))
    )
    return Warehouse(spark, out_dir).store("column_statistics", profile)


def approx_file_key_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an index of the ids in each transactions file, and look up the changed ids in it."""
    lake = Lake(spark, data_dir)
    index = Warehouse(spark, out_dir).store(
        "key_index/transactions", build_key_index(lake.silver(TRANSACTIONS))
    )
    return locate_keys(index, get_change_file_rows(lake.bronze(TRANSACTIONS)))
