"""Spark session setup and helpers shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Batches reuse the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Tuned for small datasets in local mode.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Write one shuffle file per task instead of one per output partition.
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    # Skip checksum files: without its native library, Hadoop spawns a process for every local file it creates.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}

# Maps (session, setting name) to the original value and the overrides from active `session_settings` blocks.
_setting_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[str]]] = {}
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` when using spark-submit."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("changeflow").config(
        map={**DEFAULT_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within a `with` block. Blocks in different threads may overlap and exit in any order."""

    def apply_setting(name: str, value: str | None) -> None:
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)

    with _settings_lock:
        for name, value in settings.items():
            _, overrides = _setting_overrides.setdefault(
                (spark, name), (spark.conf.get(name, None), [])
            )
            overrides.append(value)
            apply_setting(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name, value in settings.items():
                original, overrides = _setting_overrides[spark, name]
                overrides.remove(value)
                apply_setting(name, overrides[-1] if overrides else original)
                if not overrides:
                    del _setting_overrides[spark, name]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within a `with` block. Lineage is preserved, so executor loss only causes recomputation."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of report or config rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_missing_columns(
    spark: SparkSession, schema: StructType, rows: DataFrame | None
) -> DataFrame:
    """Add missing `schema` columns to `rows` as nulls. Return an empty DataFrame if `rows` is None."""
    empty_df = create_small_df(spark, [], schema)
    return empty_df if rows is None else union_all([rows, empty_df])
