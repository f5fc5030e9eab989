"""Detect hot keys, which have too many rows for one task, and compute their split points.

Both are estimated by sampling. They only affect how work is partitioned, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.sizes import input_bytes, get_shuffle_parallelism

# A key is hot if its row count exceeds both this threshold and the average per shuffle task. The second condition
# limits the number of hot keys to the task count, which is capped at MAX_TASKS, so they can be broadcast.
HOT_KEY_ROWS_SETTING = "spark.changeflow.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_TASKS = 10_000

# Splits are hash-partitioned across tasks. They are smaller than an average task, so collisions have little impact.
_SPLITS_PER_TASK = 4
_SAMPLES_PER_SPLIT = 50
_ROW_BYTES = 150


@dataclass(frozen=True)
class HotKeys:
    """The hot `keys`, marked for broadcast, each with its split count in `_pieces`. `pieces` is the total count."""

    keys: DataFrame
    pieces: int
    rows_per_piece: float


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the entire input of `df` is too small to contain a hot key."""
    return input_bytes(df) <= _get_hot_key_threshold(df.sparkSession) * _ROW_BYTES


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect hot keys by sampling `df`, unless its entire input fits in one task. Null counts as a key."""
    if fits_one_task(df):
        return None
    spark = df.sparkSession
    threshold = _get_hot_key_threshold(spark)
    num_tasks = min(get_shuffle_parallelism(spark), MAX_TASKS)
    fraction = min(1.0, _SAMPLES_PER_SPLIT / threshold)
    sample = (
        df.select(*keys)
        .sample(fraction=fraction, seed=0)
        .select(F.struct(*keys).alias("key"))
    )
    # The rollup adds a grand total row, which sorts first: no count is greater, and its key is null.
    counts = (
        sample.rollup("key")
        .agg((F.count("*") / fraction).alias("_rows"))
        .filter(F.col("_rows") > threshold)
    )
    top_keys = (
        counts.orderBy(F.desc("_rows"), "key")
        .limit(num_tasks + 1)
        .select("key.*", "_rows")
        .toArrow()
    )

    total_rows, *key_counts = top_keys["_rows"].to_pylist() or [0]
    rows_per_task = total_rows / num_tasks
    rows_per_split = max(threshold, rows_per_task / _SPLITS_PER_TASK)
    split_counts = [
        math.ceil(count / rows_per_split)
        for count in key_counts
        if count > rows_per_task
    ]
    if not split_counts:
        return None
    hot = (
        top_keys.slice(1, len(split_counts))
        .drop_columns("_rows")
        .append_column("_pieces", pa.array(split_counts))
    )
    schema = df.select(*keys).schema.toNullable().add("_pieces", "long")
    return HotKeys(
        F.broadcast(spark.createDataFrame(hot, schema)),
        sum(split_counts),
        rows_per_split,
    )


def find_split_points(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> DataFrame:
    """Return each hot key's split points as ascending `order` values in `_cuts`, marked for broadcast.

    The sample size per split is fixed, regardless of the row count. The split points are collected to the driver
    and returned as literal values, so they stay consistent across all parts of a plan and across task retries.
    """
    keys = hot_keys.keys.drop("_pieces").columns
    fraction = min(1.0, _SAMPLES_PER_SPLIT / hot_keys.rows_per_piece)
    sample = df.select(*keys, *order).sample(fraction=fraction, seed=0)
    sort_key = F.struct(*order).cast(sample.select(*order).schema.toNullable())
    split_points = (
        sample.join(
            hot_keys.keys,
            [sample[key].eqNullSafe(hot_keys.keys[key]) for key in keys],
            "left_semi",
        )
        .withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        .filter(F.col("_rank") % round(hot_keys.rows_per_piece * fraction) == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("_cuts"))
    )
    return F.broadcast(
        df.sparkSession.createDataFrame(split_points.toArrow(), split_points.schema)
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
