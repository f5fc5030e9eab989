"""Range-partition rows into shards of nearly equal size, using only built-in Spark functions.

Keys are sampled with probability proportional to row size, and evenly spaced quantiles of the sample become range
bounds. The size of each range is then computed exactly, and oversized ranges are resampled and split again.
A shard consists of consecutive small ranges. Rows are numbered per range, so no task processes a whole shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.steps import keep
from changeflow.sizes import get_shuffle_parallelism

RANGES_PER_SHARD = 128
RANGE_BYTES = 256 * 1024 * 1024
# Caps the range bounds sent to every task, as well as the sample and range sizes, which are processed in a single task.
MAX_RANGES = 1 << 18

_SAMPLES_PER_RANGE = 16
_MIN_RANGES_PER_SHARD = 8
# The first sampling rounds ignore row ids, so with distinct keys the shards barely depend on input partitioning.
_SAMPLES_BY_KEY = 2


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, sort_keys: Sequence[Column]
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's position within its shard. Both are ordered by `sort_keys`.

    A shard's total `size` differs from the mean by at most one row plus two ranges (1/64 of the mean for up to 2,048
    shards). Rows with the same first sort key are co-located in one shard unless their range is oversized, so a hot
    key is split across as many shards as needed. Null keys sort first. Rows with equal keys, such as duplicates, get
    consecutive positions. Sizes that are null or below 1 are treated as 1. Small inputs may leave shards empty, and
    empty input yields empty output. Existing `shard` and `slot` columns are overwritten.
    """
    if not 0 < n_shards <= MAX_RANGES // _MIN_RANGES_PER_SHARD:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_RANGES // _MIN_RANGES_PER_SHARD}"
        )
    df = df.drop("shard", "slot")
    passthrough_columns = [f"column_{i}" for i in range(len(df.columns))]
    key_fields = [
        field.alias(f"part_{i}")
        for i, field in enumerate([*sort_keys, F.monotonically_increasing_id()])
    ]
    keyed_df = keep(
        df.select(
            "*", F.struct(*key_fields), F.greatest(size.cast("long"), F.lit(1))
        ).toDF(*passthrough_columns, "key", "size")
    )

    total_size = keyed_df.agg(F.sum("size")).first()[0] or 1
    n_ranges = min(
        max(n_shards * RANGES_PER_SHARD, math.ceil(total_size / RANGE_BYTES)),
        MAX_RANGES,
    )
    bounds_df, range_stats_df = _compute_range_bounds(
        keyed_df.select("key", "size"), total_size / n_ranges
    )

    range_window = Window.orderBy("range")
    midpoint = F.sum("size").over(range_window) - F.col("size") / 2
    shard_lookup_df = range_stats_df.withColumn(
        "shard", F.floor(midpoint * n_shards / total_size).cast("int")
    ).select(
        "range",
        "shard",
        (F.sum("rows").over(range_window.partitionBy("shard")) - F.col("rows")).alias(
            "first_slot"
        ),
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    sharded_df = _assign_ranges(keyed_df, bounds_df).join(
        F.broadcast(shard_lookup_df), "range"
    )
    return sharded_df.select(*passthrough_columns, "shard", slot).toDF(
        *df.columns, "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write the output of `assign_shards` to a new `location` as Parquet, partitioned by shard and sorted by slot."""
    partitioned_df = sharded_df.repartitionByRange(
        get_shuffle_parallelism(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(location)


def _compute_range_bounds(
    keys: DataFrame, target_size: float
) -> tuple[DataFrame, DataFrame]:
    """Return range bounds and per-range stats such that no range, less its largest row, exceeds twice `target_size`."""
    key_without_row_id = _prefix_lower_bound(keys, parts=-1)
    initial_bounds_df = _weighted_quantiles(
        keys.withColumn("key", key_without_row_id), target_size, seed=0
    )
    bounds_df = keep(
        initial_bounds_df.select(
            _prefix_lower_bound(keys, parts=1).alias("key")
        ).distinct()
    )
    for seed in count(1):
        ranged_df = _assign_ranges(keys, bounds_df)
        is_oversized = (F.sum("size") - F.max("size") > 2 * target_size).alias(
            "is_overfull"
        )
        totals = F.sum("size").alias("size"), F.count("*").alias("rows")
        range_stats_df = keep(ranged_df.groupBy("range").agg(*totals, is_oversized))
        oversized_df = range_stats_df.filter("is_overfull").select("range")
        if oversized_df.isEmpty():
            return bounds_df, range_stats_df
        resample_df = ranged_df.join(F.broadcast(oversized_df), "range", "left_semi")
        resample_df = (
            resample_df.withColumn("key", key_without_row_id)
            if seed < _SAMPLES_BY_KEY
            else resample_df
        )
        bounds_df = keep(
            bounds_df.union(
                _weighted_quantiles(resample_df, target_size, seed)
            ).distinct()
        )


def _prefix_lower_bound(keys: DataFrame, parts: int) -> Column:
    """Return the smallest key with the same prefix as the row's key, by nulling the fields from index `parts` on."""
    key = F.col("key")
    for field in keys.schema["key"].dataType.fields[parts:]:
        key = key.withField(field.name, F.lit(None).cast(field.dataType))
    return key


def _weighted_quantiles(keys: DataFrame, target_size: float, seed: int) -> DataFrame:
    """Return the keys where a hash-based, size-weighted sample's running weight crosses a multiple of `target_size`."""
    uniform = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 32)) / (1 << 32)
    sample_df = keys.select(
        "key",
        F.floor(F.col("size") * _SAMPLES_PER_RANGE / target_size + uniform).alias(
            "draws"
        ),
    )
    cumulative_draws = F.sum("draws").over(Window.orderBy("key"))
    flagged_df = (
        sample_df.filter("draws > 0")
        .distinct()
        .withColumn("passes", cumulative_draws % _SAMPLES_PER_RANGE < F.col("draws"))
    )
    return flagged_df.filter("passes").select("key")


def _assign_ranges(df: DataFrame, bounds_df: DataFrame) -> DataFrame:
    """Add `range`, the number of bounds less than or equal to the row's key, using binary search."""
    sorted_bounds = bounds_df.agg(F.sort_array(F.collect_list("key"))).scalar()
    df = df.withColumn("range", F.lit(0))
    range_id = F.col("range")
    for power in reversed(range(bounds_df.count().bit_length())):
        at_or_above_bound = F.get(sorted_bounds, range_id + (2**power - 1)) <= F.col(
            "key"
        )
        df = df.withColumn(
            "range", range_id + F.when(at_or_above_bound, 2**power).otherwise(0)
        )
    return df
