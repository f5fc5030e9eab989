"""DataFrame size estimates from plan statistics, without reading data. They affect plan choice, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def input_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the distinct sources that `df` reads.

    A source without size statistics, such as a database, is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(int(source.stats().sizeInBytes()) for source in sources.values())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold, so joining it needs no shuffle."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def has_small_input(df: DataFrame) -> bool:
    """Return whether the total input of `df` is within the broadcast threshold, making it cheap to recompute."""
    return input_bytes(df) <= _get_broadcast_threshold(df)


def should_broadcast_batch(batch_df: DataFrame, table_df: DataFrame) -> bool:
    """Return whether the batch's input size is within the broadcast threshold and at most a quarter of the table's."""
    return input_bytes(batch_df) <= min(
        _get_broadcast_threshold(batch_df), input_bytes(table_df) // 4
    )


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the initial shuffle partition count or the default parallelism, whichever is larger."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(initial or spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
