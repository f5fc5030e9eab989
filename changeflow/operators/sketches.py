"""Statistics computed from small mergeable sketches, which avoid shuffling the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from changeflow.functions.changes import batch_date, capture_lag, in_change_file
from changeflow.operators.joins import join_on
from changeflow.operators.latest import get_change_file_rows

# 2^14 registers give HyperLogLog a standard error of 0.8%.
HLL_BITS = 14
# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into an HLL sketch. Values are hashed to support all types and empty strings."""
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS)


def key_sketches(change_log: DataFrame) -> DataFrame:
    """Build an HLL sketch of the changed ids per table and daily batch."""
    by_batch = get_change_file_rows(change_log).groupBy(
        "table_name", batch_date().alias("batch_date")
    )
    return by_batch.agg(_distinct_sketch(F.col("id")).alias("sketch"))


def estimate_changed_keys(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct id counts from `key_sketches` output with a `change_count`."""
    daily = sketches.groupBy("table_name", "batch_date").agg(
        F.sum("change_count").alias("change_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("table_name").orderBy("batch_date")
    )
    return daily.withColumns(
        {
            "keys_changed": F.hll_sketch_estimate("sketch"),
            "keys_so_far": F.hll_sketch_estimate(cumulative_sketch),
        }
    ).drop("sketch")


def estimate_lag_percentiles(
    change_log: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of commit-to-arrival lag, in microseconds, per table and daily batch."""
    lags = F.percentile_approx(
        capture_lag(),
        [percentile / 100 for percentile in percentiles],
        PERCENTILE_ACCURACY,
    )
    return (
        change_log.filter(in_change_file() & F.col("cdc_timestamp").isNotNull())
        .groupBy("table_name", batch_date().alias("batch_date"))
        .agg(F.count("*").alias("change_count"), lags.alias("lags"))
        .withColumns(
            {
                f"p{percentile}_us": F.col("lags")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("lags")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find the values that account for at least `min_percent` of a column's non-null rows.

    The first pass keeps a fixed number of counters per column (Misra-Gries) and has no false negatives. The second
    pass counts each candidate and groups all other values together, so the counts are exact.
    """

    def unpivot_columns(wide_df: DataFrame, data_type: str) -> DataFrame:
        as_strings = wide_df.select(*(F.col(name).cast(data_type) for name in columns))
        return as_strings.unpivot([], None, "column_name", "value")

    frequent = df.freqItems(list(columns), support=min_percent / 200).toDF(*columns)
    candidates = unpivot_columns(frequent, "array<string>").select(
        "column_name", F.explode("value").alias("value")
    )
    values = unpivot_columns(df, "string").filter("value IS NOT NULL")
    # Safe to broadcast: there are at most 200 / min_percent candidates per column.
    joined = join_on(
        values,
        F.broadcast(candidates.withColumn("key_value", F.col("value"))),
        ["value", "column_name"],
    )
    return (
        joined.groupBy("column_name", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(
            f"key_value IS NOT NULL AND estimated_rows * 100 >= total_rows * {min_percent:d}"
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column in a single scan: row count, null count, max string length and approximate distinct count."""

    def build_profile(name: str) -> Column:
        value = F.col(name)
        is_string = df.schema[name].dataType == StringType()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            (F.max(F.length(value)) if is_string else F.lit(None).cast("int")).alias(
                "max_length"
            ),
            F.hll_sketch_estimate(_distinct_sketch(value)).alias("distinct_count"),
        )

    return df.agg(F.array(*map(build_profile, df.columns)).alias("profiles")).select(
        F.inline("profiles")
    )
