"""Model each table's baseline change volume by hour of day to detect spikes and drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.changes import in_change_file

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed data.
MAD_TO_SIGMA = 1.4826
ANOMALY_THRESHOLD = 3.5


def compute_hourly_volume(change_log: DataFrame) -> DataFrame:
    """Count committed changes per table and hour, zero-filling the missing hours of any day that has changes."""
    hourly_counts = (
        change_log.filter(in_change_file() & F.col("cdc_timestamp").isNotNull())
        .groupBy(
            "table_name",
            F.to_date("cdc_timestamp").alias("day"),
            F.hour("cdc_timestamp").alias("hour"),
        )
        .count()
    )
    counts_by_day = hourly_counts.groupBy("table_name", "day").agg(
        F.expr("map_from_entries(collect_list((hour, count))) AS counts")
    )
    return counts_by_day.withColumn(
        "hour", F.expr("explode(sequence(0, 23))")
    ).selectExpr(
        "table_name",
        "CAST(day AS TIMESTAMP_NTZ) + make_dt_interval(0, hour) AS hour_start",
        "coalesce(try_element_at(counts, hour), 0) AS change_count",
    )


def fit_baseline(volume: DataFrame) -> DataFrame:
    """Compute the median count and its MAD per table and hour of day. Both are robust to outliers."""
    with_hour = volume.withColumn("hour", F.hour("hour_start"))
    return (
        with_hour.withColumn(
            "expected_count",
            F.median("change_count").over(Window.partitionBy("table_name", "hour")),
        )
        .groupBy("table_name", "hour", "expected_count")
        .agg(F.expr("median(abs(change_count - expected_count)) AS spread"))
    )


def score_volume(volume: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add a robust z-score to each hour. The scale is at least the Poisson standard deviation of the expected count."""
    scale = F.greatest(
        MAD_TO_SIGMA * F.col("spread"), F.sqrt("expected_count"), F.lit(1.0)
    )
    return (
        volume.withColumn("hour", F.hour("hour_start"))
        .join(baseline, ["table_name", "hour"], "left")
        .withColumn("score", F.expr("change_count - expected_count") / scale)
        .withColumn("unusual", F.abs("score") > ANOMALY_THRESHOLD)
        .drop("hour")
    )
