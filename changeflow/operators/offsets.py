"""Audit the offsets that a message broker delivered to a consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.rows import explode_structs

PARTITION_KEYS = ("topic", "partition_no")

# Contiguous runs are first found within blocks of 2^20 offsets, so that no task sorts a whole partition's messages.
_BLOCK_BITS = 20


def audit_offsets(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Find maximal offset ranges that are `missing`, `redelivered`, or `commit_ahead` of a partition's last message.

    A partition is expected to have every offset from its first message, or its committed `next_offset` if that is
    lower, to its last. Gaps are derived from their boundaries, so they can span billions of offsets.
    """
    block_window = Window.partitionBy(*PARTITION_KEYS, "block", "is_repeated").orderBy(
        "offset_no"
    )
    runs = (
        messages.groupBy(*PARTITION_KEYS, "offset_no")
        .agg(F.expr("count(*) - 1 AS extra"))
        .withColumns(
            {
                "block": F.shiftright("offset_no", _BLOCK_BITS),
                "is_repeated": F.col("extra") > 0,
            }
        )
        .withColumn(
            "run",
            F.pmod("offset_no", F.lit(1 << _BLOCK_BITS))
            - F.row_number().over(block_window),
        )
        .groupBy(*PARTITION_KEYS, "block", "is_repeated", "run")
        .agg(
            F.min("offset_no").alias("low"),
            F.max("offset_no").alias("high"),
            F.sum("extra").alias("extra"),
        )
    )

    run_window = Window.partitionBy(*PARTITION_KEYS).orderBy("low")
    low = F.col("low")
    high = F.col("high")
    committed = F.col("next_offset")
    continues_redelivery = (F.lag("high").over(run_window) + 1 == low) & F.lag(
        "is_repeated"
    ).over(run_window)
    annotated_runs = (
        runs.join(commits, list(PARTITION_KEYS), "left")
        .withColumns(
            {
                "expected": F.coalesce(F.lag("high").over(run_window) + 1, committed),
                "is_last": F.lead("low").over(run_window).isNull(),
                "opens_at": F.when(~continues_redelivery.eqNullSafe(True), low),
            }
        )
        .withColumn("opens_at", F.max("opens_at").over(run_window))
    )
    findings = [
        _finding_struct("missing", F.col("expected") < low, F.col("expected"), low - 1),
        _finding_struct(
            "redelivered", F.col("is_repeated"), F.col("opens_at"), high, F.col("extra")
        ),
        _finding_struct(
            "commit_ahead",
            F.col("is_last") & (committed - 1 > high),
            high + 1,
            committed - 1,
        ),
    ]
    return (
        explode_structs(annotated_runs, PARTITION_KEYS, findings)
        .groupBy(*PARTITION_KEYS, "first_offset", "finding")
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum("extra_rows").alias("extra_rows"),
        )
        .withColumn("offset_count", F.expr("last_offset - first_offset + 1"))
        .select(
            *PARTITION_KEYS,
            "first_offset",
            "last_offset",
            "finding",
            "offset_count",
            "extra_rows",
        )
    )


def _finding_struct(
    name: str,
    condition: Column,
    first: Column,
    last: Column,
    extra_rows: Column | int = 0,
) -> Column:
    fields = {
        "finding": F.lit(name),
        "first_offset": first,
        "last_offset": last,
        "extra_rows": F.lit(extra_rows),
    }
    return F.when(
        condition, F.struct(*(value.alias(field) for field, value in fields.items()))
    )
