"""Incrementally maintain key statistics for daily batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.jobs.arrivals import PendingChanges
from changeflow.operators.latest import get_change_file_rows
from changeflow.operators.sketches import key_sketches
from changeflow.storage.table import Table


def extend_key_sketches(change_log: DataFrame, sketch_table: Table) -> DataFrame:
    """Append key sketches for the unprocessed change files in `change_log` and return all sketches."""
    sketch_table.declare(
        key_sketches(change_log).withColumn("change_count", F.expr("0L")).schema
    )
    pending = PendingChanges(
        get_change_file_rows(change_log), sketch_table, per=["table_name"]
    )
    group_keys = ["table_name", "batch_date"]
    if pending.days:
        change_counts = pending.units.groupBy(*group_keys).agg(
            F.sum("new_rows").alias("change_count")
        )
        sketch_table.append(
            key_sketches(pending.rows).join(change_counts, group_keys),
            pending.progress(),
        )
    return sketch_table.read()
