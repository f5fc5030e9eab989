"""Identify the change log rows that a table has not yet processed, regardless of arrival order.

A high watermark on arrival time is not enough: a file may become visible after a newer one, or share its timestamp.
Processed files are instead tracked in a Parquet manifest stored with the table and referenced by its progress metadata.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import batch_date
from changeflow.functions.rows import any_of
from changeflow.functions.times import time_literal
from changeflow.operators.joins import lookup_join
from changeflow.storage.files import Folder
from changeflow.storage.table import Table

# Number of new rows in a group, based on the count and latest arrival time of its processed rows.
_NEW_ROW_COUNT_SQL = """CASE WHEN oldest > newest_taken THEN rows
                    WHEN rows > coalesce(rows_taken, 0) THEN rows - coalesce(rows_taken, 0)
                    WHEN newest > newest_taken THEN rows ELSE 0 END"""


class PendingDay(NamedTuple):
    """The count and latest arrival time of one day's pending rows."""

    day: date
    rows: int
    newest: datetime


class PendingChanges:
    """Changes not yet applied to `table`: the pending `rows`, with their `batch_date`, and their `days`, oldest first.

    Rows are tracked in groups keyed by the `per` columns, file name and batch date. Finding new groups reads only
    those keys and the arrival times. A processed group that gains rows becomes pending again in full. `units` lists
    the pending groups with their `new_rows` counts. Processed files may be removed from the change log.
    """

    def __init__(self, changes_df: DataFrame, table: Table, per: Sequence[str] = ()):
        spark = table.spark
        group_keys = [*per, "file_name", "batch_date"]
        self.rows = changes_df.withColumn("batch_date", batch_date())
        arrival_bounds = F.min("dms_timestamp").alias("oldest"), F.max(
            "dms_timestamp"
        ).alias("newest")
        manifest_df = self.rows.groupBy(*group_keys).agg(
            F.count("*").alias("rows"), *arrival_bounds
        )

        checkpoint = table.progress.get("taken")
        if checkpoint:
            is_processed = F.col("batch_date") <= date.fromisoformat(
                checkpoint["through"]
            )
            previous_df = spark.read.parquet(
                f"{table.location}/{checkpoint['list']}"
            ).select(
                *group_keys,
                (
                    F.zeroifnull("rows_taken")
                    + F.when(is_processed, F.col("new_rows")).otherwise(0)
                ).alias("rows_taken"),
                F.greatest("newest_taken", F.when(is_processed, F.col("newest"))).alias(
                    "newest_taken"
                ),
            )
            manifest_df = manifest_df.join(previous_df, group_keys, "full")
        else:
            manifest_df = manifest_df.selectExpr(
                "*", "0L AS rows_taken", "CAST(NULL AS TIMESTAMP_NTZ) AS newest_taken"
            )
        manifest_df = manifest_df.withColumn("new_rows", F.expr(_NEW_ROW_COUNT_SQL))
        self._list = f"_taken/{uuid4().hex}"
        manifest_df.write.parquet(f"{table.location}/{self._list}")

        stored_df = spark.read.schema(manifest_df.schema).parquet(
            f"{table.location}/{self._list}"
        )
        pending_df = stored_df.filter("new_rows > 0")
        self.units = pending_df.select(*group_keys, "new_rows")
        self.days = sorted(
            map(
                PendingDay._make,
                pending_df.groupBy("batch_date")
                .agg(F.sum("rows"), F.max("newest"))
                .collect(),
            )
        )
        if not self.days:
            Folder(spark, table.location).remove_own(self._list)
        elif checkpoint:
            self.rows = lookup_join(
                self.rows.filter(self._on_waiting_days()),
                pending_df.select(*group_keys),
                group_keys,
                "left_semi",
            )

    def progress(self, end_date: date | None = None) -> dict:
        """Return the progress metadata to commit with the pending rows through `end_date` (default: all days)."""
        return {
            "taken": {
                "list": self._list,
                "through": (end_date or self.days[-1].day).isoformat(),
            }
        }

    def _on_waiting_days(self) -> Column:
        """Build a pushdown predicate for the pending days, so Parquet statistics can skip other days' rows."""
        arrival_time = F.col("dms_timestamp")
        bounds = ((datetime.combine(day.day, time()), day.newest) for day in self.days)
        return any_of(
            arrival_time.between(time_literal(start), time_literal(end))
            for start, end in bounds
        )
