"""A guarded merge that expires tombstones, so deleted keys do not cause unbounded state growth."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import DEFAULT_KEYS
from changeflow.functions.times import time_literal
from changeflow.jobs.daily import DailyBatch, daily_batches
from changeflow.operators.joins import flag_matches
from changeflow.operators.merge import (
    to_versioned_rows,
    merge_if_newer,
    get_latest_versions,
)
from changeflow.session import run_in_parallel
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import Table, TableGroup, TableVersion


def merge_expiring_tombstones(
    changes: DataFrame,
    table: Table,
    quarantine: Table,
    retention: timedelta,
    keys: Sequence[str] = DEFAULT_KEYS,
) -> None:
    """Merge pending daily batches into the guarded `table` and expire its tombstones after `retention`.

    The watermark, stored as `horizon`, is the latest arrival time minus `retention`. Tombstones older than the
    watermark are dropped. A change older than the watermark whose key is not in the table could therefore restore a
    deleted key, so it is written to `quarantine` instead. The table, quarantine and watermark are committed together
    after each batch.
    """
    schema = to_versioned_rows(changes, keys).schema
    table_group = TableGroup(table.declare(schema), quarantine.declare(schema))
    with daily_batches(
        changes, table, lambda df: to_versioned_rows(df, keys)
    ) as batches:
        for batch in batches:
            watermark = datetime.fromisoformat(
                table.progress.get("horizon", datetime.min.isoformat())
            )
            next_watermark = max(watermark, batch.newest - retention)
            staged_versions = _stage_versions(
                batch, table, quarantine, watermark, next_watermark, keys
            )
            table_group.commit(
                staged_versions,
                {**batch.progress, "horizon": next_watermark.isoformat()},
            )


def _stage_versions(
    batch: DailyBatch,
    table: Table,
    quarantine: Table,
    watermark: datetime,
    next_watermark: datetime,
    keys: Sequence[str],
) -> list[TableVersion]:
    is_late = F.col("changed_at") < time_literal(watermark)
    has_expired = F.col("is_deleted") & (
        F.col("changed_at") < time_literal(next_watermark)
    )
    with ScratchSpace(table.spark) as scratch:
        late_rows = batch.rows.filter(is_late)
        late_rows = scratch.sized(
            flag_matches(
                late_rows,
                table.read_around(late_rows.select(*keys)).select(*keys),
                "_known",
            )
        )
        accepted_rows = batch.rows.filter(~is_late).unionByName(
            late_rows.filter("_known").drop("_known")
        )
        latest_versions = scratch.sized(get_latest_versions(accepted_rows, keys))
        affected_keys = latest_versions.select(*keys).union(
            table.read().filter(has_expired).select(*keys)
        )
        selection = table.narrowed(table.part_to_rewrite(affected_keys), affected_keys)
        return run_in_parallel(
            table.spark,
            lambda: table.prepare(
                selection,
                merge_if_newer(selection.rows, latest_versions, keys).filter(
                    ~has_expired.eqNullSafe(True)
                ),
            ),
            lambda: quarantine.prepare_append(
                late_rows.filter("NOT _known").drop("_known")
            ),
        )
