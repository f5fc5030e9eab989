"""Jobs that process a change log in daily batches and commit after each batch.

Each table tracks the files it has processed. A late-arriving file is picked up by the next run as an additional batch
for its date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import DEFAULT_KEYS
from changeflow.jobs.arrivals import PendingChanges
from changeflow.jobs.merge import MergePolicy
from changeflow.operators.joins import split_by_keys
from changeflow.operators.latest import get_latest_changes
from changeflow.operators.merge import (
    to_versioned_rows,
    merge_if_newer,
    merge,
    merge_effects,
)
from changeflow.operators.skew import find_hot_keys
from changeflow.session import run_in_parallel, create_small_df, union_all
from changeflow.storage.pruning import build_key_predicates
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import FolderSelection, Table, TableVersion

REPORT_COUNT_COLUMNS = (
    "rows_read",
    "inserted",
    "updated",
    "deleted",
    "skipped",
    "rows_after",
)


@dataclass(frozen=True)
class DailyBatch:
    """Pending changes for one `day`. `rows` holds the reduced changes; `rows_read` is the count before reduction.

    `newest` is the latest arrival time. `progress` must be committed with the write that applies the batch.
    """

    day: date
    rows_read: int
    newest: datetime
    rows: DataFrame
    progress: dict


@contextmanager
def daily_batches(
    changes: DataFrame, table: Table, reduce: Callable[[DataFrame], DataFrame]
) -> Iterator[list[DailyBatch]]:
    """Yield the list of daily batches in `changes` that `table` has not processed, oldest first.

    `reduce` is applied to all batches at once and must preserve `batch_date`. Its output is staged once, partitioned
    by day, so a multi-day backlog needs a single scan and each batch reads only its own partition.
    """
    pending = PendingChanges(changes, table)
    with ScratchSpace(table.spark) as scratch:
        reduced_df = reduce(pending.rows)
        empty_df = create_small_df(
            table.spark, [], reduced_df.drop("batch_date").schema
        )
        rows_by_day = (
            scratch.stage_days(reduced_df, "batch_date", len(pending.days))
            if pending.days
            else {}
        )
        yield [
            DailyBatch(
                *stats,
                rows_by_day.get(stats.day, empty_df),
                pending.progress(stats.day),
            )
            for stats in pending.days
        ]


def merge_daily(
    changes: DataFrame,
    table: Table,
    keys: Sequence[str] = DEFAULT_KEYS,
    policy: MergePolicy = MergePolicy(),
) -> list[dict]:
    """Merge pending daily batches into `table` and return one report per day, including days from earlier runs.

    For a day with several batches, the counts are summed and `rows_after` comes from the last batch.
    """

    def deduplicate_per_day(df: DataFrame) -> DataFrame:
        latest_changes = policy.winners(df, [*keys, "batch_date"])
        return latest_changes.drop(
            "seq", "file_name", "op", "cdc_timestamp", "dms_timestamp"
        )

    with daily_batches(changes, table, deduplicate_per_day) as batches:
        if batches:
            _merge_batches(batches, table, keys, policy)

    reports_by_day = {}
    for version in range(1, table.latest.number + 1) if table.latest else ():
        report = table.version(version).progress.get("report", {})
        if report.pop("version", None) == version:
            previous_report = reports_by_day.get(report["batch_date"], {})
            totals = {
                name: report[name] + previous_report.get(name, 0)
                for name in REPORT_COUNT_COLUMNS
                if name != "rows_after"
            }
            reports_by_day[report["batch_date"]] = report | totals
    return [reports_by_day[day] for day in sorted(reports_by_day)]


def _merge_batches(
    batches: Sequence[DailyBatch],
    table: Table,
    keys: Sequence[str],
    policy: MergePolicy,
) -> None:
    """Merge each batch and commit the new table version together with the batch's report.

    Key ranges are computed once for all batches. So are the table's hot keys, since a merge adds no duplicate keys.
    For a large table, one scan of the stored keys in those ranges yields both the report and the folders to rewrite.
    """
    batch_keys = union_all(
        batch.rows.select(*keys, F.lit(batch.day).alias("batch_date"))
        for batch in batches
    )
    get_predicates = cache(
        lambda: build_key_predicates(
            batch_keys, table.latest.layout, F.col("batch_date")
        )
    )
    get_hot_keys = cache(lambda: find_hot_keys(table.read(), keys))

    def stage_merge(
        selection: FolderSelection, latest_changes: DataFrame
    ) -> TableVersion:
        selection = table.narrowed(selection, latest_changes.select(*keys))
        return table.prepare(
            selection,
            merge(
                selection.rows,
                latest_changes,
                keys,
                policy.unknown_deletes,
                get_hot_keys,
            ),
        )

    row_count = table.read().count()
    for batch in batches:
        compute_metrics = partial(
            merge_effects,
            winners=batch.rows,
            keys=keys,
            unknown_deletes=policy.unknown_deletes,
        )
        if table.is_small:
            selection = table.select()
            metrics, staged = run_in_parallel(
                table.spark,
                compute_metrics(selection.rows).first,
                partial(stage_merge, selection, batch.rows),
            )
        else:
            candidate_rows, _ = split_by_keys(
                table.located(get_predicates()[batch.day]), batch.rows.select(*keys)
            )
            metrics = compute_metrics(candidate_rows, place="_folder").first()
            staged = stage_merge(table.select(metrics.places), batch.rows)
        row_count += metrics.growth
        counts = (
            batch.rows_read,
            *metrics[:3],
            batch.rows_read - sum(metrics[:3]),
            row_count,
        )
        report = dict(
            zip(REPORT_COUNT_COLUMNS, counts, strict=True),
            batch_date=batch.day.isoformat(),
            version=staged.number,
        )
        table.commit(staged, {**batch.progress, "report": report})


def guarded_merge_daily(
    changes: DataFrame, table: Table, keys: Sequence[str] = DEFAULT_KEYS
) -> None:
    """Merge pending daily batches into `table` without letting late-arriving changes overwrite newer ones."""

    def get_daily_versions(df: DataFrame) -> DataFrame:
        return to_versioned_rows(get_latest_changes(df, [*keys, "batch_date"]), keys)

    table.declare(to_versioned_rows(changes, keys).schema)
    with daily_batches(changes, table, get_daily_versions) as batches:
        for batch in batches:
            changed_keys = batch.rows.select(*keys)
            selection = table.narrowed(
                table.part_to_rewrite(changed_keys), changed_keys
            )
            table.replace(
                selection,
                merge_if_newer(selection.rows, batch.rows, keys),
                batch.progress,
            )
