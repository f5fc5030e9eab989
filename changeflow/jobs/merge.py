"""Merge CDC changes into tables in commit time order."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import DEFAULT_KEYS, has_known_operation, in_load_file
from changeflow.functions.text import all_not_null
from changeflow.functions.times import time_literal
from changeflow.operators.audits import validate_changes
from changeflow.operators.latest import get_latest_by_commit_order, get_latest_with_ties
from changeflow.operators.merge import (
    UnknownDeletePolicy,
    to_versioned_rows,
    merge_if_newer,
    merge,
    get_latest_versions,
)
from changeflow.schema import SourceTable
from changeflow.session import run_in_parallel, union_all
from changeflow.sources.bronze import BronzeFolder
from changeflow.storage.iceberg import IcebergTable
from changeflow.storage.journal import Journal
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.table import Table, TableVersion
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches


class AmbiguousMerge(ValueError):
    """Raised when several changes to a key share the latest commit time and the policy disallows tie-breaking."""


@dataclass(frozen=True)
class MergePolicy:
    """Controls how a merge handles deletes of unknown keys, commit time ties and unknown operations.

    `ties="break"` picks the last change to arrive. `preview` prints the first deduplicated changes of each batch.
    If a key's latest change has an unknown operation, the key is left unchanged; `unknown_operations="skip"` falls
    back to its latest change with a known operation instead.
    """

    unknown_deletes: UnknownDeletePolicy = "ignore"
    ties: Literal["break", "error"] = "break"
    preview: bool = False
    unknown_operations: Literal["hold", "skip"] = "hold"

    def winners(self, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self.unknown_operations == "skip":
            changes = changes.filter(has_known_operation())
        if self.ties == "error":
            tied_keys = (
                get_latest_with_ties(changes.filter(all_not_null(keys)), keys)
                .groupBy(*keys)
                .count()
                .filter("count > 1")
            )
            if example := tied_keys.first():
                raise AmbiguousMerge(
                    f"changes tie on their commit time, for example {example.asDict()}"
                )
        latest_changes = get_latest_by_commit_order(changes, keys)
        if self.preview:
            latest_changes.show()
        return latest_changes


def silver_table(
    warehouse: Warehouse, source: SourceTable, initial: DataFrame | None = None
) -> Table:
    """Return the hash-bucketed silver table for `source`, initialized from existing Parquet, `initial`, or empty."""
    layout = Layout.bucketed(source.bucket_by, cluster_by=source.keys)
    return (
        warehouse.table(source.silver_folder, layout, initial)
        .declare(source.schema)
        .take_over()
    )


def guarded_table(
    warehouse: Warehouse, source: SourceTable, initial: DataFrame | None = None
) -> Table:
    """Return the replica of `source` that also stores row versions and tombstones; see `merge_if_newer`."""
    return warehouse.table(
        f"guarded/{source.name}", Layout(cluster_by=source.keys), initial
    )


def merge_new_files(
    changes: DataFrame,
    source: SourceTable,
    warehouse: Warehouse,
    catalog: str | None = None,
    policy: MergePolicy = MergePolicy(),
    initial: DataFrame | None = None,
) -> DataFrame:
    """Merge the unprocessed files of the `changes` stream as one batch and return the target table's rows.

    The target is `silver/<source>` in the warehouse, or `<catalog>.silver.<source>` if an Iceberg catalog is given.
    A warehouse table commits batch progress with its data, so a replayed batch is skipped. An Iceberg table merges
    it again, which is idempotent unless deletes of unknown keys are inserted.
    """
    checkpoint = warehouse.checkpoint(f"merge_{source.name}")
    changes = changes.select("seq", *source.columns, "cdc_timestamp", "cdc_operation")
    if catalog:
        return merge_into_iceberg(
            changes,
            IcebergTable(f"{catalog}.silver.{source.name}", source),
            checkpoint,
            policy,
        )

    table = silver_table(warehouse, source, initial)

    def merge_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            with ScratchSpace(table.spark) as scratch:
                latest_changes = scratch.sized(policy.winners(batch.rows, source.keys))
                selection = table.part_to_rewrite(latest_changes.select(*source.keys))
                table.replace(
                    selection,
                    merge(
                        selection.rows,
                        latest_changes,
                        source.keys,
                        policy.unknown_deletes,
                    ),
                    batch.progress,
                )

    run_micro_batches(changes, checkpoint, merge_batch)
    return table.read()


def merge_folder(
    bronze: BronzeFolder,
    source: SourceTable,
    warehouse: Warehouse,
    catalog: str | None = None,
    policy: MergePolicy = MergePolicy(),
) -> DataFrame:
    """Run `merge_new_files` on a bronze folder, handling full reloads, and return the target table's rows.

    A new full load reuses the same file names and does not record deletes. If the full load has changed since the
    last run, the table is therefore rebuilt from it and the changes committed after it.
    """
    stream = bronze.stream()
    current_load = {"stamp": bronze.load_stamp()}
    load_journal = Journal(
        warehouse.spark, warehouse.checkpoint(f"full_loads/{source.name}")
    )
    if not load_journal.last_number:
        load_journal.add(current_load)
    merged_df = merge_new_files(stream, source, warehouse, catalog, policy)
    if not current_load["stamp"] or load_journal.last() == current_load:
        return merged_df

    full_load = bronze.read(in_load_file())
    snapshot_time = (
        full_load.agg(F.min("cdc_timestamp")).first()[0] or bronze.load_time()
    )
    incremental_changes = bronze.read(~in_load_file()).filter(
        F.col("cdc_timestamp") > time_literal(snapshot_time)
    )
    with ScratchSpace(warehouse.spark) as scratch:
        latest_changes = scratch.sized(policy.winners(incremental_changes, source.keys))
        rebuilt_df = merge(
            full_load.select(*source.columns),
            latest_changes,
            source.keys,
            policy.unknown_deletes,
        )
        if catalog:
            rebuilt_df.writeTo(f"{catalog}.silver.{source.name}").overwrite(F.lit(True))
            merged_df = warehouse.spark.table(f"{catalog}.silver.{source.name}")
        else:
            merged_df = silver_table(warehouse, source).overwrite(rebuilt_df).read()
    load_journal.add(current_load)
    return merged_df


def merge_into_iceberg(
    changes: DataFrame, target: IcebergTable, checkpoint: str, policy: MergePolicy
) -> DataFrame:
    def merge_batch(batch: MicroBatch) -> None:
        target.merge(
            policy.winners(batch.rows, target.source.keys), policy.unknown_deletes
        )

    changes.sparkSession.sql(target.create_statement())
    run_micro_batches(changes, checkpoint, merge_batch)
    return changes.sparkSession.table(target.name)


def prepare_guarded_merge(
    table: Table, versions: DataFrame, keys: Sequence[str] = DEFAULT_KEYS
) -> TableVersion:
    """Deduplicate `versions` by key and stage a rewrite of the affected part of a guarded table, without committing."""
    with ScratchSpace(table.spark) as scratch:
        latest_versions = scratch.sized(get_latest_versions(versions, keys))
        selection = table.part_to_rewrite(latest_versions.select(*keys))
        return table.prepare(
            selection, merge_if_newer(selection.rows, latest_versions, keys)
        )


def validated_merge(
    changes: DataFrame,
    source: SourceTable,
    parents: Mapping[str, DataFrame],
    table: Table,
    quarantine: Table,
) -> None:
    """Quarantine changes that violate a constraint and merge the valid ones into the guarded `table`.

    Quarantined changes are revalidated on each run, so an orphaned change is merged once its parent arrives.
    Rerunning the job with the same or overlapping changes creates no duplicates.
    """
    if quarantine.latest:
        quarantined_changes = (
            quarantine.read()
            .drop("reject_reason")
            .join(changes.select("seq"), "seq", "left_anti")
        )
        changes = union_all([changes, quarantined_changes])
    validation_results = validate_changes(changes, source, parents)
    valid_versions = to_versioned_rows(
        validation_results.filter("reject_reason IS NULL").drop("reject_reason"),
        source.keys,
    )
    table_version, quarantine_version = run_in_parallel(
        table.spark,
        lambda: prepare_guarded_merge(
            table.declare(valid_versions.schema), valid_versions, source.keys
        ),
        lambda: quarantine.prepare_overwrite(
            validation_results.filter("reject_reason IS NOT NULL")
        ),
    )
    # Commit the table first, so a change is never removed from quarantine before it has been merged.
    table.commit(table_version)
    quarantine.commit(quarantine_version)
