"""File-based ingestion: apply a folder's full load if it is new, then its change files in file name order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import (
    FILE_ORDER,
    in_change_file,
    in_load_file,
    is_upsert_op,
)
from changeflow.functions.control import SelectionRule
from changeflow.jobs.runner import run_tables
from changeflow.operators.latest import get_latest_by_file_order
from changeflow.operators.merge import upsert
from changeflow.session import run_in_parallel, create_small_df
from changeflow.sources.bronze import BronzeSource, BronzeFolder
from changeflow.sources.lake import FILES_PER_BATCH
from changeflow.storage.control import (
    ControlRecord,
    ControlTable,
    build_control_records,
)
from changeflow.storage.files import Folder
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load run. File and row counts cover change files only."""

    reloaded: bool
    files_read: int
    rows_read: int
    new_mark: str


class FolderLoad:
    """Loads one bronze folder as plain Parquet into its control record's `out_folder` in `warehouse`.

    `default` becomes the control record if the folder has none. With a primary key, changes are upserted and only
    files containing changed keys are rewritten; without one, inserts are appended and other changes are dropped.
    The table is initialized from existing Parquet files in the output folder, falling back to `initial`.

    Pending change files are processed in batches of `files_per_batch`. With `label_batches`, each written row gets
    a `batch_no`, counted from the last full load, and a `batch_mark` holding the batch's last file name.
    """

    def __init__(
        self,
        bronze: BronzeSource,
        warehouse: Warehouse,
        control: ControlTable,
        default: ControlRecord,
        initial: DataFrame | None = None,
        files_per_batch: int | None = None,
        label_batches: bool = False,
    ):
        self.bronze, self.control = bronze, control
        self.files_per_batch = files_per_batch
        self.label_batches = label_batches
        self.record = control.get_or_create(default)
        out_folder = self.record.out_folder or default.out_folder
        self.table = warehouse.plain_folder(
            out_folder, self.record.layout, initial, self._advance_record
        )
        self.table.finish()

    def run(self, through: str | None = None) -> LoadReport:
        """Apply any new full load, then the pending change files, up to and including `through` if given."""
        if not self.bronze.exists():
            return LoadReport(False, 0, 0, self.record.mark)
        reloaded = self.take_full_load()
        files_read, rows_read = self.apply_change_files(through)
        return LoadReport(reloaded, files_read, rows_read, self.record.mark)

    def take_full_load(self) -> bool:
        """Overwrite the table with the full load if it is newer than the recorded one, keeping the high-water mark."""
        load_time = self.bronze.load_time()
        if load_time is None or load_time <= self.record.load_time:
            return False
        full_load = (
            self.bronze.read(in_load_file())
            .withColumn("op", F.lit("I"))
            .drop(*FILE_ORDER)
        )
        self.table.overwrite(
            full_load, self._step("last_full_load_date", str(load_time))
        )
        return True

    def apply_change_files(self, through: str | None = None) -> tuple[int, int]:
        """Apply change files whose names sort after the high-water mark. Return the number of files and rows read."""
        file_name = F.col("file_name")
        files_read = 0
        rows_read = 0
        is_eligible = (
            in_change_file()
            if through is None
            else in_change_file() & (file_name <= through)
        )
        while True:
            is_pending = is_eligible & (file_name > self.record.mark)
            pending_files = self.bronze.file_names().filter(is_pending)
            pending_files = (
                pending_files.orderBy(file_name).limit(self.files_per_batch)
                if self.files_per_batch
                else pending_files
            )
            file_count, last_file = pending_files.agg(
                F.count("*"), F.max(file_name)
            ).first()
            if file_count:
                files_read = files_read + file_count
                rows_read = rows_read + self._apply_batch(
                    is_pending & (file_name <= last_file), last_file
                )
            if not file_count or file_count != self.files_per_batch:
                return files_read, rows_read

    def _apply_batch(self, file_filter: Column, last_file: str) -> int:
        """Apply the change files matching `file_filter`, ending at `last_file`, and return their row count.

        The count reads no data columns, so the data itself is scanned only once, to find the latest change per key.
        """
        changes, keys, batch_labels = (
            self.bronze.read(file_filter),
            self.record.keys,
            {},
        )
        control_update = self._step(
            "last_incremental_file", f"{self.record.folder}/{last_file}"
        )
        control_update["batch_no"] = self.table.note.get("batch_no", 0) + 1
        if self.label_batches:
            batch_labels = {
                "batch_no": F.lit(control_update["batch_no"]).cast("long"),
                "batch_mark": F.lit(last_file),
            }

        def write_batch() -> None:
            if not keys:
                self.table.append(
                    changes.filter("op = 'I'")
                    .drop(*FILE_ORDER)
                    .withColumns(batch_labels),
                    control_update,
                )
                return
            with ScratchSpace(self.table.spark) as scratch:
                latest_changes = scratch.sized(
                    get_latest_by_file_order(changes, keys)
                    .drop(*FILE_ORDER)
                    .withColumns(batch_labels)
                )
                selection = self.table.declare(latest_changes.schema).files_holding(
                    latest_changes.select(*keys)
                )
                self.table.replace(
                    selection,
                    upsert(selection.rows, latest_changes, keys, keep=is_upsert_op()),
                    control_update,
                )

        return run_in_parallel(self.table.spark, changes.count, write_batch)[0]

    def _step(self, field: str, value: str) -> dict:
        """Build the control record update to store as metadata with a write."""
        return {"field": field, "old": getattr(self.record, field), "new": value}

    def _advance_record(self, control_update: Mapping) -> None:
        """Apply a control record update, unless it was already applied or the field has changed since."""
        if (
            control_update
            and getattr(self.record, control_update["field"]) == control_update["old"]
        ):
            self.record = self.control.put(
                replace(self.record, **{control_update["field"]: control_update["new"]})
            )


def load_folders(
    root: str,
    warehouse: Warehouse,
    rule: SelectionRule = SelectionRule(),
    through: str | None = None,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> dict[str, LoadReport]:
    """Load each `<root>/bronze/<schema>/<table>` folder selected by `rule` as an independent job."""
    spark = warehouse.spark
    control = warehouse.control()
    folders_df = create_small_df(
        spark, zip(Folder(spark, root).folders("bronze/*/*")), "folder string"
    )
    default_records = [
        ControlRecord(*row)
        for row in sorted(build_control_records(folders_df, rule).collect())
    ]
    out_folders = [
        control.get_or_create(default).out_folder or default.out_folder
        for default in default_records
    ]
    if duplicate_folders := {
        folder for folder in out_folders if out_folders.count(folder) > 1
    }:
        raise ValueError(
            f"several control records have the same out_folder: {', '.join(sorted(duplicate_folders))}"
        )

    def load_folder(default: ControlRecord) -> LoadReport:
        bronze = BronzeFolder(spark, f"{root}/{default.folder}")
        return FolderLoad(
            bronze, warehouse, control, default, files_per_batch=files_per_batch
        ).run(through)

    return run_tables(
        spark,
        {default.folder: partial(load_folder, default) for default in default_records},
    )
