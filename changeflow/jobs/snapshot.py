"""Export source tables to the bronze layer as full loads."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.changes import LOAD_FILE_PREFIX, INCOMPLETE_LOAD_MARKER
from changeflow.functions.control import SelectionRule
from changeflow.functions.text import quoted
from changeflow.functions.times import time_literal
from changeflow.jobs.runner import run_tables
from changeflow.storage.files import Folder
from changeflow.storage.journal import Journal


def capture_snapshot(
    tables: DataFrame,
    read_table: Callable[[str, str], DataFrame],
    root: str,
    rule: SelectionRule = SelectionRule(),
    keys: Mapping[str, Sequence[str]] | None = None,
    name: str | None = None,
) -> list[str]:
    """Export the `tables` (`schema_name`, `table_name`) selected by `rule`. Return their folders relative to `root`.

    `read_table(schema, table)` returns a table's rows, and `keys` maps table names to their key columns, if any.
    By default, every call takes a new snapshot. Pass a `name` to make it resumable: tables whose last completed
    export has that name are skipped.
    """
    selected_tables = tables.filter(
        rule.selects(F.col("schema_name"), F.col("table_name"))
    ).select("schema_name", "table_name")

    def export_if_needed(schema: str, table: str) -> None:
        export_journal = Journal(
            tables.sparkSession, f"{root}/bronze/{schema}/_exports/{table}/finished"
        )
        if name is None or export_journal.last() != {"name": name}:
            export_table(
                partial(read_table, schema, table),
                f"{root}/bronze/{schema}/{table}",
                (keys or {}).get(table, ()),
            )
            export_journal.add({"name": name})

    jobs = {
        f"bronze/{schema}/{table}": partial(export_if_needed, schema, table)
        for schema, table in selected_tables.collect()
    }
    return list(run_tables(tables.sparkSession, jobs))


def export_table(
    read_table: Callable[[], DataFrame],
    location: str,
    keys: Sequence[str] = (),
    snapshot_time: datetime | None = None,
) -> None:
    """Write `read_table()` as the full load of the bronze folder at `location`, as of `snapshot_time` (default: now).

    Files are sorted by `keys`, and are first written to a hidden staging folder. A new bronze folder is published
    with a single rename. In an existing folder, change files are preserved and previous load files are archived under
    `_exports`. A marker file tells readers to ignore the load files until the swap is complete.
    """
    snapshot_time = snapshot_time or _utc_now()
    df = read_table()
    df = (df.sortWithinPartitions(*map(quoted, keys)) if keys else df).withColumns(
        {
            "cdc_timestamp": time_literal(snapshot_time),
            "cdc_operation": F.lit("INSERT"),
            "dms_timestamp": time_literal(max(snapshot_time, _utc_now())),
        }
    )
    parent_path, table = location.rstrip("/").rsplit("/", 1)
    parent_folder = Folder(df.sparkSession, parent_path)
    staging_dir = f"_exports/{table}/{uuid4().hex}"
    df.write.parquet(f"{parent_path}/{staging_dir}/new")
    part_files = [
        f"{staging_dir}/new/{part}"
        for part in parent_folder.entries(f"{staging_dir}/new")
    ]
    load_file_names = [
        f"{LOAD_FILE_PREFIX}{number:08d}.parquet"
        for number in range(1, len(part_files) + 1)
    ]

    with ThreadPoolExecutor() as pool:
        if not parent_folder.exists(table):
            list(
                pool.map(
                    parent_folder.rename,
                    part_files,
                    [f"{staging_dir}/new/{name}" for name in load_file_names],
                )
            )
            parent_folder.rename(f"{staging_dir}/new", table)
            return
        marker_path = f"{table}/{INCOMPLETE_LOAD_MARKER}"
        if not parent_folder.exists(marker_path):
            parent_folder.write_text(marker_path, "")
        previous_files = [
            f"{table}/{name}"
            for name in parent_folder.entries(table)
            if name.startswith(LOAD_FILE_PREFIX)
        ]
        list(
            pool.map(
                parent_folder.move,
                previous_files,
                [
                    f"{parent_path}/{staging_dir}/superseded/{name}"
                    for name in previous_files
                ],
            )
        )
        list(
            pool.map(
                parent_folder.rename,
                part_files,
                [f"{table}/{name}" for name in load_file_names],
            )
        )
        parent_folder.rename(marker_path, f"{staging_dir}/{INCOMPLETE_LOAD_MARKER}")


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)
