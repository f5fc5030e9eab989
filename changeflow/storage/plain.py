"""A table stored as a plain directory of Parquet files, compatible with any reader or crawler.

Each change is staged in a separate work directory and recorded in a journal there. The superseded files are then
removed from the table directory and the staged files are moved in. If a run is interrupted, the next run completes the
pending commit. After each completed run the directory contains exactly the current rows, but the swap is not atomic, so
a concurrent reader may miss some.

Superseded files are deleted only if the same run wrote them. All others are archived indefinitely under `superseded/`
in the work directory.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.text import quoted
from changeflow.operators.joins import lookup_join
from changeflow.session import create_small_df, union_all, add_missing_columns
from changeflow.sizes import input_bytes
from changeflow.storage.files import Folder
from changeflow.storage.journal import Journal
from changeflow.storage.layout import Layout, has_matching_types, get_small_table_bytes
from changeflow.storage.pruning import build_key_predicate
from changeflow.storage.table import COMMITS

# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?=[^/]*\Z)")


@dataclass(frozen=True)
class FileSelection:
    """A subset of a table's files: their `paths`, as reported by `_metadata.file_path`, and their `rows`."""

    paths: list[str]
    rows: DataFrame | None


class ParquetFolder:
    """A single-writer Parquet table at `location`, which may already contain files written by other tools.

    `initial` provides the table's rows until it is first written. `on_commit` is called with each commit's metadata
    (`note`) once the commit is applied, and is called again on recovery if the run is interrupted at that point.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        work_location: str,
        layout: Layout = Layout(),
        initial: DataFrame | None = None,
        on_commit: Callable[[Mapping], None] = lambda note: None,
    ):
        self.spark = spark
        self.layout = layout
        self.initial = initial
        self._folder = Folder(spark, location)
        self._work = Folder(spark, work_location)
        self._journal = Journal(spark, f"{self._work.location}/changes")
        self._when_stored = on_commit
        self._own_writes: set[str] = set()
        if self._folder.exists(COMMITS):
            raise ValueError(
                f"{location} is kept by a merge, and can't be loaded as plain Parquet"
            )

    @property
    def location(self) -> str:
        return self._folder.location

    @property
    def note(self) -> Mapping:
        """The metadata attached to the latest commit."""
        return (self._journal.last() or {}).get("note", {})

    def exists(self) -> bool:
        return bool(self._journal.last_number or self._folder.first_file())

    def declare(self, schema: StructType) -> ParquetFolder:
        """Declare the columns of `schema` so that they are available before the first write."""
        self.initial = add_missing_columns(self.spark, schema, self.initial)
        return self

    def read(self) -> DataFrame:
        if self.exists():
            return self._without_labels(self._scan())
        if self.initial is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return self.initial

    def files_holding(self, keys: DataFrame) -> FileSelection:
        """Return exactly the files that contain any of the distinct `keys`, scanning only the key columns."""
        if not self._folder.first_file():
            return FileSelection([], self.read())
        stored_df = self._scan()
        file_keys_df = stored_df.select(
            *keys.columns, F.col("_metadata.file_path").alias("_file")
        )
        if input_bytes(stored_df) > get_small_table_bytes(self.spark):
            file_keys_df = file_keys_df.filter(build_key_predicate(keys, Layout()))
        matched_df = lookup_join(file_keys_df, keys, keys.columns, "left_semi")
        paths = [path for (path,) in matched_df.select("_file").distinct().collect()]
        reader = self.spark.read.schema(stored_df.schema).option(
            "basePath", self.location
        )
        rows = (
            reader.parquet(*map(unquote, paths))
            if paths
            else create_small_df(self.spark, [], stored_df.schema)
        )
        return FileSelection(paths, self._without_labels(rows))

    def replace(
        self, old: FileSelection, rows: DataFrame, note: Mapping | None = None
    ) -> None:
        """Replace the files in `old` with `rows`. Rewrites the whole table if column types or partitioning change."""
        partition_cols = self._folder.partition_columns()
        superseded_paths = [
            unquote("/".join(path.split("/")[-len(partition_cols) - 1 :]))
            for path in old.paths
        ]
        if self._folder.first_file():
            stored_df = self._scan()
            same_partitioning = partition_cols == list(
                self.layout.folder_columns(rows.schema)
            )
            if not (
                same_partitioning
                and has_matching_types(
                    rows.schema,
                    stored_df.schema,
                    self._without_labels(stored_df).columns,
                )
            ):
                remaining_df = self._without_labels(
                    stored_df.filter(~F.col("_metadata.file_path").isin(old.paths))
                )
                superseded_paths = self._folder.entries()
                rows = union_all([rows, remaining_df])
        self._change(superseded_paths, rows, note)

    def append(self, rows: DataFrame, note: Mapping | None = None) -> None:
        """Append `rows`, evolving the table schema to include any new columns."""
        self.declare(rows.schema)
        base_df = (
            create_small_df(self.spark, [], self.read().schema)
            if self.exists()
            else self.initial
        )
        self.replace(FileSelection([], None), union_all([base_df, rows]), note)

    def overwrite(self, rows: DataFrame, note: Mapping | None = None) -> None:
        self._change(self._folder.entries(), rows, note)

    def create(self) -> ParquetFolder:
        """Create the table from its initial rows if it does not exist."""
        if not self.exists():
            self.overwrite(self.read())
        return self

    def finish(self) -> None:
        """Apply the latest commit if it is still pending, skipping completed steps. Call this before writing."""
        version = self._journal.last_number
        if version and not self._work.exists(f"finished/{version}"):
            commit = self._journal.read(version)
            with ThreadPoolExecutor() as pool:
                list(
                    pool.map(
                        partial(self._set_aside, f"superseded/{version}"),
                        commit["supersedes"],
                    )
                )
            parents = {
                str(parent)
                for name in commit["supersedes"]
                for parent in PurePosixPath(name).parents[:-1]
            }
            for partition in sorted(parents, reverse=True):
                if self._folder.exists(partition) and not self._folder.first_file(
                    f"{partition}/"
                ):
                    self._folder.move(
                        partition,
                        f"{self._work.location}/superseded/{version}/_emptied/{uuid4().hex}",
                    )
            self._bring_in(
                Folder(self.spark, f"{self._work.location}/{commit['staged']}")
            )
            self._when_stored(commit["note"])
            self._work.write_text(f"finished/{version}", "")

    def superseded_folders(self) -> list[str]:
        """Return the archive directories that contain superseded files."""
        return [
            f"{self._work.location}/{name}"
            for name in self._work.folders("superseded/*")
        ]

    def _change(
        self, superseded_paths: list[str], rows: DataFrame, note: Mapping | None
    ) -> None:
        version = self._journal.last_number + 1
        staging_dir = f"staged/{uuid4().hex}"
        schema = self.layout.write(rows, f"{self._work.location}/{staging_dir}")
        if write_id_match := _WRITE_ID.search(self._work.first_file(f"{staging_dir}/")):
            self._own_writes.add(write_id_match[0])
        schema_info = {"columns": rows.columns, "schema": schema.jsonValue()}
        self._journal.add(
            {
                "staged": staging_dir,
                "supersedes": superseded_paths,
                "note": note or {},
                **schema_info,
            },
            version,
        )
        self.finish()
        self._work.remove_own(staging_dir)

    def _set_aside(self, archive_dir: str, name: str) -> None:
        write_id_match = _WRITE_ID.search(name)
        if write_id_match and write_id_match[0] in self._own_writes:
            self._folder.remove_own(name)
        elif self._folder.exists(name) and not self._work.exists(
            f"{archive_dir}/{name}"
        ):
            self._folder.move(name, f"{self._work.location}/{archive_dir}/{name}")

    def _bring_in(self, staging_dir: Folder, partition: str = "") -> None:
        """Move staged files into the table. New partitions are moved as whole directories."""

        def move_entry(name: str) -> None:
            if self._folder.exists(name):
                self._bring_in(staging_dir, f"{name}/")
            else:
                staging_dir.move(name, f"{self.location}/{name}")

        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    move_entry,
                    [partition + name for name in staging_dir.entries(partition)],
                )
            )

    def _scan(self) -> DataFrame:
        commit = self._journal.last()
        if not commit:
            return self._folder.read_parquet(like=self.initial)
        schema = StructType.fromJson(commit["schema"])
        if not self._folder.first_file():
            return create_small_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.location)

    def _without_labels(self, df: DataFrame) -> DataFrame:
        """Drop the derived partition columns from a table scan."""
        commit = self._journal.last()
        return df.selectExpr(*map(quoted, commit["columns"])) if commit else df
