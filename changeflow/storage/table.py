"""A Parquet table with atomic commits.

Spark writes every change to new folders under `_data/`. A small commit entry under `_commits/` then records the
folders that make up the table along with the job's progress, so data and progress are committed atomically.
Uncommitted writes are never visible. Commit entries track only folders and leave file listing to Spark. Both
`_data/` and `_commits/` are hidden paths, so a plain Parquet read fails instead of returning stale rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeflow.functions.text import quoted
from changeflow.operators.joins import lookup_join, split_by_keys
from changeflow.session import (
    run_in_parallel,
    create_small_df,
    union_all,
    add_missing_columns,
)
from changeflow.sizes import is_broadcastable
from changeflow.storage.files import Folder
from changeflow.storage.journal import Journal
from changeflow.storage.layout import (
    SLICE_COLUMN,
    Layout,
    has_matching_types,
    get_internal_codec,
    get_small_table_bytes,
)
from changeflow.storage.pruning import build_key_predicate

log = logging.getLogger(__name__)

SMALL_FOLDER_BYTES = 8 * 1024 * 1024

COMMITS, DATA = "_commits", "_data"
_WRITE_FOLDER = "write_id"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `folders` maps paths under `_data/` to sizes in bytes; `schema` includes partition columns."""

    number: int
    columns: list[str]
    schema: StructType
    layout: Layout
    folders: dict[str, int]
    progress: dict[str, Any]

    def to_entry(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "layout": asdict(self.layout),
        }

    @classmethod
    def from_entry(cls, entry: Mapping) -> TableVersion:
        layout = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in entry["layout"].items()
        }
        return cls(
            **{
                **entry,
                "schema": StructType.fromJson(entry["schema"]),
                "layout": Layout(**layout),
            }
        )


@dataclass(frozen=True)
class FolderSelection:
    """The folders of a table version that a write will replace, along with their rows.

    `carried` holds additional rows from these folders that are unaffected by the change and are copied unmodified.
    """

    version: TableVersion | None
    folders: Collection[str]
    rows: DataFrame | None
    carried: DataFrame | None = None


class Table:
    """A versioned table at `location`. Supports only one writer at a time.

    `layout` defaults to the stored layout. `initial` provides the table's contents until the first write,
    which incorporates those rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout | None = None,
        initial: DataFrame | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.initial = initial
        self._folder = Folder(spark, location)
        self._commits = Journal(spark, f"{self.location}/{COMMITS}")
        self._latest: TableVersion | None = None
        self._taken_over: list[str] = []

    @property
    def location(self) -> str:
        return self._folder.location

    @property
    def latest(self) -> TableVersion | None:
        """The latest committed version, or None before the first write."""
        number = self._commits.last_number
        if number > (self._latest.number if self._latest else 0):
            self._latest = self.version(number)
        return self._latest

    @property
    def progress(self) -> Mapping[str, Any]:
        """The progress metadata that jobs have committed with their writes."""
        latest = self.latest
        return latest.progress if latest else {}

    @property
    def is_small(self) -> bool:
        """Whether a full rewrite is cheaper than finding the affected folders."""
        snapshot = self.latest
        return not snapshot or sum(snapshot.folders.values()) <= get_small_table_bytes(
            self.spark
        )

    def version(self, number: int) -> TableVersion:
        return TableVersion.from_entry(self._commits.read(number))

    def declare(self, schema: StructType) -> Table:
        """Declare the table's columns before its first write. Columns missing from the initial rows are null."""
        self.initial = add_missing_columns(self.spark, schema, self.initial)
        return self

    def take_over(self) -> Table:
        """Use any plain Parquet in the table's folder as the initial rows. The first write archives it unmodified."""
        self._taken_over = [] if self.latest else self._folder.entries()
        if self._taken_over:
            self.initial = self._folder.read_parquet(like=self.initial)
        return self

    def read(
        self, version: int | None = None, folder_columns: bool = False
    ) -> DataFrame:
        """Read a version, by default the latest. `folder_columns` exposes the partition columns for pruning."""
        snapshot = self.latest if version is None else self.version(version)
        if snapshot:
            return self._rows(snapshot, snapshot.folders, folder_columns)
        if self.initial is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return self.initial

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read candidate rows for `keys`, pruning other buckets and row groups. Join the result for exact matches."""
        if self.is_small:
            return self.read()
        return self.located(build_key_predicate(keys, self.latest.layout)).selectExpr(
            *map(quoted, self.latest.columns)
        )

    def located(self, condition: Column) -> DataFrame:
        """Return the rows matching `condition`, with a `_folder` column to pass to `select`. Not for small tables."""
        folder = F.regexp_extract("_metadata.file_path", f"/({_WRITE_FOLDER}=.*)/", 1)
        return (
            self._scan(self.latest, self.latest.folders)
            .withColumn("_folder", folder)
            .filter(condition)
        )

    def select(self, folders: Collection[str] | None = None) -> FolderSelection:
        """Select the given folders, as returned by `located`, or the whole table by default."""
        snapshot = self.latest
        if not snapshot:
            return FolderSelection(None, (), self.initial)
        folders = snapshot.folders if folders is None else set(map(unquote, folders))
        return FolderSelection(snapshot, folders, self._rows(snapshot, folders))

    def part_to_rewrite(
        self, keys: DataFrame, match_nulls: bool = False, among: Column | None = None
    ) -> FolderSelection:
        """Select the folders containing any of `keys` by scanning only the key columns, or all of a small table.

        If `among` is given, only stored rows matching that predicate are considered.
        """
        if self.is_small:
            return self.select()
        stored = self.located(build_key_predicate(keys, self.latest.layout))
        stored = (stored if among is None else stored.filter(among)).select(
            *keys.columns, "_folder"
        )
        candidates = (
            stored if is_broadcastable(keys) else split_by_keys(stored, keys)[0]
        )
        matched = lookup_join(
            candidates,
            keys.distinct(),
            keys.columns,
            "left_semi",
            match_nulls,
            like=stored,
        )
        return self.select(
            [folder for (folder,) in matched.select("_folder").distinct().collect()]
        )

    def narrowed(self, old: FolderSelection, keys: DataFrame) -> FolderSelection:
        """Restrict `old.rows` to candidate matches for `keys`, unless the selection is too small to benefit.

        Even a few scattered keys can touch every folder. The remaining rows are copied to new files without a
        shuffle, so shuffle volume scales with the size of the change rather than the size of the table.
        """
        if (
            sum(old.version.folders[name] for name in old.folders)
            <= get_small_table_bytes(self.spark) // 8
        ):
            return old
        return FolderSelection(old.version, old.folders, *split_by_keys(old.rows, keys))

    def prepare(self, old: FolderSelection, rows: DataFrame) -> TableVersion:
        """Stage a version in which `rows` replace `old`. It is not visible to readers until `commit`."""
        base = old.version
        layout = self.layout or (base.layout if base else Layout())
        retained = (
            {
                name: size
                for name, size in base.folders.items()
                if name not in old.folders
            }
            if base
            else {}
        )
        passthrough = [] if old.carried is None else [old.carried]
        if (retained or passthrough) and not (
            layout.has_folders_of(base.layout)
            and has_matching_types(rows.schema, base.schema, base.columns)
        ):
            rows, retained, passthrough = (
                union_all([rows, *passthrough, self._rows(base, retained)]),
                {},
                [],
            )
        copy_tasks = (
            partial(self._write, layout, df, shuffle=False) for df in passthrough
        )
        (schema, written), *copy_results = run_in_parallel(
            self.spark, partial(self._write, layout, rows), *copy_tasks
        )
        for _, folders in copy_results:
            written |= folders
        number, progress = (base.number + 1, base.progress) if base else (1, {})
        return TableVersion(
            number, rows.columns, schema, layout, {**retained, **written}, progress
        )

    def prepare_append(self, rows: DataFrame) -> TableVersion:
        """Stage an append of `rows`. Any new columns are added to the table schema."""
        selection = self.select(())
        return self.prepare(
            selection,
            rows if selection.rows is None else union_all([selection.rows, rows]),
        )

    def prepare_overwrite(self, rows: DataFrame) -> TableVersion:
        """Stage a full overwrite of the table with `rows`."""
        snapshot = self.latest
        return self.prepare(
            FolderSelection(snapshot, snapshot.folders if snapshot else (), None), rows
        )

    def commit(
        self, version: TableVersion, progress: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit a prepared version together with `progress`."""
        version = replace(version, progress={**version.progress, **(progress or {})})
        self._commits.add(version.to_entry(), version.number)
        self._latest = version
        while self._taken_over:
            name = self._taken_over.pop()
            self._folder.move(name, f"{self.location}/_taken_over/{name}")
        log.info("committed version %d of %s", version.number, self.location)

    def replace(
        self,
        old: FolderSelection,
        rows: DataFrame,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        self.commit(self.prepare(old, rows), progress)

    def append(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> None:
        self.commit(self.prepare_append(rows), progress)

    def overwrite(
        self, rows: DataFrame, progress: Mapping[str, Any] | None = None
    ) -> Table:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.commit(self.prepare_overwrite(rows), progress)
        return self

    def create(self) -> Table:
        """Write the initial rows if the table has no committed version yet."""
        return self if self.latest else self.overwrite(self.read())

    def compact(self, below_bytes: int = SMALL_FOLDER_BYTES, at_least: int = 2) -> None:
        """Compact folders smaller than `below_bytes` in each partition that has `at_least` or more of them."""
        base = self.latest
        folders = base.folders.items() if base else ()
        small = {
            name: tuple(name.split("/")[1:][: base.layout.depth])
            for name, size in folders
            if size < below_bytes
        }
        folder_counts = Counter(small.values())
        if to_compact := {
            name
            for name, partition in small.items()
            if folder_counts[partition] >= at_least
        }:
            rows = self._rows(base, to_compact)
            self.replace(
                FolderSelection(base, to_compact, rows),
                rows if base.layout.depth else rows.hint("rebalance"),
            )

    def superseded_folders(self) -> list[str]:
        """List previously committed folders that neither of the two latest versions references."""
        history = [
            self.version(number).folders
            for number in range(1, self._commits.last_number + 1)
        ]
        return sorted(
            f"{self.location}/{DATA}/{name}"
            for name in set().union(*history).difference(*history[-2:])
        )

    def _write(
        self, layout: Layout, rows: DataFrame, shuffle: bool = True
    ) -> tuple[StructType, dict[str, int]]:
        """Write `rows` to new folders and return the stored schema and the folder sizes."""
        data_dir = Folder(self.spark, f"{self.location}/{DATA}")
        write_dir = f"{_WRITE_FOLDER}={uuid4().hex}"
        is_sliced = bool(layout.cluster_by)
        schema = layout.write(
            rows,
            f"{data_dir.location}/{write_dir}",
            is_sliced,
            shuffle,
            get_internal_codec(self.spark),
        )
        return schema, {
            name: data_dir.size(name)
            for name in data_dir.folders(write_dir + "/*" * (layout.depth + is_sliced))
        }

    def _scan(self, snapshot: TableVersion, folders: Collection[str]) -> DataFrame:
        root = f"{self.location}/{DATA}"
        schema = StructType(
            [*snapshot.schema, StructField(_WRITE_FOLDER, StringType())]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{name}" for name in folders))
        )

    def _rows(
        self,
        snapshot: TableVersion,
        folders: Collection[str],
        folder_columns: bool = False,
    ) -> DataFrame:
        rows = (
            self._scan(snapshot, folders)
            if folders
            else create_small_df(self.spark, [], snapshot.schema)
        )
        columns = (
            [name for name in snapshot.schema.names if name != SLICE_COLUMN]
            if folder_columns
            else snapshot.columns
        )
        return rows.selectExpr(*map(quoted, columns))


class TableGroup:
    """Tables committed together. The first table's commit is the commit point and stores the others' prepared versions.

    If a run stops before the other tables are committed, the next run rolls them forward without replaying the batch.
    """

    def __init__(self, primary: Table, *others: Table):
        self._first, self._others = primary, others
        self._catch_up()

    def commit(
        self, versions: Sequence[TableVersion], progress: Mapping[str, Any]
    ) -> None:
        self._first.commit(
            versions[0],
            {
                **progress,
                "together_with": [version.to_entry() for version in versions[1:]],
            },
        )
        self._catch_up()

    def _catch_up(self) -> None:
        for table, entry in zip(
            self._others, self._first.progress.get("together_with", ()), strict=False
        ):
            if not table.latest or table.latest.number < entry["number"]:
                table.commit(TableVersion.from_entry(entry))
