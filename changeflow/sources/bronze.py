"""Read the bronze CDC data for one table.

CDC writes a folder of Parquet files: `LOAD*` files for a full load, and change files named by timestamp. The
folder may also be consolidated into one table that preserves each row's `file_name` and `seq`. Both forms
expose the same columns, so every job can run on either.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.changes import INCOMPLETE_LOAD_MARKER, in_load_file
from changeflow.operators.listing import full_load_time
from changeflow.session import union_all
from changeflow.sources.files import list_files, read_grouped_by_schema, stream_files
from changeflow.storage.files import Folder


class BronzeSource(Protocol):
    """The interface the file-based load uses to read a bronze folder or consolidated table."""

    def exists(self) -> bool:
        """Return whether the CDC output location exists."""

    def load_time(self) -> datetime | None:
        """Return when the first full-load file was written, in whole seconds, or None if there is no full load."""

    def file_names(self) -> DataFrame:
        """Return the distinct `file_name` values."""

    def read(self, file_filter: Column) -> DataFrame | None:
        """Read the files whose `file_name` matches `file_filter`. May return None if no files match."""


def with_provenance(df: DataFrame) -> DataFrame:
    """Add `file_name` and `seq` to a DataFrame read directly from Parquet files.

    `seq` orders rows by file modification time, file name and row index. Using a struct avoids numbering rows across
    files; an existing `seq` column is preserved. CDC files may name the `op` column in upper or lower case, so the
    name is normalized to lower case.
    """
    seq_expr = "struct(_metadata.file_modification_time, _metadata.file_name, _metadata.row_index) AS seq"
    provenance_exprs = (
        ["_metadata.file_name"]
        if "seq" in df.columns
        else [seq_expr, "_metadata.file_name"]
    )
    return df.selectExpr(*provenance_exprs, "*").withColumnRenamed("op", "op")


@dataclass(frozen=True)
class BronzeFolder:
    """A raw CDC output folder. An explicit `schema` ignores extra columns; otherwise file schemas are merged."""

    spark: SparkSession
    location: str
    schema: StructType | None = None

    def _files(self) -> DataFrame:
        return list_files(self.spark, self.location, "*.parquet").filter(
            self._is_complete()
        )

    def _is_complete(self) -> Column:
        """Build a filter that excludes full-load files while an export is replacing them."""
        return ~in_load_file() if self._is_reloading() else F.lit(True)

    def _is_reloading(self) -> bool:
        return Folder(self.spark, self.location).exists(INCOMPLETE_LOAD_MARKER)

    def exists(self) -> bool:
        return Folder(self.spark, self.location).exists()

    def load_time(self) -> datetime | None:
        return self._files().agg(full_load_time()).first()[0]

    def load_stamp(self) -> str | None:
        """Return the full load's fingerprint, or None if absent. Rewrites change it even if file names are reused."""
        aggregates = F.count("*"), F.sum("size_bytes"), F.max("last_modified")
        file_count, total_bytes, last_modified = (
            self._files().filter(in_load_file()).agg(*aggregates).first()
        )
        return (
            f"{file_count} files of {total_bytes} bytes, written by {last_modified}"
            if file_count
            else None
        )

    def file_names(self) -> DataFrame:
        return self._files().select("file_name")

    def read(self, file_filter: Column | None = None) -> DataFrame | None:
        file_filter = (
            self._is_complete()
            if file_filter is None
            else file_filter & self._is_complete()
        )
        if self.schema:
            dfs = [
                self.spark.read.schema(self.schema).parquet(
                    self.location, pathGlobFilter="*.parquet"
                )
            ]
        else:
            dfs = self._read_undeclared(self._files().filter(file_filter))
        return (
            union_all(with_provenance(df).filter(file_filter) for df in dfs)
            if dfs
            else None
        )

    def _read_undeclared(self, files_df: DataFrame) -> list[DataFrame]:
        """Read with schema merging. On a type conflict, return one DataFrame per schema so a union can widen types."""
        paths = [path for (path,) in files_df.select("path").collect()]
        try:
            return [self.spark.read.parquet(*paths, mergeSchema=True)] if paths else []
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
        return read_grouped_by_schema(self.spark, self.location, files_df)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the folder as a stream. Requires an explicit schema."""
        if not self.schema:
            raise ValueError(f"declare a schema to stream {self.location}")
        if self._is_reloading():
            raise RuntimeError(
                f"the full load in {self.location} is unfinished; wait for its export, or repeat it"
            )
        stream_df = stream_files(
            self.spark, self.location, self.schema, files_per_batch, pattern="*.parquet"
        )
        return with_provenance(stream_df)


@dataclass(frozen=True)
class BronzeTable:
    """A consolidated bronze folder. File timestamps come from `listing`, falling back to row arrival times."""

    rows: DataFrame
    listing: DataFrame | None = None

    def exists(self) -> bool:
        return True

    def load_time(self) -> datetime | None:
        files_df = (
            self.rows.withColumnRenamed("dms_timestamp", "last_modified")
            if self.listing is None
            else self.listing
        )
        load_files_df = (
            files_df.filter(in_load_file())
            .groupBy("file_name")
            .agg(F.expr("max(last_modified) AS last_modified"))
        )
        return load_files_df.agg(full_load_time()).first()[0]

    def file_names(self) -> DataFrame:
        return self.rows.select("file_name").distinct()

    def read(self, file_filter: Column) -> DataFrame:
        return self.rows.filter(file_filter)
