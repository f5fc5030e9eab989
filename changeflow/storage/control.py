"""Control table for the file-based load: one record per bronze folder, with its settings and watermarks."""

from __future__ import annotations

import re
from contextlib import suppress
from dataclasses import asdict, astuple, dataclass, fields
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeflow.functions.control import (
    INITIAL_FILE_WATERMARK,
    NEVER_LOADED_TIME,
    UNSET,
    SelectionRule,
    parse_column_list,
)
from changeflow.session import create_small_df
from changeflow.storage.files import Folder
from changeflow.storage.journal import Journal
from changeflow.storage.layout import Layout


@dataclass(frozen=True)
class ControlRecord:
    """A folder's load state. Fields are strings for manual editing; keys are comma-separated columns, or "null"."""

    folder: str
    primary_key: str | None
    partition_key: str | None
    last_full_load_date: str | None
    last_incremental_file: str | None
    out_folder: str | None

    @classmethod
    def new(
        cls, folder: str, primary_key: str = UNSET, partition_key: str = UNSET
    ) -> ControlRecord:
        """Create the initial record for a folder that has never been loaded."""
        out_folder = f"silver/{folder.rsplit('/', 1)[-1]}"
        return cls(
            folder,
            primary_key,
            partition_key,
            str(NEVER_LOADED_TIME),
            f"{folder}/{INITIAL_FILE_WATERMARK}",
            out_folder,
        )

    @property
    def keys(self) -> tuple[str, ...]:
        return parse_column_list(self.primary_key)

    @property
    def layout(self) -> Layout:
        return Layout(
            partition_by=parse_column_list(self.partition_key), cluster_by=self.keys
        )

    @property
    def load_time(self) -> datetime:
        """The file timestamp of the last full load. If missing or malformed, any full load is treated as new."""
        with suppress(ValueError):
            if re.fullmatch(
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
                self.last_full_load_date or "",
                re.ASCII,
            ):
                return datetime.strptime(self.last_full_load_date, "%Y-%m-%d %H:%M:%S")
        return NEVER_LOADED_TIME

    @property
    def mark(self) -> str:
        """The file watermark: the base name of the last processed change file."""
        return (
            INITIAL_FILE_WATERMARK
            if self.last_incremental_file is None
            else self.last_incremental_file.rsplit("/", 1)[-1]
        )


CONTROL_SCHEMA = StructType(
    [StructField(field.name, StringType()) for field in fields(ControlRecord)]
)


def build_control_records(files_df: DataFrame, rule: SelectionRule) -> DataFrame:
    """Build an initial control record for each listed `bronze/<schema>/<table>` folder that matches `rule`."""
    schema, table = (
        F.regexp_extract("folder", r"\Abronze/([^/]+)/([^/]+)\z", group)
        for group in (1, 2)
    )
    folders_df = (
        files_df.select("folder")
        .distinct()
        .filter((table != "") & rule.selects(schema, table))
    )
    return folders_df.select(
        "folder",
        F.lit(UNSET).alias("primary_key"),
        F.lit(UNSET).alias("partition_key"),
        F.lit(str(NEVER_LOADED_TIME)).alias("last_full_load_date"),
        F.concat("folder", F.lit(f"/{INITIAL_FILE_WATERMARK}")).alias(
            "last_incremental_file"
        ),
        F.concat(F.lit("silver/"), table).alias("out_folder"),
    )


class ControlTable:
    """Control records, one per source table. Each is stored separately, so loads of different folders never conflict.

    Records in `initial` are inserted only for folders without an existing record.
    """

    def __init__(
        self, spark: SparkSession, location: str, initial: DataFrame | None = None
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        if initial is not None:
            self._add_missing(initial)

    def records(self) -> DataFrame:
        entries = (
            Journal(self._spark, f"{self._folder.location}/{name}").last()
            for name in self._folder.entries()
        )
        return create_small_df(
            self._spark,
            [astuple(ControlRecord(**entry)) for entry in entries if entry],
            CONTROL_SCHEMA,
        )

    def register(self, candidates_df: DataFrame) -> DataFrame:
        """Insert candidates whose folder has no record. Return all records, flagging inserted ones with `is_new`."""
        added_folders = self._add_missing(candidates_df)
        return self.records().withColumn("is_new", F.col("folder").isin(added_folders))

    def get_or_create(self, default: ControlRecord) -> ControlRecord:
        """Return the record for `default.folder`, inserting `default` if none exists."""
        entry = self._journal(default.folder).last()
        return ControlRecord(**entry) if entry else self.put(default)

    def put(self, record: ControlRecord) -> ControlRecord:
        """Upsert `record`, keyed by folder."""
        self._journal(record.folder).add(asdict(record))
        return record

    def _add_missing(self, candidates_df: DataFrame) -> list[str]:
        records = (ControlRecord(**row.asDict()) for row in candidates_df.collect())
        return [
            self.put(record).folder
            for record in records
            if not self._journal(record.folder).last_number
        ]

    def _journal(self, folder: str) -> Journal:
        name = f"{sha256(folder.encode()).hexdigest()[:16]}-{re.sub('[^A-Za-z0-9]', '_', folder)[-60:]}"
        return Journal(self._spark, f"{self._folder.location}/{name}")
