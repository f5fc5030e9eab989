"""The root location for job tables and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from changeflow.storage.control import ControlTable
from changeflow.storage.layout import Layout
from changeflow.storage.plain import ParquetFolder
from changeflow.storage.scratch import new_scratch_location
from changeflow.storage.table import Table


class Warehouse:
    """Hands out tables by name. Without a `location` it is a new folder under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (location or new_scratch_location(spark)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(
        self, name: str, layout: Layout | None = None, initial: DataFrame | None = None
    ) -> Table:
        return Table(self.spark, self.path(name), layout, initial)

    def plain_folder(
        self,
        name: str,
        layout: Layout = Layout(),
        initial: DataFrame | None = None,
        on_commit: Callable[[Mapping], None] = lambda metadata: None,
    ) -> ParquetFolder:
        return ParquetFolder(
            self.spark,
            self.path(name),
            self.path(f"_loads/{name}"),
            layout,
            initial,
            on_commit,
        )

    def store(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite the named table with `df` and read back the new version."""
        return self.table(name, layout).overwrite(df).read()

    def control(self, initial: DataFrame | None = None) -> ControlTable:
        return ControlTable(self.spark, self.path("load_control"), initial)

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")
