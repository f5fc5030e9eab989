"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

Like reliable checkpoints, staged tables truncate lineage and survive executor loss. Unlike checkpoints, they also
provide size statistics to the optimizer and support column and partition pruning downstream.
"""

from __future__ import annotations

import tempfile
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from changeflow.sizes import has_small_input, input_bytes
from changeflow.storage.files import Folder
from changeflow.storage.layout import Layout, get_internal_codec, get_small_table_bytes

# Up to this many days, writing one file per task per day is cheaper than shuffling by date.
_FEW_DAYS = 32


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeflow-"))
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory for output that has no configured location."""
    return f"{get_checkpoint_root(spark)}/changeflow-output-{uuid4().hex}"


class ScratchSpace:
    """A private directory of intermediate tables, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._root = Folder(spark, get_checkpoint_root(spark))
        self._name = f"changeflow-scratch-{uuid4().hex}"
        self._in_block = False

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize `df` and return a DataFrame that reads the result."""
        return df.sparkSession.read.schema(df.schema).parquet(self._write(df, Layout()))

    def stage_days(
        self, df: DataFrame, date_col: str, max_days: int
    ) -> dict[date, DataFrame]:
        """Materialize `df` and return one DataFrame per date, with `date_col` dropped.

        `max_days` is an upper bound on the number of distinct dates in `df`.
        """
        spark = df.sparkSession
        shuffle = max_days > _FEW_DAYS or input_bytes(df) <= get_small_table_bytes(
            spark
        )
        location = self._write(df, Layout(partition_by=(date_col,)), shuffle)
        schema = df.drop(date_col).schema
        return {
            date.fromisoformat(name.removeprefix(f"{date_col}=")): spark.read.schema(
                schema
            ).parquet(f"{location}/{name}")
            for name in Folder(spark, location).folders("*")
        }

    def sized(self, df: DataFrame) -> DataFrame:
        """Stage `df` unless it is known to be small, so that joins are planned with accurate size statistics.

        Spark cannot predict when a large input yields few rows, and would needlessly shuffle the join's other side.
        """
        return df if has_small_input(df) else self.stage(df)

    def new_location(self) -> str:
        """Return a unique path in this directory for a table that the caller writes within the `with` block."""
        return f"{self._root.location}/{self._name}/{uuid4().hex}"

    def _write(self, df: DataFrame, layout: Layout, shuffle: bool = True) -> str:
        location = self.new_location()
        layout.write(
            df, location, shuffle=shuffle, codec=get_internal_codec(df.sparkSession)
        )
        if not self._in_block:
            self._root.remove_own_at_exit(self._name)
        return location

    def __enter__(self) -> ScratchSpace:
        self._in_block = True
        return self

    def __exit__(self, *exc_info) -> None:
        self._root.remove_own(self._name)


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` and retain the result until the application exits."""
    return ScratchSpace(df.sparkSession).stage(df)


def sized(df: DataFrame) -> DataFrame:
    """Like `ScratchSpace.sized`, but retain any staged data until the application exits."""
    return ScratchSpace(df.sparkSession).sized(df)
