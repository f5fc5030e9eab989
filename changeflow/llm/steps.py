"""Run a corpus job as a series of steps, materializing each result to the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from changeflow.llm.documents import BATCH_BYTES
from changeflow.session import session_settings
from changeflow.storage.files import Folder
from changeflow.storage.scratch import ScratchSpace

STEP_SETTINGS = {
    # Clean up shuffle files once a step is written, so a job only needs the disk space of its largest step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Rows sent to Python are held in several off-heap copies. Spark only closes a batch after it exceeds this
    # size, so leave headroom for it to fit within BATCH_BYTES without being split again.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES * 15 // 16),
}


class StepStore(ScratchSpace):
    """Scratch space for corpus-sized intermediate results. On executor loss, at most the current step is recomputed."""

    def stage(self, df: DataFrame) -> DataFrame:
        with session_settings(df.sparkSession, STEP_SETTINGS):
            return super().stage(df)

    def repeatable(self, df: DataFrame) -> DataFrame:
        """Make the row order of `df` deterministic across task retries by staging it if its plan has an exchange."""
        return (
            self.stage(df)
            if "Exchange" in df._jdf.queryExecution().executedPlan().toString()
            else df
        )


def keep(df: DataFrame) -> DataFrame:
    """Materialize a job's result so that it outlives the intermediate steps. It is deleted when the application ends."""
    return StepStore(df.sparkSession).stage(df)


def write_step(df: DataFrame, location: str) -> None:
    """Write `df` to a new `location` as Parquet using the step settings, which clean up its shuffle files."""
    with session_settings(df.sparkSession, STEP_SETTINGS):
        df.write.parquet(location)


def read_or_compute(
    spark: SparkSession, location: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at `location`, first building it with `compute` unless a previous run completed it.

    Each attempt writes to its own subdirectory, so partial output from an interrupted one is neither read nor deleted.
    """
    folder = Folder(spark, location)
    completed_attempts = [
        name for name in folder.folders("*") if folder.exists(f"{name}/_SUCCESS")
    ]
    attempt_location = f"{location}/{min(completed_attempts, default=uuid4().hex)}"
    if not completed_attempts:
        write_step(compute(), attempt_location)
    return spark.read.parquet(attempt_location)
