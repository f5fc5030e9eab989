"""Process a stream with `foreachBatch`, applying each micro-batch exactly once per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from changeflow.session import cached, run_in_parallel
from changeflow.storage.table import Table, TableVersion

# Every batch adds files, so streams compact a partition once it has this many small ones.
COMPACTION_FILE_THRESHOLD = 256


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. After a restart, Spark replays an unfinished batch with the same `number`."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def progress(self) -> dict[str, int]:
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        return table.progress.get(f"stream {self.stream_id}", -1) >= self.number

    def write(self, prepare_fns: Mapping[Table, Callable[[], TableVersion]]) -> None:
        """Prepare writes in parallel for tables that have not committed this batch, then commit in the given order.

        A write can therefore read tables later in the order and see their pre-batch state, even during a replay.
        """
        pending_tables = [table for table in prepare_fns if not self.is_in(table)]
        versions = run_in_parallel(
            self.rows.sparkSession, *(prepare_fns[table] for table in pending_tables)
        )
        for table, version in zip(pending_tables, versions, strict=True):
            table.commit(version, self.progress)
            table.compact(at_least=COMPACTION_FILE_THRESHOLD)


def run_stream(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> None:
    """Process all available input and return, or keep running if `every` is a trigger interval such as "1 minute"."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_micro_batches(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    cache: bool = False,
) -> None:
    """Call `process_batch` for each non-empty micro-batch. Set `cache` if batches are expensive to recompute."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch_df) if cache else nullcontext():
            # count() materializes the whole cache in parallel, whereas isEmpty() would populate only part of it.
            if batch_df.count() if cache else not batch_df.isEmpty():
                process_batch(MicroBatch(batch_df, stream_id, batch_id))

    run_stream(stream.writeStream.foreachBatch(on_batch), checkpoint, every)
