"""Ingest messages from broker topics into the bronze layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.payloads import to_base64
from changeflow.functions.times import utc_time
from changeflow.session import create_small_df
from changeflow.storage.layout import Layout
from changeflow.storage.table import Table
from changeflow.streaming.batches import (
    COMPACTION_FILE_THRESHOLD,
    MicroBatch,
    run_micro_batches,
)
from changeflow.streaming.delivery import Hook, process_records, unchanged

BRONZE_LAYOUT = Layout(partition_by=("topic", "arrival_date"))
MESSAGE_KEY = ["topic", "partition", "offset"]


def ingest_topics(
    messages: DataFrame,
    table: Table,
    checkpoint: str,
    hook: Hook = unchanged,
    every: str | None = None,
    next_offsets: DataFrame | None = None,
) -> None:
    """Append each message to `table` exactly once, as a validated stream record with its topic, partition and offset.

    The highest offset of each topic partition is committed with the data. Messages at or below it are skipped, so
    there are no duplicates even if the checkpoint is lost and the topics are replayed from the beginning. A new
    table resumes from `next_offsets`, whose rows hold a topic, a partition and its first unconsumed offset.
    """
    records = messages.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("record_id"),
        utc_time("timestamp").alias("arrival_timestamp"),
        to_base64(F.col("value")).alias("payload"),
    ).withColumn("arrival_date", F.to_date("arrival_timestamp"))
    table.declare(process_records(records, hook).schema)

    # Both this list and the table's progress hold just one entry per topic partition.
    next_offset_rows = [] if next_offsets is None else next_offsets.dropna().collect()
    initial_offsets = [
        (topic, partition, offset - 1) for topic, partition, offset in next_offset_rows
    ]

    def process_batch(batch: MicroBatch) -> None:
        committed = {
            (topic, partition): offset
            for topic, partition, offset in table.progress.get(
                "offsets", initial_offsets
            )
        }
        committed_df = create_small_df(
            table.spark,
            _offsets_to_rows(committed),
            "topic string, partition bigint, committed bigint",
        )
        new_records = (
            batch.rows.join(F.broadcast(committed_df), ["topic", "partition"], "left")
            .filter("committed IS NULL OR offset > committed")
            .drop("committed")
        )
        max_offsets = (
            new_records.groupBy("topic", "partition").agg(F.max("offset")).collect()
        )
        if max_offsets:
            committed.update(
                {(topic, partition): offset for topic, partition, offset in max_offsets}
            )
            table.append(
                process_records(new_records.dropDuplicates(MESSAGE_KEY), hook),
                {"offsets": _offsets_to_rows(committed)},
            )
            table.compact(at_least=COMPACTION_FILE_THRESHOLD)

    run_micro_batches(records, checkpoint, process_batch, every)


def _offsets_to_rows(offsets: dict[tuple[str, int], int]) -> list[list]:
    return [
        [topic, partition, offset]
        for (topic, partition), offset in sorted(offsets.items())
    ]
