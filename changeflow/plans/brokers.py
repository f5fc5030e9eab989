"""Jobs and audits for CDC messages published to a broker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import MERGED_TABLES
from changeflow.operators.merge import drop_tombstones
from changeflow.operators.offsets import audit_offsets
from changeflow.schema import SourceTable, union_per_table
from changeflow.sources.lake import Lake
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.broker import BRONZE_LAYOUT, ingest_topics
from changeflow.streaming.routing import apply_change_messages, get_topic_table


def broker_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each broker message into bronze exactly once, resuming from the consumer's committed offsets."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    table = warehouse.table("bronze/topics", BRONZE_LAYOUT)
    # Unlike a broker, the lake's files don't guarantee offset order, so read all pending files in one batch.
    messages = lake.message_stream(files_per_batch=None)
    ingest_topics(
        messages, table, warehouse.checkpoint("topics"), next_offsets=lake.commits()
    )
    return table.read()


def broker_changes_to_silver(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: Sequence[SourceTable] = MERGED_TABLES,
) -> DataFrame:
    """Apply change messages from shared topics to their target tables, and return the live rows of all tables."""
    lake = Lake(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    tables = {
        source: get_topic_table(warehouse, source, lake.silver_rows(source))
        for source in sources
    }
    apply_change_messages(lake.message_stream(), tables, warehouse)
    return union_per_table(
        sources,
        lambda source: drop_tombstones(tables[source].read()).select(*source.columns),
    )


def broker_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offset ranges per topic partition that are missing, duplicated, or committed but never received."""
    lake = Lake(spark, data_dir)
    return audit_offsets(lake.messages(), lake.commits())
