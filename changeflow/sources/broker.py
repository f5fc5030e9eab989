"""Read Kafka topics. Requires Spark's Kafka connector on the classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# The Kafka source columns used by the ingest job.
MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def build_topic_options(
    servers: Sequence[str], topics: Sequence[str], messages_per_batch: int
) -> dict[str, str]:
    """Build Kafka source options that start at the earliest offset, limit batch size and fail on data loss."""
    return {
        "kafka.bootstrap.servers": ",".join(servers),
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": str(messages_per_batch),
        # Split a high-volume topic partition across multiple tasks.
        "maxRecordsPerPartition": "1000000",
    }


def stream_topics(
    spark: SparkSession,
    servers: Sequence[str],
    topics: Sequence[str],
    messages_per_batch: int = 100_000_000,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read `topics` as a stream. `options`, such as security settings, are passed to the Kafka connector."""
    reader_options = {
        **build_topic_options(servers, topics, messages_per_batch),
        **(options or {}),
    }
    return spark.readStream.format("kafka").options(**reader_options).load()
