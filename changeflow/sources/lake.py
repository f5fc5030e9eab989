"""Read a data lake whose folders are each consolidated into one Parquet table under a shared directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from changeflow.functions.changes import CAPTURE_COLUMNS
from changeflow.functions.times import utc_instant
from changeflow.operators.records import RECORD_SCHEMA
from changeflow.schema import SourceTable, union_per_table
from changeflow.sources.files import LISTING_SCHEMA, stream_files
from changeflow.storage.control import CONTROL_SCHEMA

# Maximum number of files per micro-batch.
FILES_PER_BATCH = 1000

_MESSAGE_SCHEMA = """topic string, partition_no bigint, offset_no bigint, broker_timestamp timestamp_ntz,
                     message_key string, message_value string"""


def consolidated_schema(source: SourceTable) -> StructType:
    """Return the schema of a consolidated bronze table: `seq`, `file_name` and the CDC file columns."""
    return StructType(
        [
            StructField("seq", LongType()),
            StructField("file_name", StringType()),
            *source.capture_schema,
        ]
    )


@dataclass(frozen=True)
class Lake:
    """Reader for tables stored at `<directory>/<name>.parquet`, each a single file or a folder of files."""

    spark: SparkSession
    directory: str

    def location(self, name: str) -> str:
        return f"{self.directory.rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name))

    def bronze(self, source: SourceTable) -> DataFrame:
        """Read all full-load and change records for `source`."""
        return self._read(f"bronze_{source.name}", consolidated_schema(source))

    def bronze_stream(
        self, source: SourceTable, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        location = self.location(f"bronze_{source.name}")
        return stream_files(
            self.spark, location, consolidated_schema(source), files_per_batch
        )

    def change_log(self, sources: Iterable[SourceTable]) -> DataFrame:
        """Union the `id` and CDC metadata columns of several bronze tables, adding a `table_name` column."""
        return union_per_table(
            sources,
            lambda source: self.bronze(source).selectExpr("id", *CAPTURE_COLUMNS),
        )

    def silver(self, source: SourceTable) -> DataFrame:
        """Read the silver table with the source schema plus each row's `file_name`."""
        return self._read(
            f"silver_{source.name}", source.schema.add("file_name", StringType())
        )

    def silver_rows(self, source: SourceTable) -> DataFrame:
        """Read the silver table with all its data columns, including any since dropped from the source."""
        return self.spark.read.parquet(self.location(f"silver_{source.name}")).drop(
            "file_name"
        )

    def records(self) -> DataFrame:
        """Read the activity stream records as a batch DataFrame."""
        return self._read("activity_stream", RECORD_SCHEMA)

    def record_stream(self, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
        return stream_files(
            self.spark, self.location("activity_stream"), RECORD_SCHEMA, files_per_batch
        )

    def messages(self) -> DataFrame:
        """Read the broker messages as they were delivered to a consumer."""
        return self._read("broker_messages", _MESSAGE_SCHEMA)

    def message_stream(
        self, files_per_batch: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream the broker messages using the column names of Spark's Kafka connector."""
        return stream_files(
            self.spark,
            self.location("broker_messages"),
            _MESSAGE_SCHEMA,
            files_per_batch,
        ).select(
            F.col("message_key").cast("binary").alias("key"),
            F.col("message_value").cast("binary").alias("value"),
            "topic",
            F.col("partition_no").alias("partition"),
            F.col("offset_no").alias("offset"),
            utc_instant("broker_timestamp").alias("timestamp"),
        )

    def commits(self) -> DataFrame:
        """Read the bronze consumer's committed offsets: the next offset to consume for each topic partition."""
        return self._read(
            "broker_commits", "topic string, partition_no bigint, next_offset bigint"
        )

    def files(self, zone: str = "") -> DataFrame:
        """Read the object store listing, optionally filtered to one `zone` (`bronze` or `silver`)."""
        files_df = self._read("lake_files", LISTING_SCHEMA)
        return (
            files_df.filter(F.col("folder").startswith(f"{zone}/"))
            if zone
            else files_df
        )

    def control(self) -> DataFrame:
        return self._read("load_control", CONTROL_SCHEMA)

    def catalog(self) -> DataFrame:
        return self._read(
            "catalog_columns", "folder string, column_name string, column_type string"
        )
