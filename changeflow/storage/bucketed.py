"""Bucketed Parquet tables in the Spark catalog. A merge replaces a table by switching its location."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.functions.text import quoted, sql_string_literal
from changeflow.sizes import input_bytes
from changeflow.storage.layout import BUCKETS, TARGET_FILE_BYTES


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, such as `location`, `bucket_columns` and `num_buckets`."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


@dataclass(frozen=True)
class BucketedTable:
    """A bucketed catalog table. Joins and aggregations on the bucket column don't need to shuffle it."""

    spark: SparkSession
    name: str

    @property
    def home(self) -> str:
        """The table's root folder, with one subfolder per version."""
        return describe_table(self.spark, self.name)["location"].rsplit("/", 1)[0]

    def declare(self, schema: StructType, bucket_by: str, location: str) -> None:
        """Create an empty table with a new root folder under `location`, unless the table already exists."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({quoted(bucket_by)}) INTO {BUCKETS} BUCKETS "
            f"LOCATION {sql_string_literal(f'{location}/{uuid4().hex}/empty')}"
        )

    def has_label(self, label: str) -> bool:
        return describe_table(self.spark, self.name)["location"].endswith(f"-{label}")

    def replace(self, rows: DataFrame, label: str) -> None:
        """Write `rows` to a new folder and point the table at it. The folder name records `label` in the same step."""
        metadata = describe_table(self.spark, self.name)
        write_id = uuid4().hex
        num_buckets = metadata["num_buckets"]
        bucket_columns = metadata["bucket_columns"]
        num_files = math.ceil(input_bytes(rows) / TARGET_FILE_BYTES)
        if num_files > 1:
            # Each bucket needs its own file anyway, so use enough partitions to avoid several full buckets per task.
            bucket_id = F.pmod(F.hash(*bucket_columns), F.lit(num_buckets))
            rows = rows.repartitionByRange(
                max(num_files, num_buckets), bucket_id, *map(quoted, rows.columns)
            )
        else:
            rows = rows.repartition(num_buckets, *bucket_columns)

        # Bucketed writes require a table. The staging table is external, so dropping it keeps its files.
        staging_table = f"{quoted(metadata['schema_name'])}.draft_{write_id}"
        location = f"{self.home}/{write_id}-{label}"
        rows.write.bucketBy(num_buckets, *bucket_columns).saveAsTable(
            staging_table, "parquet", path=location
        )
        self.spark.sql(f"DROP TABLE {staging_table}")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {sql_string_literal(location)}"
        )
        self.spark.catalog.refreshTable(self.name)
