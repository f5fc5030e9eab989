"""Merge changes between tables referenced by their catalog names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from changeflow.functions.changes import DEFAULT_KEYS
from changeflow.functions.text import quoted
from changeflow.jobs.catalog import create_database, create_external_table
from changeflow.jobs.merge import MergePolicy, merge_into_iceberg
from changeflow.operators.merge import merge
from changeflow.schema import Field, SourceTable
from changeflow.session import session_settings
from changeflow.sources.bronze import with_provenance
from changeflow.sources.files import stream_files
from changeflow.storage.bucketed import BucketedTable, describe_table
from changeflow.storage.iceberg import IcebergTable, build_catalog_settings
from changeflow.storage.scratch import ScratchSpace
from changeflow.storage.warehouse import Warehouse
from changeflow.streaming.batches import MicroBatch, run_micro_batches

SPARK_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the Spark session catalog, or in an Iceberg `catalog` configured by `properties`.

    Input tables are plain Parquet, so they are always registered in the session catalog. Output tables are stored
    in `warehouse`.
    """

    warehouse: Warehouse
    database: str
    catalog: str = SPARK_CATALOG
    properties: Mapping[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def declare_input(self, table: str, location: str, schema: StructType) -> str:
        """Create an external table over the bronze files at `location` if missing, and return its qualified name."""
        qualified_name = f"{create_database(self.spark, self.database, self.warehouse.location)}.{quoted(table)}"
        create_external_table(self.spark, qualified_name, location, schema)
        return qualified_name

    def declare_output(self, table: str, source: SourceTable) -> str:
        """Create an empty bucketed table with the schema of `source` if missing, and return its qualified name."""
        qualified_name = ".".join(map(quoted, (self.catalog, self.database, table)))
        if self.catalog == SPARK_CATALOG:
            create_database(self.spark, self.database, self.warehouse.location)
            BucketedTable(self.spark, qualified_name).declare(
                source.schema, source.bucket_by, self.warehouse.path(table)
            )
        else:
            for setting, value in build_catalog_settings(
                self.catalog, self.warehouse.location, self.properties
            ).items():
                if setting.startswith("spark.sql.catalog."):
                    self.spark.conf.set(setting, value)
            self.spark.sql(IcebergTable(qualified_name, source).create_statement())
        return qualified_name

    def merge(
        self,
        changes: str,
        target: str,
        keys: Sequence[str] = DEFAULT_KEYS,
        policy: MergePolicy = MergePolicy(),
    ) -> None:
        """Merge the unprocessed files of the `changes` table into the `target` table."""
        location = describe_table(self.spark, changes)["location"]
        schema = self.spark.table(changes).schema
        stream = stream_files(self.spark, location, schema, pattern="*.parquet")
        stream = stream if "seq" in schema.names else with_provenance(stream)
        if self.catalog == SPARK_CATALOG:
            # The checkpoint is stored under the table's root directory, so a recreated table reprocesses all files.
            checkpoint = f"{BucketedTable(self.spark, target).home}/progress"
            run_micro_batches(
                stream,
                checkpoint,
                lambda batch: _merge_batch(batch, target, keys, policy),
            )
            self.spark.catalog.refreshTable(target)
        else:
            fields = tuple(
                Field(column.name, column.dataType)
                for column in self.spark.table(target).schema
            )
            iceberg_table = IcebergTable(
                target, SourceTable(target, fields, tuple(keys), keys[0])
            )
            merge_into_iceberg(
                stream,
                iceberg_table,
                self.warehouse.checkpoint(target.replace("`", "")),
                policy,
            )


def _merge_batch(
    batch: MicroBatch, target: str, keys: Sequence[str], policy: MergePolicy
) -> None:
    spark = batch.rows.sparkSession
    batch_label = f"{batch.stream_id}-{batch.number}"
    table = BucketedTable(spark, target)
    if not table.has_label(batch_label):
        # Disable bucketing: a bucketed join runs only one task per bucket, regardless of table size.
        with ScratchSpace(spark) as scratch, session_settings(
            spark, {"spark.sql.sources.bucketing.enabled": "false"}
        ):
            latest_changes = scratch.sized(policy.winners(batch.rows, keys))
            table.replace(
                merge(
                    spark.table(target), latest_changes, keys, policy.unknown_deletes
                ),
                batch_label,
            )
