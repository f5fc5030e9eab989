"""Merge into Apache Iceberg tables with Spark SQL's MERGE INTO. Requires the Iceberg runtime JAR on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from changeflow.functions.text import quoted
from changeflow.operators.merge import UnknownDeletePolicy
from changeflow.schema import SourceTable
from changeflow.storage.layout import BUCKETS, TARGET_FILE_BYTES


def build_catalog_settings(
    catalog: str, warehouse: str, properties: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the Spark session settings for an Iceberg catalog. Defaults to a Hadoop catalog in `warehouse`.

    `properties` are catalog properties, such as `type` and `uri`, or `catalog-impl` and `io-impl`.
    """
    prefix = f"spark.sql.catalog.{catalog}"
    return {
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.warehouse": warehouse,
        **{
            f"{prefix}.{name}": value
            for name, value in (properties or {"type": "hadoop"}).items()
        },
    }


@dataclass(frozen=True)
class IcebergTable:
    """The Iceberg merge target for `source`, identified by `name` (catalog.namespace.table)."""

    name: str
    source: SourceTable

    def create_statement(self) -> str:
        columns = ", ".join(
            f"{quoted(field.name)} {field.data_type.simpleString()}"
            for field in self.source.fields
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING iceberg "
            f"PARTITIONED BY (bucket({BUCKETS}, {quoted(self.source.bucket_by)})) "
            "TBLPROPERTIES ('write.format.default' = 'parquet', "
            f"'write.target-file-size-bytes' = '{TARGET_FILE_BYTES}')"
        )

    def merge_statement(
        self, winners: str, unknown_deletes: UnknownDeletePolicy
    ) -> str:
        """Build the MERGE INTO equivalent of `operators.merge.merge`, with the view `winners` as its source."""
        key_columns = map(quoted, self.source.keys)
        value_columns = map(quoted, self.source.value_columns)
        columns = [quoted(name) for name in self.source.columns]
        insert_condition = (
            ""
            if unknown_deletes == "insert"
            else " AND winner.cdc_operation <> 'DELETE'"
        )
        return "\n".join(
            [
                f"MERGE INTO {self.name} AS target USING {winners} AS winner",
                "ON "
                + " AND ".join(f"target.{key} = winner.{key}" for key in key_columns),
                "WHEN MATCHED AND winner.cdc_operation = 'DELETE' THEN DELETE",
                "WHEN MATCHED THEN UPDATE SET "
                + ", ".join(f"{name} = winner.{name}" for name in value_columns),
                f"WHEN NOT MATCHED{insert_condition} THEN INSERT ({', '.join(columns)})",
                f"VALUES ({', '.join(f'winner.{name}' for name in columns)})",
            ]
        )

    def merge(self, winners: DataFrame, unknown_deletes: UnknownDeletePolicy) -> None:
        spark = winners.sparkSession
        view_name = f"winners_{uuid4().hex}"
        winners.createTempView(view_name)
        try:
            spark.sql(self.merge_statement(view_name, unknown_deletes))
        finally:
            spark.catalog.dropTempView(view_name)
