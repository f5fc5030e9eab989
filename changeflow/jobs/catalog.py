"""Maintain a column catalog for the silver folders and register data lake folders as SQL tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from zlib import crc32

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from changeflow.functions.text import lower_ascii, quoted, sql_string_literal
from changeflow.operators.listing import compare_catalog
from changeflow.schema import SourceTable
from changeflow.storage.files import Folder
from changeflow.storage.scratch import stage
from changeflow.storage.table import DATA, Table

CATALOG_SCHEMA = "folder string, column_name string, column_type string, table_name string, deprecated boolean"


def crawl(files_df: DataFrame, catalog: Table) -> DataFrame:
    """Sync `catalog` with the Parquet footers listed in `files_df` and return the schema diff, one row per column.

    A new folder is added as a table named after it. A column that no longer appears in any file is marked
    `deprecated`, never dropped. The write is skipped if nothing changed.
    """
    existing_df = catalog.declare(StructType.fromDDL(CATALOG_SCHEMA)).read()
    diff_df = stage(compare_catalog(files_df, existing_df))
    sanitized_name = F.expr(
        "regexp_replace(substring(folder, instr(folder, '/') + 1), '[^A-Za-z0-9]', '_')"
    )
    updated_df = diff_df.select(
        "folder",
        "column_name",
        "column_type",
        lower_ascii(sanitized_name).alias("table_name"),
        F.expr("column_state = 'deprecated' AS deprecated"),
    )
    if (
        not catalog.latest
        or not updated_df.subtract(existing_df.select(*updated_df.columns)).isEmpty()
    ):
        catalog.overwrite(updated_df)
    return diff_df


def register_bronze(
    spark: SparkSession, root: str, database: str, sources: Iterable[SourceTable]
) -> list[str]:
    """Register each source's bronze folder under `root` as external table `<source>_changes` and return the names.

    The tables use the declared capture schema. Existing tables are refreshed to pick up new files.
    """
    quoted_database = create_database(spark, database, root)
    tables = {
        f"{quoted_database}.{quoted(f'{source.name}_changes')}": source
        for source in sources
    }
    for name, source in tables.items():
        create_external_table(
            spark, name, f"{root}/{source.bronze_folder}", source.capture_schema
        )
        spark.catalog.refreshTable(name)
    return list(tables)


def create_database(spark: SparkSession, database: str, root: str) -> str:
    """Create a session catalog database located under `root` if it doesn't exist, and return its quoted name."""
    location = sql_string_literal(f"{root}/_databases/{database}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")
    return quoted(database)


def create_external_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Create the external table `name` over the Parquet files at `location` if it doesn't exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (pathGlobFilter '*.parquet') LOCATION {sql_string_literal(location)}"
    )


def publish_tables(catalog_df: DataFrame, root: str, database: str) -> list[str]:
    """Register the crawled folders under `root` in `database` in the session catalog.

    A plain Parquet folder becomes an external table. Spark can't alter column types in such tables, so columns whose
    type changed are returned as `table.column`. A `Table` becomes a view over its current folders. Colliding table
    names each get a checksum suffix.
    """
    spark, type_changes = catalog_df.sparkSession, []
    quoted_database = create_database(spark, database, root)
    column_entries = F.sort_array(
        F.collect_list(F.struct("column_name", "column_type", "deprecated"))
    )
    folders = catalog_df.groupBy("folder", "table_name").agg(column_entries).collect()
    name_counts = Counter(folder.table_name for folder in folders)
    for folder, table_name, columns in folders:
        if name_counts[table_name] > 1 or not table_name:
            table_name += f"_{crc32(folder.encode()):08x}"
        name, table = f"{quoted_database}.{quoted(table_name)}", Table(
            spark, f"{root}/{folder}"
        )
        if table.latest:
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS {_current_version_query(table)}"
            )
        else:
            type_changes += [
                f"{table_name}.{column}"
                for column in _publish_folder(spark, name, table.location, columns)
            ]
    return sorted(type_changes)


def _current_version_query(table: Table) -> str:
    """Build a query that reads the latest version of `table` directly from its data files."""
    state = table.latest
    data_path = f"{table.location}/{DATA}"
    if not state.folders:
        types = {
            name: state.schema[name].dataType.simpleString() for name in state.columns
        }
        return f"SELECT {', '.join(f'CAST(NULL AS {types[name]}) AS {quoted(name)}' for name in types)} LIMIT 0"
    path_glob = quoted(data_path + "/{" + ",".join(state.folders) + "}")
    options = f"basePath = {sql_string_literal(data_path)}, mergeSchema = 'true'"
    return f"SELECT {', '.join(map(quoted, state.columns))} FROM parquet.{path_glob} WITH ({options})"


def _publish_folder(
    spark: SparkSession, name: str, location: str, columns: Sequence[Row]
) -> list[str]:
    """Create the table or add new columns, with a comment on deprecated ones. Returns columns whose type changed."""
    fields, type_changes = {}, []
    for column, data_type, deprecated in columns:
        metadata = {"comment": "deprecated" if deprecated else ""}
        fields[column.lower()] = StructField(
            column, _spark_type(data_type), metadata=metadata
        )
    if spark.catalog.tableExists(name):
        existing = {field.name.lower(): field for field in spark.table(name).schema}
        for key, field in fields.items():
            if key not in existing:
                spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({StructType([field]).toDDL()})"
                )
            elif existing[key].metadata.get("comment", "") != field.metadata["comment"]:
                spark.sql(
                    f"ALTER TABLE {name} ALTER COLUMN {quoted(key)} COMMENT '{field.metadata['comment']}'"
                )
        type_changes = [
            field.name
            for key, field in fields.items()
            if existing.get(key, field).dataType != field.dataType
        ]
        spark.catalog.refreshTable(name)
    else:
        create_external_table(spark, name, location, StructType(list(fields.values())))
    if Folder(spark, location).folders("*=*") and any(
        column.isPartition for column in spark.catalog.listColumns(name)
    ):
        spark.catalog.recoverPartitions(name)
    return type_changes


@cache
def _spark_type(name: str) -> DataType:
    """Parse a DDL type name, falling back to string if Spark doesn't recognize it."""
    try:
        return DataType.fromDDL(name)
    except ParseException:
        return StringType()
