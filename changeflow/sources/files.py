"""List Parquet files, read their footers, and read files with mixed schemas."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress
from typing import Literal
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.functions.rows import any_of
from changeflow.functions.text import quoted
from changeflow.functions.times import utc_time
from changeflow.session import create_small_df, union_all
from changeflow.storage.files import Folder
from changeflow.storage.table import DATA, Table

FILE_SCHEMA = """size_bytes bigint, last_modified timestamp_ntz,
                 footer_rows bigint, footer_columns array<struct<column_name: string, column_type: string>>"""
LISTING_SCHEMA = f"folder string, file_name string, {FILE_SCHEMA}"

_FOOTERS_PER_TASK = 200


def list_files(spark: SparkSession, location: str, pattern: str = "*") -> DataFrame:
    """List `path`, `file_name`, `size_bytes` and `last_modified` (UTC) for non-empty files without opening them."""
    return spark.read.load(location, "binaryFile", pathGlobFilter=pattern).select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        utc_time("modificationTime").alias("last_modified"),
    )


def describe_files(files_df: DataFrame) -> DataFrame:
    """Add the `FILE_SCHEMA` metadata columns for each `path`. Footer columns are null for non-Parquet files."""

    # Self-contained, so that executors need only PySpark and Arrow, not this package.
    def describe_batches(batches: Iterator) -> Iterator:
        filesystems = {}

        def read_file_metadata(path: str) -> dict:
            scheme, host, file_path = re.fullmatch(
                r"(\w+):(?://([^/]*))?(/.*)", path, re.DOTALL
            ).groups("")
            if (scheme, host) not in filesystems:
                filesystems[scheme, host] = fs.FileSystem.from_uri(
                    f"{re.sub('^s3[an]$', 's3', scheme)}://{host}/"
                )
            filesystem, root = filesystems[scheme, host]
            file_info = filesystem.get_file_info(root.rstrip("/") + file_path)
            metadata = {
                "size_bytes": file_info.size,
                "last_modified": file_info.mtime_ns // 1000,
            }
            with suppress(pa.ArrowInvalid):
                footer = parquet.read_metadata(file_info.path, filesystem=filesystem)
                fields = from_arrow_schema(
                    footer.schema.to_arrow_schema(), prefer_timestamp_ntz=True
                )
                metadata["footer_rows"] = footer.num_rows
                metadata["footer_columns"] = [
                    (field.name, field.dataType.simpleString()) for field in fields
                ]
            return metadata

        for batch in batches:
            records = [
                row | read_file_metadata(row["path"]) for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, to_arrow_schema(schema))

    schema = StructType([*files_df.schema, *StructType.fromDDL(FILE_SCHEMA)])
    return files_df.mapInArrow(describe_batches, schema)


def list_lake(spark: SparkSession, root: str, zone: str = "") -> DataFrame:
    """List the files under `root`, or its `zone` subfolder, in the format expected by `operators.listing`.

    Partition folders (`name=value`) belong to a table, so they are treated as part of the file name. For a `Table`,
    only the files of the current version are listed.
    """
    scheme_regex = r"\A\w+:/*"
    root_length = len(re.sub(scheme_regex, "", Folder(spark, root).qualified_location))
    rel_path = F.substr(
        F.regexp_replace("path", scheme_regex, ""), F.lit(root_length + 2)
    )
    path_regex = rf"(?s)\A(.*?)(?:\A|/)((?:{DATA}/)?[^/]*=[^/]*/.*|[^/]*)\z"
    path_columns = {
        "folder": F.regexp_extract(rel_path, path_regex, 1),
        "file_name": F.regexp_extract(rel_path, path_regex, 2),
    }
    paths = _list_current_paths(spark, f"{root}/{zone}")
    files_df = create_small_df(spark, zip(paths), "path string").repartition(
        len(paths) // _FOOTERS_PER_TASK + 1, "path"
    )
    return (
        describe_files(files_df)
        .withColumns(path_columns)
        .select(*StructType.fromDDL(LISTING_SCHEMA).names)
    )


def _list_current_paths(spark: SparkSession, location: str) -> list[str]:
    """List paths via Spark's file index, including empty files (unlike `list_files`) and tables up to 3 levels deep."""
    root = Folder(spark, location)
    tables = [
        Table(spark, f"{root.location}/{name}")
        for glob in ("*", "*/*", "*/*/*")
        for name in root.folders(glob)
    ]
    dfs = [table.read() for table in tables if table.latest]
    dfs.append(spark.read.load(location, "binaryFile", recursiveFileLookup=True))
    return [unquote(uri) for df in dfs for uri in df.inputFiles()]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the `schema` columns, matching names case-insensitively and filling missing ones with nulls."""
    columns_by_name = {name.lower(): F.col(quoted(name)) for name in df.columns}
    return df.select(
        *(
            columns_by_name.get(field.name.lower(), F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


def read_grouped_by_schema(
    spark: SparkSession, location: str, files_df: DataFrame
) -> list[DataFrame]:
    """Return one DataFrame per distinct Parquet schema in `files_df`, a `list_files` result for `location`.

    Footers are read on the executors. Files are named by timestamp and schemas rarely change, so the driver collects
    only the file name ranges that share a schema, and each scan uses them for file pruning. Non-Parquet files raise
    an error instead of being skipped.
    """
    file_name = F.col("_metadata.file_name")
    name_window = Window.orderBy("name")
    ranges_df = (
        describe_files(files_df.select("path", file_name.alias("name")))
        .select("path", "name", F.md5(F.to_json("footer_columns")).alias("layout"))
        .withColumn(
            "differs", ~F.lag("layout").over(name_window).eqNullSafe(F.col("layout"))
        )
        .withColumn("stretch", F.count_if("differs").over(name_window))
        .groupBy("layout", "stretch")
        .agg(F.min("path"), F.min("name"), F.max("name"))
    )
    sample_paths, file_filters = {}, defaultdict(list)
    for schema_hash, _, sample_path, first_name, last_name in ranges_df.orderBy(
        "stretch"
    ).collect():
        if schema_hash is None:
            raise ValueError(f"{sample_path} isn't valid Parquet")
        sample_paths[schema_hash] = sample_path
        file_filters[schema_hash].append(file_name.between(first_name, last_name))

    def read_schema_group(schema_hash: str) -> DataFrame:
        reader = spark.read.schema(spark.read.parquet(sample_paths[schema_hash]).schema)
        return reader.parquet(location, pathGlobFilter="*.parquet").where(
            any_of(file_filters[schema_hash])
        )

    return list(map(read_schema_group, sample_paths))


def read_mixed_schemas(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read a folder whose files differ in columns, column order or types into one DataFrame with `schema`.

    Spark's schema merging fails on conflicting types, so each group of files is read with its own schema and cast.
    """
    dfs = read_grouped_by_schema(
        spark, location, list_files(spark, location, "*.parquet")
    )
    return (
        union_all(conform_to_schema(df, schema) for df in dfs)
        if dfs
        else create_small_df(spark, [], schema)
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    file_format: Literal["parquet", "json"] = "parquet",
    pattern: str = "*",
) -> DataFrame:
    """Stream a single file, or a folder's files matching `pattern`. Each file is processed once, regardless of age."""
    reader = spark.readStream.schema(schema).options(
        maxFileAge="36500d", pathGlobFilter=pattern
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if Folder(spark, location).is_file():
        # The file source requires a directory or glob, so turn the file path into a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.load(location, file_format)
