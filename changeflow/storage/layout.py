"""Physical table layout: partitioning, bucketing, clustering and file sizing."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType

from changeflow.functions.buckets import bucket_id
from changeflow.session import run_in_parallel
from changeflow.sizes import input_bytes, get_shuffle_parallelism
from changeflow.storage.files import Folder

# The layout of the merged silver tables.
BUCKETS = 16
TARGET_FILE_BYTES = 536870912

BUCKET_COLUMN = "bucket_no"
SLICE_COLUMN = "slice_no"

DEFAULT_FILE_BYTES = 128 * 1024 * 1024
# Input bytes per range partition when no target file size is set. The data is several times larger when shuffled
# and sorted.
RANGE_BYTES = 32 * 1024 * 1024

# For tables up to this size, a full rewrite is cheaper than identifying the affected files.
SMALL_TABLE_SETTING = "spark.changeflow.smallTableBytes"

# Maximum number of slices per write. A slice is a group of range partitions that can be replaced independently.
_SLICES = 1024
# Files larger than this multiple of the target size are split.
_FILE_SIZE_TOLERANCE = 1.25
# Roughly the size that Spark reports for a source without size statistics.
_UNKNOWN_BYTES = 1 << 62


def get_small_table_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(DEFAULT_FILE_BYTES)))


def get_internal_codec(spark: SparkSession) -> str:
    """Return the compression codec for internal, frequently rewritten files. Defaults to zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def has_matching_types(
    schema: StructType, stored_schema: StructType, columns: Iterable[str]
) -> bool:
    """Return whether `columns` have the same types in both schemas, so their files can be read as one table."""
    types = {field.name: field.dataType.simpleString() for field in schema}
    return all(
        types.get(name) == stored_schema[name].dataType.simpleString()
        for name in columns
    )


def encode_partition_value(value: Column) -> Column:
    """Encode a partition value as a safe directory name.

    Not every string round-trips through a directory name: empty strings read back as null, and file systems limit name
    length and may be case-insensitive. Values other than short, lowercase, path-safe strings are therefore sanitized,
    truncated and suffixed with their hash.
    """
    text = value.cast("string")
    sanitized = F.substring(F.regexp_replace(text, "[^A-Za-z0-9_.-]", "_"), 1, 40)
    encoded = F.concat(sanitized, F.lit("~"), F.hex(F.xxhash64(text)))
    return F.when(text.rlike(r"\A[a-z0-9][a-z0-9_.-]{0,39}\z"), text).otherwise(encoded)


@dataclass(frozen=True)
class Layout:
    """A table's partition columns, hash bucketing, clustering columns and target file size.

    Dates and integers are ordinary partition columns. Other partition columns stay in the data files so that they
    round-trip exactly, and their directories are named `<column>_label=<value>` using `encode_partition_value`.

    Writes that span multiple files are range partitioned and sorted by `cluster_by`. Most changes affect recent keys
    and timestamps, so clustering lets them leave most files untouched.
    """

    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    buckets: int = BUCKETS
    cluster_by: tuple[str, ...] = ()
    target_file_bytes: int | None = None

    @classmethod
    def bucketed(cls, column: str, cluster_by: tuple[str, ...] = ()) -> Layout:
        return cls(
            bucket_by=column, cluster_by=cluster_by, target_file_bytes=TARGET_FILE_BYTES
        )

    @property
    def depth(self) -> int:
        """The number of partition and bucket directory levels."""
        return len(self.partition_by) + (self.bucket_by is not None)

    def has_folders_of(self, other: Layout) -> bool:
        """Return whether both layouts use the same directory structure."""
        return (
            len(
                {
                    (
                        spec.partition_by,
                        spec.bucket_by,
                        spec.buckets,
                        not spec.cluster_by,
                    )
                    for spec in (self, other)
                }
            )
            == 1
        )

    def write(
        self,
        rows: DataFrame,
        location: str,
        sliced: bool = False,
        shuffle: bool = True,
        codec: str | None = None,
    ) -> StructType:
        """Write `rows` to a new `location` and return their schema, including derived partition columns.

        The number of write tasks is based on the input size and target file size rather than a session setting. Since
        this is an estimate, files are measured after the write and oversized ones are split. If `sliced` is true,
        consecutive ranges are grouped under an extra partition level. If `shuffle` is false, rows are written without
        repartitioning.
        """
        partition_exprs = self.folder_columns(rows.schema)
        rows = rows.withColumns(partition_exprs)
        partition_cols = list(partition_exprs)
        slice_no = F.lit(0)
        spark = rows.sparkSession
        use_ranges = bool(self.cluster_by or self.target_file_bytes)
        num_files = self._files_needed(rows) if partition_exprs or use_ranges else 1
        if not shuffle:
            slice_no = F.spark_partition_id() % _SLICES
        elif num_files > 1 and use_ranges:
            # Salt with the input partition ID to spread skewed keys across range partitions.
            salted_df = rows.withColumn("_origin", F.spark_partition_id())
            rows = salted_df.repartitionByRange(
                num_files, *partition_cols, *self.cluster_by, "_origin"
            ).drop("_origin")
            slice_no = F.floor(
                F.spark_partition_id() / math.ceil(num_files / _SLICES)
            ).cast("int")
        elif num_files > 1:
            rows = rows.hint("rebalance", *partition_cols)
        elif partition_exprs:
            rows = rows.repartition(
                spark.sparkContext.defaultParallelism, *partition_cols
            )
        if sliced:
            rows = rows.withColumn(SLICE_COLUMN, slice_no)
            partition_cols = [*partition_cols, SLICE_COLUMN]
        if (num_files > 1 or not shuffle) and self.cluster_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.cluster_by)
        rows.write.partitionBy(*partition_cols).parquet(location, compression=codec)
        if self.target_file_bytes:
            _split_large_files(spark, location, self.target_file_bytes, codec)
        return rows.schema

    def _files_needed(self, rows: DataFrame) -> int:
        size = input_bytes(rows)
        if size >= _UNKNOWN_BYTES:
            return get_shuffle_parallelism(rows.sparkSession)
        if size <= min(
            self.target_file_bytes or DEFAULT_FILE_BYTES, DEFAULT_FILE_BYTES
        ):
            return 1
        num_files = math.ceil(size / (self.target_file_bytes or RANGE_BYTES))
        # Each bucket needs its own file anyway, so use at least as many tasks as buckets.
        return max(num_files, self.buckets) if self.bucket_by else num_files

    def folder_columns(self, schema: StructType) -> dict[str, Column]:
        """Map each physical partition column, including the bucket column, to the expression that computes it."""
        types = {field.name.lower(): field.dataType for field in schema}
        partition_exprs = {}
        for name in self.partition_by:
            if isinstance(types.get(name.lower()), (DateType, IntegralType)):
                partition_exprs[name] = F.col(name)
            else:
                partition_exprs[f"{name}_label"] = encode_partition_value(F.col(name))
        if self.bucket_by:
            is_integer = isinstance(types.get(self.bucket_by.lower()), IntegralType)
            key = F.col(self.bucket_by) if is_integer else F.xxhash64(self.bucket_by)
            partition_exprs[BUCKET_COLUMN] = bucket_id(key, self.buckets)
        return partition_exprs


def _split_large_files(
    spark: SparkSession, location: str, target: int, codec: str | None
) -> None:
    """Split newly written files until each is within the size limit or contains a single row."""
    max_bytes = target * _FILE_SIZE_TOLERANCE
    while Folder(spark, location).size() > max_bytes:
        files_df = spark.read.load(
            location, "binaryFile", recursiveFileLookup=True
        ).filter(F.col("length") > max_bytes)
        oversized_files = files_df.select("path", "length").collect()
        split_tasks = [
            partial(_split_file, spark, *file, target, codec)
            for file in oversized_files
        ]
        if not any(run_in_parallel(spark, *split_tasks)):
            return


def _split_file(
    spark: SparkSession, path: str, size: int, target: int, codec: str | None
) -> bool:
    df = spark.read.parquet(path)
    row_count = df.count()
    if row_count < 2:
        return False
    parent, name = path.rsplit("/", 1)
    folder = Folder(spark, parent)
    temp_dir = f"_split-{uuid4().hex}"
    coalesced_df = df.coalesce(math.ceil(size / target))
    writer = coalesced_df.write.option(
        "maxRecordsPerFile", max(row_count * target // size, 1)
    )
    writer.parquet(f"{parent}/{temp_dir}", compression=codec)
    for part_file in folder.entries(temp_dir):
        folder.rename(f"{temp_dir}/{part_file}", part_file)
    folder.remove_own(temp_dir)
    folder.remove_own(name)
    return True
