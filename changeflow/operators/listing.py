"""Data lake checks and planning based on the file listing, without reading the data files.

A listing has one row per file: `folder`, `file_name`, `size_bytes`, `last_modified`, `footer_rows` and
`footer_columns`. It may be heavily skewed towards one folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.changes import in_change_file, in_load_file
from changeflow.functions.control import last_full_load_time, last_file_watermark
from changeflow.functions.text import lower_case
from changeflow.functions.times import floor_time, microseconds_between
from changeflow.operators.joins import lookup_join
from changeflow.operators.latest import first_per_key
from changeflow.operators.ordered import (
    SkewAwareWindow,
    position,
    previous,
    sum_preceding,
)
from changeflow.session import union_all

_HOUR_SECONDS = 3600


def full_load_time() -> Column:
    """Aggregate a folder's files to the modification time of its first full-load file, truncated to seconds."""
    return F.min_by(
        floor_time("last_modified", 1), F.when(in_load_file(), F.col("file_name"))
    )


def check_full_load_freshness(files: DataFrame, control: DataFrame) -> DataFrame:
    """Check whether each folder's full load is newer than the one in its control record."""
    full_loads = files.groupBy("folder").agg(
        F.count_if(in_load_file()).alias("load_files"),
        full_load_time().alias("load_time"),
    )
    return (
        full_loads.join(control, "folder", "left")
        .select(*full_loads.columns, last_full_load_time().alias("recorded_time"))
        .withColumn("reload_due", F.expr("(load_time > recorded_time) IS TRUE"))
    )


def find_pending_change_files(
    files: DataFrame, control: DataFrame, files_per_batch: int
) -> DataFrame:
    """Split the change files past each folder's watermark into batches, and add the watermark after each batch."""
    pending = (
        files.filter(in_change_file())
        .join(control, "folder", "left")
        .filter(F.col("file_name") > last_file_watermark())
        .select("folder", "file_name", "size_bytes")
    )
    return (
        SkewAwareWindow(files, ["folder"], ["file_name"])
        .scan(pending, file_no=sum_preceding(F.lit(1)))
        .withColumn("file_no", position("file_no"))
        .withColumn("batch_no", F.expr(f"(file_no - 1) DIV {files_per_batch:d} + 1"))
        .withColumn(
            "batch_mark",
            F.max("file_name").over(Window.partitionBy("folder", "batch_no")),
        )
    )


def footer_entries() -> Column:
    """Return the entries of `footer_columns` that have both a name and a type."""
    return F.expr(
        "filter(footer_columns, entry -> entry.column_name IS NOT NULL AND entry.column_type IS NOT NULL)"
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the columns that each change file `added`, `dropped` or `retyped` relative to the previous one."""
    schemas = files.filter(
        in_change_file() & F.col("footer_columns").isNotNull()
    ).select("folder", "file_name", F.sort_array(footer_entries()).alias("entries"))
    with_previous = SkewAwareWindow(schemas, ["folder"], ["file_name"]).scan(
        schemas, earlier=previous(F.struct("file_name", "entries"))
    )

    def get_column_type(entries: str) -> Column:
        return F.expr(
            f"array_min(filter({entries}, entry -> entry.column_name = column_name).column_type)"
        )

    return (
        with_previous.filter("entries <> earlier.entries")
        .withColumn(
            "column_name",
            F.expr(
                "explode(array_union(entries.column_name, earlier.entries.column_name))"
            ),
        )
        .withColumns(
            {
                "old_type": get_column_type("earlier.entries"),
                "new_type": get_column_type("entries"),
            }
        )
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            "folder",
            "file_name",
            "column_name",
            "earlier.file_name AS previous_file",
            "CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS drift",
            "old_type",
            "new_type",
        )
    )


def capture_gaps(files: DataFrame) -> DataFrame:
    """Find gaps between a folder's change file arrivals that exceed both one hour and twice the folder's mean gap.

    Such a gap can't fall within one clock hour, so the window only needs each hour's first and last arrival.
    """
    arrivals = files.filter(in_change_file()).select(
        "folder", floor_time("last_modified", 1).alias("arrival")
    )
    hourly_arrivals = arrivals.groupBy(
        "folder", floor_time("arrival", _HOUR_SECONDS).alias("hour")
    ).agg(
        F.min("arrival").alias("gap_end"),
        F.max("arrival").alias("last"),
        F.count_distinct("arrival").alias("arrivals"),
    )
    folder_window = Window.partitionBy("folder")
    gaps = hourly_arrivals.withColumns(
        {
            "gap_start": F.lag("last").over(folder_window.orderBy("hour")),
            "folder_start": F.min("gap_end").over(folder_window),
            "folder_end": F.max("last").over(folder_window),
            "folder_gaps": F.sum("arrivals").over(folder_window) - 1,
        }
    ).withColumns(
        {
            "gap_us": microseconds_between("gap_start", "gap_end"),
            "folder_us": microseconds_between("folder_start", "folder_end"),
        }
    )
    return (
        gaps.withColumn("gap_seconds", F.expr("gap_us DIV 1000000"))
        .filter(F.col("gap_seconds") > _HOUR_SECONDS)
        .filter("gap_seconds > (2 * folder_us DIV 1000000) DIV nullif(folder_gaps, 0)")
        .select("folder", "gap_start", "gap_end", "gap_seconds")
    )


def plan_compaction_groups(files: DataFrame, target_bytes: int) -> DataFrame:
    """Bin-pack each folder's files into groups of at most `target_bytes`, all but one of them more than half full.

    The packing needs no sequential pass. Files are ranked by descending size. Those above half the target get
    their own group, and those above a quarter are paired. The rest are bucketed by their cumulative start offset,
    with a bucket width of three quarters of the target; none of them exceeds a quarter, so each such group is
    between half and completely full. An unpaired medium file starts the first bucket.
    """
    half = target_bytes // 2
    quarter = target_bytes // 4
    bucket_bytes = target_bytes - quarter
    file_sizes = files.select(
        "folder", "file_name", "size_bytes", F.expr("-size_bytes AS falling_size")
    )
    is_medium = f"size_bytes > {quarter} AND size_bytes <= {half}"
    size_stats = file_sizes.groupBy("folder").agg(
        F.expr(f"count_if(size_bytes > {half}) AS singles"),
        F.expr(f"count_if({is_medium}) DIV 2 AS pairs"),
        F.expr(
            f"""sum(IF(size_bytes > {quarter}, size_bytes, 0))
                - IF(count_if({is_medium}) % 2 = 1, min(size_bytes) FILTER (WHERE {is_medium}), 0) AS placed_bytes"""
        ),
    )
    ranked = SkewAwareWindow(
        file_sizes, ["folder"], ["falling_size", "file_name"]
    ).scan(
        file_sizes,
        files_before=sum_preceding(F.lit(1)),
        bytes_before=sum_preceding(F.col("size_bytes")),
    )
    group_no = F.expr(
        f"""1 + CASE WHEN files_before < singles THEN files_before
                     WHEN files_before < singles + 2 * pairs THEN singles + (files_before - singles) DIV 2
                     ELSE singles + pairs + (bytes_before - placed_bytes) DIV {bucket_bytes} END"""
    )
    group_window = Window.partitionBy("folder", "group_no")
    return (
        lookup_join(
            ranked.fillna(0, ["files_before", "bytes_before"]),
            size_stats,
            ["folder"],
            like=file_sizes,
        )
        .withColumn("group_no", group_no)
        .select(
            "folder",
            "file_name",
            "size_bytes",
            (F.col("size_bytes") > target_bytes).alias("oversized"),
            "group_no",
            F.sum("size_bytes").over(group_window).alias("group_bytes"),
            (F.count("*").over(group_window) > 1).alias("needs_rewrite"),
        )
    )


def audit_manifest(files: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare the listed row count of each Parquet file with the rows read from it. `tables` is keyed by folder."""
    read_counts = (
        union_all(
            df.select(F.lit(folder).alias("folder"), "file_name")
            for folder, df in tables.items()
        )
        .groupBy("folder", "file_name")
        .agg(F.count("*").alias("rows_read"))
    )
    listed_files = files.filter(F.col("folder").isin(*tables)).withColumn(
        "listed", F.lit(True)
    )
    return (
        read_counts.join(listed_files, ["folder", "file_name"], "full")
        .filter("rows_read IS NOT NULL OR endswith(file_name, '.parquet')")
        .fillna(0, "rows_read")
        .selectExpr(
            "folder",
            "file_name",
            "rows_read",
            "footer_rows",
            """CASE WHEN listed IS NULL THEN 'unlisted' WHEN footer_rows IS NULL THEN 'unreadable'
                    WHEN footer_rows = rows_read THEN 'ok' WHEN rows_read = 0 THEN 'not_read'
                    ELSE 'count_differs' END AS finding""",
        )
    )


def compare_catalog(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each column in the footers or the catalog as `added`, `deprecated`, `changed` or `unchanged`.

    Names are case-insensitive. A column's type comes from the latest file that contains it.
    """
    column_keys = ["folder", "column_name"]
    lower_name = lower_case(F.col("column_name")).alias("column_name")
    footer_types = (
        files.select("folder", "last_modified", "file_name", F.inline(footer_entries()))
        .groupBy("folder", lower_name, "column_type")
        .agg(F.max(F.struct("last_modified", "file_name")).alias("newest_file"))
    )
    latest_types = first_per_key(
        footer_types, column_keys, [F.desc("newest_file"), "column_type"]
    ).withColumnRenamed("column_type", "found_type")
    catalog_types = catalog.groupBy("folder", lower_name).agg(
        F.min("column_type").alias("old_type")
    )
    return latest_types.join(catalog_types, column_keys, "full").selectExpr(
        *column_keys,
        "coalesce(found_type, old_type) AS column_type",
        "old_type",
        """CASE WHEN old_type IS NULL THEN 'added' WHEN found_type IS NULL THEN 'deprecated'
                WHEN found_type <> old_type THEN 'changed' ELSE 'unchanged' END AS column_state""",
    )
