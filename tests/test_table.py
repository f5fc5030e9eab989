import re
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from changeflow.session import run_in_parallel, session_settings
from changeflow.storage.journal import ConcurrentWriteError, Journal
from changeflow.storage.layout import Layout
from changeflow.storage.scratch import ScratchSpace, get_checkpoint_root
from changeflow.storage.table import Table
from tests.helpers import assert_same_rows, final_plan, create_df

ROW_SCHEMA = "id long, kind string"


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.location, "_data").rglob("*.parquet"))


def test_write_is_not_visible_until_committed(spark, warehouse):
    table = warehouse.table("t").overwrite(create_df(spark, ROW_SCHEMA, (1, "old")))
    pending_write = table.prepare_overwrite(create_df(spark, ROW_SCHEMA, (2, "new")))
    reader = warehouse.table("t")
    pre_commit_df = reader.read()
    assert_same_rows(pre_commit_df, [(1, "old")])
    assert reader.progress == {}

    table.commit(pending_write, {"mark": 7})
    assert_same_rows(reader.read(), [(2, "new")])
    assert reader.progress == {"mark": 7}
    assert_same_rows(pre_commit_df, [(1, "old")])
    assert_same_rows(reader.read(version=1), [(1, "old")])


def test_conflicting_commit_fails_and_leaves_table_unchanged(spark, warehouse):
    first_writer = warehouse.table("t")
    second_writer = warehouse.table("t")
    pending_write = second_writer.prepare_append(
        create_df(spark, ROW_SCHEMA, (2, "slow"))
    )
    first_writer.append(create_df(spark, ROW_SCHEMA, (1, "fast")))
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit(pending_write)
    assert_same_rows(second_writer.read(), [(1, "fast")])


def test_missing_table_raises_unless_initial_rows_are_provided(spark, warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("t").read()
    table = warehouse.table("t", initial=create_df(spark, ROW_SCHEMA, (1, "a")))
    table.append(create_df(spark, ROW_SCHEMA, (2, "b")))
    table.append(create_df(spark, ROW_SCHEMA, (3, "c")))
    assert_same_rows(warehouse.table("t").read(), [(1, "a"), (2, "b"), (3, "c")])


def test_new_journal_reader_finds_latest_entry(spark, tmp_path):
    for number in range(1, 20):
        Journal(spark, str(tmp_path)).add({"number": number})
        assert Journal(spark, str(tmp_path)).last() == {"number": number}


def test_partition_values_round_trip_through_distinct_directories(
    spark, tmp_path, as_if_large
):
    partition_values = [
        None,
        "",
        " ",
        "null",
        "a",
        "A",
        "a ",
        "a/b=c%20",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    partition_values += ["007", "7", "é" * 300, "\0"]
    rows = list(enumerate(partition_values))
    table = Table(
        spark, str(tmp_path / "with space%20"), Layout(partition_by=("kind",))
    )
    assert_same_rows(table.overwrite(create_df(spark, ROW_SCHEMA, *rows)).read(), rows)
    assert len({file.parent.name.lower() for file in list_data_files(table)}) == len(
        partition_values
    )
    assert table.part_to_rewrite(
        create_df(spark, ROW_SCHEMA, *rows).select("id")
    ).folders == set(table.latest.folders)


def test_date_filter_prunes_partitions(spark, warehouse):
    df = create_df(
        spark,
        "day date, id long",
        (date(2024, 3, 1), 1),
        (date(2024, 3, 2), 2),
        (None, 3),
    )
    stored_df = warehouse.store("t", df, Layout(partition_by=("day",)))
    assert_same_rows(stored_df, df)
    assert "PartitionFilters: [isnotnull(day" in final_plan(
        stored_df.filter("day = DATE '2024-03-02'")
    )


def test_new_columns_evolve_schema_without_rewrite(spark, warehouse):
    table = warehouse.table("t").overwrite(create_df(spark, ROW_SCHEMA, (1, "a")))
    table.append(create_df(spark, "extra int, id long", (9, 2)))
    assert_same_rows(table.read(), [(1, "a", None), (2, None, 9)])
    assert set(table.version(1).folders) < set(table.latest.folders)


def test_type_or_layout_change_rewrites_existing_files(spark, warehouse):
    warehouse.table("t").overwrite(create_df(spark, "id int", (1,))).append(
        create_df(spark, "id long", (2**40,))
    )
    bucketed_table = warehouse.table("t", Layout.bucketed("id"))
    bucketed_table.append(create_df(spark, "id long", (34,)))
    assert_same_rows(bucketed_table.read(), [(1,), (34,), (2**40,)])
    assert all("/bucket_no=" in name for name in bucketed_table.latest.folders)


def test_oversized_bucket_is_split_across_files_and_tasks(spark, warehouse):
    df = spark.range(200_000, numPartitions=16).select(
        F.lit(1).alias("owner"), F.xxhash64("id").alias("noise")
    )
    table = warehouse.table(
        "t", Layout(bucket_by="owner", target_file_bytes=400_000)
    ).overwrite(df)
    assert len({file.name.split("-")[1] for file in list_data_files(table)}) >= 4
    assert max(file.stat().st_size for file in list_data_files(table)) <= 500_000


@pytest.mark.parametrize("partitions", ["2", "200"])
def test_concurrent_writers_respect_target_file_sizes_when_size_is_underestimated(
    spark, warehouse, partitions
):
    df = spark.range(30_000).selectExpr("id", "sha2(CAST(id AS STRING), 512) AS noise")
    tables = {
        target_bytes: warehouse.table(
            str(target_bytes), Layout((), "id", 2, ("id",), target_bytes)
        )
        for target_bytes in (200_000, 900_000)
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        run_in_parallel(
            spark, *(partial(table.overwrite, df) for table in tables.values())
        )
    for target_bytes, table in tables.items():
        assert (
            target_bytes / 2
            < max(file.stat().st_size for file in list_data_files(table))
            <= 1.25 * target_bytes
        )
        assert_same_rows(table.read(), df)


def test_compaction_rewrites_only_partitions_with_enough_small_files(spark, warehouse):
    table = warehouse.table("t", Layout(partition_by=("kind",)))
    rows = [(1, "a"), (2, "a"), (3, "a"), (4, "b")]
    for row in rows:
        table.append(create_df(spark, ROW_SCHEMA, row), {"last": row[0]})
    original_dirs = set(table.latest.folders)
    table.compact(at_least=3)
    assert (
        len(table.latest.folders) == 2
        and len(original_dirs & set(table.latest.folders)) == 1
    )
    assert_same_rows(table.read(), rows)
    assert table.progress == {"last": 4}


def test_superseded_files_are_retained_but_hidden_from_direct_parquet_reads(
    spark, warehouse
):
    table = warehouse.table("t").overwrite(create_df(spark, ROW_SCHEMA, (1, "a")))
    original_dirs = {str(file.parent) for file in list_data_files(table)}
    table.overwrite(create_df(spark, ROW_SCHEMA, (2, "b"))).overwrite(
        create_df(spark, ROW_SCHEMA, (3, "c"))
    )
    assert (
        set(table.superseded_folders()) == original_dirs
        and len(list_data_files(table)) == 3
    )
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.location)


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        (file_uri,) = scratch.stage(create_df(spark, ROW_SCHEMA, (1, "a"))).inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists() and Path(get_checkpoint_root(spark)).exists()


@pytest.fixture
def large_table(spark, warehouse, as_if_large) -> Table:
    """Create a table of shuffled sequential IDs, with a small target file size so it is treated as large."""
    shuffled_df = spark.range(200_000, numPartitions=4).orderBy(F.xxhash64("id"))
    dated_df = shuffled_df.withColumn(
        "day", F.expr("date_add(DATE '2024-01-01', CAST(id / 1000 AS INT))")
    )
    return warehouse.table(
        "t", Layout(cluster_by=("id",), target_file_bytes=40_000)
    ).overwrite(dated_df)


def test_rewrite_for_recent_keys_skips_most_files_in_large_table(spark, large_table):
    assert len(large_table.latest.folders) >= 20
    assert len(large_table.part_to_rewrite(spark.range(199_000, 201_000)).folders) == 1
    assert not large_table.part_to_rewrite(spark.range(200_000, 201_000)).folders
    assert not large_table.part_to_rewrite(spark.range(0)).folders
    assert not large_table.part_to_rewrite(
        spark.range(10), among=F.col("day") > date(2024, 1, 1)
    ).folders


def test_key_lookup_pushes_down_range_and_date_filters(spark, large_table):
    by_id_df = large_table.read_around(create_df(spark, "id long", (7,), (199_999,)))
    assert_same_rows(by_id_df.select("id"), zip([7, 199_999]))
    assert "GreaterThanOrEqual(id,7)" in final_plan(by_id_df)
    by_day_df = large_table.read_around(
        create_df(spark, "day date", (date(2024, 1, 1),), (date(2024, 7, 1),))
    )
    assert by_day_df.count() == 2000
    assert "In(day" in final_plan(by_day_df)


def test_key_lookup_prunes_buckets_and_string_ranges(spark, warehouse, as_if_large):
    df = spark.range(500).selectExpr("id", "md5(CAST(id AS STRING)) AS name")
    table = warehouse.table("t", Layout.bucketed("id", ("id",))).overwrite(df)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(table.read_around(spark.range(34, 35)))
    assert re.search(r"PartitionFilters: \[\(\(bucket_no#\d+ = 3\)", plan)
    assert_same_rows(
        table.read_around(df.filter("id = 7").select("name")), df.filter("id = 7")
    )
