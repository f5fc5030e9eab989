"""Test that large writes are parallelized across multiple tasks."""

from pathlib import Path

import pytest

from changeflow.plans import read_plain_sql
from changeflow.plans.streams import stream_transfer_matching
from changeflow.storage.bucketed import BucketedTable
from changeflow.storage.layout import Layout
from tests.helpers import assert_matches_sql, assert_same_rows


def count_write_tasks(folder: Path | str) -> int:
    return len(
        {file.name.split("-")[1] for file in Path(folder).rglob("part-*.parquet")}
    )


def test_catalog_table_above_target_file_size_uses_one_task_per_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("changeflow.storage.bucketed.TARGET_FILE_BYTES", 40_000)
    df = spark.range(10_000)
    table = BucketedTable(spark, "default.two_target_sizes")
    table.declare(df.schema, "id", str(tmp_path))
    table.replace(df, "first")
    assert count_write_tasks(tmp_path) == 16
    assert_same_rows(spark.table(table.name), df)
    assert_same_rows(spark.table(table.name).filter("id = 34"), [(34,)])


@pytest.mark.parametrize("megabytes", [400, 900])
def test_large_bucketed_table_uses_one_task_per_bucket(
    spark, warehouse, monkeypatch, megabytes
):
    monkeypatch.setattr(
        "changeflow.storage.layout.input_bytes", lambda _: megabytes << 20
    )
    table = warehouse.table("t", Layout.bucketed("id", ("id",))).overwrite(
        spark.range(10_000)
    )
    assert count_write_tasks(table.location) == 16
    assert_same_rows(table.read(), spark.range(10_000))


@pytest.mark.parametrize("megabytes", [256, 768])
def test_clustered_table_range_partition_count_scales_with_input_size(
    spark, warehouse, monkeypatch, megabytes
):
    monkeypatch.setattr(
        "changeflow.storage.layout.input_bytes", lambda _: megabytes << 20
    )
    table = warehouse.table("t", Layout(cluster_by=("id",))).overwrite(
        spark.range(10_000)
    )
    assert count_write_tasks(table.location) == megabytes // 32
    assert_same_rows(table.read(), spark.range(10_000))


def test_large_withdrawal_batch_is_written_by_multiple_tasks(
    spark, sample_lake, warehouse, monkeypatch
):
    monkeypatch.setattr("changeflow.storage.layout.input_bytes", lambda _: 256 << 20)
    matches_df = stream_transfer_matching(spark, sample_lake, warehouse.location)
    assert count_write_tasks(warehouse.table("transfer_matches_state").location) == 8
    assert_matches_sql(
        matches_df, read_plain_sql("stream_transfer_matching"), sample_lake
    )
