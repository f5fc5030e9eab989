from datetime import datetime
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.banking import BANK_ACCOUNTS, MERGED_TABLES
from changeflow.functions.control import SelectionRule
from changeflow.jobs.runner import TablesFailed
from changeflow.jobs.snapshot import capture_snapshot
from changeflow.plans.loads import snapshot_any_table, snapshot_capture
from changeflow.sources.bronze import BronzeFolder
from changeflow.sources.database import Database, build_range_options
from changeflow.sources.files import list_lake, read_mixed_schemas
from changeflow.sources.lake import Lake
from changeflow.storage.files import Folder
from changeflow.storage.layout import Layout
from changeflow.storage.table import Table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    write_account_file,
)


@pytest.mark.parametrize("schema", [None, BANK_ACCOUNTS.capture_schema])
def test_files_pruned_by_filter_are_never_opened(spark, tmp_path, schema):
    write_account_file(tmp_path, "2b.parquet", ("I", 1, 1.0, 1, 0), ("U", 1, 2.0, 1, 0))
    (tmp_path / "2a.parquet").write_text("made-up bytes that aren't Parquet")
    df = BronzeFolder(spark, str(tmp_path), schema).read(
        F.col("file_name") > "2a.parquet"
    )
    assert_same_rows(
        df.select("file_name", "seq.row_index", "op"),
        [("2b.parquet", 0, "I"), ("2b.parquet", 1, "U")],
    )


def test_mixed_schema_files_are_conformed_to_target_schema(spark, tmp_path):
    source_dir = tmp_path / "mixed files"
    schema = StructType.fromDDL("id long, owner long, note string")
    source_dir.mkdir()
    assert read_mixed_schemas(spark, str(source_dir), schema).isEmpty()
    pq.write_table(
        pa.table({"id": pa.array([1, 2], pa.int32()), "owner": ["7", None]}),
        source_dir / "a.parquet",
    )
    pq.write_table(
        pa.table({"extra": [0.5], "NOTE": [""], "owner": [2**62], "id": [3]}),
        source_dir / "b c.parquet",
    )
    df = read_mixed_schemas(spark, str(source_dir), schema)
    assert df.schema == schema
    assert_same_rows(df, [(1, 7, None), (2, None, None), (3, 2**62, "")])

    (source_dir / "broken.parquet").write_text("made-up bytes that aren't Parquet")
    with pytest.raises(ValueError, match="broken.parquet"):
        read_mixed_schemas(spark, str(source_dir), schema)


def test_list_lake_returns_file_and_footer_metadata_by_table_directory(
    spark, tmp_path, as_if_large
):
    bronze_dir = tmp_path / "bronze/public/accounts"
    modified_at = datetime(2024, 3, 10, 2, 30)
    write_account_file(
        bronze_dir, "2a.parquet", ("I", 1, 1.0, 1, 0), written=modified_at
    )
    (bronze_dir / "2b.parquet").write_bytes(b"")
    Table(spark, str(tmp_path / "silver/accounts"), Layout.bucketed("id")).overwrite(
        create_df(spark, "id long", (34,))
    )

    valid_file, corrupt_file, silver_file = sorted(
        list_lake(spark, str(tmp_path)).collect()
    )
    assert valid_file[:5] == (
        "bronze/public/accounts",
        "2a.parquet",
        (bronze_dir / "2a.parquet").stat().st_size,
        modified_at,
        1,
    )
    assert valid_file.footer_columns[:2] == [("Op", "string"), ("id", "bigint")]
    assert (corrupt_file.footer_rows, corrupt_file.footer_columns) == (None, None)
    assert (
        silver_file.folder == "silver/accounts"
        and "/bucket_no=3/" in silver_file.file_name
    )


def test_snapshot_exports_all_rows_unchanged_to_full_load_files(
    spark, any_lake, tmp_path
):
    report_df = snapshot_capture(spark, any_lake, str(tmp_path))
    for source in MERGED_TABLES:
        source_df = Lake(spark, any_lake).silver_rows(source)
        exported_df = spark.read.parquet(
            f"{tmp_path}/{source.bronze_folder}/LOAD*.parquet"
        )
        assert exported_df.columns == [
            *source_df.columns,
            "cdc_timestamp",
            "cdc_operation",
            "dms_timestamp",
        ]
        assert_same_rows(exported_df.select(*source_df.columns), source_df)
        table_report_df = report_df.filter(F.col("folder") == source.bronze_folder)
        assert table_report_df.select("cdc_timestamp").distinct().count() <= 1
        is_valid = "file_name LIKE 'LOAD%.parquet' AND cdc_operation = 'INSERT' AND dms_timestamp >= cdc_timestamp"
        assert_same_rows(
            table_report_df.filter(is_valid).select("id"), source_df.select("id")
        )


def test_incomplete_export_is_not_visible_as_full_load(spark, odd_lake, tmp_path):
    rule = SelectionRule("pub_ic", "cust%")
    original_rename = Folder.rename

    def crash_on_table_dir_rename(folder, name, new_name):
        if new_name.endswith("customers"):
            raise SimulatedCrash
        original_rename(folder, name, new_name)

    with patch.object(Folder, "rename", crash_on_table_dir_rename), pytest.raises(
        TablesFailed
    ):
        snapshot_capture(spark, odd_lake, str(tmp_path), rule)
    assert list_lake(spark, str(tmp_path)).isEmpty()
    report_rows = snapshot_capture(spark, odd_lake, str(tmp_path), rule).collect()
    assert {row.folder for row in report_rows} == {"bronze/public/customers"}


def test_snapshot_replaces_only_load_files_and_is_idempotent_by_name(spark, tmp_path):
    bronze_dir = tmp_path / "bronze/public/t"
    tables_df = create_df(
        spark, "schema_name string, table_name string", ("public", "t")
    )
    write_account_file(bronze_dir, "2a.parquet", ("I", 99, 1.0, 1, 0))
    bronze = BronzeFolder(spark, str(bronze_dir), BANK_ACCOUNTS.capture_schema)

    def export_and_read_ids(num_rows: int, name: str | None) -> list[int]:
        capture_snapshot(
            tables_df,
            lambda *_: spark.range(num_rows, numPartitions=num_rows),
            str(tmp_path),
            name=name,
        )
        return sorted(row.id for row in bronze.read().collect())

    assert (
        export_and_read_ids(3, "first")
        == export_and_read_ids(1, "first")
        == [0, 1, 2, 99]
    )
    with patch.object(Folder, "move", side_effect=SimulatedCrash), pytest.raises(
        TablesFailed
    ):
        export_and_read_ids(2, None)
    assert bronze.load_time() is None and bronze.read().count() == 1
    with pytest.raises(RuntimeError, match="unfinished"):
        bronze.stream()
    assert export_and_read_ids(2, None) == [0, 1, 99]


def test_snapshot_exports_all_columns_regardless_of_primary_key(
    spark, sample_lake, tmp_path
):
    report_df = snapshot_any_table(spark, sample_lake, str(tmp_path))
    valid_df = report_df.filter(
        "cdc_operation = 'INSERT' AND dms_timestamp >= cdc_timestamp"
    )
    summary = (
        valid_df.groupBy("table_name")
        .agg(F.count("*"), F.count_distinct("cdc_timestamp"))
        .collect()
    )
    assert len(summary) == 4
    for table_name, num_rows, num_timestamps in summary:
        source = pq.read_table(f"{sample_lake}/{table_name}.parquet")
        exported = pq.read_table(
            list(map(str, (tmp_path / "bronze/public" / table_name).glob("LOAD*")))
        )
        assert (num_rows, num_timestamps) == (source.num_rows, 1)
        assert sorted(
            map(str, exported.select(source.column_names).to_pylist())
        ) == sorted(map(str, source.to_pylist()))


def test_jdbc_read_is_range_partitioned_with_string_key_and_unpartitioned_without_key(
    spark,
):
    source = pa.table(
        {
            "code": [
                None,
                "",
                "it's",
                "back\\slash",
                *["hot"] * 20,
                *(f"k{i}" for i in range(40)),
            ]
        }
    )
    connection = duckdb.connect().register("t", source)
    partitions = []

    def fake_read(predicates=(), query=None, dbtable=None):
        queries = [
            query or f"FROM {dbtable} WHERE {predicate}"
            for predicate in predicates or ["true"]
        ]
        partitions[:] = [connection.sql(sql).to_arrow_table() for sql in queries]
        return spark.createDataFrame(pa.concat_tables(partitions))

    for keys, min_partitions in (({"t": ["code", "other"]}, 5), ({}, 1)):
        with patch.object(Database, "_read", side_effect=fake_read):
            result_df = Database(spark, "jdbc:made-up", connections=8, keys=keys).read(
                "main", "t"
            )
        assert_same_rows(result_df, zip(source["code"].to_pylist()))
        assert len(partitions) >= min_partitions


def test_jdbc_read_uses_min_and_max_key_as_partition_bounds(spark):
    with patch.object(
        Database, "_read", return_value=create_df(spark, "id long, high long", (5, 900))
    ) as mock_read:
        Database(spark, "jdbc:made-up", connections=8).read("public", 'odd"name')
    assert mock_read.call_args.kwargs == {
        "dbtable": '"public"."odd""name"',
        **build_range_options('"id"', 5, 900, 8),
    }
    assert [
        build_range_options("id", 5, upper_bound, 8)["numPartitions"]
        for upper_bound in (5, 7, 900)
    ] == ["1", "2", "8"]
    assert build_range_options("id", None, None, 8) == {}
