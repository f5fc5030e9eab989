"""Test the file-based load against folders of real CDC files."""

from dataclasses import replace
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from changeflow.functions.control import SelectionRule
from changeflow.jobs.file_load import FolderLoad, LoadReport, load_folders
from changeflow.sources.bronze import BronzeFolder
from changeflow.storage.control import ControlRecord, ControlTable
from changeflow.storage.files import Folder
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    stop_before_commit,
    write_account_file,
)

SOURCE_FOLDER = "bronze/public/accounts"
LOAD_TIME = datetime(2024, 2, 29, 23, 31, 0, 700000)


@pytest.fixture
def bronze(tmp_path) -> Path:
    return tmp_path / SOURCE_FOLDER


@pytest.fixture
def new_load(spark, bronze, warehouse):
    """Return a factory that creates a fresh load job, as each scheduled run does."""

    def create_load(**key_config: str) -> FolderLoad:
        record = ControlRecord.new(SOURCE_FOLDER, **key_config)
        return FolderLoad(
            BronzeFolder(spark, str(bronze)), warehouse, warehouse.control(), record
        )

    return create_load


def read_balances(load: FolderLoad):
    """Read balances from the output folder as plain Parquet and assert that the table API returns the same rows."""
    parquet_df = load.table.spark.read.parquet(
        load.table.location, mergeSchema=True
    ).select("op", "id", "balance")
    assert_same_rows(load.table.read().select(*parquet_df.columns), parquet_df)
    return parquet_df


def list_output_files(load: FolderLoad) -> set[Path]:
    return {
        file.relative_to(load.table.location)
        for file in Path(load.table.location).rglob("*.parquet")
    }


def test_load_succeeds_with_missing_or_empty_source_folder(bronze, new_load):
    assert new_load().run() == LoadReport(False, 0, 0, "0.parquet")
    bronze.mkdir(parents=True)
    load = new_load()
    assert load.run() == LoadReport(False, 0, 0, "0.parquet")
    assert not load.table.exists()
    assert_same_rows(
        load.control.records(),
        [
            (
                SOURCE_FOLDER,
                "null",
                "null",
                "1900-01-01 00:00:00",
                f"{SOURCE_FOLDER}/0.parquet",
                "silver/accounts",
            )
        ],
    )


def test_applies_latest_change_by_file_name_and_row_position(bronze, new_load):
    full_load_rows = [
        (None, 1, 10.0, 1, 0),
        (None, 2, 20.0, 1, 0),
        (None, 3, 30.0, 1, 0),
        (None, 3, 30.0, 1, 0),
    ]
    write_account_file(
        bronze,
        "LOAD00000001.parquet",
        *full_load_rows,
        (None, None, 0.0, 1, 0),
        written=LOAD_TIME,
    )
    write_account_file(
        bronze,
        "20240302.parquet",
        ("U", 1, 12.0, 1, 9),
        ("d", 1, 13.0, 1, 1),
        (None, 2, 21.0, 1, 1),
    )
    write_account_file(
        bronze,
        "20240301.parquet",
        ("U", 1, 11.0, 1, 59),
        ("I", 4, 40.0, 1, 1),
        ("D", None, 0.0, 1, 1),
    )
    write_account_file(bronze, "copy-20240303.parquet", ("D", 3, None, None, 1))
    load = new_load(primary_key="id")

    assert load.run() == LoadReport(True, 2, 6, "20240302.parquet")
    assert_same_rows(
        read_balances(load),
        [
            ("d", 1, 13.0),
            ("I", 3, 30.0),
            ("I", 3, 30.0),
            ("I", 4, 40.0),
            ("I", None, 0.0),
        ],
    )
    assert new_load().record.last_full_load_date == "2024-02-29 23:31:00"
    assert load.table.superseded_folders() == []

    files = list_output_files(load)
    assert new_load().run() == LoadReport(False, 0, 0, "20240302.parquet")
    assert list_output_files(load) == files


def test_rewrites_only_files_with_changed_keys_and_drops_empty_partitions(
    bronze, new_load
):
    write_account_file(
        bronze,
        "LOAD1.parquet",
        *((None, key, 1.0, key, 0) for key in (1, 2, 3)),
        written=LOAD_TIME,
    )
    initial_load = new_load(primary_key="id", partition_key="customer_id")
    initial_load.run()
    files_before = list_output_files(initial_load)
    write_account_file(
        bronze, "2a.parquet", ("U", 1, 5.0, 9, 1), ("D", 2, None, None, 1), tier="gold"
    )
    load = new_load()
    load.run()

    files_after = list_output_files(load)
    assert {path.parts[0] for path in files_before & files_after} == {"customer_id=3"}
    assert {path.parts[0] for path in files_after - files_before} == {"customer_id=9"}
    assert len(list(Path(load.table.location).iterdir())) == 2
    (superseded_folder,) = load.table.superseded_folders()
    assert all(
        Path(superseded_folder, path).exists() for path in files_before - files_after
    )
    assert_same_rows(
        load.table.read().select("id", "customer_id", "tier"),
        [(1, 9, "gold"), (3, 3, None)],
    )


def test_newer_full_load_overwrites_all_partitions_and_preserves_watermark(
    bronze, new_load
):
    write_account_file(bronze, "LOAD1.parquet", (None, 1, 1.0, 1, 0), written=LOAD_TIME)
    write_account_file(bronze, "2a.parquet", ("I", 2, 2.0, 2, 1))
    new_load(primary_key="id", partition_key="customer_id, account_number").run()
    write_account_file(
        bronze,
        "LOAD1.parquet",
        (None, 3, 3.0, 3, 0),
        written=LOAD_TIME.replace(microsecond=900000),
    )
    assert not new_load().run().reloaded

    write_account_file(
        bronze, "LOAD1.parquet", (None, 3, 3.0, 3, 0), written=datetime(2024, 4, 1)
    )
    load = new_load()
    assert load.run() == LoadReport(True, 0, 0, "2a.parquet")
    assert_same_rows(read_balances(load), [("I", 3, 3.0)])


def test_bounded_runs_append_without_rewriting_files(bronze, new_load):
    write_account_file(bronze, "2a.parquet", ("I", 1, 1.0, 1, 0), ("U", 1, 2.0, 1, 1))
    write_account_file(
        bronze,
        "2b.parquet",
        ("I", 1, 3.0, 1, 2),
        ("D", 1, None, None, 3),
        ("i", 2, 1.0, 1, 4),
    )
    load = new_load()
    assert load.run(through="2a.parquet") == LoadReport(False, 1, 2, "2a.parquet")
    files_before = list_output_files(load)
    assert load.run() == LoadReport(False, 1, 3, "2b.parquet")
    assert files_before < list_output_files(load)
    assert_same_rows(read_balances(load), [("I", 1, 1.0), ("I", 1, 3.0)])


def test_crash_before_commit_does_not_skip_files(bronze, new_load):
    write_account_file(bronze, "2a.parquet", ("I", 1, 1.0, 1, 0))
    load = new_load()
    with stop_before_commit():
        load.run()
    assert new_load().run().rows_read == 1
    assert_same_rows(read_balances(load), [("I", 1, 1.0)])


def test_crash_between_write_and_control_update_does_not_duplicate_rows(
    bronze, new_load
):
    write_account_file(bronze, "2a.parquet", ("I", 1, 1.0, 1, 0))
    load = new_load()
    with patch.object(ControlTable, "put", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        load.run()
    write_account_file(bronze, "2b.parquet", ("I", 2, 2.0, 1, 0))
    assert new_load().run() == LoadReport(False, 1, 1, "2b.parquet")
    assert_same_rows(read_balances(load), [("I", 1, 1.0), ("I", 2, 2.0)])


def test_reprocessing_after_watermark_reset_is_idempotent(bronze, new_load):
    write_account_file(
        bronze,
        "2a.parquet",
        ("I", 1, 1.0, 1, 0),
        ("I", 2, 2.0, 1, 0),
        ("D", 2, None, None, 1),
    )
    load = new_load(primary_key="id")
    load.run()
    load.control.put(
        replace(load.record, last_incremental_file=f"{SOURCE_FOLDER}/0.parquet")
    )
    assert new_load().run().rows_read == 3
    assert_same_rows(read_balances(load), [("I", 1, 1.0)])


def test_discovers_selected_folders_and_rejects_output_path_collisions(
    tmp_path, warehouse
):
    for folder in (
        "public/accounts",
        "public/loans",
        "audit/accounts",
        "public/_unfinished",
    ):
        write_account_file(
            tmp_path / "bronze" / folder, "LOAD1.parquet", (None, 1, 1.0, 1, 0)
        )
    reports = load_folders(str(tmp_path), warehouse, SelectionRule("pub%"))
    assert list(reports) == ["bronze/public/accounts", "bronze/public/loans"]
    assert warehouse.plain_folder("silver/loans").read().count() == 1
    with pytest.raises(ValueError, match="silver/accounts"):
        load_folders(str(tmp_path), warehouse)


def test_widens_column_on_type_change(bronze, new_load):
    write_account_file(
        bronze, "LOAD1.parquet", (None, 1, 1.0, 1, 0), written=LOAD_TIME, rate=1
    )
    write_account_file(
        bronze, "2a.parquet", ("I", 2, 2.0, 1, 1), ("I", 3, 3.0, 1, 1), rate=2
    )
    write_account_file(bronze, "2b.parquet", ("U", 3, 3.0, 1, 2), rate=2.5)
    load = new_load(primary_key="id")
    load.run()
    assert_same_rows(
        load.table.read().select("id", "rate"), [(1, 1.0), (2, 2.0), (3, 2.5)]
    )


def test_processes_backlog_in_batches_and_skips_committed_batches_on_restart(
    spark, bronze, warehouse
):
    for key in range(5):
        write_account_file(bronze, f"2{key}.parquet", ("I", key, 1.0, 1, 0))
    load_args = (
        BronzeFolder(spark, str(bronze)),
        warehouse,
        warehouse.control(),
        ControlRecord.new(SOURCE_FOLDER),
    )
    interrupted_load = FolderLoad(*load_args, files_per_batch=2, label_batches=True)
    with stop_before_commit(3):
        interrupted_load.run()
    assert FolderLoad(
        *load_args, files_per_batch=2, label_batches=True
    ).run() == LoadReport(False, 3, 3, "24.parquet")
    output_table = pq.read_table(interrupted_load.table.location).sort_by("id")
    assert (
        output_table["batch_no"].to_pylist() == [1, 1, 2, 2, 3]
        and output_table["batch_mark"][2].as_py() == "23.parquet"
    )


@pytest.mark.parametrize("moves", range(4))
@pytest.mark.parametrize("name", ["2a.parquet", "LOAD1.parquet"])
def test_crash_during_file_swap_leaves_no_extra_rows(bronze, new_load, name, moves):
    write_account_file(
        bronze,
        "LOAD1.parquet",
        (None, 1, 1.0, 1, 0),
        (None, 2, 2.0, 2, 0),
        written=LOAD_TIME,
    )
    new_load(primary_key="id", partition_key="customer_id").run()
    write_account_file(bronze, name, ("I", 1, 5.0, 1, 1), ("I", 2, 6.0, 3, 1))
    move_counter, original_move = count(), Folder.move

    def move_or_crash(*args):
        if next(move_counter) >= moves:
            raise SimulatedCrash
        original_move(*args)

    with patch.object(Folder, "move", move_or_crash), pytest.raises(SimulatedCrash):
        new_load().run()
    load = new_load()
    assert load.run().rows_read == 0
    assert_same_rows(read_balances(load), [("I", 1, 5.0), ("I", 2, 6.0)])


def test_adopts_externally_partitioned_table_and_preserves_partition_values(
    spark, bronze, warehouse, new_load
):
    existing_df = create_df(
        spark,
        "id long, balance double, account_number string",
        (1, 1.0, "007"),
        (2, 2.0, "008"),
    )
    existing_df.write.partitionBy("account_number").parquet(
        warehouse.path("silver/accounts")
    )
    write_account_file(bronze, "2a.parquet", ("U", 2, 9.0, 1, 1))
    load = new_load(primary_key="id")
    load.run()
    assert_same_rows(read_balances(load), [(None, 1, 1.0), ("U", 2, 9.0)])
    assert_same_rows(
        load.table.read().select("account_number"), [("007",), ("acct-2",)]
    )
