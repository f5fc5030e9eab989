"""Test merges ordered by commit time: semantics, progress tracking and crash recovery."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from changeflow.banking import BANK_ACCOUNTS, CUSTOMERS, TRANSACTIONS
from changeflow.jobs.merge import (
    AmbiguousMerge,
    MergePolicy,
    merge_new_files,
    silver_table,
)
from changeflow.jobs.runner import TablesFailed, run_tables
from changeflow.jobs.totals import maintain_totals
from changeflow.operators.latest import get_latest_by_commit_order
from changeflow.operators.merge import drop_tombstones, merge
from changeflow.sources.bronze import BronzeFolder
from changeflow.sources.lake import Lake
from changeflow.storage.iceberg import IcebergTable, build_catalog_settings
from changeflow.streaming.merges import merge_stream
from tests.helpers import (
    assert_same_rows,
    connect_to_lake,
    stop_before_commit,
    write_account_file,
)


@pytest.fixture
def bronze(tmp_path) -> Path:
    (tmp_path / "bronze").mkdir()
    return tmp_path / "bronze"


@pytest.fixture
def folder(spark, bronze) -> BronzeFolder:
    return BronzeFolder(spark, str(bronze), BANK_ACCOUNTS.capture_schema)


@pytest.fixture
def run_merge(folder, warehouse):
    def run(**policy_options):
        merged_df = merge_new_files(
            folder.stream(),
            BANK_ACCOUNTS,
            warehouse,
            policy=MergePolicy(**policy_options),
        )
        return merged_df.select("id", "balance")

    return run


def test_merges_only_unprocessed_files_regardless_of_name_or_timestamp(
    bronze, run_merge, warehouse
):
    assert (
        run_merge().isEmpty() and silver_table(warehouse, BANK_ACCOUNTS).latest is None
    )
    write_account_file(
        bronze,
        "2b.parquet",
        ("I", 1, 1.0, 1, 5),
        ("U", 1, 0.5, 1, 4),
        undeclared="ignored",
    )
    assert_same_rows(run_merge(), [(1, 1.0)])
    assert_same_rows(run_merge(), [(1, 1.0)])
    assert silver_table(warehouse, BANK_ACCOUNTS).latest.number == 1

    write_account_file(
        bronze, "2a.parquet", ("U", 1, 0.1, 1, 1), written=datetime(2001, 1, 1)
    )
    assert_same_rows(run_merge(), [(1, 0.1)])


def test_latest_change_with_unknown_operation_suppresses_older_changes(
    bronze, run_merge
):
    write_account_file(
        bronze,
        "2a.parquet",
        ("I", 1, 1.0, 1, 1),
        ("TRUNCATE", 1, 2.0, 1, 2),
        ("I", 2, 2.0, 1, 1),
    )
    assert_same_rows(run_merge(), [(2, 2.0)])


def test_commit_time_ties_raise_or_resolve_by_arrival_order(bronze, run_merge, capsys):
    write_account_file(bronze, "2a.parquet", ("I", 1, 1.0, 1, 1), ("U", 1, 2.0, 1, 1))
    with pytest.raises(Exception, match=AmbiguousMerge.__name__):
        run_merge(ties="error")
    assert_same_rows(run_merge(preview=True), [(1, 2.0)])
    assert "acct-1" in capsys.readouterr().out


def test_account_moves_to_new_bucket_when_customer_id_changes(
    bronze, run_merge, warehouse, as_if_large
):
    write_account_file(
        bronze, "2a.parquet", ("I", 1, 1.0, 1, 1), ("I", 2, 2.0, None, 1)
    )
    run_merge()
    write_account_file(bronze, "2b.parquet", ("U", 1, 1.0, 34, 2))
    run_merge()
    table = silver_table(warehouse, BANK_ACCOUNTS)
    assert_same_rows(
        table.read(folder_columns=True).select("id", "bucket_no"), [(1, 3), (2, None)]
    )
    assert len(set(table.version(1).folders) & set(table.latest.folders)) == 1


def test_batch_replayed_after_commit_is_not_merged_twice(
    bronze, run_merge, warehouse, monkeypatch
):
    write_account_file(bronze, "2a.parquet", ("D", 1, None, None, 1))
    with stop_before_commit():
        run_merge(unknown_deletes="insert")
    table_cls = type(silver_table(warehouse, BANK_ACCOUNTS))
    original_commit = table_cls.commit
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patcher.setattr(
            table_cls, "commit", lambda *args: (original_commit(*args), 1 / 0)
        )
        run_merge(unknown_deletes="insert")
    # Merging the delete again would remove the row inserted by the first merge.
    assert_same_rows(run_merge(unknown_deletes="insert"), [(1, None)])


def test_stream_merges_in_micro_batches_and_late_changes_do_not_restore_deleted_rows(
    bronze, folder, warehouse
):
    changes_per_file = [
        [("U", 1, 2.0, 1, 20), ("D", 2, None, None, 20)],
        [("TRUNCATE", 1, 9.0, 1, 30)],
        [("I", 1, 1.0, 1, 10), ("I", 2, 1.0, 1, 10), ("I", 3, 3.0, 1, 10)],
    ]
    for i, changes in enumerate(changes_per_file):
        write_account_file(
            bronze, f"2{i}.parquet", *changes, written=datetime(2024, 3, 1 + i)
        )
    table = warehouse.table("accounts")
    merge_stream(folder.stream(files_per_batch=1), table, warehouse.checkpoint("first"))
    assert table.latest.number == 2
    assert_same_rows(
        drop_tombstones(table.read(version=1)).select("id", "balance"), [(1, 2.0)]
    )
    assert_same_rows(
        drop_tombstones(table.read()).select("id", "balance"), [(1, 2.0), (3, 3.0)]
    )

    merge_stream(
        folder.stream(files_per_batch=2), table, warehouse.checkpoint("replay")
    )
    assert_same_rows(table.read(), table.read(version=2))


def test_totals_are_unchanged_by_batch_replay(spark, odd_lake, warehouse):
    changes_df = Lake(spark, odd_lake).bronze(TRANSACTIONS)
    totals_table = warehouse.table("account_totals")
    expected = maintain_totals(changes_df, warehouse).collect()
    num_batches = totals_table.latest.number
    maintain_totals(
        changes_df.withColumn(
            "dms_timestamp", F.expr("dms_timestamp + INTERVAL 100 DAYS")
        ),
        warehouse,
    )
    assert totals_table.latest.number == 2 * num_batches > 2
    for version in range(num_batches + 1, 2 * num_batches + 1):
        assert_same_rows(totals_table.read(version), expected)


@pytest.mark.parametrize("unknown_deletes", ["ignore", "insert"])
def test_sql_merge_matches_dataframe_merge(spark, odd_lake, unknown_deletes):
    lake = Lake(spark, odd_lake)
    target_df = lake.silver_rows(CUSTOMERS)
    latest_changes_df = get_latest_by_commit_order(lake.bronze(CUSTOMERS))
    statement = IcebergTable("customers", CUSTOMERS).merge_statement(
        "winners", unknown_deletes
    )
    with connect_to_lake(odd_lake) as conn:
        conn.from_arrow(target_df.toArrow()).create("customers")
        conn.from_arrow(latest_changes_df.toArrow()).create("winners")
        conn.execute(statement.replace("`", '"'))
        expected = conn.table("customers").fetchall()
    assert_same_rows(
        merge(target_df, latest_changes_df, unknown_deletes=unknown_deletes), expected
    )


def test_spark_parses_iceberg_statements(spark):
    table = IcebergTable("lake.silver.accounts", BANK_ACCOUNTS)
    parser = spark._jsparkSession.sessionState().sqlParser()
    assert (
        "bucket(16, customer_id)"
        in parser.parsePlan(table.create_statement()).toString()
    )
    assert (
        parser.parsePlan(table.merge_statement("winners", "ignore")).nodeName()
        == "MergeIntoTable"
    )
    assert (
        build_catalog_settings("lake", "/tables")["spark.sql.catalog.lake.warehouse"]
        == "/tables"
    )


def test_failed_table_is_retried_once_without_blocking_other_tables(spark):
    attempts = []

    def create_job(name: str, num_failures: int):
        def run() -> str:
            attempts.append(name)
            if attempts.count(name) <= num_failures:
                raise OSError(f"{name} is down")
            return "done"

        return run

    with pytest.raises(TablesFailed, match="broken is down") as exc_info:
        run_tables(
            spark,
            {
                "broken": create_job("broken", 9),
                "flaky": create_job("flaky", 1),
                "sound": create_job("sound", 0),
            },
        )
    assert exc_info.value.results == {"flaky": "done", "sound": "done"}
    assert sorted(attempts) == ["broken", "broken", "flaky", "flaky", "sound"]
