"""Tests that job results do not depend on how input is split across runs or where a run is interrupted."""

import pyarrow.compute as pc
import pytest

from changeflow.banking import CUSTOMERS
from changeflow.plans import (
    discover_plans,
    has_plain_sql,
    read_plain_sql,
    stores_output,
)
from changeflow.plans.loads import control_driven_loads
from changeflow.storage.table import Table
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    run_cases_in_parallel,
    stop_before_commit,
)
from tests.odd_lake import (
    DAYS,
    EdgeCaseLakeGenerator,
    add_to_lake,
    simulate_late_arriving_files,
)

PLANS = discover_plans()

# Number of tables each stream commits per micro-batch.
STREAMS = {
    "activity_stream_delivery": 0,
    "stream_activity_to_silver": 2,
    "stream_activity_hourly": 2,
    "stream_activity_sessions": 2,
    "stream_transfer_matching": 2,
    "stream_activity_owner_check": 1,
    "stream_account_owner_view": 4,
}
FULL_REFRESH_JOBS = ("customer_history", "merge_sparse_updates", "merge_soft_deletes")
# These plans report on the current run, so their output differs on a rerun.
RUN_REPORTS = (
    "control_driven_loads",
    "register_source_folders",
    "silver_catalog_crawl",
)


@pytest.mark.parametrize(
    "name", ["daily_merge_run", "merge_guard_late", "incremental_account_totals"]
)
def test_daily_job_resumes_from_first_uncommitted_batch(spark, tmp_path, name):
    tables = EdgeCaseLakeGenerator(seed=3, size=240).tables()
    output_dir = str(tmp_path / "out")
    in_first_run = pc.field("dms_timestamp") < DAYS[2]
    change_logs = {
        table: rows for table, rows in tables.items() if table.startswith("bronze")
    }
    lake_dir = add_to_lake(
        tmp_path,
        tables
        | {table: rows.filter(in_first_run) for table, rows in change_logs.items()},
    )
    with stop_before_commit(2):
        PLANS[name](spark, lake_dir, output_dir)
    add_to_lake(
        tmp_path,
        {table: rows.filter(~in_first_run) for table, rows in change_logs.items()},
        part=1,
    )
    assert_matches_sql(
        PLANS[name](spark, lake_dir, output_dir), read_plain_sql(name), lake_dir
    )


@pytest.mark.parametrize(
    "name", [*FULL_REFRESH_JOBS, "merge_guard_late", "incremental_account_totals"]
)
def test_late_arriving_files_are_processed(spark, tmp_path, as_if_large, name):
    for lake_dir in simulate_late_arriving_files(tmp_path, seed=6):
        assert_matches_sql(
            PLANS[name](spark, lake_dir, str(tmp_path / "out")),
            read_plain_sql(name),
            lake_dir,
        )


def test_daily_run_reads_each_row_once_with_late_arriving_files(spark, tmp_path):
    counts_sql = "SELECT CAST(dms_timestamp AS DATE) AS batch_date, count(*) AS rows_read FROM bronze_customers GROUP BY 1"
    for lake_dir in simulate_late_arriving_files(tmp_path, seed=6):
        report_df = PLANS["daily_merge_run"](
            spark, lake_dir, str(tmp_path / "out"), [CUSTOMERS]
        )
        assert_matches_sql(
            report_df.select("batch_date", "rows_read"), counts_sql, lake_dir
        )


@pytest.mark.parametrize("commit", [4, 5])
def test_totals_resume_after_crash_without_rereading_committed_batches(
    spark, tmp_path, commit
):
    name = "incremental_account_totals"
    change_log = EdgeCaseLakeGenerator(seed=3, size=240).tables()["bronze_transactions"]
    full_lake_dir = add_to_lake(tmp_path / "whole", {"bronze_transactions": change_log})
    partial_lake_dir = add_to_lake(
        tmp_path / "rest",
        {
            "bronze_transactions": change_log.filter(
                pc.field("dms_timestamp") >= DAYS[2]
            )
        },
    )
    with stop_before_commit(commit):
        PLANS[name](spark, full_lake_dir, str(tmp_path / "out"))
    assert_matches_sql(
        PLANS[name](spark, partial_lake_dir, str(tmp_path / "out")),
        read_plain_sql(name),
        full_lake_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "reload_then_upsert",
        "file_upsert_partitioned",
        "insert_only_load",
        "upsert_composite_key",
        "validated_merge",
    ],
)
def test_change_files_split_across_two_runs_produce_same_table(spark, tmp_path, name):
    tables = EdgeCaseLakeGenerator(seed=4, size=240).tables()
    output_dir = str(tmp_path / "out")
    in_second_run = (pc.field("file_name") > "20240304-05") & (
        pc.field("file_name") < "3"
    )
    change_logs = {
        table: rows for table, rows in tables.items() if table.startswith("bronze")
    }
    lake_dir = add_to_lake(
        tmp_path,
        tables
        | {table: rows.filter(~in_second_run) for table, rows in change_logs.items()},
    )
    PLANS[name](spark, lake_dir, output_dir)
    add_to_lake(
        tmp_path,
        {table: rows.filter(in_second_run) for table, rows in change_logs.items()},
        part=1,
    )
    assert_matches_sql(
        PLANS[name](spark, lake_dir, output_dir), read_plain_sql(name), lake_dir
    )


@pytest.fixture(scope="module")
def second_runs(request, spark, odd_lake, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("second_runs")

    def assert_idempotent(name: str) -> None:
        PLANS[name](spark, odd_lake, str(output_dir / name))
        assert_matches_sql(
            PLANS[name](spark, odd_lake, str(output_dir / name)),
            read_plain_sql(name),
            odd_lake,
        )

    return run_cases_in_parallel(request, assert_idempotent)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, plan in PLANS.items()
        if stores_output(plan) and has_plain_sql(name) and name not in RUN_REPORTS
    ],
)
def test_rerun_without_new_input_is_idempotent(second_runs, name):
    second_runs[name].result()


def test_control_driven_rerun_reads_no_rows(spark, sample_lake, tmp_path):
    first_run_rows = control_driven_loads(spark, sample_lake, str(tmp_path)).collect()
    second_run_df = control_driven_loads(spark, sample_lake, str(tmp_path))
    assert_same_rows(
        second_run_df,
        [
            (row.table_name, False, 0, 0, row.new_mark, row.rows_after)
            for row in first_run_rows
        ],
    )
    assert any(
        (tmp_path / "silver/transactions/txn_type_label=deposit").glob("*.parquet")
    )
