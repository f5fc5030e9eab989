"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import datetime

import pytest

from changeflow.banking import ACTIVITY_LOG, TRANSACTIONS
from changeflow.operators.latest import get_latest_by_commit_order, get_current_rows
from changeflow.operators.merge import merge_if_newer, merge
from changeflow.operators.records import parse_records
from changeflow.plans import discover_plans, stores_output
from changeflow.plans.loads import impacted_files
from changeflow.session import session_settings
from changeflow.sources.lake import Lake
from tests.helpers import assert_same_rows, final_plan, create_df


@pytest.fixture
def lake(spark, sample_lake):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield Lake(spark, sample_lake)


@pytest.mark.parametrize(
    "name", [name for name, plan in discover_plans().items() if not stores_output(plan)]
)
def test_reports_avoid_cartesian_products_nested_loops_and_python_udfs(
    spark, lake, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python",
        final_plan(discover_plans()[name](spark, lake.directory)),
    )


def test_deduplication_applies_partial_group_limit_before_single_shuffle(lake):
    plan = final_plan(get_current_rows(lake.bronze(TRANSACTIONS)))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_merge_scans_changes_once(lake):
    plan = final_plan(
        merge(
            lake.silver_rows(TRANSACTIONS),
            get_latest_by_commit_order(lake.bronze(TRANSACTIONS)),
        )
    )
    assert plan.count("bronze_transactions") == 1


def test_small_batch_merge_avoids_shuffling_full_target(spark):
    target_df = spark.range(100_000).selectExpr(
        "id",
        "id AS value",
        "TIMESTAMP_NTZ '2024-03-02' AS changed_at",
        "0L AS change_seq",
        "false AS is_deleted",
    )
    change_times = {
        1: datetime(2024, 3, 1),
        2: datetime(2024, 3, 3),
        -1: datetime(2024, 3, 1),
    }
    versions_df = create_df(
        spark,
        target_df.schema,
        *((key, -5, time, 1, False) for key, time in change_times.items()),
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        merged_df = merge_if_newer(target_df, versions_df)
        shuffle_branches = re.findall(
            r"Exchange hashpartitioning.*?(?:Range|LocalTableScan)",
            final_plan(merged_df),
            re.S,
        )
        assert all(
            "LeftSemi" in branch
            for branch in shuffle_branches
            if branch.endswith("Range")
        )
        assert_same_rows(
            merged_df.filter("id < 3").select("id", "value"),
            [(-1, -5), (0, 0), (1, 1), (2, -5)],
        )


def test_impacted_files_reads_only_key_and_file_name_columns(spark, lake):
    plan = final_plan(impacted_files(spark, lake.directory))
    assert set(",".join(re.findall("ReadSchema: struct<(.*)>", plan)).split(",")) == {
        "id:bigint",
        "file_name:string",
    }
    assert "StringStartsWith(file_name,2)" in plan


def test_payload_is_parsed_once_despite_downstream_filters(lake):
    plan = final_plan(
        parse_records(lake.records(), ACTIVITY_LOG).filter(
            "id > 5 AND customer_id > 5 AND reject_reason IS NULL"
        )
    )
    assert plan.count("from_json") == plan.count("unbase64") == 1
