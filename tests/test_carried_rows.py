"""Small batches join and shuffle only the rows near their keys, even when those keys are widely scattered."""

from datetime import date

import pytest

from changeflow.banking import TRANSACTIONS
from changeflow.operators.joins import split_by_keys
from changeflow.plans import merges, read_plain_sql, reports
from changeflow.storage.layout import Layout
from tests.helpers import assert_matches_sql, assert_same_rows, final_plan, create_df
from tests.test_tombstones import replay


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    # Synthetic transactions: 2,000 on one day (including one delete), then ten scattered changes four days later.
    lake_dir = tmp_path_factory.mktemp("scattered")
    changes_df = (
        spark.range(2010, numPartitions=1)
        .selectExpr("id AS seq", "IF(id < 2000, 1, 5) AS day")
        .selectExpr(
            "seq",
            "concat('2024030', day) AS file_name",
            "IF(day = 1, seq, seq % 10 * 230) AS id",
            "concat('acct-', seq) AS account_number",
            "TIMESTAMP_NTZ '2024-02-10' AS txn_date",
            "'deposit' AS txn_type",
            "CAST(seq AS DOUBLE) AS amount",
            "'salary' AS description",
            "make_timestamp_ntz(2024, 3, day, 8, 0, 0) AS cdc_timestamp",
            "IF(seq IN (7, 2003), 'DELETE', 'UPDATE') AS cdc_operation",
            "make_timestamp_ntz(2024, 3, day, 9, 0, 0) AS dms_timestamp",
        )
    )
    changes_df.write.parquet(f"{lake_dir}/bronze_transactions.parquet")
    silver_df = changes_df.filter("seq < 3").drop(
        "seq", "cdc_timestamp", "cdc_operation", "dms_timestamp"
    )
    silver_df.write.parquet(f"{lake_dir}/silver_transactions.parquet")
    return str(lake_dir)


@pytest.fixture
def large_shuffled_writes(as_if_large, monkeypatch) -> list[str]:
    """Record the location of every table write of more than 50 rows that involves a shuffle."""
    locations, original_write = [], Layout.write

    def spy_write(layout, rows, location, sliced=False, *args, **kwargs):
        is_shuffled = (
            not args or args[0] or "Exchange hashpartitioning(id" in final_plan(rows)
        )
        if "/_data/" in location and is_shuffled and rows.count() > 50:
            locations.append(location)
        return original_write(layout, rows, location, sliced, *args, **kwargs)

    monkeypatch.setattr(Layout, "write", spy_write)
    return locations


def test_split_by_keys_preserves_all_rows_without_shuffling_them(spark):
    ids = [None, None, -(2**63), -1, 1, 2, 63, 63, 64, 2**63 - 1]
    lookup_ids = [None, -(2**63), -1, 63, 2**63 - 1, 500]
    candidate_df, unmatched_df = split_by_keys(
        create_df(spark, "id long", *zip(ids)),
        create_df(spark, "id long", *zip(lookup_ids)),
    )
    assert_same_rows(candidate_df, [(key,) for key in ids if key in lookup_ids])
    assert_same_rows(unmatched_df, zip([1, 2, 64]))
    assert final_plan(unmatched_df).count("Exchange hashpartitioning") == 1


def test_split_by_keys_handles_composite_keys_and_mismatched_key_types(spark):
    keys = [(None, "a"), (date(2024, 3, 1), None), (date(2024, 3, 1), "b")]
    df = create_df(spark, "day date, name string", *keys)
    candidate_df, unmatched_df = split_by_keys(
        df, create_df(spark, df.schema, *keys[:2])
    )
    assert_same_rows(candidate_df, keys[:2])
    assert_same_rows(unmatched_df, keys[2:])
    candidate_df, unmatched_df = split_by_keys(
        create_df(spark, "id string", ("07",)), create_df(spark, "id long", (7,))
    )
    assert (candidate_df.count(), unmatched_df.count()) == (1, 0)


def test_type_widening_applies_to_unchanged_rows(spark, warehouse, as_if_large):
    table = warehouse.table("t", Layout(cluster_by=("id",))).overwrite(
        create_df(spark, "id long, n int", (1, 1), (2, 2))
    )
    table.replace(
        table.narrowed(table.select(), spark.range(2, 3)),
        create_df(spark, "id long, n double", (2, 0.5)),
    )
    assert_same_rows(table.read(), [(1, 1.0), (2, 0.5)])


def test_tombstone_expiry_does_not_shuffle_target_table(
    spark, lake, large_shuffled_writes
):
    assert_same_rows(merges.tombstone_expiry(spark, lake), replay(lake))
    assert len(large_shuffled_writes) == 1


def test_guarded_merge_does_not_shuffle_target_table(
    spark, lake, large_shuffled_writes
):
    assert_matches_sql(
        merges.merge_guard_late(spark, lake), read_plain_sql("merge_guard_late"), lake
    )
    assert len(large_shuffled_writes) == 1


def test_incremental_totals_do_not_reshuffle_totals_or_state(
    spark, lake, large_shuffled_writes
):
    assert_matches_sql(
        reports.incremental_account_totals(spark, lake),
        read_plain_sql("incremental_account_totals"),
        lake,
    )
    assert len(large_shuffled_writes) == 2


def test_daily_merge_does_not_shuffle_target_table(
    spark, lake, warehouse, large_shuffled_writes
):
    report_df = merges.daily_merge_run(spark, lake, warehouse.location, [TRANSACTIONS])
    assert_same_rows(
        report_df.drop("table_name", "batch_date"),
        [(2000, 1997, 3, 0, 0, 2000), (10, 1, 8, 1, 0, 2000)],
    )
    amounts = {key: key for key in range(2000)} | {i * 230: 2000 + i for i in range(10)}
    silver_df = (
        warehouse.table(TRANSACTIONS.silver_folder).read().select("id", "amount")
    )
    assert_same_rows(
        silver_df, [(key, amount) for key, amount in amounts.items() if key != 690]
    )
    assert len(large_shuffled_writes) == 1
