"""Check plans that have more than one valid result against exact values or invariants."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from changeflow.banking import MERGED_TABLES
from changeflow.models import closure, segments
from changeflow.operators.key_index import build_key_index, locate_keys
from changeflow.plans import listings, models, statistics
from changeflow.storage.layout import TARGET_FILE_BYTES
from changeflow.storage.warehouse import Warehouse
from tests.helpers import assert_same_rows, create_df, connect_to_lake
from tests.odd_lake import (
    DAYS,
    EdgeCaseLakeGenerator,
    add_to_lake,
    simulate_late_arriving_files,
)

TABLES = ("customers", "bank_accounts", "transactions", "activity_log")


def query(lake: str, sql: str) -> list[tuple]:
    with connect_to_lake(lake) as conn:
        return conn.sql(sql).fetchall()


def collect_values_by_batch(lake: str, expr: str) -> dict[tuple, list]:
    """Return the sorted non-null values of a SQL expression over the CDC files, keyed by table and arrival date."""
    return {
        (table, day): sorted(values)
        for table in TABLES
        for day, values in query(
            lake,
            f"""SELECT CAST(dms_timestamp AS DATE), list({expr}) FROM bronze_{table}
                WHERE file_name LIKE '2%' AND {expr} IS NOT NULL GROUP BY 1""",
        )
    }


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def assert_key_estimates(estimates_df, lake: str) -> None:
    ids = collect_values_by_batch(lake, "id")
    rows = estimates_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(ids)
    for table, day, change_count, keys_changed, cumulative_keys in rows:
        seen_ids = {
            key
            for (name, batch_date), keys in ids.items()
            if name == table and batch_date <= day
            for key in keys
        }
        assert change_count == len(ids[table, day])
        assert (keys_changed, cumulative_keys) == (
            approx_count(len(set(ids[table, day]))),
            approx_count(len(seen_ids)),
        )


def test_changed_key_estimates_are_within_five_percent(spark, any_lake):
    assert_key_estimates(statistics.approx_changed_keys(spark, any_lake), any_lake)


def test_stored_sketches_update_incrementally_without_earlier_rows(spark, tmp_path):
    change_logs = {
        name: rows
        for name, rows in EdgeCaseLakeGenerator(seed=5).tables().items()
        if name.startswith("bronze")
    }
    is_early = pc.field("dms_timestamp") < DAYS[1] + timedelta(hours=6)
    output_path = str(tmp_path / "out")
    for name, predicate in {"early": is_early, "late": ~is_early}.items():
        lake = add_to_lake(
            tmp_path / name,
            {table: rows.filter(predicate) for table, rows in change_logs.items()},
        )
        estimates_df = statistics.approx_changed_keys(spark, lake, output_path)
    full_lake = add_to_lake(tmp_path / "whole", change_logs)
    assert_key_estimates(estimates_df, full_lake)
    assert_key_estimates(
        statistics.approx_changed_keys(spark, full_lake, output_path), full_lake
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, any_lake):
    lags = collect_values_by_batch(
        any_lake, "epoch_us(dms_timestamp) - epoch_us(cdc_timestamp)"
    )
    rows = statistics.approx_capture_lag(spark, any_lake).collect()
    assert sorted(row[:2] for row in rows) == sorted(lags)
    for table, day, count, *estimates in rows:
        assert count == len(lags[table, day]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank for rank, lag in enumerate(lags[table, day], 1) if lag == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_column_profile_is_exact_except_for_distinct_counts(spark, any_lake):
    profile = {
        row[:2]: tuple(row[2:])
        for row in statistics.approx_column_profile(spark, any_lake).collect()
    }
    for source in MERGED_TABLES:
        for column, data_type, *_ in query(
            any_lake, f"DESCRIBE SELECT * EXCLUDE (file_name) FROM silver_{source.name}"
        ):
            max_length_expr = (
                f"max(length({column}))" if data_type == "VARCHAR" else "NULL"
            )
            agg_exprs = f"count(*), count(*) - count({column}), {max_length_expr}, count(DISTINCT {column})"
            ((*exact_stats, distinct_count),) = query(
                any_lake, f"SELECT {agg_exprs} FROM silver_{source.name}"
            )
            assert profile.pop((source.name, column)) == (
                *exact_stats,
                approx_count(distinct_count) if distinct_count else 0,
            )
    assert not profile


@pytest.mark.parametrize(
    ("key", "file", "bytes_per_key"),
    [
        ("id - 500", "id DIV 6250", 0.2),
        ("id", "pmod(hash(id), 16)", 1.3),
        ("id * 99991", "pmod(hash(id), 16)", 1.3),
    ],
)
def test_key_index_has_one_compact_entry_per_file(
    spark, warehouse, key, file, bytes_per_key
):
    df = spark.range(100_000).selectExpr(
        f"{key} AS id", f"CAST({file} AS STRING) AS file_name"
    )
    index = warehouse.table("index").overwrite(build_key_index(df))
    lookup_df = df.filter("id % 9001 = 0")
    assert (
        index.read().count() == 16
        and sum(index.latest.folders.values()) < 100_000 * bytes_per_key
    )
    assert_same_rows(locate_keys(index.read(), lookup_df), lookup_df)


def test_key_index_supports_full_int64_range(spark):
    df = create_df(
        spark,
        "id long, file_name string",
        (-(2**63), "a"),
        (2**63 - 1, "a"),
        (0, "b"),
        (None, "c"),
    )
    assert_same_rows(locate_keys(build_key_index(df), df), df.dropna())


def test_sketches_include_late_arriving_files(spark, tmp_path):
    for lake in simulate_late_arriving_files(tmp_path, seed=6):
        recomputed_df = statistics.approx_changed_keys(spark, lake)
        assert_same_rows(
            statistics.approx_changed_keys(spark, lake, str(tmp_path / "out")),
            recomputed_df,
        )


def test_fit_segments_warns_when_not_converged(spark):
    points_df = create_df(
        spark, "log_count double, log_amount double", (0.0, 0.0), (1.0, 1.0)
    )
    with pytest.warns(RuntimeWarning, match="haven't settled"):
        segments.fit_segments(points_df, 2, max_steps=0)


@pytest.mark.parametrize("target", [TARGET_FILE_BYTES, 300_000_001])
def test_compaction_groups_fit_target_with_at_most_one_underfilled_per_folder(
    spark, any_lake, target
):
    plan = listings.compaction_plan(spark, any_lake, target).collect()
    files_sql = """SELECT folder, file_name, size_bytes FROM lake_files
               WHERE folder LIKE 'silver/%' AND file_name LIKE '%.parquet' AND size_bytes > 0"""
    assert_same_rows([row[:3] for row in plan], query(any_lake, files_sql))
    groups = defaultdict(list)
    underfilled_folders = []
    for row in plan:
        groups[row.folder, row.group_no].append(row)
    for (folder, _), group_files in groups.items():
        total_bytes = sum(row.size_bytes for row in group_files)
        assert total_bytes <= target or len(group_files) == 1
        for row in group_files:
            assert row.oversized == (row.size_bytes > target)
            assert (row.group_bytes, row.needs_rewrite) == (
                total_bytes,
                len(group_files) > 1,
            )
        underfilled_folders += [folder] if 2 * total_bytes <= target else []
    assert len(underfilled_folders) == len(set(underfilled_folders))


def spread(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def assign_nearest_centroid(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unique_labels = np.unique(labels)
    centroids = np.array([points[labels == label].mean(0) for label in unique_labels])
    return unique_labels[((points[:, None] - centroids) ** 2).sum(2).argmin(1)]


def test_segments_converge_with_inertia_close_to_best_random_restart(
    spark, any_lake, tmp_path
):
    rows = sorted(models.account_segments(spark, any_lake, str(tmp_path)).collect())
    expected = query(
        any_lake,
        """SELECT account_number, ln(count(*)), avg(ln(1 + abs(amount))) FROM (
               FROM bronze_transactions
               WHERE id IS NOT NULL AND cdc_timestamp IS NOT NULL AND cdc_operation IN ('INSERT', 'UPDATE', 'DELETE')
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY cdc_timestamp DESC, seq DESC) = 1
           ) WHERE cdc_operation <> 'DELETE' AND account_number IS NOT NULL AND isfinite(amount) GROUP BY 1""",
    )
    assert [row[:3] for row in rows] == [pytest.approx(row) for row in sorted(expected)]
    assert Warehouse(spark, str(tmp_path)).table(
        "models/account_segments"
    ).read().count() == (4 if rows else 0)
    if rows:
        points = np.array([row[1:3] for row in rows])
        labels = np.array([row.segment_no for row in rows])
        assert set(labels) == {0, 1, 2, 3}
        assert (assign_nearest_centroid(points, labels) == labels).mean() >= 0.98
        rng, inertias = np.random.default_rng(1), []
        for _ in range(60):
            trial_labels = (
                ((points[:, None] - rng.choice(points, 4, replace=False)) ** 2)
                .sum(2)
                .argmin(1)
            )
            for _ in range(40):
                trial_labels = assign_nearest_centroid(points, trial_labels)
            inertias.append(spread(points, trial_labels))
        assert spread(points, labels) <= 1.05 * min(inertias)


@pytest.mark.parametrize(
    "points",
    [
        [(0.1, 0.7)] * 3,
        [(0.1, 0.7)] * 3 + [(2.0, 0.3)],
        [(0.0, 1.0), (0.0, 1.0001), (0.0, 1.0002), (0.0, 1.0002), (9.0, 700.0)],
        [(0.0, 1.0 + step * 1e-6) for step in (0, 1, 2, 100, 101, 200, 201)]
        + [(9.0, 700.0)],
    ],
)
def test_few_or_near_duplicate_points_yield_as_many_segments_as_possible(spark, points):
    points_df = create_df(spark, "log_count double, log_amount double", *points)
    assignments = set(
        segments.assign_segments(points_df, segments.fit_segments(points_df)).collect()
    )
    assert len(assignments) == len(set(points))
    assert {row.segment_no for row in assignments} == set(
        range(min(4, len(set(points))))
    )


def test_closure_probabilities_match_reference_logistic_regression(spark, any_lake):
    rows = sorted(models.account_closure_model(spark, any_lake).collect())
    expected = query(
        any_lake,
        """SELECT id, ln(1 + if(isfinite(balance) AND balance > 0, balance, 0)),
                  ln(1 + (SELECT count(DISTINCT t.id) FROM bronze_transactions AS t
                          WHERE t.file_name LIKE 'LOAD%' AND t.account_number = a.account_number)),
                  EXISTS (FROM bronze_bank_accounts AS d WHERE d.id = a.id AND d.cdc_operation = 'DELETE')
           FROM bronze_bank_accounts AS a WHERE id IS NOT NULL AND file_name LIKE 'LOAD%'
           QUALIFY seq = max(seq) OVER (PARTITION BY id) ORDER BY id""",
    )
    assert [row[:4] for row in rows] == [pytest.approx(row) for row in expected]
    if rows:
        features = np.array([(1, *row[1:3]) for row in rows])
        labels = np.array([row.was_closed for row in rows])
        weights = np.zeros(3)
        l2_penalty = np.diag([0, 0.001, 0.001])
        for _ in range(50):
            probs = 1 / (1 + np.exp(-features @ weights))
            gradient = features.T @ (probs - labels) / len(rows) + l2_penalty @ weights
            weights -= np.linalg.solve(
                (features.T * probs * (1 - probs)) @ features / len(rows) + l2_penalty,
                gradient,
            )
        assert [row.probability for row in rows] == pytest.approx(probs, abs=1e-4)


@pytest.mark.parametrize("closed", [False, True])
def test_closure_model_predicts_single_class_data_exactly(spark, closed):
    schema = "log_balance double, log_txns double, was_closed boolean"
    training_df = create_df(spark, schema, (1.0, 0.0, closed), (5.0, 2.0, closed))
    scored_df = closure.score_closure(
        training_df, closure.fit_closure_model(training_df)
    )
    assert [row.probability for row in scored_df.collect()] == [float(closed)] * 2
