"""Plans that fit a model, persist it, and score data with the persisted model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.banking import BANK_ACCOUNTS, CAPTURED_TABLES, TRANSACTIONS
from changeflow.models import closure, segments, volume
from changeflow.sources.lake import Lake
from changeflow.storage.scratch import stage
from changeflow.storage.warehouse import Warehouse


def change_volume_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a change volume baseline per table and hour of day, and flag hours with a spike or unexpected inactivity."""
    hourly_volume = stage(
        volume.compute_hourly_volume(Lake(spark, data_dir).change_log(CAPTURED_TABLES))
    )
    baseline = Warehouse(spark, out_dir).store(
        "models/change_volume", volume.fit_baseline(hourly_volume)
    )
    return volume.score_volume(hourly_volume, baseline)


def account_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster accounts into four segments by transaction frequency and amount."""
    features = stage(
        segments.build_account_features(Lake(spark, data_dir).bronze(TRANSACTIONS))
    )
    centroids = Warehouse(spark, out_dir).store(
        "models/account_segments", segments.fit_segments(features)
    )
    return segments.assign_segments(features, centroids)


def account_closure_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a model on the accounts in the full load, and predict each account's closure probability."""
    lake = Lake(spark, data_dir)
    examples = stage(
        closure.build_closure_examples(
            lake.bronze(BANK_ACCOUNTS), lake.bronze(TRANSACTIONS)
        )
    )
    model = Warehouse(spark, out_dir).store(
        "models/account_closure", closure.fit_closure_model(examples)
    )
    return closure.score_closure(examples, model)
