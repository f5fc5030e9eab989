"""Tests for the limits on executor memory overhead: one Python worker per task and small Arrow batches."""

import re
from itertools import pairwise

import pyarrow as pa

from changeflow.llm.documents import BATCH_BYTES
from changeflow.llm.quality import train_kneser_ney
from changeflow.llm.steps import StepStore
from tests.helpers import create_df


def test_training_uses_at_most_one_python_worker_per_task(spark, monkeypatch):
    adjacent_operators = set()
    original_stage = StepStore.stage

    def stage_spy(steps, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        adjacent_operators.update(
            pairwise(re.findall(r"\b(?:MapInArrow|Exchange|FileScan)\b", plan))
        )
        return original_stage(steps, df)

    monkeypatch.setattr(StepStore, "stage", stage_spy)
    with StepStore(spark) as steps:
        train_kneser_ney(create_df(spark, "text string", ("a b c",)), 2, steps)
    assert ("MapInArrow", "Exchange") in adjacent_operators
    assert ("MapInArrow", "MapInArrow") not in adjacent_operators


def test_step_limits_size_of_arrow_batches_sent_to_python(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(5000, numPartitions=1).selectExpr(
        "repeat('x', 3000) || id AS text"
    )
    with StepStore(spark) as steps:
        row_counts, byte_sizes = zip(
            *steps.stage(
                texts_df.mapInArrow(measure_batches, "rows long, bytes long")
            ).collect(),
            strict=True
        )
    assert sum(row_counts) == 5000 and max(byte_sizes) <= BATCH_BYTES
