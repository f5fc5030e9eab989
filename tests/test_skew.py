"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from changeflow.operators.identity import connected_components
from changeflow.operators.joins import (
    join_on,
    lookup_join,
    prefilter_by_keys,
    outer_lookup_join,
)
from changeflow.operators.ordered import (
    SkewAwareWindow,
    as_of_join,
    following,
    max_preceding,
    previous,
    sum_preceding,
    sum_over_key,
)
from changeflow.operators.skew import HOT_KEY_ROWS_SETTING, MAX_TASKS, find_hot_keys
from changeflow.session import session_settings
from tests.helpers import assert_same_rows, create_df


@pytest.fixture(params=["whole", "split"])
def either_way(request):
    if request.param == "split":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark):
    """Yield 60,000 rows, a third with key 0 and a third with a null key. AQE is off to prevent partition coalescing."""
    settings = {
        HOT_KEY_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
        yield spark.range(60_000, numPartitions=24).withColumn("key", key)


def max_task_share(df, computed_col: str) -> float:
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(computed_col))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_detects_hot_keys_including_null(skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_same_rows(hot_keys.keys.select("key"), [(0,), (None,)])
    assert 30 <= hot_keys.pieces <= 50
    assert find_hot_keys(skewed, ["id"]) is None


def test_key_smaller_than_average_partition_is_not_hot(skewed):
    assert find_hot_keys(skewed.selectExpr("id % 45 AS key"), ["key"]) is None


def test_lookup_join_distributes_hot_keys_across_tasks(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert max_task_share(join_on(skewed, lookup_df, ["key"]), "count") > 0.33
    assert max_task_share(lookup_join(skewed, lookup_df, ["key"]), "count") < 0.15


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10000"])
def test_outer_lookup_join_matches_plain_join_and_distributes_hot_keys(
    spark, skewed, broadcast_bytes
):
    lookup_df = create_df(
        spark, "key long, value int", (0, 1), (1, 2), (2, 3), (None, 4)
    )
    plain_join_df = skewed.join(lookup_df, "key", "full")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        joined_df = outer_lookup_join(skewed, lookup_df, ["key"])
        assert (
            max_task_share(joined_df, "value")
            < 0.15
            < 0.33
            < max_task_share(plain_join_df, "value")
        )
        assert_same_rows(joined_df.select(*plain_join_df.columns), plain_join_df)


def test_window_distributes_hot_keys_across_tasks(skewed):
    windowed_df = SkewAwareWindow(skewed, ["key"], ["id"]).scan(
        skewed, before=sum_preceding(F.lit(1))
    )
    assert max_task_share(windowed_df, "before") < 0.15


def test_hot_key_splitting_scales_to_max_tasks(spark):
    df = spark.range(400_000).withColumn("key", F.lit(0))
    with session_settings(
        spark,
        {HOT_KEY_ROWS_SETTING: "10", "spark.sql.shuffle.partitions": str(MAX_TASKS)},
    ):
        assert find_hot_keys(df, ["key"]).pieces == 40_000
        window = SkewAwareWindow(df, ["key"], ["id"])
    windowed_df = window.scan(df, before=sum_preceding(F.lit(1)))
    assert windowed_df.agg(
        F.count("*"), F.count_if(F.zeroifnull("before") == F.col("id"))
    ).first() == (400_000, 400_000)


def test_as_of_join_distributes_rows_with_same_key_and_timestamp(skewed):
    versions_df = skewed.selectExpr("key", "id AS since", "id AS value").filter(
        "since < 100"
    )
    left_df = skewed.withColumn("asked", F.lit(50).cast("long"))
    joined_df = as_of_join(
        left_df,
        versions_df,
        ["key"],
        row_time="asked",
        version_order=["since"],
        columns=["value"],
    )
    assert max_task_share(joined_df, "value") < 0.15


def test_prefilter_applies_only_to_small_batches(spark):
    target_df = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert prefilter_by_keys(target_df, spark.range(10)).count() == 10
        assert prefilter_by_keys(target_df, spark.range(10_000)) is target_df


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how, match_nulls):
    rng = random.Random(0)
    keys = (
        [(1, "a")] * 6
        + [(2, "a")] * 4
        + [(None, "a")] * 4
        + [(3, None), (4, "b"), (5, "b")]
    )
    left_df = create_df(
        spark, "a int, b string", *(rng.choice(keys) for _ in range(300))
    )
    lookup_rows = [(1, "a", 1), (1, "a", 2), (None, "a", 3), (4, "b", 4), (9, "z", 5)]
    lookup_df = create_df(spark, "a int, b string, value int", *lookup_rows)
    assert find_hot_keys(left_df, ["a", "b"])
    join_args = (left_df, lookup_df, ["a", "b"], how, match_nulls)
    assert_same_rows(lookup_join(*join_args), join_on(*join_args))


def test_window_aggregates_match_python_reference(spark, either_way):
    rng = random.Random(1)
    keys = ["hot"] * 9 + [None] * 5 + list("abcdefgh")
    values = [None] * 20 + [-5, 0, 3, 8]
    rows = [
        (rng.choice(keys), rng.choice([None, 1, 2]), seq, rng.choice(values))
        for seq in range(300)
    ]
    df = create_df(spark, "key string, time int, seq int, value int", *rows)
    value = F.col("value")
    windowed_df = SkewAwareWindow(df, ["key"], ["time", "seq"]).scan(
        df,
        a=sum_preceding(value),
        b=max_preceding(value),
        c=previous(value),
        d=following(value),
        e=sum_over_key(F.lit(1)),
    )

    expected = []
    for key in set(keys):
        sorted_rows = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: (row[1] or 0, row[2]),
        )
        for i, row in enumerate(sorted_rows):
            before, after = (
                [r[3] for r in frame if r[3] is not None]
                for frame in (sorted_rows[:i], sorted_rows[i + 1 :])
            )
            preceding_aggs = (
                (sum(before), max(before), before[-1]) if before else (None, None, None)
            )
            expected.append(
                (*row, *preceding_aggs, after[0] if after else None, len(sorted_rows))
            )
    assert_same_rows(windowed_df, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, either_way, forward):
    rng = random.Random(2)
    keys = [1] * 6 + [None, None, 2, 3]
    times = [None, *range(8)]
    rows = [
        (row_id, rng.choice([*keys, 4]), rng.choice(times)) for row_id in range(250)
    ]
    start_times = times[:1] + times[3:-2]
    versions = [
        (rng.choice(keys), rng.choice(start_times), seq, rng.choice([None, seq]))
        for seq in range(30)
    ]
    joined_df = as_of_join(
        create_df(spark, "number int, key int, asked int", *rows),
        create_df(spark, "key int, since int, seq int, value int", *versions),
        ["key"],
        row_time="asked",
        version_order=["since", "seq"],
        columns=["seq", "value"],
        forward=forward,
    )

    def find_match(key, as_of):
        key_versions = [
            version
            for version in versions
            if None not in (key, as_of, version[1]) and version[0] == key
        ]
        candidates = sorted(
            version
            for version in key_versions
            if (version[1] >= as_of if forward else version[1] <= as_of)
        )
        return candidates[0 if forward else -1][2:] if candidates else (None, None)

    assert_same_rows(
        joined_df,
        [(row_id, key, as_of, *find_match(key, as_of)) for row_id, key, as_of in rows],
    )


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(3).sample(range(1000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = create_df(
        spark,
        "high long, low long",
        *((max(edge), min(edge)) for edge in edges if edge[0] != edge[1]),
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)
