import math

import numpy as np
import pytest

from changeflow.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.helpers import assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>, segment string"


def make_vectors_df(spark, rows):
    return create_df(spark, VECTOR_SCHEMA, *((*row, "clash") for row in rows))


def test_recall_against_brute_force_with_exact_scores(spark):
    points = np.random.default_rng(0).standard_normal((6000, 12))
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors, leaf_size=16, cell_values=30_000)
    queries = vectors.filter("vec_id % 50 = 0")
    distances = {
        query_id: np.linalg.norm(points - points[query_id], axis=1)
        for query_id in range(0, 6000, 50)
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, dists in distances.items()
        for vec_id in np.argsort(dists)[1:11]
    }

    actual = nearest_neighbours(index, queries).collect()
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )
    assert len(actual) == len(ground_truth) and recall >= 0.95
    assert measure_recall(index, queries) == recall
    assert [row.score for row in actual] == pytest.approx(
        [distances[row.query_id][row.vec_id] for row in actual], 1e-14
    )
    assert all(
        row.leaves * 16 < len(row.ids) / 2
        for row in index.segments.select("leaves", "ids").collect()
    )


def test_query_probes_few_cells_on_low_rank_data(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((20_000, 2)) @ rng.standard_normal((2, 8))
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors, trees=2, cell_values=4000)
    assert index.segments.count() >= 64 and index.routers.first().probes <= 10
    assert measure_recall(index, vectors.filter("vec_id % 200 = 0")) >= 0.95


def test_ties_among_many_duplicates_are_broken_by_smallest_id(spark):
    vectors = make_vectors_df(
        spark, [(key, [1.0, 2.0] if key % 3 == 0 else [key, 5.0]) for key in range(900)]
    )
    result_df = nearest_neighbours(
        build_index(vectors, cell_values=500), vectors.filter("vec_id = 6"), k=4
    )
    assert_same_rows(
        result_df, [(6, 1, 0, 0.0), (6, 2, 3, 0.0), (6, 3, 9, 0.0), (6, 4, 12, 0.0)]
    )


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (11, [4.0, 4.0]),
        (12, [1.0, 2.0, 3.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = make_vectors_df(spark, [*enumerate(invalid_vectors), *valid_rows])
    assert_same_rows(
        nearest_neighbours(build_index(vectors), vectors),
        [(10, 1, 11, 5.0), (11, 1, 10, 5.0)],
    )


def test_empty_table(spark):
    assert (
        nearest_neighbours(
            build_index(make_vectors_df(spark, [])),
            make_vectors_df(spark, [(1, [1.0])]),
        ).collect()
        == []
    )
