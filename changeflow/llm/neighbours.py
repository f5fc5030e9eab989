"""Approximate nearest neighbour search by Euclidean distance over rows of `vec_id` and `embedding`.

The index has two levels of random-projection trees. A single tree, the *router*, is fitted on a bounded sample and
partitions the space into cells. Each cell gets its own forest; an oversized cell is split into bounded *segments* with
one forest each. A vector is therefore stored once regardless of the number of trees, and duplicates do not cause skew.

Each query is routed to its top-ranked cells. Within each cell, candidates from the forest's top-ranked leaves are
reranked by exact distance, and only the top k are shuffled for the final merge. The number of cells and leaves to probe
depends on the data, so each level calibrates it at build time against a brute-force search for `CALIBRATION_QUERIES`
of its own vectors.

Rows are dropped if the id is null, or if the vector is null, all zero or has a null or non-finite component. Only
vectors of the same dimensionality are compared. Other columns are ignored, and an empty index returns no results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from changeflow.llm.arrays import (
    factorize,
    list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    spread,
)
from changeflow.llm.documents import iter_groups
from changeflow.llm.forest import RandomProjectionForest
from changeflow.llm.steps import StepStore, keep
from changeflow.sizes import get_shuffle_parallelism

# Approximate sizes, in vector components, of a cell and of the router's sample (also capped at 1/16 of the data).
CELL_VALUES = 1 << 20
SAMPLE_VALUES = 1 << 23
CALIBRATION_QUERIES = 64

_QUERIES_PER_TASK = 4096
_ROUTING_BATCH_SIZE = 512
_MIN_SAMPLES_PER_CELL = 8
_SEGMENT_SCHEMA = """segment long, dimensions int, cell long, leaves long, points binary, forest binary,
               copies array<long>, ids array<long>"""

# Maps (router, probe count, vectors) to one row of cell ids per vector.
CellSelector = Callable[[RandomProjectionForest, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class VectorIndex:
    """An index as two persistable DataFrames: one router per dimensionality, and the segments with their forests."""

    routers: DataFrame
    segments: DataFrame


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    trees: int = 16,
    leaf_size: int = 64,
    cell_values: int = CELL_VALUES,
    sample_values: int = SAMPLE_VALUES,
) -> VectorIndex:
    """Build an index over all valid `vectors`, calibrated to the target `recall` for the `k` nearest neighbours.

    The router gets a quarter of the error budget. Duplicate vectors in a segment become one point with several ids.
    """
    valid_df = _filter_valid_vectors(vectors)
    miss_rate = 1 - recall
    total_values = valid_df.agg(F.sum("dimensions")).first()[0] or 1
    fraction = min(sample_values / total_values, 1 / 16)
    row_hash = F.xxhash64("vec_id", "embedding")
    sample_df = (
        valid_df.filter(F.pmod(row_hash, F.lit(1 << 32)) < fraction * (1 << 32))
        .drop("vec_id")
        .distinct()
    )
    fit = partial(_fit_routers, k, 1 - miss_rate / 4, cell_values * fraction)
    sorted_sample_df = sample_df.repartition("dimensions").sortWithinPartitions(
        "dimensions"
    )
    routers = keep(
        sorted_sample_df.mapInArrow(fit, "dimensions int, tree binary, probes long")
    )

    with StepStore(vectors.sparkSession) as steps:
        routed_df = steps.stage(
            _assign_cells(valid_df, routers, _select_containing_cell)
        )
        parts_df = routed_df.groupBy("dimensions", "cell").agg(
            F.ceil(F.sum("dimensions") / (2 * cell_values)).alias("parts")
        )
        segment_id = F.xxhash64("dimensions", "cell", F.pmod(row_hash, "parts"))
        segmented_df = routed_df.join(
            steps.stage(parts_df), ["dimensions", "cell"]
        ).withColumn("segment", segment_id)
        n_partitions = max(
            get_shuffle_parallelism(vectors.sparkSession),
            total_values // (8 * cell_values),
        )
        sorted_df = segmented_df.repartition(
            n_partitions, "segment"
        ).sortWithinPartitions("segment")
        build = partial(_build_segments, k, 1 - miss_rate * 3 / 4, trees, leaf_size)
        return VectorIndex(routers, keep(sorted_df.mapInArrow(build, _SEGMENT_SCHEMA)))


def nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10, exact: bool = False
) -> DataFrame:
    """Return the top `k` matches per query as `query_id`, `rank` (1-based), `vec_id` and `score` (exact distance).

    A query's own id is excluded, and ties are broken by the smaller id. Duplicate ids on either side are deduplicated,
    keeping the minimum distance. With `exact`, runs a brute-force search over every point in every cell.
    """
    routed_df = _assign_cells(
        _filter_valid_vectors(queries),
        index.routers,
        _select_all_cells if exact else _select_nearest_cells,
    )
    routed_df = keep(
        routed_df.join(
            index.segments.select("dimensions", "cell", "segment"),
            ["dimensions", "cell"],
        )
    )
    # Replicate hot segments, once per block of queries, to avoid skew.
    blocks_df = keep(
        routed_df.groupBy("segment").agg(
            F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("blocks")
        )
    )
    replicas_df = index.segments.join(blocks_df, "segment").withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    routed_df = routed_df.join(blocks_df, "segment").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), "blocks")
    )
    partitioned_df = replicas_df.unionByName(
        routed_df, allowMissingColumns=True
    ).repartition(get_shuffle_parallelism(queries.sparkSession), "segment", "block")
    matches_df = partitioned_df.sortWithinPartitions(
        "segment", "block", "vec_id"
    ).mapInArrow(
        partial(_search_segments, k, exact), "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        matches_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int = 10) -> float:
    """Return the index's recall@k against a brute-force search, or 1 if there are no true neighbours."""
    approx_df = nearest_neighbours(index, queries, k).select(
        "query_id", "vec_id", F.lit(1).alias("found")
    )
    joined_df = nearest_neighbours(index, queries, k, exact=True).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    n_true, n_found = joined_df.agg(F.count("*"), F.count("found")).first()
    return n_found / n_true if n_true else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["embedding"]
        .flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(batch.num_rows, -1)
    )


def _deduplicate_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vectors, in an order independent of the input order, and each row's index into them."""
    vectors = _embedding_matrix(batch)
    first_idx, codes = factorize(vectors.view(f"S{vectors.strides[0]}").ravel())
    return vectors[first_idx], codes


def _euclidean_distances(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = points - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


def _select_containing_cell(
    router: RandomProjectionForest, probes: int, vectors: np.ndarray
) -> np.ndarray:
    return router.leaf_of(vectors)[:, None]


def _select_nearest_cells(
    router: RandomProjectionForest, probes: int, vectors: np.ndarray
) -> np.ndarray:
    return np.array(
        [list(islice(router.ranked_leaves(vector), probes)) for vector in vectors]
    )


def _select_all_cells(
    router: RandomProjectionForest, probes: int, vectors: np.ndarray
) -> np.ndarray:
    return np.tile(np.arange(len(router.leaf_offsets) - 1), (len(vectors), 1))


def _assign_cells(
    vectors: DataFrame, routers: DataFrame, select_cells: CellSelector
) -> DataFrame:
    """Return one row per vector and selected `cell`. Vectors whose dimensionality has no router go to cell 0."""
    routers_by_dim = {
        dim: (RandomProjectionForest.from_bytes(tree), probes)
        for dim, tree, probes in routers.collect()
    }

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + _ROUTING_BATCH_SIZE]
            for batch in batches
            for i in range(0, len(batch), _ROUTING_BATCH_SIZE)
        )
        for group in (
            group
            for chunk in chunks
            for group in iter_groups([chunk.sort_by("dimensions")], ["dimensions"])
        ):
            router = routers_by_dim.get(group["dimensions"][0].as_py())
            cells = (
                select_cells(*router, _embedding_matrix(group))
                if router
                else np.zeros((group.num_rows, 1))
            )
            exploded = group.take(
                lengths_to_segment_ids(np.full(group.num_rows, cells.shape[1]))
            )
            yield exploded.append_column(
                "cell", pa.array(cells.ravel().astype(np.int64))
            )

    return vectors.mapInArrow(
        route_batches, StructType([*vectors.schema, StructField("cell", LongType())])
    )


def _fit_routers(
    k: int, recall: float, values_per_cell: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit one router per dimensionality and calibrate its probe count.

    Neighbours are further apart in a sample than in the full data, so `probes` is a conservative estimate.
    """
    for group in iter_groups(batches, ["dimensions"]):
        (points, _), rng = _deduplicate_vectors(group), np.random.default_rng(0)
        tree = RandomProjectionForest.grow(
            points,
            1,
            max(int(values_per_cell / points.shape[1]), _MIN_SAMPLES_PER_CELL),
            rng,
        )
        probes = _calibrate_leaf_count(tree, points, k, recall, rng)
        yield pa.record_batch(
            {
                "dimensions": group["dimensions"][:1],
                "tree": [tree.to_bytes()],
                "probes": [probes],
            }
        )


def _build_segments(
    k: int, recall: float, trees: int, leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in iter_groups(batches, ["segment"]):
        (points, point_idx), rng = _deduplicate_vectors(group), np.random.default_rng(
            abs(group["segment"][0].as_py())
        )
        point_idx, ids = np.unique(
            np.stack([point_idx, group["vec_id"].to_numpy()]), axis=1
        )
        forest = RandomProjectionForest.grow(points, trees, leaf_size, rng)
        yield pa.record_batch(
            {
                **{name: group[name][:1] for name in ("segment", "dimensions", "cell")},
                "leaves": [
                    max(_calibrate_leaf_count(forest, points, k, recall, rng), trees)
                ],
                "points": [points.tobytes()],
                "forest": [forest.to_bytes()],
                "copies": list_array([len(points)], np.bincount(point_idx)),
                "ids": list_array([len(ids)], ids),
            }
        )


def _calibrate_leaf_count(
    forest: RandomProjectionForest,
    points: np.ndarray,
    k: int,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Return the number of leaves to probe to reach the target `recall` on a sample of the points."""
    hit_ranks = []
    for query_idx in rng.choice(
        len(points), min(len(points), CALIBRATION_QUERIES), replace=False
    ):
        is_missing = np.zeros(len(points), bool)
        is_missing[
            np.argpartition(
                _euclidean_distances(points, points[query_idx]), min(k, len(points) - 1)
            )[: k + 1]
        ] = True
        is_missing[query_idx] = False
        expected_hits = len(hit_ranks) + np.count_nonzero(is_missing)
        for leaf_rank, leaf in enumerate(
            map(forest.members_of, forest.ranked_leaves(points[query_idx])), 1
        ):
            hit_ranks += [leaf_rank] * np.count_nonzero(is_missing[leaf])
            is_missing[leaf] = False
            if len(hit_ranks) == expected_hits:
                break
    return math.ceil(np.quantile(hit_ranks or [1], recall))


def _search_segments(
    k: int, exact: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` matches for each query within each segment.

    Each group starts with the segment row (its null `vec_id` sorts first), followed by a block of queries.
    """
    for group in iter_groups(batches, ["segment", "block"]):
        (segment,), results = group[:1].to_pylist(), []
        points = np.frombuffer(segment["points"]).reshape(-1, segment["dimensions"])
        forest = RandomProjectionForest.from_bytes(segment["forest"])
        n_leaves = segment["leaves"]
        id_counts = np.array(segment["copies"])
        id_offsets = lengths_to_offsets(segment["copies"])
        ids = np.array(segment["ids"])
        for query_id, query in zip(
            group["vec_id"][1:].to_pylist(), _embedding_matrix(group[1:]), strict=True
        ):
            candidates = (
                np.arange(len(points))
                if exact
                else _collect_candidates(forest, len(points), query, n_leaves, k + 1)
            )
            scores = _euclidean_distances(points[candidates], query)
            is_nearest = (
                scores
                <= np.partition(scores, min(k, len(scores) - 1))[
                    min(k, len(scores) - 1)
                ]
            )
            # Each point's ids are sorted, so only the first k + 1 are needed (one may be the query's own id).
            n_ids = np.minimum(id_counts[candidates[is_nearest]], k + 1)
            vec_ids = ids[spread(id_offsets[candidates[is_nearest]], n_ids)]
            scores = np.repeat(scores[is_nearest], n_ids)
            top_idx = np.lexsort((vec_ids, scores))
            top_idx = top_idx[vec_ids[top_idx] != query_id][:k]
            results.append(
                (np.full(len(top_idx), query_id), vec_ids[top_idx], scores[top_idx])
            )
        yield pa.record_batch(
            [*map(np.concatenate, zip(*results, strict=True))],
            ["query_id", "vec_id", "score"],
        )


def _collect_candidates(
    forest: RandomProjectionForest,
    n_points: int,
    query: np.ndarray,
    n_leaves: int,
    min_candidates: int,
) -> np.ndarray:
    """Return the point indices in the top `n_leaves` leaves, probing more as needed to reach `min_candidates`."""
    is_candidate = np.zeros(n_points, bool)
    ranked_leaves = map(forest.members_of, forest.ranked_leaves(query))
    while np.count_nonzero(is_candidate) < min(min_candidates, n_points):
        is_candidate[np.concatenate(list(islice(ranked_leaves, n_leaves)))] = True
    return np.flatnonzero(is_candidate)
