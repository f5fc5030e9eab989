"""Segment accounts by transaction frequency and amount using k-means."""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.functions.money import is_finite
from changeflow.operators.latest import get_current_rows
from changeflow.session import create_small_df

FEATURES = ("log_count", "log_amount")
CENTRE_SCHEMA = "segment_no int, log_count double, log_amount double"

# Histogram bins per feature and number of k-means++ restarts used to choose the initial centres.
GRID_CELLS = 128
NUM_RESTARTS = 24
# The fit has converged when an iteration would reassign less than this fraction of the accounts.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 100


def build_account_features(transactions: DataFrame) -> DataFrame:
    """Compute the log count and mean log absolute amount of current transactions per account number."""
    return (
        get_current_rows(transactions)
        .filter(F.col("account_number").isNotNull() & is_finite(F.col("amount")))
        .groupBy("account_number")
        .agg(
            F.expr("ln(count(*)) AS log_count"),
            F.expr("avg(log1p(abs(amount))) AS log_amount"),
        )
    )


def fit_segments(
    points: DataFrame, num_segments: int = 4, max_steps: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit k-means and return `num_segments` cluster centres, or fewer if there aren't enough distinct points.

    A single run can end in a poor local optimum, and restarts over the full dataset are expensive. Restarts therefore
    run on a fixed-size histogram, and only the best result is refined on the points, one aggregation per iteration.
    If the centres haven't converged after `max_steps` iterations, they are returned with a warning.
    """
    centres = _find_initial_centres(points, num_segments)
    for _ in range(max_steps if centres else 0):
        assignment = _nearest_centre(centres)
        means = sorted(
            points.groupBy(assignment["segment_no"]).avg(*FEATURES).collect()
        )
        centres = [tuple(mean) for _, *mean in means]
        new_assignment = _nearest_centre(centres)
        reassigned_fraction, farthest = points.agg(
            F.avg(
                (assignment["segment_no"] != new_assignment["segment_no"]).cast("int")
            ),
            F.max(F.struct(new_assignment["distance"], *FEATURES)),
        ).first()
        distance, *point = farthest
        if (
            len(centres) < num_segments
            and distance > 0
            and points.select(*FEATURES).distinct().count() > len(centres)
        ):
            centres.append(tuple(point))
        elif reassigned_fraction < CONVERGENCE_TOLERANCE:
            break
    else:
        if centres:
            warnings.warn(
                f"the segments haven't settled after {max_steps} steps",
                RuntimeWarning,
                stacklevel=2,
            )
    centre_rows = [
        (segment_no, *centre) for segment_no, centre in enumerate(sorted(centres))
    ]
    return create_small_df(points.sparkSession, centre_rows, CENTRE_SCHEMA)


def assign_segments(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add the `segment_no` of the nearest fitted centre to each point."""
    sorted_centres = [tuple(centre) for _, *centre in sorted(centres.collect())]
    return points.withColumn(
        "segment_no",
        (
            _nearest_centre(sorted_centres)["segment_no"]
            if sorted_centres
            else F.lit(None).cast("int")
        ),
    )


def _nearest_centre(centres: list[tuple]) -> Column:
    """Return a struct column with the squared `distance` to the nearest centre and its `segment_no`."""

    def build_distance_sql(segment_no: int, centre: tuple) -> str:
        distance = " + ".join(
            f"pow({name} - ({coord!r}D), 2)"
            for name, coord in zip(FEATURES, centre, strict=True)
        )
        return f"struct({distance} AS distance, {segment_no} AS segment_no)"

    return F.expr(
        f"array_min(array({', '.join(build_distance_sql(*entry) for entry in enumerate(centres))}))"
    )


def _find_initial_centres(points: DataFrame, num_segments: int) -> list[tuple]:
    """Run k-means++ several times on a histogram of the points and return the lowest-cost centres."""
    max_range = points.agg(
        F.greatest(*(F.max(name) - F.min(name) for name in FEATURES))
    ).first()[0]
    if max_range is None:
        return []
    bin_keys = [
        F.floor(F.col(name) * (GRID_CELLS / (max_range or 1.0))) for name in FEATURES
    ]
    histogram = points.groupBy(*bin_keys).agg(
        F.array(*map(F.avg, FEATURES), F.count("*")).alias("cell")
    )
    bins = np.array(sorted(row.cell for row in histogram.collect()))
    rng = np.random.default_rng(0)
    _, centres = min(
        _weighted_kmeans(bins[:, :-1], bins[:, -1], num_segments, rng)
        for _ in range(NUM_RESTARTS)
    )
    return centres


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple:
    """Run weighted k-means++ once and return the weighted sum of squared distances and the centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = points[:0], weights
    while len(centres) < num_segments and sampling_weights.any():
        centres = np.vstack(
            [centres, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=1)
        cluster_masks = [labels == label for label in np.unique(labels)]
        prev_centres, centres = centres, np.array(
            [np.average(points[mask], 0, weights[mask]) for mask in cluster_masks]
        )
        if np.array_equal(prev_centres, centres):
            break
    return float(weights @ squared_distances(centres).min(axis=1)), [
        tuple(centre) for centre in centres.tolist()
    ]
