"""Multiply two tiles of a sparse binary matrix, and reduce the resulting edges to a spanning forest."""

from __future__ import annotations

import numpy as np

from changeflow.llm.arrays import (
    factorize,
    lengths_to_offsets,
    lengths_to_segment_ids,
    bounded_slices,
    stable_argsort,
    spread,
)

_PRODUCTS_PER_CHUNK = 1 << 21
_PANEL_COLUMNS = 2048
# Cost of multiplying two sparse entries, relative to one cell of a dense product.
_DENSE_SPEEDUP = 200


def count_overlaps(
    left_sizes: np.ndarray,
    left_keys: np.ndarray,
    right_sizes: np.ndarray,
    right_keys: np.ndarray,
) -> np.ndarray:
    """Count the columns each left row shares with each right row: the left tile times the right tile's transpose.

    Each tile is passed as its per-row entry counts and its column keys in row-major order. Columns that occur in many
    rows are multiplied as dense panels, and the rest entry by entry.
    """
    first_indices, codes = factorize(np.concatenate([left_keys, right_keys]))
    coords = (lengths_to_segment_ids(left_sizes), codes[: len(left_keys)]), (
        lengths_to_segment_ids(right_sizes),
        codes[len(left_keys) :],
    )
    left_freqs, right_freqs = (
        np.bincount(column, minlength=len(first_indices)) for _, column in coords
    )
    overlaps = np.zeros((len(left_sizes), len(right_sizes)), np.int64)

    dense_columns = np.flatnonzero(
        left_freqs * right_freqs * _DENSE_SPEEDUP > overlaps.size
    )
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = dense_columns[start : start + _PANEL_COLUMNS]
        # Map all other columns to one scratch column, which is excluded from the product.
        panel_index = np.full(len(first_indices), len(panel_columns))
        panel_index[panel_columns] = np.arange(len(panel_columns))
        panels = [
            np.zeros((num_rows, len(panel_columns) + 1), np.float32)
            for num_rows in overlaps.shape
        ]
        for panel, (row, column) in zip(panels, coords, strict=True):
            panel[row, panel_index[column]] = 1
        overlaps += (panels[0][:, :-1] @ panels[1][:, :-1].T).astype(np.int64)

    (left_row, left_column), (right_row, right_column) = coords
    column_offsets = lengths_to_offsets(right_freqs)
    right_freqs[dense_columns] = 0
    match_counts = right_freqs[left_column]
    if match_counts.any():
        rows_by_column = right_row[stable_argsort(right_column)]
        for chunk in bounded_slices(match_counts, _PRODUCTS_PER_CHUNK):
            flat_indices = np.repeat(
                left_row[chunk] * overlaps.shape[1], match_counts[chunk]
            )
            flat_indices += rows_by_column[
                spread(column_offsets[left_column[chunk]], match_counts[chunk])
            ]
            overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
                overlaps.shape
            )
    return overlaps


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, with an edge to its smallest node from each of its other nodes."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]
