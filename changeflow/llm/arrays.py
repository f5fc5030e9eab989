"""Array utilities shared by executor tasks. Hashes and indices are signed 64-bit integers, as in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def spread(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the ranges defined by `starts` and `lengths` into one flat array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment delimited by `offsets`. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions covered by any range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows that differ from the previous row. The first row is always True."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal rows."""
    return np.append(np.flatnonzero(changes(*columns)), len(columns[0]))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort, using numpy's much faster value sort when key and index can be packed into 64 bits."""
    index_bits = len(keys).bit_length()
    if (
        keys.dtype != np.int64
        or not len(keys)
        or keys.min() < 0
        or int(keys.max()).bit_length() + index_bits > 63
    ):
        return np.argsort(keys, kind="stable")
    packed = (keys << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in ascending key order, and each element's zero-based dense rank."""
    order = stable_argsort(keys)
    is_first = changes(keys[order])
    codes = np.empty(len(keys), np.int64)
    codes[order] = np.cumsum(is_first) - 1
    return order[is_first], codes


def dictionary(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys` into distinct values, in order of appearance, and codes. Fast for low cardinality."""
    encoded = pc.dictionary_encode(pa.array(keys))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def sum_by_code(codes: np.ndarray, values: np.ndarray, num_codes: int) -> np.ndarray:
    """Sum `values` for each code in `range(num_codes)`, preserving their dtype."""
    totals = np.zeros(num_codes, values.dtype)
    np.add.at(totals, codes, values)
    return totals


def find_indices_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in ascending `sorted_values`, or -1. Queries are sorted first for cache locality."""
    indices = np.full(len(queries), -1)
    if len(sorted_values):
        order = stable_argsort(queries)
        sorted_queries = queries[order]
        positions = np.minimum(
            np.searchsorted(sorted_values, sorted_queries), len(sorted_values) - 1
        )
        indices[order] = np.where(
            sorted_values[positions] == sorted_queries, positions, -1
        )
    return indices


def find_indices(values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in `values`, or -1 if absent. `values` need not be sorted."""
    return (
        pc.index_in(pa.array(queries), pa.array(values))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most `limit`. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting the flat `values` into lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
