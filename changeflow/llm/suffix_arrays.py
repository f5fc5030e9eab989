"""Build the suffix array for a single shard of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from changeflow.llm.arrays import changes, stable_argsort

BUCKET_SUFFIXES = 1 << 16
_SPLITTER_SAMPLE_SIZE = 63


def suffix_ranks(symbols: np.ndarray, stride: int = 1) -> np.ndarray:
    """Compute the lexicographic rank of each sequence `symbols[i::stride]` by prefix doubling.

    Each round sorts only the suffixes that are still tied. A suffix sorts before any longer one it is a prefix of.
    """
    size = len(symbols)
    ranks = np.empty(size, np.int64)
    slots = np.arange(size)
    tied = stable_argsort(symbols)
    keys = symbols[tied]
    while len(tied):
        is_run_start = changes(keys)
        ranks[tied] = np.maximum.accumulate(slots * is_run_start)
        tied_idx = np.flatnonzero(_is_tied(is_run_start))
        tied, slots = tied[tied_idx], slots[tied_idx]
        next_positions = tied + stride
        secondary_keys = np.where(
            next_positions < size,
            size + ranks[np.minimum(next_positions, size - 1)],
            size - 1 - tied,
        )
        keys = np.cumsum(is_run_start[tied_idx]) * (2 * size) + secondary_keys
        order = stable_argsort(keys)
        tied = tied[order]
        keys = keys[order]
        stride = 2 * stride
    return ranks


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of `symbols` in lexicographic order."""
    positions = np.empty(len(symbols), np.int64)
    positions[suffix_ranks(symbols)] = np.arange(len(symbols))
    return positions


def difference_cover(rank: int) -> tuple[int, np.ndarray]:
    """Return a period and a set of residues whose pairwise differences cover every value modulo that period.

    The construction is from Colbourn and Ling, "Quorums from difference covers", 2000.
    """
    steps = [1, rank + 1, 2 * rank + 1, 4 * rank + 3, 2 * rank + 2, 1]
    repeats = [rank, 1, rank, 2 * rank + 1, rank + 1, rank]
    return 24 * rank**2 + 36 * rank + 13, np.cumsum([0, *np.repeat(steps, repeats)])


def prefixes(data: bytes, length: int) -> np.ndarray:
    """Return the zero-padded `length` bytes at each position as comparable values. A strided view avoids copying each."""
    return np.ndarray(len(data), f"S{length}", data + bytes(length), strides=1)


class BlockwiseSorter:
    """Builds a suffix array one bucket at a time (Kärkkäinen, "Fast BWT in small space", 2007).

    Only suffixes at difference cover positions are ranked up front, one in seven by default. Any two suffixes reach
    sampled positions at a common offset within one period. A comparison therefore reads at most one period of bytes,
    regardless of repeat length, and working memory is limited to the sample plus one bucket.
    """

    def __init__(self, data: bytes, cover_rank: int = 1):
        self._period, cover = difference_cover(cover_rank)
        self._heads = prefixes(data, self._period)
        self._per_period = len(cover)
        self._slots = np.zeros(self._period, np.int64)
        self._slots[cover] = np.arange(len(cover))
        # Map each distance d between two suffixes to a cover residue r such that r + d (mod period) is also in the cover.
        self._meeting = np.zeros(self._period, np.int64)
        self._meeting[(cover[None, :] - cover[:, None]) % self._period] = cover[:, None]

        sample = (
            np.arange(0, len(data) + self._period, self._period)[:, None] + cover
        ).ravel()
        valid_positions = sample[sample < len(data)]
        sentinel_ranks = -1 - np.arange(len(sample) - len(valid_positions))
        self._ranks = np.concatenate(
            [suffix_ranks(self._heads[valid_positions], len(cover)), sentinel_ranks]
        )

    def buckets(
        self, positions: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield `positions`, which must be distinct, in suffix order, in buckets of at most `bucket_size`."""
        stack = [positions]
        while stack:
            partition = stack.pop()
            if len(partition) > bucket_size:
                sample = self._sorted(
                    partition[:: max(len(partition) // _SPLITTER_SAMPLE_SIZE, 1)]
                )
                splitter = sample[len(sample) // 2]
                chunks = np.split(
                    partition, range(bucket_size, len(partition), bucket_size)
                )
                is_lower = np.concatenate(
                    [self._precedes(chunk, splitter) for chunk in chunks]
                )
                stack += [partition[~is_lower], partition[is_lower]]
            elif len(partition):
                yield self._sorted(partition)

    def _precedes(self, positions: np.ndarray, splitter: int) -> np.ndarray:
        heads = self._heads[positions]
        splitter_head = self._heads[splitter : splitter + 1]
        is_lower = heads < splitter_head
        tied_idx = np.flatnonzero(heads == splitter_head)
        is_lower[tied_idx] = self._compare_tied(positions[tied_idx], splitter) < 0
        return is_lower

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first period of bytes, then break all ties with a vectorized quicksort on sample ranks."""
        heads = self._heads[positions]
        order = stable_argsort(heads)
        positions, is_run_start, slots = (
            positions[order],
            changes(heads[order]),
            np.arange(len(positions)),
        )
        rng = np.random.default_rng(0)
        while len(tied_idx := np.flatnonzero(_is_tied(is_run_start))):
            slots = slots[tied_idx]
            is_run_start = is_run_start[tied_idx]
            tied = positions[slots]
            group = np.cumsum(is_run_start) - 1
            starts = np.flatnonzero(is_run_start)
            pivots = tied[rng.integers(starts, np.append(starts[1:], len(tied)))]
            keys = 3 * group + 1 + np.sign(self._compare_tied(tied, pivots[group]))
            order = stable_argsort(keys)
            positions[slots], is_run_start = tied[order], changes(keys[order])
        return positions

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes that share their first period of bytes. The result is negative where `left` sorts first."""
        offset = (self._meeting[(right - left) % self._period] - left) % self._period
        return self._sample_rank(left + offset) - self._sample_rank(right + offset)

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        periods, residues = np.divmod(positions, self._period)
        return self._ranks[periods * self._per_period + self._slots[residues]]


def _is_tied(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows in runs longer than one, given a mask of run starts."""
    return ~(is_run_start & np.append(is_run_start[1:], True))
