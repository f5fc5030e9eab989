"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Pieces shorter than a full sequence are hash-partitioned into pools of bounded size. Each pool is bin-packed with
best-fit decreasing and then improved by local search. Packing shuffles only piece lengths, not tokens.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import lengths_to_offsets, lengths_to_segment_ids, spread
from changeflow.llm.documents import iter_groups, with_doc_key, map_texts, join_results
from changeflow.llm.steps import keep
from changeflow.llm.tokens import Encoder, build_ids_column

SEQUENCE_TOKENS = 1024
POOL_PIECES = 100_000


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize `docs` and split them into pieces of `capacity` tokens, with any remainder in the first piece.

    Returns `doc_id`, `piece` (0-based), `start` within the document, `length`, `ids` (little-endian unsigned 32-bit
    integers) and a unique `piece_id`. Every row is encoded regardless of its id, including duplicates. Null or empty
    text yields one piece containing only the end token. Other columns are ignored, and empty input yields no pieces.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    pieces = map_texts(
        with_doc_key(docs).select("doc_id", "text"),
        partial(_pieces, encoder, capacity),
        schema,
    )
    return keep(pieces.withColumn("piece_id", F.monotonically_increasing_id()))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, overwriting those columns if present.

    `pieces` must have a `length` and a unique `piece_id`. A sequence's id is the id of its first piece. Among pieces of
    equal length, the smaller id is placed first.
    """
    pieces = pieces.drop("sequence_id", "offset")
    is_full = F.col("length") == capacity
    full_df = pieces.filter(is_full).withColumns(
        {"sequence_id": F.col("piece_id"), "offset": F.lit(0).cast("long")}
    )
    lengths_df = pieces.filter(~is_full).select("piece_id", "length")
    n_pools = max(math.ceil(lengths_df.count() / pool_pieces), 1)
    pooled_df = lengths_df.withColumn(
        "pool", F.pmod(F.hash("piece_id"), F.lit(n_pools))
    ).repartitionById(n_pools, "pool")
    assignments_df = pooled_df.sortWithinPartitions("pool", "piece_id").mapInArrow(
        partial(_pack_pools, capacity), "piece_id long, sequence_id long, offset long"
    )
    return full_df.unionByName(
        join_results(pieces.filter(~is_full), assignments_df, ["piece_id"])
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus per-piece `doc_ids` and `lengths` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Place each item, largest first, in the fullest bin that can hold it. Return the item indices in each bin."""
    bins, bins_by_free_space = [], _BucketQueue()
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if not 0 < sizes[item] <= capacity:
            raise ValueError(
                f"a piece of {sizes[item]} tokens doesn't suit sequences of {capacity}"
            )
        free_space = bins_by_free_space.least_from(sizes[item])
        if free_space is None:
            free_space, items = capacity, []
            bins.append(items)
        else:
            items = bins_by_free_space.take(free_space)
        items.append(item)
        bins_by_free_space.put(free_space - sizes[item], items)
    return bins


def improve_packing(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> list[list[int]]:
    """Improve a packing by local search over the underfull bins, and return the non-empty bins.

    Each move transfers one or two items from an emptier bin to a fuller one, in exchange for up to two items with a
    smaller total size. Every move increases the sum of squared loads, concentrating free space in a few bins until
    they are empty. When no move remains, full bins swap two items for one of the same total size, which frees small
    items for further moves. The search stops when that also fails, or when the bin count reaches its lower bound.
    """
    min_bins = math.ceil(sum(sizes) / capacity)
    while len(bins) > min_bins and (
        _LocalSearchPass(bins, sizes, capacity).run()
        or _free_small_items(bins, sizes, capacity)
    ):
        bins = [items for items in bins if items]
    return bins


def _free_small_items(
    bins: list[list[int]], sizes: Sequence[int], capacity: int
) -> bool:
    """Try to swap two items in each full bin for one item of the same total size from an underfull bin.

    Returns whether any swap was made.
    """
    full_bins = []
    candidates_by_size = defaultdict(list)
    swapped = False
    for items in bins:
        if sum(map(sizes.__getitem__, items)) == capacity:
            full_bins.append(items)
        else:
            for item in items:
                candidates_by_size[sizes[item]].append((item, items))
    for items in full_bins:
        for size, pair in sorted(
            _pairs_by_total_size(items, sizes).items(), reverse=True
        ):
            if candidates_by_size[size]:
                candidate, source_bin = candidates_by_size[size].pop()
                _swap_items(items, pair, source_bin, (candidate,))
                swapped = True
                break
    return swapped


def _pairs_by_total_size(
    items: list[int], sizes: Sequence[int]
) -> dict[int, tuple[int, ...]]:
    """Map each possible total size of two items to one pair with that total."""
    items_by_size = defaultdict(list)
    for item in items:
        items_by_size[sizes[item]].append(item)
    candidates = [item for group in items_by_size.values() for item in group[:2]]
    return {sizes[a] + sizes[b]: (a, b) for a, b in combinations(candidates, 2)}


def _swap_items(
    bin_a: list[int],
    items_a: tuple[int, ...],
    bin_b: list[int],
    items_b: tuple[int, ...],
) -> None:
    for items, outgoing, incoming in (
        (bin_a, items_a, items_b),
        (bin_b, items_b, items_a),
    ):
        items[:] = [*(item for item in items if item not in outgoing), *incoming]


class _BucketQueue:
    """LIFO buckets keyed by small integers, with a bitmask to find the nearest non-empty bucket in constant time."""

    def __init__(self):
        self._stacks, self._filled = defaultdict(list), 0

    def put(self, key: int, value) -> None:
        self._stacks[key].append(value)
        self._filled |= 1 << key

    def take(self, key: int):
        if len(self._stacks[key]) == 1:
            self._filled ^= 1 << key
        return self._stacks[key].pop()

    def least_from(self, min_key: int) -> int | None:
        mask = self._filled >> min_key
        return min_key + (mask & -mask).bit_length() - 1 if mask else None

    def greatest_up_to(self, max_key: int) -> int:
        """Return the largest key <= `max_key` with a non-empty bucket, or -1 if there is none."""
        return (self._filled & ((2 << max_key) - 1)).bit_length() - 1


class _LocalSearchPass:
    """One local search pass: each underfull bin, fullest first, swaps items with the bins that are still pending."""

    def __init__(self, bins: list[list[int]], sizes: Sequence[int], capacity: int):
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._offers, self._queue = _BucketQueue(), []
        # Current load of each pending bin. It only decreases, so it also identifies stale entries in `_offers`.
        self._waiting = {}
        for neg_load, bin_idx in sorted(
            (-self._fill(bin_idx), bin_idx) for bin_idx in range(len(bins))
        ):
            if -neg_load < capacity:
                self._enlist(bin_idx)

    def run(self) -> bool:
        """Run the pass and return whether any item moved to another bin."""
        swapped = False
        while self._queue:
            neg_load, bin_idx = heapq.heappop(self._queue)
            if self._waiting.get(bin_idx) == -neg_load:
                del self._waiting[bin_idx]
                while self._trade(bin_idx):
                    swapped = True
        return swapped

    def _trade(self, target_idx: int) -> bool:
        """Apply the swap that most increases the target bin's load, and return whether one was found."""
        free_space = self._capacity - self._fill(target_idx)
        target_subsets = {0: (), **self._bundles(target_idx)}
        while True:
            gain, outgoing_size = max(
                (self._offers.greatest_up_to(size + free_space) - size, size)
                for size in target_subsets
            )
            if gain <= 0:
                return False
            source_idx, load, incoming = self._offers.take(outgoing_size + gain)
            if self._waiting.get(source_idx) == load:
                _swap_items(
                    self._bins[target_idx],
                    target_subsets[outgoing_size],
                    self._bins[source_idx],
                    incoming,
                )
                self._enlist(source_idx)
                return True

    def _enlist(self, bin_idx: int) -> None:
        load = self._waiting[bin_idx] = self._fill(bin_idx)
        if load:
            heapq.heappush(self._queue, (-load, bin_idx))
        for size, items in self._bundles(bin_idx).items():
            self._offers.put(size, (bin_idx, load, items))

    def _bundles(self, bin_idx: int) -> dict[int, tuple[int, ...]]:
        """Map each possible total size of one or two of the bin's items to one subset with that total."""
        return _pairs_by_total_size(self._bins[bin_idx], self._sizes) | {
            self._sizes[item]: (item,) for item in self._bins[bin_idx]
        }

    def _fill(self, bin_idx: int) -> int:
        return sum(map(self._sizes.__getitem__, self._bins[bin_idx]))


def _pieces(
    encoder: Encoder, capacity: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    ids, offsets = encoder.encode(batch["text"])
    piece_counts = -(-np.diff(offsets) // capacity)
    doc_idx = lengths_to_segment_ids(piece_counts)
    piece_idx = spread(0, piece_counts)
    bounds = np.append(
        0, offsets[doc_idx + 1] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": bounds[:-1] - offsets[doc_idx],
            "length": np.diff(bounds),
            "ids": build_ids_column(ids, bounds),
        }
    )


def _pack_pools(
    capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pool in iter_groups(batches, ["pool"]):
        sizes = pool["length"].to_pylist()
        bins = improve_packing(best_fit_decreasing(sizes, capacity), sizes, capacity)
        piece_counts = [len(items) for items in bins]
        packed = pool.take([item for items in bins for item in items])
        first_idx = np.repeat(lengths_to_offsets(piece_counts)[:-1], piece_counts)
        offsets = lengths_to_offsets(packed["length"].to_numpy())[:-1]
        piece_ids = packed["piece_id"]
        yield pa.record_batch(
            {
                "piece_id": piece_ids,
                "sequence_id": piece_ids.take(first_idx),
                "offset": offsets - offsets[first_idx],
            }
        )
