"""Detect benchmark contamination using suffix arrays built over the training documents.

The corpus is read in shards of a few megabytes. Each shard is indexed with a word-level suffix array, which is binary
searched for the longest matching prefix of every suffix of every benchmark item. The corpus is never shuffled. The
benchmark is sent to the tasks in blocks of bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so matching ignores
differences in punctuation and whitespace. Matches never span documents or items.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import (
    changes,
    range_mask,
    dictionary,
    find_indices,
    list_array,
    lengths_to_segment_ids,
    bounded_slices,
    spread,
    segment_sums,
)
from changeflow.llm.documents import (
    annotate,
    get_batch_bytes,
    bounded_batches,
    with_doc_key,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from changeflow.llm.steps import keep
from changeflow.llm.suffix_arrays import suffix_array
from changeflow.llm.words import LETTERS_AND_DIGITS, TextBatch, WordBatch
from changeflow.session import union_all

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 1024 * 1024

_MATCHES_TYPE = (
    "array<struct<item_id: string, item_word: long, word: long, n_words: long>>"
)
_OCCURRENCES_PER_CHUNK = 1 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the items (`item_id`, `text`) in `benchmark`.

    A match must be at least `window` words long or cover an entire shorter item. Adds `n_words`, `n_hit` (the number
    of words covered by any match), `contaminated` and `matches`. `matches` holds the longest exact match for each
    matched item: its `item_id` (as a string), the starting word index in the item and in the document, and the length.
    Ties are broken by earliest position.

    Null and empty texts have no words and never match. Rows are evaluated independently, so duplicate rows and null
    ids need no special handling. Benchmark items are deduplicated; items without an id match with a null `item_id`.
    Long texts are never truncated, and empty input produces empty output. Other columns pass through unless they are
    overwritten by a result column of the same name.
    """
    annotated_docs = _add_matches(
        alias_passthrough_columns(docs), benchmark, window, block_bytes
    )
    n_hit = F.size("hit_words").cast("long")
    return restore_passthrough_columns(
        annotated_docs,
        docs,
        n_words=F.col("n_words"),
        n_hit=n_hit,
        contaminated=n_hit > 0,
        matches=F.sort_array("matches"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the documents that `mark_contamination` would flag and return the rest unchanged."""
    return restore_passthrough_columns(
        _add_matches(
            alias_passthrough_columns(docs), benchmark, window, block_bytes
        ).filter("size(hit_words) = 0"),
        docs,
    )


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for every suffix of every item, with no minimum length.

    Returns `item_id`, `item_word`, `n_words`, and the location of one occurrence as `doc_id` and `word`. Suffixes
    whose first word does not occur in the corpus are omitted.
    """
    schema = "item_id string, item_word long, n_words long, doc_id long, word long"
    texts = with_doc_key(docs).select("doc_id", "text")
    limit = get_batch_bytes(docs.sparkSession)
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    candidates = union_all(
        keep(
            texts.mapInArrow(
                partial(_find_partition_longest_matches, items, limit), schema
            )
        )
        for items in blocks
    )
    best_matches = candidates.groupBy("item_id", "item_word").agg(
        F.max(F.struct("n_words", "doc_id", "word")).alias("best")
    )
    return best_matches.select("item_id", "item_word", "best.*")


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of tokenized benchmark items. Each word is the start of a query suffix."""

    ids: pa.Array
    words: WordBatch


def _tokenize(texts: pa.Array) -> WordBatch:
    return TextBatch.of(texts).lower().words(LETTERS_AND_DIGITS)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    """Deduplicate the items and hash-partition them into blocks of about `block_bytes`, based on their measured size."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    for block_idx in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()
        yield _BenchmarkBlock(
            table["item_id"].combine_chunks(), _tokenize(table["text"].combine_chunks())
        )


def _add_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Add `n_words`, `matches` and `hit_words` (the indices of the words covered by a match)."""
    if window < 1:
        raise ValueError("a window has at least one word")
    docs = docs.withColumns(
        {
            "hit_words": F.array().cast("array<long>"),
            "matches": F.array().cast(_MATCHES_TYPE),
        }
    )
    result_ddl = f"n_words long, new_hits array<long>, new_matches {_MATCHES_TYPE}"
    merge_exprs = {
        "hit_words": F.array_union("hit_words", "new_hits"),
        "matches": F.concat("matches", "new_matches"),
    }
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        input_docs = keep(docs.drop("n_words")) if block_idx else docs
        annotated_docs = annotate(
            input_docs, partial(_match_batch, items, window), result_ddl, keep_text=True
        )
        docs = annotated_docs.withColumns(merge_exprs).drop("new_hits", "new_matches")
    return docs


class _ShardIndex:
    """A word-level suffix array over a shard of documents. Symbol 0 is the end-of-document sentinel."""

    def __init__(self, texts: pa.Array):
        words = _tokenize(texts)
        self.counts = words.counts
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self._vocabulary, codes = dictionary(words.hashes)
        self._symbols = np.insert(codes + 1, words.offsets[1:], 0)
        self.suffixes = suffix_array(self._symbols)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each shard position to its document index and its word index within that document."""
        doc_idx = np.searchsorted(self.offsets, positions, "right") - 1
        return doc_idx, positions - self.offsets[doc_idx]

    def search(self, queries: WordBatch) -> list[np.ndarray]:
        """Look up every suffix of `queries` and return the columns `suffix_idx`, `length`, `low` and `high`.

        Each row is a suffix array range [`low`, `high`) whose entries share a prefix of exactly `length` words with
        the query suffix. The search range is narrowed one word at a time, emitting the entries excluded at each step.
        """
        query_symbols = find_indices(self._vocabulary, queries.hashes)
        query_symbols = np.insert(
            np.where(query_symbols < 0, -1, query_symbols + 1), queries.offsets[1:], -1
        )
        suffix_idx = np.arange(len(queries.hashes))
        suffix_starts = suffix_idx + lengths_to_segment_ids(queries.counts)
        low = np.zeros_like(suffix_idx)
        high = np.full_like(suffix_idx, len(self.suffixes))
        ranges, depth = [np.zeros((4, 0), np.int64)], 0
        while len(suffix_idx):
            symbol = query_symbols[suffix_starts[suffix_idx] + depth]
            new_low = self._lower_bound(low, high, depth, symbol)
            new_high = self._lower_bound(new_low, high, depth, symbol + 1)
            for start, stop in ((low, new_low), (new_high, high)) if depth else ():
                ranges.append(
                    np.stack(
                        [suffix_idx, np.full_like(suffix_idx, depth), start, stop]
                    )[:, start < stop]
                )
            has_match = new_low < new_high
            suffix_idx = suffix_idx[has_match]
            low = new_low[has_match]
            high = new_high[has_match]
            depth = depth + 1
        return list(np.concatenate(ranges, axis=1))

    def _lower_bound(
        self, low: np.ndarray, high: np.ndarray, depth: int, symbol: np.ndarray
    ) -> np.ndarray:
        """Binary search each range sharing a `depth`-word prefix for the first suffix whose next word is >= `symbol`."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self._symbols[self.suffixes[middle] + depth] < symbol[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
        return low


def _match_batch(items: _BenchmarkBlock, window: int, batch: pa.RecordBatch) -> list:
    """Return each document's word count, matched word indices and longest match per benchmark item."""
    shard = _ShardIndex(batch["text"])
    suffix_to_item = lengths_to_segment_ids(items.words.counts)
    suffix_idx, length, low, high = shard.search(items.words)
    meets_min_length = (
        length >= np.minimum(items.words.counts, window)[suffix_to_item[suffix_idx]]
    )
    suffix_idx, length, low, range_sizes = (
        suffix_idx[meets_min_length],
        length[meets_min_length],
        low[meets_min_length],
        (high - low)[meets_min_length],
    )

    is_hit = np.zeros(len(shard.suffixes), bool)
    best_matches = np.zeros((5, 0), np.int64)
    for chunk in bounded_slices(range_sizes, _OCCURRENCES_PER_CHUNK):
        positions = shard.suffixes[spread(low[chunk], range_sizes[chunk])]
        query_idx = np.repeat(suffix_idx[chunk], range_sizes[chunk])
        match_lengths = np.repeat(length[chunk], range_sizes[chunk])
        is_hit |= range_mask(positions, positions + match_lengths, len(is_hit))
        doc_idx, word_idx = shard.locate(positions)
        best_matches = np.concatenate(
            [
                best_matches,
                np.stack(
                    [
                        doc_idx,
                        suffix_to_item[query_idx],
                        -match_lengths,
                        word_idx,
                        query_idx,
                    ]
                ),
            ],
            axis=1,
        )
        best_matches = best_matches[:, np.lexsort(best_matches[::-1])]
        best_matches = best_matches[:, changes(best_matches[0], best_matches[1])]

    doc_idx, item_idx, negated_lengths, word_idx, query_idx = best_matches
    matches = pa.StructArray.from_arrays(
        [
            items.ids.take(item_idx),
            query_idx - items.words.offsets[item_idx],
            word_idx,
            -negated_lengths,
        ],
        ["item_id", "item_word", "word", "n_words"],
    )
    return [
        shard.counts,
        list_array(
            segment_sums(is_hit, shard.offsets), shard.locate(np.flatnonzero(is_hit))[1]
        ),
        list_array(np.bincount(doc_idx, minlength=batch.num_rows), matches),
    ]


def _find_partition_longest_matches(
    items: _BenchmarkBlock, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a row whenever a shard has a longer match for a suffix than any earlier shard in the partition."""
    suffix_to_item = lengths_to_segment_ids(items.words.counts)
    max_lengths = np.zeros(len(items.words.hashes), np.int64)
    for batch in bounded_batches(batches, limit):
        shard = _ShardIndex(batch["text"])
        previous_max_lengths = max_lengths.copy()
        suffix_idx, length, low, _ = shard.search(items.words)
        np.maximum.at(max_lengths, suffix_idx, length)
        is_new_max = (length == max_lengths[suffix_idx]) & (
            length > previous_max_lengths[suffix_idx]
        )
        suffix_idx, (doc_idx, word_idx) = suffix_idx[is_new_max], shard.locate(
            shard.suffixes[low[is_new_max]]
        )
        yield pa.record_batch(
            {
                "item_id": items.ids.take(suffix_to_item[suffix_idx]),
                "item_word": suffix_idx
                - items.words.offsets[suffix_to_item[suffix_idx]],
                "n_words": length[is_new_max],
                "doc_id": batch["doc_id"].take(doc_idx),
                "word": word_idx,
            }
        )
