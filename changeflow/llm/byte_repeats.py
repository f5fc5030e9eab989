"""Exact substring deduplication: remove long repeated byte sequences from a corpus using blockwise suffix arrays.

A global suffix array would shuffle each byte many times, so suffixes are partitioned by content instead. Each window
of `length` bytes selects an *anchor*: its minimizer, the substring at the position with the lowest hash. Identical
windows select identical anchors and adjacent windows usually share one, so a text splits into a few *segments* per
window length.

1. Count the anchors. A segment with a unique anchor cannot contain a repeat and is not shuffled.
2. Deduplicate identical segments, which are already known repeats, so that the copies do not create a hot key.
3. If an anchor still has too much text for one task to sort, split its segments again using longer anchors.
4. In each task, sort the suffixes of its anchors bucket by bucket using a difference cover. Identical windows end up
   adjacent in the suffix array and are compared byte by byte.

Hashes are only used to partition suffixes, never to decide whether one is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import (
    changes,
    factorize,
    run_offsets,
    bounded_slices,
    spread,
    sum_by_code,
)
from changeflow.llm.documents import (
    DOC_KEY,
    get_batch_bytes,
    with_doc_key,
    map_texts,
    alias_passthrough_columns,
    restore_passthrough_columns,
    align_batches_to_groups,
)
from changeflow.llm.spans import remove_spans, merge_spans
from changeflow.llm.steps import StepStore, keep
from changeflow.llm.suffix_arrays import BlockwiseSorter, prefixes
from changeflow.llm.words import TextBatch
from changeflow.session import union_all
from changeflow.sizes import get_shuffle_parallelism

REPEAT_BYTES = 200

# A piece of a document is identified by the document key and its starting byte offset.
_PIECE_KEY = [*DOC_KEY, "origin"]
_WINDOWS_PER_SCAN = 1 << 15
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, so no tie-breaking is needed. Occurrences may be in the same
    document and may overlap, but never span documents. Adds `kept_bytes` and `removed_spans` (`start`, `end`), and
    sets `text` to the remaining bytes, replacing partially removed characters with U+FFFD.

    Null text stays null, with empty `kept_bytes`. Texts shorter than `length` are unchanged. A duplicate row counts as
    another occurrence of its text. Ids do not affect the result and may be null or duplicated.
    """
    cleaned_docs = remove_spans(
        alias_passthrough_columns(docs), _find_repeated_spans(docs, length)
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    kept_bytes = F.coalesce("kept", F.lit(b""))
    return restore_passthrough_columns(
        cleaned_docs,
        docs,
        text=text,
        kept_bytes=kept_bytes,
        removed_spans=F.col("spans"),
    )


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    spark = docs.sparkSession
    duplicate_range_dfs = []
    candidate_dfs = []
    limit = get_batch_bytes(spark)
    pieces = with_doc_key(docs).select(
        *DOC_KEY, F.lit(0).cast("long").alias("origin"), F.col("text").cast("binary")
    )
    with StepStore(spark) as steps:
        for choices in _anchor_candidate_counts(length):
            segments = _find_shared_segments(pieces, length, choices, steps)
            distinct_segments, duplicate_ranges = _deduplicate_segments(segments, steps)
            duplicate_range_dfs.append(duplicate_ranges)

            is_hot = (F.sum(F.octet_length("text")) > limit // 4) & F.lit(choices > 1)
            anchors = distinct_segments.groupBy("anchor").agg(
                F.sum("places").alias("all_places"), is_hot.alias("is_hot")
            )
            anchors = steps.stage(anchors.filter("all_places > 1"))
            candidate_dfs.append(
                distinct_segments.join(
                    anchors.filter("NOT is_hot"), "anchor", "left_semi"
                )
            )
            if anchors.filter("is_hot").isEmpty():
                break
            pieces = distinct_segments.join(
                anchors.filter("is_hot"), "anchor", "left_semi"
            ).select(*_PIECE_KEY, "text")

        partitioned_segments = (
            union_all(candidate_dfs)
            .select("anchor", *_PIECE_KEY, "text")
            .repartition(get_shuffle_parallelism(spark), "anchor")
        )
        repeated_ranges = partitioned_segments.sortWithinPartitions(
            "anchor"
        ).mapInArrow(
            partial(_find_repeated_ranges, length, limit),
            "id long, variant long, start long, end long",
        )
        return keep(merge_spans(union_all([*duplicate_range_dfs, repeated_ranges])))


def _deduplicate_segments(
    segments: DataFrame, steps: StepStore
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct segments and the byte ranges of all occurrences of duplicated segments."""
    first_aggs = [F.first(name).alias(name) for name in (*_PIECE_KEY, "places")]
    grouped = segments.filter("copies > 0").groupBy("anchor", "text")
    distinct_segments = steps.stage(
        grouped.agg(F.sum("copies").alias("copies"), *first_aggs)
    )
    cross_chunk_duplicates = segments.filter("copies = 1").join(
        distinct_segments.filter("copies > 1"), ["anchor", "text"], "left_semi"
    )
    duplicates = segments.filter("copies <> 1").unionByName(cross_chunk_duplicates)
    return distinct_segments, steps.stage(
        duplicates.selectExpr(
            *DOC_KEY, "origin AS start", "origin + octet_length(text) AS end"
        )
    )


def _anchor_candidate_counts(length: int) -> Iterator[int]:
    """Yield the number of anchor candidates per window for each pass. In the last pass the anchor is the whole window."""
    choices = length - max(length // 3, 8) + 1
    while choices > 1:
        yield choices
        choices //= 5
    yield 1


def _find_shared_segments(
    pieces: DataFrame, length: int, choices: int, steps: StepStore
) -> DataFrame:
    """Return the segments with a non-unique anchor, as pieces with their `anchor` and its occurrence count `places`."""
    schema = "id long, variant long, origin long, skipped long, size long, anchor long, places long"
    segment_bounds = steps.stage(
        map_texts(pieces, partial(_segment_by_anchor, length, choices), schema)
    )
    shared_anchors = steps.stage(
        segment_bounds.groupBy("anchor")
        .agg(F.sum("places").alias("places"))
        .filter("places > 1")
    )
    bounds_by_piece = segment_bounds.join(
        shared_anchors, "anchor", "left_semi"
    ).groupBy(*_PIECE_KEY)
    bounds_by_piece = steps.stage(
        bounds_by_piece.agg(
            F.collect_set(F.struct("skipped", "size", "anchor", "places")).alias("cuts")
        )
    )
    schema = "id long, variant long, origin long, text binary, anchor long, places long, copies long"
    return steps.stage(
        map_texts(pieces.join(bounds_by_piece, _PIECE_KEY), _extract_segments, schema)
    )


def _segment_by_anchor(
    length: int, choices: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows with the same anchor. Its occurrence count `places` can exceed 1 in periodic text."""
    texts = TextBatch.of(batch["text"])
    minimizers = _find_minimizers(texts.loads(), choices)
    # Windows must start before `start_limits`; later ones would extend past the end of their text.
    start_limits = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    bounds = np.unique(
        np.concatenate(
            [np.flatnonzero(changes(minimizers)), texts.offsets, start_limits]
        )
    )
    piece_idx = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    in_bounds = bounds[:-1] < start_limits[piece_idx]
    piece_idx, start, stop = (
        piece_idx[in_bounds],
        bounds[:-1][in_bounds],
        bounds[1:][in_bounds],
    )
    anchors = texts.fingerprints(
        minimizers[start], np.full(len(start), length - choices + 1)
    )

    runs = run_offsets(piece_idx, anchors)
    first, last = runs[:-1], runs[1:] - 1
    yield pa.record_batch(
        {
            **{name: batch[name].take(piece_idx[first]) for name in _PIECE_KEY},
            "skipped": start[first] - texts.offsets[piece_idx[first]],
            "size": stop[last] - start[first] + length - 1,
            "anchor": anchors[first],
            "places": np.diff(runs),
        }
    )


def _extract_segments(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Extract the segments listed in `cuts` as new pieces. They overlap, so they are emitted in bounded chunks.

    Within a chunk, `copies` holds the occurrence count on a segment's first occurrence and 0 on its duplicates.
    """
    texts = TextBatch.of(batch["text"])
    segment_bounds = batch["cuts"].flatten()
    parent_indices = batch["cuts"].value_parent_indices()
    for chunk in bounded_slices(
        segment_bounds.field("size").to_numpy(), 4 * len(texts.data)
    ):
        piece_idx, (relative_starts, sizes, anchors, anchor_counts) = parent_indices[
            chunk
        ].to_numpy(), map(np.asarray, segment_bounds[chunk].flatten())
        starts = texts.offsets[piece_idx] + relative_starts
        byte_ranges = zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
        segments = pa.array([texts.data[start:end] for start, end in byte_ranges])
        first_indices, codes = factorize(
            segments.dictionary_encode().indices.to_numpy().astype(np.int64)
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(piece_idx) for name in DOC_KEY},
                "origin": batch["origin"].to_numpy()[piece_idx] + relative_starts,
                "text": segments,
                "anchor": anchors,
                "places": anchor_counts,
                "copies": sum_by_code(first_indices, np.bincount(codes), len(codes)),
            }
        )


def _find_minimizers(byte_ngrams: np.ndarray, choices: int) -> np.ndarray:
    """For each sliding window of `choices` positions, return the leftmost position with the lowest 8-byte hash."""
    minimizers = np.empty(len(byte_ngrams), np.int64)
    position_mask = (1 << (_WINDOWS_PER_SCAN + choices).bit_length()) - 1
    for start in range(0, len(byte_ngrams), _WINDOWS_PER_SCAN):
        rolling_min = (
            byte_ngrams[start : start + _WINDOWS_PER_SCAN + choices] * _HASH_MULTIPLIER
            & ~position_mask
        )
        rolling_min |= np.arange(len(rolling_min))
        width = 1
        while width < choices:
            step = min(width, choices - width)
            rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        minimizers[start : start + _WINDOWS_PER_SCAN] = start + (
            rolling_min[:_WINDOWS_PER_SCAN] & position_mask
        )
    return minimizers


def _find_repeated_ranges(
    length: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the byte ranges of repeated windows, processing whole anchor groups up to `limit` bytes at a time."""
    for batch, group_offsets in align_batches_to_groups(batches, ["anchor"]):
        group_sizes = np.diff(TextBatch.of(batch["text"]).offsets[group_offsets])
        for chunk in bounded_slices(group_sizes, limit):
            segments = batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            texts = TextBatch.of(segments["text"])
            positions = _find_repeated_windows(texts, length)
            segment_idx = np.searchsorted(texts.offsets, positions, "right") - 1
            runs = run_offsets(segment_idx, positions - np.arange(len(positions)))
            segment_idx = segment_idx[runs[:-1]]
            starts = (
                segments["origin"].to_numpy()[segment_idx]
                + positions[runs[:-1]]
                - texts.offsets[segment_idx]
            )
            keys = {name: segments[name].take(segment_idx) for name in DOC_KEY}
            yield pa.record_batch(
                {**keys, "start": starts, "end": starts + np.diff(runs) + length - 1}
            )


def _find_repeated_windows(texts: TextBatch, length: int) -> np.ndarray:
    """Return the sorted positions whose suffix shares a `length`-byte prefix with an adjacent suffix array entry."""
    positions = spread(texts.offsets[:-1], np.diff(texts.offsets) - length + 1)
    windows = prefixes(texts.data, length)
    is_repeated = np.zeros(len(texts.data), bool)
    sorted_suffixes = positions[:0]
    for bucket in BlockwiseSorter(texts.data).buckets(positions):
        sorted_suffixes = np.concatenate([sorted_suffixes[-1:], bucket])
        duplicate_idx = np.flatnonzero(~changes(windows[sorted_suffixes]))
        is_repeated[sorted_suffixes[duplicate_idx]] = is_repeated[
            sorted_suffixes[duplicate_idx - 1]
        ] = True
    return np.flatnonzero(is_repeated)
