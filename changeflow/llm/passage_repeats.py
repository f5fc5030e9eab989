"""Deduplicate passages across documents using fixed-size blocks as anchors, keeping the earliest occurrence.

Each text is split into non-overlapping blocks of half a window. Any repeated full window contains one such block of
its source document, so only the blocks need to be indexed.

1. *Probe.* The index is sharded by fingerprint and probed with every block-length sliding window.
2. *Extend.* In both matching documents, a hit is extended to all full windows that contain it. These are grouped by
   their 96-bit fingerprints, which avoids a pairwise comparison when many documents share a block.
3. *Merge.* Confirmed windows that are consecutive in both document and source are merged into maximal exact repeats.

Words are delimited by ASCII whitespace and compared without normalization.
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
    range_mask,
    find_indices_sorted,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from changeflow.llm.documents import (
    DOC_KEY,
    with_doc_key,
    map_texts,
    alias_passthrough_columns,
    restore_passthrough_columns,
    join_results,
)
from changeflow.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ShardReader,
    create_exchange,
)
from changeflow.llm.spans import covered_length, remove_spans, merge_spans
from changeflow.llm.steps import StepStore, keep
from changeflow.llm.words import TextBatch

WINDOW_WORDS = 13

# A 32-bit hash is enough to distinguish blocks within a shard: a false positive only costs an extra extension.
_LOW_32_MASK = 0xFFFFFFFF
_NO_SOURCE = np.iinfo(np.int64).max
_REPEATS_SCHEMA = "id long, variant long, word long, end_word long, start long, end long, source_id long, source_word long"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every run of `window` consecutive words that also occurs in a document with a smaller `doc_id`.

    Matching uses the original texts, so the first document keeps its passage, and repeats within a document are kept.
    A passage is removed with its trailing whitespace; all other bytes are preserved. Adds `n_removed` (a word count)
    and `removed_spans`, with byte offsets `start` and `end` and word offsets `word` and `end_word`.

    Null texts stay null, and texts shorter than a window are unchanged. Rows with the same id, such as duplicate
    rows, are not deduplicated against each other. Rows with a null id are excluded from matching.
    Long texts are not truncated, and empty input yields empty output. Other columns pass through, except that one
    with the same name as an output column is overwritten.
    """
    n_removed = covered_length(F.col("spans"), "word", "end_word")
    return restore_passthrough_columns(
        _remove_repeats(docs, window),
        docs,
        n_removed=n_removed,
        removed_spans=F.col("spans"),
    )


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Like `remove_repeated_passages`, but add no columns and drop rows whose words were all removed."""
    should_keep = (F.size("spans") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return restore_passthrough_columns(
        _remove_repeats(docs, window).filter(should_keep), docs
    )


def find_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return the exact repeats that `remove_repeated_passages` removes, each with its source in an earlier document.

    In each row, the `n_words` words at offset `word` in `doc_id` match those at `source_word` in `source_id`.
    A passage with a single source yields one row; one with several sources may yield overlapping rows.
    """
    with StepStore(docs.sparkSession) as steps:
        columns = (
            "id AS doc_id",
            "word",
            "end_word - word AS n_words",
            "source_id",
            "source_word",
        )
        return keep(_find_repeats(docs, window, steps).selectExpr(*columns))


def _remove_repeats(docs: DataFrame, window: int) -> DataFrame:
    with StepStore(docs.sparkSession) as steps:
        spans = keep(
            merge_spans(
                _find_repeats(docs, window, steps),
                word=F.min("word"),
                end_word=F.max("end_word"),
            )
        )
    return remove_spans(alias_passthrough_columns(docs), spans).withColumn(
        "text", F.col("kept").cast("string")
    )


def _find_repeats(docs: DataFrame, window: int, steps: StepStore) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    block = (window + 1) // 2
    texts = steps.repeatable(
        with_doc_key(docs).filter("doc_id IS NOT NULL").drop("doc_id")
    )
    exchange = create_exchange(texts)

    probes = map_texts(
        texts.drop("variant"), partial(_send_probes, exchange, block), MESSAGE_SCHEMA
    )
    hits = exchange.per_shard(
        partial(_probe_index, exchange, block), MESSAGE_SCHEMA, exchange.deliver(probes)
    )
    schema = "id long, hit_starts array<long>, hit_ends array<long>"
    hits = steps.stage(
        exchange.per_shard(_hits_by_document, schema, exchange.deliver(hits))
    )

    # Sort so that batches are deterministic across task retries: a window's target shard depends on its batch.
    matched_texts = join_results(texts, hits, ["id"]).sortWithinPartitions(*DOC_KEY)
    extensions = map_texts(
        matched_texts, partial(_extend_hits, exchange, block, window), MESSAGE_SCHEMA
    )
    confirmed = exchange.per_shard(
        partial(_confirm_repeats, exchange),
        MESSAGE_SCHEMA,
        exchange.deliver(extensions),
    )
    return exchange.per_shard(
        partial(_merge_consecutive_windows, window),
        _REPEATS_SCHEMA,
        exchange.deliver(confirmed),
    )


def _send_probes(
    exchange: Exchange, block: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Send each sliding window of `block` words to its index shard. Windows at multiples of `block` are the blocks."""
    words = TextBatch.of(batch["text"]).words()
    doc_idx, first_word = words.windows(block)
    hashes = words.window_hashes(first_word, block)
    shard, is_hot_key = exchange.spread_crowds(hashes)
    yield exchange.send(
        shard,
        hashes & _LOW_32_MASK,
        is_hot_key,
        batch["id"].to_numpy()[doc_idx],
        first_word - words.offsets[doc_idx],
    )


def _probe_index(
    exchange: Exchange, block: int, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    """Build and probe the shard's block index, then route both sides of each cross-document hit by document id."""
    hashes, is_hot_key, doc_id, word = inbox.columns()
    index = np.sort(hashes[(word % block == 0) | (is_hot_key > 0)])
    entry = find_indices_sorted(index, hashes)
    entry, is_hot_key, doc_id, word = (
        column[entry >= 0] for column in (entry, is_hot_key, doc_id, word)
    )
    representative_id = np.empty(len(index), np.int64)
    is_shared = np.zeros(len(index), bool)
    representative_id[entry] = doc_id
    is_shared[entry[(doc_id != representative_id[entry]) | (is_hot_key > 0)]] = True
    doc_id, word = doc_id[is_shared[entry]], word[is_shared[entry]]
    yield exchange.send(exchange.shard_of(doc_id), doc_id, word)


def _hits_by_document(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    """Group hits by document id and collapse consecutive starting word offsets into ranges."""
    doc_id, word = _deduplicate_rows(inbox.columns(), keys=2)
    runs = run_offsets(doc_id, word - np.arange(len(word)))
    doc_id, start = doc_id[runs[:-1]], word[runs[:-1]]
    doc_offsets = run_offsets(doc_id)
    yield pa.record_batch(
        {
            "id": doc_id[doc_offsets[:-1]],
            "hit_starts": list_array(np.diff(doc_offsets), start),
            "hit_ends": list_array(np.diff(doc_offsets), start + np.diff(runs)),
        }
    )


def _extend_hits(
    exchange: Exchange, block: int, window: int, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit every full window that contains a hit. Windows whose hit is an indexed block are candidate sources."""
    texts = TextBatch.of(batch["text"])
    words = texts.words()
    parent_idx = batch["hit_starts"].value_parent_indices().to_numpy()
    # Rows with the same id share their hits, so clamp offsets that lie past the end of a row's own text.
    starts, ends = (
        np.minimum(
            words.offsets[parent_idx] + batch[name].flatten().to_numpy(),
            words.offsets[parent_idx + 1],
        )
        for name in ("hit_starts", "hit_ends")
    )
    is_hit = range_mask(starts, ends, len(words.hashes))
    hit_prefix_sum = lengths_to_offsets(is_hit)
    doc_idx, first_word = words.windows(window)
    contains_hit = (
        hit_prefix_sum[first_word + window - block + 1] > hit_prefix_sum[first_word]
    )
    doc_idx = doc_idx[contains_hit]
    first_word = first_word[contains_hit]

    doc_id = batch["id"].to_numpy()[doc_idx]
    variant = batch["variant"].to_numpy()[doc_idx]
    word = first_word - words.offsets[doc_idx]
    hash_high = words.window_hashes(first_word, window)
    hash_low = words.window_hashes(first_word, window, seed=1) & _LOW_32_MASK
    contains_block = is_hit[first_word + -word % block]
    source_id, source_word = _earliest_sources(
        hash_high, hash_low, np.where(contains_block, doc_id, _NO_SOURCE), word
    )
    start = words.starts[first_word]
    size = (
        np.minimum(
            np.append(words.starts, len(texts.data))[first_word + window],
            texts.offsets[doc_idx + 1],
        )
        - start
    )

    # If the source is in the same batch, no fingerprint lookup is needed. Route by id to avoid skew on frequent windows.
    shard = exchange.shard_of(np.where(source_id < doc_id, doc_id, hash_high))
    # Delta-encode the sources: most windows are their own source, so the deltas are mostly zero and compress well.
    has_source = source_id != _NO_SOURCE
    source_columns = (
        has_source,
        (doc_id - source_id) * has_source,
        (word - source_word) * has_source,
    )
    yield exchange.send(
        shard,
        hash_high,
        hash_low,
        *source_columns,
        doc_id,
        variant,
        word,
        start - texts.offsets[doc_idx],
        size,
    )


def _earliest_sources(
    hash_high: np.ndarray,
    hash_low: np.ndarray,
    source_id: np.ndarray,
    source_word: np.ndarray,
) -> list[np.ndarray]:
    """For each window, return the minimum (`source_id`, `source_word`) among windows with the same fingerprint."""
    order = np.lexsort((hash_low, hash_high))
    groups = run_offsets(hash_high[order], hash_low[order])
    sizes = np.diff(groups)
    earliest = np.empty((2, len(order)), np.int64)
    min_id = np.repeat(np.minimum.reduceat(source_id[order], groups[:-1]), sizes)
    candidate_words = np.where(
        source_id[order] == min_id, source_word[order], _NO_SOURCE
    )
    earliest[:, order] = min_id, np.repeat(
        np.minimum.reduceat(candidate_words, groups[:-1]), sizes
    )
    return list(earliest)


def _confirm_repeats(
    exchange: Exchange, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    """Filter to windows that have a source in an earlier document and route them by their own document id."""
    (
        hash_high,
        hash_low,
        has_source,
        id_delta,
        word_delta,
        doc_id,
        variant,
        word,
        start,
        size,
    ) = inbox.columns()
    candidate_id = np.where(has_source, doc_id - id_delta, _NO_SOURCE)
    source_id, source_word = _earliest_sources(
        hash_high, hash_low, candidate_id, word - word_delta
    )
    columns = [
        column[source_id < doc_id]
        for column in (doc_id, variant, word, source_id, source_word, start, size)
    ]
    yield exchange.send(exchange.shard_of(columns[0]), *columns)


def _merge_consecutive_windows(
    window: int, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    doc_id, variant, word, source_id, source_word, start, size = _deduplicate_rows(
        inbox.columns(), keys=3
    )
    runs = run_offsets(
        doc_id, variant, word - np.arange(len(word)), source_id, word - source_word
    )
    first, last = runs[:-1], runs[1:] - 1
    yield pa.record_batch(
        {
            "id": doc_id[first],
            "variant": variant[first],
            "word": word[first],
            "end_word": word[last] + window,
            "start": start[first],
            "end": start[last] + size[last],
            "source_id": source_id[first],
            "source_word": source_word[first],
        }
    )


def _deduplicate_rows(columns: list[np.ndarray], keys: int) -> list[np.ndarray]:
    """Deduplicate rows on the first `keys` columns and return them in ascending key order."""
    order = np.lexsort(columns[:keys][::-1])
    order = order[changes(*(column[order] for column in columns[:keys]))]
    return [column[order] for column in columns]
