"""N-gram language models with tables sharded across the cluster and a pluggable `Smoothing` strategy.

Training aggregates n-gram counts into one row of packed tables per shard, then stores two weights for every context.
Scoring joins each token's n-gram to its shard, where the recursion from the unigram to the highest order runs locally.
Only per-document sums are shuffled back. The n-gram tables are never collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import (
    factorize,
    find_indices_sorted,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_offsets,
    spread,
    sum_by_code,
)
from changeflow.llm.columns import Columns
from changeflow.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ShardReader,
    map_payloads,
    shard_row,
)
from changeflow.llm.ngram_tables import (
    Level,
    Placement,
    count_levels,
    levels_to_columns,
    columns_to_levels,
)
from changeflow.llm.steps import StepStore
from changeflow.llm.vocabulary import NO_WORD, Corpus
from changeflow.session import union_all

# Largest n-gram count tracked in the counts-of-counts histogram.
TALLIED_COUNTS = 8
# A large corpus is scored in this many passes, each over a subset of the shards, to limit peak shuffle size.
PASSES = 3

# Log probabilities are summed as integer multiples of this unit (fixed point), so sums are order-independent.
LOG_UNIT = 2.0**-32


class Smoothing(Protocol):
    """Assigns an observed n-gram `(count - discount) / denominator` and leaves the remaining mass to lower orders."""

    def unigram(self, tokens: np.ndarray) -> np.ndarray:
        """Return unigram probabilities. During scoring, tokens include their tags; see `Vocabulary.tagged`."""

    def discounts(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""

    def weights(
        self,
        count_sum: np.ndarray,
        discount_sum: np.ndarray,
        lower_order_sum: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's denominator and backoff weight, given the sums of its n-grams' counts, discounts
        and discounted probabilities at the next lower order."""

    def combine(
        self, discounted_prob: np.ndarray, backoff_prob: np.ndarray
    ) -> np.ndarray:
        """Combine the n-gram's discounted probability (0 if unseen) with the weighted lower-order probability."""


@dataclass(frozen=True)
class NgramCounts:
    """Sharded n-gram counts, with one row of `tables` per shard.

    `tallies[order - 2][r]` is the number of n-grams of that order with count `r`.
    """

    placement: Placement
    tables: DataFrame
    tallies: np.ndarray

    @classmethod
    def of(
        cls, corpus: Corpus, placement: Placement, continuations: bool, steps: StepStore
    ) -> NgramCounts:
        """Count the n-grams in the training documents, pre-aggregating each batch before the shuffle."""
        exchange = placement.exchange
        spark = corpus.batches.sparkSession
        counts_df = map_payloads(
            corpus.batches, partial(_send_counts, placement), MESSAGE_SCHEMA
        )
        split_words_df = spark.range(len(placement.pieces) - 1, numPartitions=1)
        records_df = exchange.deliver(
            counts_df.union(
                split_words_df.mapInArrow(
                    partial(_send_split_placeholders, placement), MESSAGE_SCHEMA
                )
            )
        )
        tables_df = exchange.per_shard(
            partial(_count_shard, placement, continuations),
            f"{MESSAGE_SCHEMA}, tallies array<long>",
            records_df,
        )
        tables_df = steps.stage(tables_df)
        counts_of_counts = np.zeros((placement.order - 1, TALLIED_COUNTS + 1), np.int64)
        for pos, count in (
            tables_df.select(F.posexplode("tallies"))
            .groupBy("pos")
            .sum("col")
            .collect()
        ):
            counts_of_counts.flat[pos] = count
        return cls(placement, tables_df.drop("tallies"), counts_of_counts)

    def predecessors(self) -> DataFrame:
        """Return each `token` with its continuation `count`: the number of distinct tokens that precede it."""
        width = self.placement.width

        def count_predecessors(_: int, columns: Columns) -> Iterator[pa.RecordBatch]:
            bigrams = columns_to_levels(columns, width)[0].ngrams
            yield pa.record_batch(
                list(np.unique(bigrams % width, return_counts=True)), ["token", "count"]
            )

        counts_df = map_payloads(
            self.tables, count_predecessors, "token long, count long"
        )
        return counts_df.groupBy("token").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class NgramModel:
    """A smoothed n-gram model. `weights` has one row per shard, with each context's denominator and backoff weight."""

    counts: NgramCounts
    smoothing: Smoothing
    weights: DataFrame

    @classmethod
    def of(
        cls, counts: NgramCounts, smoothing: Smoothing, steps: StepStore
    ) -> NgramModel:
        """Build a model by computing the weights for every context.

        Most contexts are local to one shard. Sums for the contexts of split words are first aggregated across shards.
        """
        placement = counts.placement
        exchange = counts.placement.exchange
        partial_sums_df = map_payloads(
            counts.tables,
            partial(_send_split_sums, placement, smoothing),
            MESSAGE_SCHEMA,
        )
        totals_df = exchange.per_shard(
            partial(_add_split_sums, exchange),
            MESSAGE_SCHEMA,
            exchange.deliver(partial_sums_df),
        )
        weights_df = exchange.per_shard(
            partial(_weigh_contexts, placement, smoothing),
            MESSAGE_SCHEMA,
            counts.tables,
            exchange.deliver(totals_df),
        )
        return cls(counts, smoothing, steps.stage(weights_df))

    def score(self, corpus: Corpus, exchange: Exchange, steps: StepStore) -> DataFrame:
        """Return the corpus's `documents` with a `score` column: the log10 probability of their tokens.

        `exchange` should be sized for the corpus. If a model shard receives more records than fit in one shard of that
        exchange, it is replicated and its records are distributed across the replicas (*lanes*). This balances the load
        both when a small model scores a large corpus and when a hot bigram causes skew.

        Each shuffle stage (leg) of the exchange writes another copy of a pass's records to disk. To compensate, each
        pass processes the batches in as many groups as there are legs.
        """
        placement = self.counts.placement
        spark = corpus.batches.sparkSession
        replica_counts = _estimate_replicas(corpus, placement, exchange.shards)
        lanes = replace(exchange, shards=int(replica_counts.sum()))
        lane_to_shard = lengths_to_segment_ids(replica_counts)
        n_passes = min(PASSES, math.ceil(exchange.shards / exchange.tasks))
        partial_scores = []
        batch_group = F.pmod(F.xxhash64("shard"), F.lit(exchange.legs))
        for lane_ids in np.array_split(
            np.arange(lanes.shards), min(n_passes, lanes.shards)
        ):
            lane_map_df = F.broadcast(
                spark.createDataFrame(
                    pa.table({"shard": lane_to_shard[lane_ids], "lane": lane_ids})
                )
            )
            tables = [
                table.join(lane_map_df, "shard").selectExpr("lane AS shard", "payload")
                for table in (self.counts.tables, self.weights)
            ]
            send = partial(
                _send_tokens,
                placement,
                lanes,
                replica_counts,
                range(lane_ids[0], lane_ids[-1] + 1),
            )
            evaluate = partial(_score_lane, placement, self.smoothing, exchange)
            for group_id in range(exchange.legs):
                records_df = lanes.deliver(
                    map_payloads(
                        corpus.batches.filter(batch_group == group_id),
                        send,
                        MESSAGE_SCHEMA,
                    )
                )
                scored_df = lanes.per_shard(
                    evaluate, MESSAGE_SCHEMA, *tables, records_df
                )
                partial_scores.append(
                    steps.stage(exchange.totals(scored_df).toDF("row", "units"))
                )
        doc_scores_df = (
            union_all(partial_scores)
            .groupBy("row")
            .agg((F.sum("units") * LOG_UNIT).alias("score"))
        )
        return corpus.documents.join(doc_scores_df, "row")


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


def _send_counts(
    placement: Placement, _: int, batch: Columns
) -> Iterator[pa.RecordBatch]:
    _, lengths, is_training, tokens = batch
    _, shard, (last_word, *history) = placement.records(
        tokens[np.repeat(is_training > 0, lengths)]
    )
    key = np.zeros(len(last_word), np.int64)
    for column in [*history, last_word]:
        if (int(key.max(initial=0)) + 1) * placement.width >> 63:
            _, key = factorize(key)
        key = key * placement.width + column
    first_idx, codes = factorize(key)
    yield placement.exchange.send(
        shard[first_idx],
        np.bincount(codes),
        *(column[first_idx] for column in [last_word, *history]),
    )


def _send_split_placeholders(
    placement: Placement, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a zero-count record for every salt bucket of each split word, so each gets the word's backoff weight."""
    for batch in batches:
        n_buckets = placement.pieces_of(batch["id"].to_numpy())
        previous_word = np.repeat(batch["id"].to_numpy(), n_buckets)
        padding = np.full(len(previous_word), NO_WORD)
        shard = placement.shard_of(previous_word, spread(0, n_buckets))
        older_words = [padding] * (placement.order - 2)
        yield placement.exchange.send(
            shard, np.zeros_like(shard), padding, previous_word, *older_words
        )


def _count_shard(
    placement: Placement, continuations: bool, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    counts, *words = inbox.columns()
    levels = count_levels(words, counts, placement.width, continuations)
    low_counts = (level.counts[level.counts <= TALLIED_COUNTS] for level in levels)
    counts_of_counts = [
        np.bincount(level_counts, minlength=TALLIED_COUNTS + 1)
        for level_counts in low_counts
    ]
    row = shard_row(inbox.shard, levels_to_columns(levels, placement.width))
    yield row.append_column("tallies", pa.array([np.concatenate(counts_of_counts)]))


def _context_sums(levels: list[Level], width: int, smoothing: Smoothing) -> Columns:
    """Return three per-context sums over this shard's n-grams, concatenated across levels.

    The sums are of counts, discounts, and discounted counts at the next lower order (unigram probabilities for bigrams).
    """
    sums = []
    lower_level = None
    lower_discounted = None
    for order, level in enumerate(levels, 2):
        context_idx, last_word = np.divmod(level.ngrams, width)
        if lower_level is None:
            lower_values = smoothing.unigram(last_word)
        else:
            lower_values = lower_discounted[
                find_indices_sorted(
                    lower_level.ngrams,
                    level.contexts[context_idx] // width * width + last_word,
                )
            ]
        discounts = smoothing.discounts(order, level.counts)
        sums.append(
            [
                sum_by_code(context_idx, values, len(level.contexts))
                for values in (level.counts, discounts, lower_values)
            ]
        )
        lower_level = level
        lower_discounted = level.counts - discounts
    return [np.concatenate(column) for column in zip(*sums, strict=True)]


def _send_split_sums(
    placement: Placement, smoothing: Smoothing, shard: int, table: Columns
) -> Iterator[pa.RecordBatch]:
    """Emit this shard's partial sums for each context of a split word, keyed by a hash of the context's words."""
    levels = columns_to_levels(table, placement.width)
    hashes = []
    is_split = []
    for level in levels:
        parent_idx, oldest_word = np.divmod(level.contexts, placement.width)
        is_split.append(
            is_split[-1][parent_idx] if hashes else placement.pieces_of(oldest_word) > 1
        )
        hashes.append(
            splitmix64(hashes[-1][parent_idx] + oldest_word if hashes else oldest_word)
        )
    if len(positions := np.flatnonzero(np.concatenate(is_split))):
        keys = np.concatenate(hashes)[positions]
        sums = _context_sums(levels, placement.width, smoothing)
        source_shard = np.full(len(positions), shard)
        exchange = placement.exchange
        yield exchange.send(
            exchange.shard_of(keys),
            keys,
            source_shard,
            positions,
            *(column[positions] for column in sums),
        )


def _add_split_sums(exchange: Exchange, inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    keys, source_shard, positions, *sums = inbox.columns()
    first_idx, context_idx = factorize(keys)
    spans_shards = np.bincount(context_idx)[context_idx] > 1
    totals = (
        sum_by_code(context_idx, column, len(first_idx))[context_idx[spans_shards]]
        for column in sums
    )
    yield exchange.send(source_shard[spans_shards], positions[spans_shards], *totals)


def _weigh_contexts(
    placement: Placement, smoothing: Smoothing, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    levels = columns_to_levels(inbox.columns(0), placement.width)
    sums = _context_sums(levels, placement.width, smoothing)
    for positions, *totals in inbox.parcels(1):
        for column, total in zip(sums, totals, strict=True):
            column[positions] = total
    weights, denominators = [], np.ones(1)
    for level, start in zip(
        levels,
        lengths_to_offsets([len(level.contexts) for level in levels]),
        strict=False,
    ):
        count_sum, discount_sum, lower_order_sum = (
            column[start : start + len(level.contexts)] for column in sums
        )
        parent_idx = level.contexts // placement.width
        denominators, backoffs = smoothing.weights(
            count_sum, discount_sum, lower_order_sum / denominators[parent_idx]
        )
        weights += [denominators, backoffs]
    yield shard_row(inbox.shard, weights)


def _estimate_replicas(
    corpus: Corpus, placement: Placement, n_partitions: int
) -> np.ndarray:
    """Estimate the replicas each model shard needs so that each serves about `1 / n_partitions` of the records."""

    def count_records_by_shard(_: int, batch: Columns) -> Iterator[pa.RecordBatch]:
        counts = np.bincount(placement.records(batch[-1] % placement.width)[1])
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["shard", "records"]
        )

    counts_df = (
        map_payloads(corpus.batches, count_records_by_shard, "shard long, records long")
        .groupBy("shard")
        .sum("records")
    )
    shard, record_counts = (column.to_numpy() for column in counts_df.toArrow().columns)
    load = sum_by_code(shard, record_counts, placement.exchange.shards)
    return np.maximum(np.rint(load / max(load.sum(), 1) * n_partitions), 1).astype(
        np.int64
    )


def _send_tokens(
    placement: Placement,
    lanes: Exchange,
    copies: np.ndarray,
    own: range,
    number: int,
    batch: Columns,
) -> Iterator[pa.RecordBatch]:
    """Emit the batch's records for the lanes in this pass (`own`).

    Each batch is routed to one lane per shard. The last word of each n-gram keeps its tag.
    """
    row_ids, lengths, _, tokens = batch
    token_idx, shard, words = placement.records(tokens % placement.width)
    words[0][: len(tokens)] = tokens
    lane = (
        lengths_to_offsets(copies)[:-1]
        + splitmix64(splitmix64(np.array([number])) + np.arange(len(copies))) % copies
    )[shard]
    selected = np.flatnonzero((lane >= own.start) & (lane < own.stop))
    yield lanes.send(
        lane[selected],
        np.repeat(row_ids, lengths)[token_idx[selected]],
        *(column[selected] for column in words),
    )


def _score_lane(
    placement: Placement, smoothing: Smoothing, exchange: Exchange, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    """Compute each token's smoothed probability from the unigram up, and emit log-probability sums per document."""
    width = placement.width
    levels = columns_to_levels(inbox.columns(0), width)
    weights = inbox.columns(1)
    for row_ids, tagged_tokens, *history in inbox.chunks(2):
        last_word = tagged_tokens % width
        probability = smoothing.unigram(tagged_tokens)
        backoff_product = np.ones(len(row_ids))
        active, context_idx = np.arange(len(row_ids)), 0
        for depth, level in enumerate(levels):
            # A context unseen in training leaves the probability unchanged, as does any longer context.
            context_idx = find_indices_sorted(
                level.contexts, context_idx * width + history[depth][active]
            )
            active = active[context_idx >= 0]
            context_idx = context_idx[context_idx >= 0]
            denominator = weights[2 * depth][context_idx]
            backoff = weights[2 * depth + 1][context_idx]
            counts = np.append(level.counts, 0)[
                find_indices_sorted(
                    level.ngrams, context_idx * width + last_word[active]
                )
            ]
            discounted_prob = (
                counts - smoothing.discounts(depth + 2, counts)
            ) / denominator
            probability[active] = smoothing.combine(
                discounted_prob, backoff * probability[active]
            )
            backoff_product[active] *= backoff
        # For a split word, divide out this bucket's possibly incomplete backoff weights; the home bucket supplies them.
        is_split = placement.pieces_of(history[0]) > 1
        factor = np.where(
            last_word == NO_WORD,
            backoff_product,
            np.where(is_split, probability / backoff_product, probability),
        )
        starts = run_offsets(row_ids)[:-1]
        yield exchange.send(
            exchange.shard_of(row_ids[starts]),
            row_ids[starts],
            np.add.reduceat(to_log_units(factor), starts),
        )
