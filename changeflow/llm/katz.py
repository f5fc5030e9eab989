"""Score documents with a Katz backoff model trained on the same corpus (Katz, 1987)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import lengths_to_offsets
from changeflow.llm.columns import Columns
from changeflow.llm.documents import with_doc_key
from changeflow.llm.exchange import create_exchange, map_payloads
from changeflow.llm.ngram_model import NgramCounts, NgramModel
from changeflow.llm.ngram_tables import Placement
from changeflow.llm.steps import StepStore, keep
from changeflow.llm.vocabulary import Frequencies, encode_corpus, encode_with_vocabulary
from changeflow.session import create_small_df

ORDER = 3
# Counts above this value are considered reliable and are not discounted.
DISCOUNTED_COUNTS = 5


def katz_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    store_at: str | None = None,
) -> DataFrame:
    """Train on all rows where `is_training` is true, then score every row. Nothing is pruned or sampled.

    A text's tokens are its words (see `vocabulary`) followed by an end-of-text token. Returns `doc_id`, `held_out`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `score` (the log10 probability of the tokens) and
    `base_score` (the same under a baseline unigram model with add-one smoothing). If `store_at` is set, the model's
    tables are saved to that new path for use by `stored_model_scores`.

    Null and empty texts contain only the end-of-text token. Every row is counted and scored regardless of its id,
    including duplicates. Rows where `is_training` is null are held out. All out-of-vocabulary words share one
    probability; with no training data, it is 1 and all scores are 0. Long texts are not truncated, other columns are
    ignored, and empty input gives empty output.
    """
    texts = with_doc_key(docs, is_training.alias("training")).select(
        "doc_id", "text", "training"
    )
    exchange = create_exchange(texts)
    with StepStore(docs.sparkSession) as steps:
        vocabulary_path = store_at and f"{store_at}/vocabulary"
        corpus, frequencies = encode_corpus(
            texts, F.col("training"), exchange, steps, vocabulary_path
        )
        counts = NgramCounts.of(
            corpus,
            Placement.of(order, exchange, frequencies),
            continuations=False,
            steps=steps,
        )
        model = NgramModel.of(
            counts, KatzBackoff.of(frequencies, counts.tallies), steps
        )
        if store_at:
            _save_model(model, frequencies, store_at)
        scored = model.score(corpus, exchange, steps)
        baseline = map_payloads(
            corpus.batches,
            partial(_score_add_one, frequencies),
            "row long, n_known long, base_score double",
        )
        columns = (
            "n_tokens",
            "n_known",
            f"{frequencies.tokens}L AS train_tokens",
            "base_score",
            "score",
        )
        return keep(
            scored.join(baseline, "row").selectExpr(
                "doc_id", "NOT training AS held_out", *columns
            )
        )


def stored_model_scores(docs: DataFrame, model_path: str) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens` and `score` under the model that `katz_scores` saved to `model_path`."""
    table_names = ("summary", "vocabulary", "counts", "weights")
    texts = with_doc_key(docs).select("doc_id", "text")
    summary, vocabulary, count_tables, weights = (
        docs.sparkSession.read.parquet(f"{model_path}/{name}") for name in table_names
    )
    order, num_shards, *arrays = summary.first()
    bounds, word_counts, counts_of_counts = map(np.array, arrays)
    exchange = create_exchange(texts)
    frequencies = Frequencies(bounds, word_counts)
    counts = NgramCounts(
        Placement.of(order, replace(exchange, shards=num_shards), frequencies),
        count_tables,
        counts_of_counts,
    )
    with StepStore(docs.sparkSession) as steps:
        corpus = encode_with_vocabulary(texts, vocabulary, num_shards, exchange, steps)
        scored = NgramModel(
            counts, KatzBackoff.of(frequencies, counts_of_counts), weights
        ).score(corpus, exchange, steps)
        return keep(scored.select("doc_id", "n_tokens", "score"))


def _save_model(model: NgramModel, frequencies: Frequencies, model_path: str) -> None:
    """Write the sharded tables first, then the single metadata row needed to load them."""
    placement = model.counts.placement
    model.counts.tables.write.parquet(f"{model_path}/counts")
    model.weights.write.parquet(f"{model_path}/weights")
    arrays = (
        array.tolist()
        for array in (frequencies.bounds, frequencies.counts, model.counts.tallies)
    )
    schema = "order long, shards long, bounds array<long>, counts array<long>, tallies array<array<long>>"
    summary = create_small_df(
        model.weights.sparkSession,
        [(placement.order, placement.exchange.shards, *arrays)],
        schema,
    )
    summary.write.parquet(f"{model_path}/summary")


@dataclass(frozen=True)
class KatzBackoff:
    """Katz smoothing: seen n-grams get Good-Turing discounted probabilities, and unseen ones back off to the lower order.

    The backoff weight is the leftover probability mass divided by the lower-order probability of the unseen words, so
    each context sums to exactly 1. A context with no discounted mass gets one pseudocount to avoid zero probabilities.
    """

    frequencies: Frequencies
    unigrams: np.ndarray
    taken: list[np.ndarray]

    @classmethod
    def of(cls, frequencies: Frequencies, counts_of_counts: np.ndarray) -> KatzBackoff:
        counts = frequencies.counts
        num_words = np.diff(frequencies.bounds)
        unigram_counts_of_counts = np.array(
            [num_words[counts == count].sum() for count in range(DISCOUNTED_COUNTS + 2)]
        )
        discounts = good_turing_discounts(unigram_counts_of_counts).take(
            counts, mode="clip"
        )
        total_discount = discounts @ num_words
        adjusted_counts = np.where(counts > 0, counts - discounts, total_discount or 1)
        return cls(
            frequencies,
            adjusted_counts / (frequencies.tokens + (total_discount == 0)),
            [good_turing_discounts(row) for row in counts_of_counts],
        )

    def unigram(self, tokens: np.ndarray) -> np.ndarray:
        return self.unigrams[self.frequencies.step_of(tokens)]

    def discounts(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.taken[order - 2].take(counts, mode="clip")

    def weights(
        self,
        total_count: np.ndarray,
        total_discount: np.ndarray,
        lower_order_mass: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        denominator = total_count + (total_discount == 0)
        return denominator, np.where(
            total_discount == 0, 1, total_discount
        ) / denominator / (1 - lower_order_mass)

    def combine(
        self, discounted_prob: np.ndarray, backoff_prob: np.ndarray
    ) -> np.ndarray:
        return np.where(discounted_prob > 0, discounted_prob, backoff_prob)


def good_turing_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Return the Katz discount to subtract from each count 0, 1, 2, ..., given the number of n-grams with each count.

    The last entry is 0 and applies to all reliable counts. A discount is also 0 when the data is too sparse to give a
    ratio in (0, 1).
    """
    min_reliable_count = DISCOUNTED_COUNTS + 1
    counts = np.arange(1, min_reliable_count)
    counts_of_counts = counts_of_counts.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (
            min_reliable_count
            * counts_of_counts[min_reliable_count]
            / counts_of_counts[1]
        )
        ratio = (
            (counts + 1)
            * counts_of_counts[counts + 1]
            / (counts * counts_of_counts[counts])
            - correction
        ) / (1 - correction)
    return np.array(
        [0, *np.where((ratio > 0) & (ratio < 1), counts * (1 - ratio), 0), 0]
    )


def _score_add_one(
    frequencies: Frequencies, _: int, batch: Columns
) -> Iterator[pa.RecordBatch]:
    row_ids, lengths, _, tokens = batch
    freq_buckets = frequencies.step_of(tokens)
    starts = lengths_to_offsets(lengths)[:-1]
    log_probs = np.log10(
        (frequencies.counts + 1) / (frequencies.tokens + frequencies.distinct + 1)
    )
    n_known = np.add.reduceat(np.sign(frequencies.counts)[freq_buckets], starts)
    yield pa.record_batch(
        {
            "row": row_ids,
            "n_known": n_known,
            "base_score": np.add.reduceat(log_probs[freq_buckets], starts),
        }
    )
