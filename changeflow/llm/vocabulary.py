"""Encode documents as sequences of word-level token ids for the n-gram models.

Texts are split on ASCII whitespace with A-Z lowercased, and words are identified by their 64-bit hashes.
Token ids are assigned in descending order of frequency, so most ids are small and compress well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.arrays import (
    dictionary,
    factorize,
    find_indices_sorted,
    lengths_to_offsets,
    run_offsets,
    stable_argsort,
    spread,
    sum_by_code,
)
from changeflow.llm.columns import Columns, pack
from changeflow.llm.documents import annotate
from changeflow.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    ShardReader,
    create_exchange,
    map_payloads,
    shard_row,
)
from changeflow.llm.steps import StepStore, write_step
from changeflow.llm.words import TextBatch, WordBatch

# BOUNDARY is the end-of-document token, and also serves as the context for a document's first word.
NO_WORD, UNKNOWN, BOUNDARY, FIRST_WORD = range(4)

# A batch's id is its first row id, whose high bits are the input partition id. A prime modulus avoids shard skew.
_BATCH_MODULUS = 1_000_000_007


@dataclass(frozen=True)
class Corpus:
    """Tokenized documents.

    `documents` has the input columns except the text, plus a unique `row` id and `n_tokens`. Each row of `batches`
    stores the row ids, token counts, training flags and tokens of a batch of documents.
    """

    documents: DataFrame
    batches: DataFrame


@dataclass(frozen=True)
class _DictEncodedCorpus:
    """A `Corpus` whose words are still indices into their batch's row of `dictionaries`.

    The dictionaries hold incompressible hashes, so they are stored separately to keep them out of `batches` shuffles.
    """

    documents: DataFrame
    batches: DataFrame
    dictionaries: DataFrame


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded training counts: each token id in `[bounds[i], bounds[i + 1])` occurs `counts[i]` times.

    N tokens have at most sqrt(2 N) distinct counts, so this fits in any task's memory regardless of vocabulary size.
    """

    bounds: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, num_docs: int, counts: np.ndarray, num_words: np.ndarray
    ) -> Frequencies:
        """Build from the distinct counts in descending order and the number of words with each count."""
        return cls(
            lengths_to_offsets(np.append([1, 1, 1], num_words)),
            np.append([0, 0, num_docs], counts).astype(np.int64),
        )

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return int(self.bounds[-1])

    @property
    def tokens(self) -> int:
        return int(np.diff(self.bounds) @ self.counts)

    @property
    def distinct(self) -> int:
        return int(np.diff(self.bounds) @ (self.counts > 0))

    def step_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return each token's index into `counts`."""
        return np.searchsorted(self.bounds, tokens, "right") - 1


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary saved by `encode_corpus`. `words` holds sorted hashes and their token ids per `exchange` shard."""

    words: DataFrame
    exchange: Exchange

    def tagged(self, tags: DataFrame, width: int, steps: StepStore) -> Vocabulary:
        """Return a vocabulary where each `token` in `tags` is packed with its `count` as `count * width + token`."""
        with StepStore(tags.sparkSession) as temp_steps:
            # Materialize first: after a broadcast join, each task would start a second Python worker, and executors
            # keep all their workers, along with their memory, for the rest of the application.
            entries = temp_steps.stage(
                map_payloads(self.words, _entries, "shard long, word long, token long")
            )
            tagged_id = F.zeroifnull("count") * width + F.col("token")
            messages = self.exchange.send_rows(
                entries.join(tags, "token", "left").select("shard", "word", tagged_id)
            )
            return replace(
                self,
                words=steps.stage(
                    self.exchange.per_shard(
                        _sort_vocabulary_entries, MESSAGE_SCHEMA, messages
                    )
                ),
            )

    def encode(
        self,
        docs: DataFrame,
        is_training: bool,
        steps: StepStore,
        exchange: Exchange | None = None,
    ) -> Corpus:
        """Encode the `text` column of `docs` as a corpus. Out-of-vocabulary words map to UNKNOWN.

        Pass an `exchange` sized for `docs` to skip the scan that measures them.
        """
        return encode_with_vocabulary(
            docs,
            self.words,
            self.exchange.shards,
            exchange or create_exchange(docs),
            steps,
            is_training,
        )


def encode_corpus(
    docs: DataFrame,
    is_training: Column,
    exchange: Exchange,
    steps: StepStore,
    vocabulary_path: str | None = None,
) -> tuple[Corpus, Frequencies]:
    """Encode the `text` column of `docs`, building an uncapped vocabulary from the rows where `is_training` is true.

    Each batch sends its distinct words and their counts to the vocabulary shards, which respond with token ids.
    If `vocabulary_path` is set, the vocabulary is also written to that new location, one row per shard.
    """
    with StepStore(docs.sparkSession) as temp_steps:
        dict_encoded = _dict_encode_corpus(
            docs.withColumn("training", F.coalesce(is_training, F.lit(False))),
            temp_steps,
        )
        requests = _build_lookup_requests(dict_encoded, exchange)
        shard_histograms = temp_steps.stage(
            exchange.per_shard(
                _build_count_histogram, "shard long, count long, words long", requests
            )
        )
        histogram = (
            shard_histograms.groupBy("count")
            .sum("words")
            .toArrow()
            .sort_by([("count", "descending")])
        )
        num_training_docs = dict_encoded.documents.filter("training").count()
        frequencies = Frequencies.of(
            num_training_docs, *(column.to_numpy() for column in histogram.columns)
        )

        # Words with the same count are assigned ids in shard order.
        shard_offset = F.sum("words").over(
            Window.partitionBy("count").orderBy("shard")
        ) - F.col("words")
        offsets = exchange.send_rows(
            shard_histograms.select("shard", "count", shard_offset.alias("before"))
        )
        responses = exchange.per_shard(
            partial(_assign_and_send_token_ids, exchange, frequencies),
            MESSAGE_SCHEMA,
            offsets,
            requests,
        )
        if vocabulary_path:
            write_step(
                exchange.per_shard(
                    partial(_build_vocabulary_entries, frequencies),
                    MESSAGE_SCHEMA,
                    offsets,
                    requests,
                ),
                vocabulary_path,
            )
        batches = _apply_lookup_responses(dict_encoded.batches, responses, exchange)
        return (
            Corpus(steps.stage(dict_encoded.documents), steps.stage(batches)),
            frequencies,
        )


def encode_with_vocabulary(
    docs: DataFrame,
    vocabulary: DataFrame,
    num_shards: int,
    exchange: Exchange,
    steps: StepStore,
    is_training: bool = False,
) -> Corpus:
    """Encode the `text` column of `docs` using a `vocabulary` that `encode_corpus` saved in `num_shards` shards.

    The lookup uses its own step store, so all word hashes are deleted from disk before the batches are shuffled.
    """
    vocabulary_exchange = replace(exchange, shards=num_shards)
    with StepStore(docs.sparkSession) as temp_steps:
        with StepStore(docs.sparkSession) as lookup_steps:
            dict_encoded = _dict_encode_corpus(
                docs.withColumn("training", F.lit(is_training)), lookup_steps
            )
            requests = _build_lookup_requests(dict_encoded, vocabulary_exchange)
            matches = vocabulary_exchange.per_shard(
                partial(_look_up_token_ids, exchange),
                MESSAGE_SCHEMA,
                vocabulary,
                requests,
            )
            responses = temp_steps.stage(matches)
            documents = steps.stage(dict_encoded.documents)
            batches = temp_steps.stage(dict_encoded.batches)
        return Corpus(
            documents,
            steps.stage(_apply_lookup_responses(batches, responses, exchange)),
        )


def _build_lookup_requests(corpus: _DictEncodedCorpus, exchange: Exchange) -> DataFrame:
    return exchange.deliver(
        map_payloads(
            corpus.dictionaries, partial(_request_token_ids, exchange), MESSAGE_SCHEMA
        )
    )


def _apply_lookup_responses(
    batches: DataFrame, responses: DataFrame, exchange: Exchange
) -> DataFrame:
    sharded_batches = batches.withColumn(
        "shard", F.col("shard") % _BATCH_MODULUS % exchange.shards
    )
    return exchange.per_shard(
        _apply_token_ids, MESSAGE_SCHEMA, exchange.deliver(responses), sharded_batches
    )


def _tokenize_batch(batch: pa.RecordBatch) -> WordBatch:
    return TextBatch.of(batch["text"]).lower().words()


def _insert_boundary_tokens(
    token_ids: np.ndarray, doc_lengths: np.ndarray
) -> np.ndarray:
    return np.insert(token_ids, np.cumsum(doc_lengths), BOUNDARY)


def _dict_encode_corpus(docs: DataFrame, steps: StepStore) -> _DictEncodedCorpus:
    """Assign row ids and dictionary-encode each batch, storing the indices and dictionary on its first row."""

    def encode_batch(batch: pa.RecordBatch) -> list:
        words = _tokenize_batch(batch)
        is_training = batch["training"].to_numpy(False)
        word_indices, *entries = _dict_encode_words(words, is_training)
        payloads = pack(
            [batch["row"].to_numpy(), words.counts + 1, is_training, word_indices]
        ), pack(entries)
        return [
            words.counts + 1,
            *(
                pa.array([payload, *[None] * (batch.num_rows - 1)], pa.binary())
                for payload in payloads
            ),
        ]

    def select_payloads(column: str) -> DataFrame:
        return staged.filter(f"{column} IS NOT NULL").selectExpr(
            "row AS shard", f"{column} AS payload"
        )

    with_row_ids = docs.withColumn("row", F.monotonically_increasing_id())
    staged = steps.stage(
        annotate(
            with_row_ids,
            encode_batch,
            "n_tokens long, payload binary, _dictionary binary",
        )
    )
    return _DictEncodedCorpus(
        staged.drop("payload", "_dictionary"),
        select_payloads("payload"),
        select_payloads("_dictionary"),
    )


def _dict_encode_words(words: WordBatch, is_training: np.ndarray) -> Columns:
    """Return word indices into a per-batch dictionary (most frequent first), plus its hashes and training counts."""
    unique_hashes, codes = dictionary(words.hashes)
    order = stable_argsort(len(codes) - np.bincount(codes))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    counts = np.bincount(
        codes[np.repeat(is_training, words.counts)], minlength=len(unique_hashes)
    )
    return [ranks[codes], unique_hashes[order], counts[order]]


def _request_token_ids(
    exchange: Exchange, batch: int, columns: Columns
) -> Iterator[pa.RecordBatch]:
    hashes, counts = columns
    yield exchange.send(
        exchange.shard_of(hashes),
        hashes,
        counts,
        np.full(len(hashes), batch),
        np.arange(len(hashes)),
    )


def _sum_word_counts(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_indices, codes = factorize(hashes)
    return codes, sum_by_code(codes, counts, len(first_indices))


def _build_count_histogram(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    _, totals = _sum_word_counts(*inbox.columns()[:2])
    counts, num_words = np.unique(totals[totals > 0], return_counts=True)
    yield pa.record_batch(
        {
            "shard": np.full(len(counts), inbox.shard),
            "count": counts,
            "words": num_words,
        }
    )


def _assign_token_ids(
    frequencies: Frequencies, inbox: ShardReader
) -> Iterator[Columns]:
    """Yield the hashes, batch ids, dictionary indices and token ids of requested words seen in training, if any."""
    if offset_columns := inbox.columns(0):
        hashes, counts, batch_ids, dict_indices = inbox.columns(1)
        codes, totals = _sum_word_counts(hashes, counts)
        sorted_codes = stable_argsort(totals)[np.count_nonzero(totals == 0) :]
        shard_counts, shard_offsets = (
            column[stable_argsort(offset_columns[0])] for column in offset_columns
        )
        count_indices = FIRST_WORD + np.searchsorted(
            -frequencies.counts[FIRST_WORD:], -shard_counts
        )
        token_ids = np.full(len(totals), UNKNOWN)
        token_ids[sorted_codes] = spread(
            frequencies.bounds[count_indices] + shard_offsets,
            np.diff(run_offsets(totals[sorted_codes])),
        )
        yield [
            column[totals[codes] > 0]
            for column in (hashes, batch_ids, dict_indices, token_ids[codes])
        ]


def _assign_and_send_token_ids(
    exchange: Exchange, frequencies: Frequencies, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    return (
        _send_token_ids(exchange, *columns)
        for _, *columns in _assign_token_ids(frequencies, inbox)
    )


def _build_vocabulary_entries(
    frequencies: Frequencies, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    for hashes, _, _, token_ids in _assign_token_ids(frequencies, inbox):
        first_indices, _ = factorize(hashes)
        yield shard_row(inbox.shard, [hashes[first_indices], token_ids[first_indices]])


def _entries(shard: int, columns: Columns) -> Iterator[pa.RecordBatch]:
    hashes, token_ids = columns
    yield pa.record_batch(
        {"shard": np.full(len(hashes), shard), "word": hashes, "token": token_ids}
    )


def _sort_vocabulary_entries(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    hashes, token_ids = inbox.columns()
    order = np.argsort(hashes)
    yield shard_row(inbox.shard, [hashes[order], token_ids[order]])


def _look_up_token_ids(
    exchange: Exchange, inbox: ShardReader
) -> Iterator[pa.RecordBatch]:
    for vocabulary_hashes, token_ids in inbox.parcels(0):
        for hashes, _, batch_ids, dict_indices in inbox.chunks(1):
            positions = find_indices_sorted(vocabulary_hashes, hashes)
            yield _send_token_ids(
                exchange,
                batch_ids[positions >= 0],
                dict_indices[positions >= 0],
                token_ids[positions[positions >= 0]],
            )


def _send_token_ids(
    exchange: Exchange,
    batch: np.ndarray,
    dict_indices: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    return exchange.send(
        batch % _BATCH_MODULUS % exchange.shards, batch, dict_indices, token_ids
    )


def _apply_token_ids(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    batch_ids, dict_indices, token_ids = inbox.columns(0) or np.zeros((3, 0), np.int64)
    for row_ids, lengths, is_training, word_indices in inbox.parcels(1):
        id_lookup = np.full(word_indices.max(initial=-1) + 1, UNKNOWN)
        id_lookup[dict_indices[batch_ids == row_ids[0]]] = token_ids[
            batch_ids == row_ids[0]
        ]
        yield shard_row(
            int(row_ids[0]),
            [
                row_ids,
                lengths,
                is_training,
                _insert_boundary_tokens(id_lookup[word_indices], lengths - 1),
            ],
        )
