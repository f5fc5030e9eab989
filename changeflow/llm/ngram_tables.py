"""Per-shard n-gram count tables and the partitioning scheme that assigns n-grams to shards."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from changeflow.llm.arrays import (
    factorize,
    splitmix64,
    lengths_to_segment_ids,
    sum_by_code,
)
from changeflow.llm.columns import Columns
from changeflow.llm.exchange import Exchange
from changeflow.llm.vocabulary import BOUNDARY, NO_WORD, Frequencies


@dataclass(frozen=True)
class Placement:
    """Partitions n-grams by their second-to-last word, which is shared by a token's n-grams of every order.

    This keeps backoff through all orders local to one shard. A word that is too frequent for one shard is split into
    salt buckets (`pieces`) by the word that follows it. A bucket may then need the backoff weight of a longer context
    that it does not contain, so each such context is also recorded with NO_WORD in a *home* bucket, which supplies
    that weight.
    """

    order: int
    exchange: Exchange
    width: int
    pieces: np.ndarray

    @classmethod
    def of(cls, order: int, exchange: Exchange, frequencies: Frequencies) -> Placement:
        """Derive the number of salt buckets per word from the word frequencies.

        At most two words per shard are split. They have the lowest ids, so `pieces` only needs to list those.
        """
        if order < 2:
            raise ValueError("an n-gram model has at least order 2")
        relative_freq = frequencies.counts / max(frequencies.tokens, 1)
        n_buckets = np.clip(
            np.ceil(2 * exchange.shards * relative_freq), 1, exchange.shards
        ).astype(np.int64)
        cutoff = np.flatnonzero(n_buckets > 1).max(initial=0) + 1
        buckets_per_word = np.repeat(
            n_buckets[:cutoff], np.diff(frequencies.bounds)[:cutoff]
        )
        return cls(order, exchange, frequencies.size, np.append(buckets_per_word, 1))

    def pieces_of(self, previous_word: np.ndarray) -> np.ndarray:
        return self.pieces.take(previous_word, mode="clip")

    def shard_of(self, previous_word: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return (self.exchange.shard_of(previous_word) + salt) % self.exchange.shards

    def records(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, Columns]:
        """Build a record for the n-gram ending at each token, plus home-bucket records for split contexts.

        `tokens` must contain whole documents. Returns each record's token index, shard and words (last to oldest).
        """
        words = [tokens, np.roll(tokens, 1)]
        while len(words) < self.order:
            words.append(
                np.where(words[-1] == BOUNDARY, BOUNDARY, np.roll(words[-1], 1))
            )
        n_buckets = self.pieces_of(words[1])
        split_idx = np.flatnonzero(n_buckets > 1)
        salt = np.zeros(len(tokens) + len(split_idx), np.int64)
        salt[split_idx] = splitmix64(tokens[split_idx]) % n_buckets[split_idx]
        salt[len(tokens) :] = (
            splitmix64(words[2 if self.order > 2 else 0][split_idx])
            % n_buckets[split_idx]
        )
        history = [np.append(column, column[split_idx]) for column in words[1:]]
        last_word = np.append(tokens, np.full(len(split_idx), NO_WORD))
        return (
            np.append(np.arange(len(tokens)), split_idx),
            self.shard_of(history[0], salt),
            [last_word, *history],
        )


@dataclass(frozen=True)
class Level:
    """A shard's n-grams of a single order (2 or higher), stored as one level of a reverse context trie.

    A context is encoded as `parent_idx * width + oldest_word`, where `parent_idx` indexes the level below, or is 0 for
    a single word. An n-gram is encoded as `context_idx * width + last_word`, where `context_idx` indexes `contexts`.
    Both arrays are sorted in ascending order.
    """

    contexts: np.ndarray
    ngrams: np.ndarray
    counts: np.ndarray


def count_levels(
    words: Columns, counts: np.ndarray, width: int, continuations: bool
) -> list[Level]:
    """Aggregate highest-order records, with `words` ordered last to oldest, and derive the lower orders.

    With `continuations`, lower orders use continuation counts (the number of distinct preceding words), except for
    n-grams that start a document.
    """
    last_word, *history = words
    context_idx, contexts = 0, []
    for older_word in history:
        keys = context_idx * width + older_word
        first_idx, context_idx = factorize(keys)
        contexts.append(keys[first_idx])

    levels, (context_idx, last_word, counts) = [], (
        column[last_word != NO_WORD] for column in (context_idx, last_word, counts)
    )
    for level_contexts in reversed(contexts):
        if levels and continuations:
            counts = np.where(
                level_contexts[context_idx] % width == BOUNDARY, counts, 1
            )
        keys = context_idx * width + last_word
        first_idx, ngram_idx = factorize(keys)
        counts = sum_by_code(ngram_idx, counts, len(first_idx))
        levels.append(Level(level_contexts, keys[first_idx], counts))
        context_idx, last_word = (
            level_contexts[context_idx[first_idx]] // width,
            last_word[first_idx],
        )
    return levels[::-1]


def levels_to_columns(levels: Sequence[Level], width: int) -> Columns:
    """Serialize the levels to a columnar layout that compresses well."""
    columns = []
    for level in levels:
        context_idx, last_word = np.divmod(level.ngrams, width)
        ngrams_per_context = np.bincount(context_idx, minlength=len(level.contexts))
        columns += [
            *np.divmod(level.contexts, width),
            ngrams_per_context,
            last_word,
            level.counts,
        ]
    return columns


def columns_to_levels(columns: Columns, width: int) -> list[Level]:
    return [
        Level(
            parent_idx * width + oldest_word,
            lengths_to_segment_ids(ngrams_per_context) * width + last_word,
            counts,
        )
        for parent_idx, oldest_word, ngrams_per_context, last_word, counts in (
            columns[i : i + 5] for i in range(0, len(columns), 5)
        )
    ]
