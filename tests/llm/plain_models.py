"""Dictionary-based reference implementations of the textbook Katz and Kneser-Ney n-gram models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

from tests.llm.corpus import sliding_windows, split_words

START, END = "<s>", "</s>"


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int, continuations: bool):
        self.order = order
        self.followers = defaultdict(Counter)
        self.tallies = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for context_length in reversed(range(order)):
            self.tallies[context_length], lower_order_counts = (
                Counter(counts.values()),
                Counter(),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    1 if continuations and ngram[1:2] != (START,) else count
                )
            counts = lower_order_counts

    def ngrams(self, text: str | None) -> list[tuple]:
        return sliding_windows(
            (*[START] * (self.order - 1), *split_words(text, lower=True), END),
            self.order,
        )

    def score(self, text: str | None) -> float:
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )

    def total_probability(self, context: tuple) -> float:
        return sum(
            self.probability(context, word)
            for word in [*self.followers[()], "<unknown>"]
        )


class ReferenceKatz(ReferenceModel):
    def __init__(self, texts: list[str | None], order: int):
        super().__init__(texts, order, continuations=False)

    def ratio(self, context_length: int, count: int) -> float:
        n = self.tallies[context_length]
        if count > 5 or n[1] in (0, 6 * n[6]):
            return 1
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    @cache
    def seen(self, context: tuple) -> dict:
        counts = self.followers[context]
        discounted_counts = {
            word: count * self.ratio(len(context), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == dict(counts))
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def backoff(self, context: tuple) -> float:
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in self.seen(context))
            if context
            else 0
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1
        )


class ReferenceKneserNey(ReferenceModel):
    def __init__(self, texts: list[str | None], order: int):
        super().__init__(texts, order, continuations=True)

    def discount(self, context_length: int, count: int) -> float:
        n = self.tallies[context_length]
        count = min(count, 3)
        if not n[count] or not n[1] + n[2]:
            return count / 2
        discount = (
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
        )
        return discount if 0 < discount < count else count / 2

    @cache
    def freed(self, context: tuple) -> float:
        return sum(
            self.discount(len(context), count)
            for count in self.followers[context].values()
        )

    def probability(self, context: tuple, word) -> float:
        counts = self.followers[context]
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / (len(counts) + 1)
        )
        if not counts:
            return lower_order_prob
        return (
            counts[word]
            - self.discount(len(context), counts[word])
            + self.freed(context) * lower_order_prob
        ) / counts.total()
