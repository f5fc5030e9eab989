"""Filter documents by perplexity under an interpolated modified Kneser-Ney model trained on trusted text.

Training uses every distinct trusted text without pruning, and every document is scored. A model gives its training
data far lower perplexity than other good text, so documents are split into folds by text hash, and each fold is scored
by a model trained on the trusted texts of the other folds. Each language's threshold is a high quantile of its trusted
documents' perplexities, so about that fraction of good text passes however noisy the corpus is; with only n trusted
documents, at most about n / (n + 1) passes. A language with no trusted documents uses the quantile of its other ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import lengths_to_offsets, run_offsets, spread, sum_by_code
from changeflow.llm.documents import (
    DOC_KEY,
    with_doc_key,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from changeflow.llm.exchange import create_exchange
from changeflow.llm.ngram_model import NgramCounts, NgramModel
from changeflow.llm.ngram_tables import Placement
from changeflow.llm.steps import StepStore, keep
from changeflow.llm.vocabulary import Vocabulary, encode_corpus
from changeflow.operators.joins import split_by_keys
from changeflow.session import union_all

TRAINING_TEXTS = 20_000

# Number of most frequent tokens whose unigram counts are sent to every task. Other tokens are tagged with their count.
COMMON_TOKENS = 1 << 16

# Perplexity is quantized into this many buckets per power of ten, so an exact quantile needs only a small histogram.
_STEPS_PER_DECADE = 1000
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class QualitySettings:
    """Perplexity filter settings. `quantile` sets the per-language threshold; each of the `folds` costs a training run.

    Training uses all trusted text by default. For a quick run, set `training_bytes` to sample at most that many bytes
    and `TRAINING_TEXTS` texts.
    """

    order: int = 3
    quantile: float = 0.99
    training_bytes: int | None = None
    folds: int = 2

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("holding texts out takes at least 2 folds")


def rate_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Score each row and return its `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity` and `keep` flag.

    `trusted_ids` holds the `doc_id`s of high-quality documents; nulls and duplicates in it are ignored. The threshold
    is inclusive. Null and blank texts are rejected. A null language is treated as a separate language, duplicate rows
    get identical results, and rows with a null id are scored normally. With no trusted text to train on, all non-blank
    texts pass. `max_perplexity` is null only for a language whose texts have no words. Long texts are not truncated,
    columns other than `doc_id`, `text` and `lang` are ignored, and empty input yields empty output.
    """
    with StepStore(docs.sparkSession) as steps:
        return keep(_compute_ratings(docs, trusted_ids, settings, steps).drop(*DOC_KEY))


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> DataFrame:
    """Return the rows of `docs` that pass `rate_quality`, unchanged."""
    with StepStore(docs.sparkSession) as steps:
        rejected_df = _compute_ratings(docs, trusted_ids, settings, steps).filter(
            "NOT keep"
        )
        rejected_df = keep(
            rejected_df.select(*DOC_KEY, _language_join_key()).distinct()
        )
    return restore_passthrough_columns(
        alias_passthrough_columns(docs, _language_join_key()).join(
            rejected_df, [*DOC_KEY, "language"], "left_anti"
        ),
        docs,
    )


def train_kneser_ney(
    docs: DataFrame, order: int, steps: StepStore
) -> tuple[Vocabulary, NgramModel]:
    """Train a Kneser-Ney model on the `text` column of `docs`. Return the vocabulary and the model, both sharded."""
    spark = docs.sparkSession
    exchange = create_exchange(docs)
    with StepStore(spark) as temp_steps:
        vocab_location = temp_steps.new_location()
        corpus, frequencies = encode_corpus(
            docs.select("text"), F.lit(True), exchange, temp_steps, vocab_location
        )
        counts = NgramCounts.of(
            corpus,
            Placement.of(order, exchange, frequencies),
            continuations=True,
            steps=steps,
        )
        predecessors = temp_steps.stage(counts.predecessors())
        smoothing = KneserNey.of(counts, predecessors)
        rare_tokens = predecessors.filter(F.col("token") >= COMMON_TOKENS)
        vocabulary = Vocabulary(spark.read.parquet(vocab_location), exchange).tagged(
            rare_tokens, frequencies.size, steps
        )
    return vocabulary, NgramModel.of(counts, smoothing, steps)


@dataclass(frozen=True)
class KneserNey:
    """Interpolated modified Kneser-Ney smoothing, with separate absolute discounts for counts of 1, 2 and 3 or more.

    The discounted mass goes to the lower order. Lower orders use continuation counts (distinct preceding words), and
    unigrams are interpolated with a uniform distribution over the known tokens plus one unknown token
    (Chen and Goodman, 1998).
    """

    width: int
    common: np.ndarray
    uniform: float
    bigrams: int
    taken: list[np.ndarray]

    @classmethod
    def of(cls, counts: NgramCounts, predecessors: DataFrame) -> KneserNey:
        """Estimate the parameters, collecting only the common tokens' `predecessors` and a histogram of all counts."""
        histogram = (
            predecessors.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
        )
        count, n_tokens = (column.to_numpy() for column in histogram.columns)
        count_of_counts = sum_by_code(count[count < 5], n_tokens[count < 5], 5)
        discounts = [
            absolute_discounts(order_counts)
            for order_counts in (count_of_counts, *counts.tallies)
        ]
        discounted_mass = discounts[0] @ sum_by_code(np.minimum(count, 3), n_tokens, 4)
        common_table = predecessors.filter(F.col("token") < COMMON_TOKENS).toArrow()
        width = counts.placement.width
        common_counts = sum_by_code(
            common_table["token"].to_numpy(),
            common_table["count"].to_numpy(),
            min(width, COMMON_TOKENS) + 1,
        )
        return cls(
            width,
            common_counts,
            (discounted_mass or 1) / (n_tokens.sum() + 1),
            max(int(count @ n_tokens), 1),
            discounts,
        )

    def unigram(self, tokens: np.ndarray) -> np.ndarray:
        tags, token_ids = np.divmod(tokens, self.width)
        predecessors = tags + self.common.take(token_ids, mode="clip")
        return (
            predecessors - self.discounts(1, predecessors) + self.uniform
        ) / self.bigrams

    def discounts(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.taken[order - 1].take(counts, mode="clip")

    def weights(
        self, total: np.ndarray, discounted_mass: np.ndarray, lower_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        denominator = np.maximum(total, 1)
        return denominator, np.where(total > 0, discounted_mass, 1) / denominator

    def combine(
        self, discounted_prob: np.ndarray, backoff_prob: np.ndarray
    ) -> np.ndarray:
        return discounted_prob + backoff_prob


def absolute_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3 or more from the number of n-grams with each count.

    Falls back to half the count when the data is too sparse to give a discount between 0 and the count.
    """
    counts = np.arange(1, 4)
    count_of_counts = count_of_counts.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts = (
            counts
            - (counts + 1)
            * scale
            * count_of_counts[counts + 1]
            / count_of_counts[counts]
        )
    return np.array(
        [
            0,
            *np.where(
                (discounts > 0) & (discounts < counts), discounts, _FALLBACK_DISCOUNTS
            ),
        ]
    )


def _language_join_key() -> Column:
    """Build a null-safe join key from `lang`."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")
    ).alias("language")


def _compute_ratings(
    docs: DataFrame, trusted_ids: DataFrame, settings: QualitySettings, steps: StepStore
) -> DataFrame:
    keyed_df = with_doc_key(docs, "lang", _language_join_key()).withColumn(
        "draw", F.xxhash64("text")
    )
    trusted_ids = trusted_ids.select(F.col("doc_id").cast("long")).distinct()
    if settings.training_bytes is None:
        # Pre-filter: if there are too many ids to broadcast, the join alone would shuffle every text, trusted or not.
        candidates_df, _ = split_by_keys(keyed_df, trusted_ids)
        training_df = candidates_df.filter(F.col("text").rlike(r"\S")).join(
            trusted_ids, "doc_id", "left_semi"
        )
    else:
        training_df = keyed_df.join(
            _sample_training_texts(
                keyed_df, trusted_ids, settings.training_bytes, steps
            ),
            "draw",
            "left_semi",
        )

    fold_filters = [
        F.pmod("draw", F.lit(settings.folds)) == fold for fold in range(settings.folds)
    ]
    scored_df = union_all(
        _score_perplexity(
            keyed_df.filter(in_fold),
            training_df.filter(~in_fold),
            settings.order,
            steps,
        )
        for in_fold in fold_filters
    )
    thresholds_df = steps.stage(
        _compute_perplexity_limits(scored_df, trusted_ids, settings.quantile)
    )

    threshold = F.col("limit")
    return scored_df.join(thresholds_df, "language", "left").select(
        *DOC_KEY,
        "doc_id",
        "lang",
        "n_tokens",
        "perplexity",
        (10 ** (threshold / _STEPS_PER_DECADE)).alias("max_perplexity"),
        ((F.col("n_tokens") > 1) & (F.col("step") <= threshold)).alias("keep"),
    )


def _score_perplexity(
    df: DataFrame, training_df: DataFrame, order: int, steps: StepStore
) -> DataFrame:
    """Train on the distinct texts of `training_df`, then add `perplexity` and its log-scale bucket `step` to `df`."""
    with StepStore(df.sparkSession) as temp_steps:
        with StepStore(df.sparkSession) as training_steps:
            vocabulary, model = train_kneser_ney(
                training_steps.stage(training_df.select("text").distinct()),
                order,
                temp_steps,
            )
        exchange = create_exchange(df)
        scored_df = model.score(
            vocabulary.encode(df, False, temp_steps, exchange), exchange, temp_steps
        )
        log_perplexity = -F.col("score") / F.col("n_tokens")
        metrics = {
            "perplexity": 10**log_perplexity,
            "step": F.ceil(log_perplexity * _STEPS_PER_DECADE),
        }
        return steps.stage(scored_df.withColumns(metrics))


def _compute_perplexity_limits(
    scored_df: DataFrame, trusted_ids: DataFrame, quantile: float
) -> DataFrame:
    """Compute the `limit` per `language` from its trusted documents, falling back to untrusted, then unscored ones.

    A document is unscored if its model had no training data, in which case its score is 0.
    """
    flagged_df = scored_df.filter("n_tokens > 1").join(
        trusted_ids.withColumn("is_trusted", F.lit(True)), "doc_id", "left"
    )
    priority = (
        F.when(F.col("score") == 0, 2)
        .when(F.col("is_trusted"), 0)
        .otherwise(1)
        .alias("kind")
    )
    threshold = F.expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)"
    ).alias("limit")
    return (
        flagged_df.groupBy("language", priority)
        .agg(threshold)
        .groupBy("language")
        .agg(F.min_by("limit", "kind").alias("limit"))
    )


def _sample_training_texts(
    df: DataFrame, trusted_ids: DataFrame, training_bytes: int, steps: StepStore
) -> DataFrame:
    """Sample each language's trusted texts with the lowest `draw`, and return those values with a broadcast hint.

    `draw` is a hash of the text, so duplicates are either all sampled or all excluded. Blank texts are skipped because
    they contribute to neither the model nor the thresholds.
    """
    df = df.filter(F.col("text").rlike(r"\S"))
    sizes_df = df.select(
        "doc_id",
        "draw",
        F.xxhash64("language").alias("group"),
        F.octet_length("text").alias("size"),
    )
    eligible_df = sizes_df.filter(f"size <= {training_bytes}").join(
        trusted_ids, "doc_id", "left_semi"
    )
    eligible_df = steps.stage(eligible_df.drop("doc_id").distinct())
    with_counts_df = eligible_df.join(
        steps.stage(eligible_df.groupBy("group").count()), "group"
    )
    # Hashes are uniform, so this estimates a text's rank within its language without sorting a language in one task.
    approx_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = (
        with_counts_df.orderBy(approx_rank, "draw", "group")
        .limit(2 * TRAINING_TEXTS)
        .toArrow()
    )
    return F.broadcast(
        df.sparkSession.createDataFrame(
            pa.table({"draw": _balance_sample_by_language(candidates, training_bytes)})
        )
    )


def _balance_sample_by_language(
    candidates: pa.Table, training_bytes: int
) -> np.ndarray:
    """Select distinct text hashes up to the sample budget, always from the language with the fewest bytes so far."""
    candidates = candidates.sort_by([("group", "ascending"), ("draw", "ascending")])
    group, text_hash, size = (
        candidates[name].to_numpy() for name in ("group", "draw", "size")
    )
    rank_in_group = spread(0, np.diff(run_offsets(group)))
    starts = lengths_to_offsets(size)[:-1]
    offset_in_group = starts - starts[np.arange(len(rank_in_group)) - rank_in_group]
    selection_order = np.lexsort((text_hash, offset_in_group))[:TRAINING_TEXTS]
    return np.unique(
        text_hash[selection_order][np.cumsum(size[selection_order]) <= training_bytes]
    )
