import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changeflow.llm.exchange import create_exchange
from changeflow.llm.katz import katz_scores, stored_model_scores
from changeflow.llm.quality import (
    QualitySettings,
    drop_low_quality,
    rate_quality,
    train_kneser_ney,
)
from changeflow.llm.steps import StepStore
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import WORDS, documents, generate_words, split_words
from tests.llm.plain_models import END, START, ReferenceKatz, ReferenceKneserNey


def assert_close_rows(actual, expected):
    actual, expected = (
        sorted((str(row[0]), *row[1:]) for row in rows) for rows in (actual, expected)
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.mark.parametrize("model", [ReferenceKatz, ReferenceKneserNey])
def test_reference_model_probabilities_sum_to_one_for_each_context(rows, model):
    reference = model([text for _, text in rows], order=3)
    top_word = WORDS[0].encode()
    for context in [
        (),
        (START, START),
        (top_word, top_word),
        (b"la", b"la"),
        (b"tick", b"tock"),
        (b"unseen", top_word),
    ]:
        assert reference.total_probability(context) == pytest.approx(1, abs=1e-12)


def test_katz_scores_match_reference_model(as_if_huge, docs, rows):
    def is_training(doc_id):
        return doc_id is not None and doc_id % 4 != 0

    reference = ReferenceKatz(
        [text for doc_id, text in rows if is_training(doc_id)], order=3
    )
    counts, expected = reference.followers[()], []
    for doc_id, text in rows:
        token_counts = [
            counts[token] for token in (*split_words(text, lower=True), END)
        ]
        unigram_score = sum(math.log10(count + 1) for count in token_counts) - len(
            token_counts
        ) * math.log10(counts.total() + len(counts) + 1)
        n_in_vocab = sum(count > 0 for count in token_counts)
        expected.append(
            (
                doc_id,
                not is_training(doc_id),
                len(token_counts),
                n_in_vocab,
                counts.total(),
                unigram_score,
                reference.score(text),
            )
        )
    assert_close_rows(katz_scores(docs, F.col("doc_id") % 4 != 0).collect(), expected)


def test_saved_higher_order_model_scores_new_documents(
    as_if_huge, spark, docs, rows, tmp_path
):
    katz_scores(
        documents(spark, rows[::2]), F.lit(True), order=4, store_at=str(tmp_path)
    )
    reference = ReferenceKatz([text for _, text in rows[::2]], order=4)
    expected = [
        (doc_id, len(split_words(text)) + 1, reference.score(text))
        for doc_id, text in rows
    ]
    assert_close_rows(stored_model_scores(docs, str(tmp_path)).collect(), expected)


def test_katz_handles_empty_training_set_and_empty_input(spark, no_docs):
    untrained_scores = katz_scores(
        documents(spark, [(1, "a b"), (2, None)]), F.lit(False), order=2
    )
    assert_same_rows(
        untrained_scores, [(1, True, 3, 0, 0, 0.0, 0.0), (2, True, 1, 0, 0, 0.0, 0.0)]
    )
    assert katz_scores(no_docs, F.lit(True)).collect() == []


def test_kneser_ney_scores_match_reference_model(as_if_huge, spark, docs, rows):
    reference = ReferenceKneserNey([text for _, text in rows[::3]], order=3)
    texts_df = docs.select("doc_id", "text")
    with StepStore(spark) as steps:
        vocabulary, model = train_kneser_ney(documents(spark, rows[::3]), 3, steps)
        scored_df = model.score(
            vocabulary.encode(texts_df, False, steps), create_exchange(texts_df), steps
        )
        assert_close_rows(
            scored_df.select("doc_id", "score").collect(),
            [(doc_id, reference.score(text)) for doc_id, text in rows],
        )


def test_all_trusted_texts_are_used_for_training_and_threshold_and_scored_out_of_fold(
    spark, monkeypatch
):
    monkeypatch.setattr("changeflow.llm.quality.COMMON_TOKENS", 20, raising=False)
    # Synthetic documents, of which the first 200 are trusted. Most words fall outside the common-token set.
    rows = [
        (doc_id, " ".join(generate_words(doc_id, 30)), "en") for doc_id in range(240)
    ]
    docs = create_df(spark, "doc_id long, text string, lang string", *rows)
    fold_by_id = dict(
        docs.select("doc_id", F.pmod(F.xxhash64("text"), F.lit(2))).collect()
    )
    models = [
        ReferenceKneserNey(
            [text for doc_id, text, _ in rows[:200] if fold_by_id[doc_id] != fold],
            order=3,
        )
        for fold in (0, 1)
    ]
    expected = [
        (
            doc_id,
            10
            ** (-models[fold_by_id[doc_id]].score(text) / (len(split_words(text)) + 1)),
        )
        for doc_id, text, _ in rows
    ]

    scored_rows = rate_quality(
        docs, spark.range(200).toDF("doc_id"), QualitySettings(quantile=0.5)
    ).collect()
    assert {row.doc_id: row.perplexity for row in scored_rows} == pytest.approx(
        dict(expected), rel=1e-6
    )
    median = sorted(perplexity for _, perplexity in expected[:200])[99]
    assert all(
        median <= row.max_perplexity <= median * 10**0.001 for row in scored_rows
    )


def test_quality_filter_applies_per_language_thresholds(spark):
    # Synthetic text: English is dominated by a few frequent words, German is far less predictable,
    # and low-quality documents contain out-of-vocabulary words.
    def make_text(doc_id):
        words = (
            generate_words(doc_id, 80)
            if doc_id % 3 == 0
            else random.Random(doc_id).choices(WORDS, k=80)
        )
        return " ".join(
            f"{word}###" if doc_id >= 900 and i % 2 else word
            for i, word in enumerate(words)
        )

    edge_cases = [
        (2, make_text(1)),
        (None, make_text(3000)),
        (5, None),
        (8, " "),
        (600, make_text(600)),
    ]
    docs = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(990) if doc_id % 3 < 2),
            *edge_cases,
        ],
    )
    trusted_ids = create_df(
        spark, "doc_id long", *[(doc_id,) for doc_id in (None, 0, *range(600))]
    )
    scored_rows = rate_quality(
        docs, trusted_ids, QualitySettings(quantile=0.95)
    ).collect()

    thresholds = {row.lang: row.max_perplexity for row in scored_rows}
    assert (
        len(scored_rows) == docs.count()
        and thresholds["en"] < 0.7 * thresholds["de"]
        and thresholds[None] <= thresholds["de"]
    )
    assert not any(
        row.keep for row in scored_rows if row.doc_id in (None, 5, 8, *range(900, 990))
    )
    held_out_counts = Counter(
        (row.lang, row.keep) for row in scored_rows if row.doc_id in range(600, 900)
    )
    assert held_out_counts["en", True] >= 85 and held_out_counts["de", True] >= 85


def make_skewed_corpus(spark):
    # Synthetic text: IDs below 60 (2% of rows) use a rare language with a mostly distinct vocabulary.
    # IDs 55 to 59 are its low-quality documents.
    def make_row(doc_id):
        words = [
            f"{word}o" if doc_id < 60 and i % 4 else word
            for i, word in enumerate(generate_words(doc_id, 60))
        ]
        words = [f"{word}###" for word in words] if doc_id in range(55, 60) else words
        return doc_id, " ".join(words), "es" if doc_id < 60 else "en"

    return spark.createDataFrame(
        map(make_row, range(3000)), "doc_id long, text string, lang string"
    ).coalesce(3)


def test_quality_filter_keeps_clean_and_drops_noisy_documents_in_rare_language(spark):
    trusted_ids = (
        spark.range(3000).toDF("doc_id").filter("doc_id NOT BETWEEN 30 AND 59")
    )
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(make_skewed_corpus(spark), trusted_ids)
        .filter("lang = 'es'")
        .collect()
    }
    assert len(retained_ids) >= 50 and set(range(30)) <= retained_ids <= set(range(55))


def test_small_training_sample_gives_comparable_perplexity_for_rare_and_common_languages(
    spark,
):
    trusted_ids = (
        spark.range(3000).toDF("doc_id").filter("doc_id NOT BETWEEN 30 AND 99")
    )
    scored_df = rate_quality(
        make_skewed_corpus(spark), trusted_ids, QualitySettings(training_bytes=12_000)
    )
    medians = dict(
        scored_df.filter("doc_id BETWEEN 30 AND 99")
        .groupBy("lang")
        .agg(F.median("perplexity"))
        .collect()
    )
    assert medians["es"] < 3 * medians["en"]


def test_language_without_trusted_text_derives_threshold_from_its_own_documents(spark):
    scored_df = rate_quality(
        make_skewed_corpus(spark),
        spark.range(60, 3000).toDF("doc_id"),
        QualitySettings(quantile=0.91),
    )
    assert {
        row.doc_id for row in scored_df.filter("lang = 'es' AND keep").collect()
    } == set(range(55))


def test_keeps_all_non_blank_documents_when_trusted_set_is_empty(spark, docs, no_docs):
    empty_trusted_ids = create_df(spark, "doc_id long")
    assert_same_rows(
        drop_low_quality(docs, empty_trusted_ids),
        [row for row in docs.collect() if split_words(row.text)],
    )
    assert rate_quality(no_docs, empty_trusted_ids).collect() == []
