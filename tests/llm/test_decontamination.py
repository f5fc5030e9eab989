import re

import pytest

from changeflow.llm.decontamination import (
    decontaminate,
    longest_matches,
    mark_contamination,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import generate_words, sliding_windows

# Synthetic benchmark items, some of which overlap with the corpus.
BENCHMARK_ITEMS = [
    (1, "; ".join(generate_words(2, 45)[5:30]).replace("ka", "KA")),
    (
        2,
        " ".join(
            [*generate_words(1, 120)[:12], "unheard", *generate_words(1, 120)[50:70]]
        ),
    ),
    (3, "Two... words?"),
    (3, "Two... words?"),
    (4, " ".join([*generate_words(3, 200)[:9], "unheard"])),
    (5, "la " * 30),
    (None, " ".join(generate_words(6, 50)[:10])),
    (6, None),
    (7, "?!"),
]


def tokens(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def common_prefix_length(left, right):
    return next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]),
        min(len(left), len(right)),
    )


def compute_expected_contamination(text):
    words = tokens(text)
    hit_positions = set()
    best_by_item = {}
    for item_id, item in (
        (item_id and str(item_id), tokens(item))
        for item_id, item in BENCHMARK_ITEMS
        if tokens(item)
    ):
        width = min(len(item), 10)
        for item_pos, ngram in enumerate(sliding_windows(item, width)):
            for doc_pos in (
                i
                for i, window in enumerate(sliding_windows(words, width))
                if window == ngram
            ):
                hit_positions.update(range(doc_pos, doc_pos + width))
                match = (
                    -common_prefix_length(item[item_pos:], words[doc_pos:]),
                    doc_pos,
                    item_pos,
                )
                best_by_item[item_id] = min(match, best_by_item.get(item_id, match))
    matches = frozenset(
        (item_id, item_pos, doc_pos, -neg_length)
        for item_id, (neg_length, doc_pos, item_pos) in best_by_item.items()
    )
    return len(words), len(hit_positions), bool(hit_positions), matches


@pytest.fixture
def benchmark(spark):
    return create_df(spark, "item_id long, text string", *BENCHMARK_ITEMS)


@pytest.mark.parametrize("block_bytes", [10_000, 300])
def test_hits_and_longest_matches_equal_brute_force(
    as_if_huge, docs, rows, benchmark, block_bytes
):
    marked_df = mark_contamination(docs, benchmark, block_bytes=block_bytes)
    actual = marked_df.select(
        "doc_id", "text", "id", "n_words", "n_hit", "contaminated", "matches"
    ).collect()
    expected = [
        (doc_id, text, "id", *compute_expected_contamination(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(*values, frozenset(matches)) for *values, matches in actual], expected
    )


def test_removes_only_contaminated_documents(docs, benchmark):
    clean_rows = [
        row for row in docs.collect() if not compute_expected_contamination(row.text)[2]
    ]
    assert 0 < len(clean_rows) < docs.count()
    assert_same_rows(decontaminate(docs, benchmark), clean_rows)


def test_finds_longest_match_for_each_suffix_across_shards(
    as_if_huge, docs, rows, benchmark
):
    matches = {
        row.item_word: row
        for row in longest_matches(docs, benchmark.filter("item_id = 2")).collect()
    }
    item = tokens(BENCHMARK_ITEMS[1][1])
    tokenized_docs = [(doc_id, tokens(text)) for doc_id, text in rows]
    corpus = b"|".join(b" %s " % b" ".join(words) for _, words in tokenized_docs)
    assert set(matches) == {i for i, word in enumerate(item) if word != b"unheard"}
    for start, row in matches.items():
        stop = start + row.n_words
        assert item[start:stop] in [
            words[row.word :][: row.n_words]
            for doc_id, words in tokenized_docs
            if doc_id == row.doc_id
        ]
        assert (
            stop == len(item)
            or b" %s " % b" ".join(item[start : stop + 1]) not in corpus
        )


def test_empty_tables(docs, no_docs, benchmark):
    assert mark_contamination(no_docs, benchmark).collect() == []
    assert_same_rows(decontaminate(docs, benchmark.limit(0)), docs)
