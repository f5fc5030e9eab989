from collections import Counter

import pytest

from changeflow.llm.byte_repeats import remove_repeated_bytes
from changeflow.llm.passage_repeats import (
    drop_repeated_passages,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, sliding_windows, split_words


def remove_windows(items, starts, width):
    """Return the items not covered by any window and the number of contiguous spans removed."""
    removed = {pos for start in starts for pos in range(start, start + width)}
    n_spans = sum(pos - 1 not in removed for pos in removed)
    return [item for pos, item in enumerate(items) if pos not in removed], n_spans


@pytest.mark.parametrize("length", [200, 24])
def test_remove_repeated_bytes_matches_brute_force(as_if_huge, docs, rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(ngram for text in texts for ngram in sliding_windows(text, length))
    expected = []
    for (doc_id, original), text in zip(rows, texts, strict=True):
        kept_bytes, n_spans = remove_windows(
            text,
            [
                i
                for i, ngram in enumerate(sliding_windows(text, length))
                if counts[ngram] > 1
            ],
            length,
        )
        expected.append((doc_id, bytes(kept_bytes), n_spans, original is None, "kept"))
    result_df = remove_repeated_bytes(docs, length)
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "kept_bytes", "size(removed_spans)", "text IS NULL", "kept"
        ),
        expected,
    )


def test_keeps_repeats_below_min_length_or_spanning_documents(spark):
    texts = [
        "<abcdefghijé",
        "[abcdefghijè",
        "(0123456789)",
        "{0123456789}",
        "abcde",
        "fghijé",
    ]
    result_df = remove_repeated_bytes(
        documents(spark, list(enumerate(texts))), length=11
    )
    assert [row.text for row in result_df.orderBy("doc_id").collect()] == [
        "<�",
        "[�",
        *texts[2:],
    ]


@pytest.mark.parametrize("window", [13, 4])
def test_remove_repeated_passages_matches_brute_force(as_if_huge, docs, rows, window):
    first_doc_ids, expected = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids.update(
            dict.fromkeys(sliding_windows(split_words(text), window), doc_id)
        )
    for doc_id, text in rows:
        ngrams = (
            sliding_windows(split_words(text), window) if doc_id is not None else []
        )
        kept_words, n_spans = remove_windows(
            split_words(text),
            [i for i, ngram in enumerate(ngrams) if first_doc_ids[ngram] < doc_id],
            window,
        )
        expected.append(
            (
                doc_id,
                tuple(kept_words),
                len(split_words(text)) - len(kept_words),
                n_spans,
                text is None,
                "spans",
            )
        )
    result_df = remove_repeated_passages(docs, window)
    actual = result_df.selectExpr(
        "doc_id", "text", "n_removed", "size(removed_spans)", "text IS NULL", "spans"
    ).collect()
    assert_same_rows(
        [(doc_id, split_words(text), *values) for doc_id, text, *values in actual],
        expected,
    )


def test_matches_extend_to_full_passage_at_every_alignment(spark):
    def make_doc(doc_id, offset, case, length):
        passage = [f"w{case}.{i}" for i in range(length)]
        return doc_id, " ".join([*[f"pad{doc_id}"] * offset, *passage, f"end{doc_id}"])

    cases = list(
        enumerate((offset, length) for offset in range(7) for length in (12, 13, 30))
    )
    sources = [make_doc(case, offset, case, length) for case, (offset, length) in cases]
    copies = [make_doc(100 + case, 3, case, length) for case, (_, length) in cases]
    assert_same_rows(
        find_repeated_passages(documents(spark, sources + copies)),
        [
            (100 + case, 3, length, case, offset)
            for case, (offset, length) in cases
            if length >= 13
        ],
    )


def test_drop_preserves_whitespace_and_columns_and_removes_emptied_documents(spark):
    docs = documents(
        spark,
        [(1, "a b c"), (2, " x\n\na  b\tc\ny "), (3, " a b c\n"), (4, ""), (5, None)],
    )
    result_df = drop_repeated_passages(docs.repartition(2), window=3)
    assert result_df.columns == docs.columns
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(1, "a b c"), (2, " x\n\ny "), (4, ""), (5, None)],
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table(no_docs, operator):
    assert operator(no_docs).collect() == []
