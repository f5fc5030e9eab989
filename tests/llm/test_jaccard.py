from itertools import combinations

from changeflow.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    similarity_groups,
    text_representatives,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, sliding_windows, split_words


def shingles(text):
    words = split_words(text, lower=True)
    return set(sliding_windows(words, min(len(words), 5))) if words else set()


def meets_jaccard_threshold(left, right):
    return bool(left) and 4 * len(left & right) >= 3 * len(left | right)


def least_id(rows):
    return min((doc_id for doc_id, _ in rows if doc_id is not None), default=None)


def compute_expected_clusters(rows):
    shingle_sets, labels = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[i], shingle_sets[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return [
        [row for row, label in zip(rows, labels, strict=True) if label == cluster_id]
        for cluster_id in set(labels)
    ]


def test_clusters_match_brute_force(as_if_huge, docs, rows):
    clusters = compute_expected_clusters(rows)
    expected = [
        (doc_id, len(shingles(text)), least_id(cluster))
        for cluster in clusters
        for doc_id, text in cluster
    ]
    assert_same_rows(similarity_groups(docs), expected)


def test_finds_all_similar_pairs_of_distinct_texts(as_if_huge, docs, rows):
    distinct_docs = [
        (least_id([row for row in rows if row[1] == text]), shingles(text))
        for text in {text for _, text in rows}
    ]
    expected = [
        (
            *sorted([left_id, right_id]),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for (left_id, left), (right_id, right) in combinations(distinct_docs, 2)
        if meets_jaccard_threshold(left, right)
    ]
    assert len(expected) > 100
    assert_same_rows(similar_pairs(docs), expected)


def test_maps_each_row_to_its_exact_duplicate_representative(as_if_huge, docs, rows):
    expected = [
        (
            doc_id,
            (
                least_id([row for row in rows if row[1] == text])
                if shingles(text)
                else doc_id
            ),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(text_representatives(docs), expected)


def test_deduplication_keeps_one_row_per_cluster(docs, rows):
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        next(row for row in cluster if row[0] == least_id(cluster))
        for cluster in compute_expected_clusters(rows)
    ]
    assert_same_rows(deduped_df.select("doc_id", "text"), expected)


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs = documents(
        spark,
        list(
            enumerate(
                [
                    make_text("a", 75),
                    make_text("a", 100),
                    make_text("b", 74),
                    make_text("b", 99),
                ]
            )
        ),
    )
    assert_same_rows(similar_pairs(docs), [(0, 1, 75, 0.75)])


def test_empty_table(no_docs):
    assert similarity_groups(no_docs).collect() == []
    assert text_representatives(no_docs).collect() == []
