"""The numpy code that runs inside tasks, against plain Python."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm.columns import pack, unpack
from changeflow.llm.exchange import Exchange
from changeflow.llm.incidence import count_overlaps, spanning_stars
from changeflow.llm.suffix_arrays import BlockwiseSorter, difference_cover, suffix_array
from changeflow.llm.words import TextBatch
from tests.llm.corpus import split_words

hypothesis_settings = settings(deadline=None, max_examples=60, database=None)
byte_runs = st.tuples(
    st.sampled_from([b"a", b"ab", b"\0", b"\xff\x80"]), st.integers(1, 90)
)
byte_run_lists = st.lists(byte_runs, min_size=1, max_size=6)


@hypothesis_settings
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.floats(allow_nan=False)),
    st.integers(1, 5),
)
def test_packed_columns_come_back_unchanged(integers, floats, run):
    columns = [
        np.array(integers, np.int64),
        np.array(floats),
        np.repeat(np.array(integers, np.int64), run),
    ]
    assert [column.tolist() for column in unpack(pack(columns))] == [
        column.tolist() for column in columns
    ]


@hypothesis_settings
@given(st.lists(st.none() | st.text("ab\0é \n", max_size=40)))
def test_words_have_equal_hashes_exactly_if_they_are_equal(texts):
    words = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    plain = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(plain, words.hashes, strict=True)))
        == len(set(plain))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("rank", [0, 1, 2, 5])
def test_a_difference_cover_has_every_difference(rank):
    period, cover = difference_cover(rank)
    assert set((cover[:, None] - cover).ravel() % period) == set(range(period))
    assert len(cover) == 6 * rank + 4 and cover.max() < period


@hypothesis_settings
@given(st.lists(st.integers(0, 2), max_size=80))
def test_prefix_doubling_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@hypothesis_settings
@given(byte_run_lists, st.sampled_from([0, 1]), st.sampled_from([3, 40, 10_000]))
def test_buckets_are_bounded_and_together_the_suffix_array(
    parts, cover_rank, bucket_size
):
    data = b"".join(part * times for part, times in parts)
    buckets = list(
        BlockwiseSorter(data, cover_rank).buckets(np.arange(len(data)), bucket_size)
    )
    assert max(map(len, buckets)) <= bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_dense_and_sparse_columns_add_up_to_the_overlaps():
    random = np.random.default_rng(0)
    left, right = (
        [np.unique(random.zipf(1.3, 80)) for _ in range(rows)] for rows in (70, 50)
    )
    tiles = [
        part
        for tile in (left, right)
        for part in (np.array([len(row) for row in tile]), np.concatenate(tile))
    ]
    assert count_overlaps(*tiles).tolist() == [
        [len(np.intersect1d(one, other)) for other in right] for one in left
    ]


def test_a_shuffled_chain_becomes_one_star():
    nodes = np.random.default_rng(0).permutation(500) + 10
    high, low = spanning_stars(
        np.append(nodes[:-1], [1, 5]), np.append(nodes[1:], [2, 5])
    )
    assert dict(zip(high, low, strict=True)) == {
        2: 1,
        **dict.fromkeys(range(11, 510), 10),
    }


def test_a_hot_key_is_spread_but_still_reaches_its_own_shard():
    exchange = Exchange(shards=50, tasks=5, fan_out=256)
    keys = np.append(np.full(5000, 77), np.arange(100, 5100))
    shard, is_crowded = exchange.spread_crowds(keys)
    assert is_crowded.tolist() == (keys == 77).tolist()
    assert shard[0] == exchange.shard_of(keys)[0]
    assert np.bincount(shard).max() < 1.5 * len(keys) / 50
