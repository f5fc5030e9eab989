import math
import os
import random
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changeflow.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    improve_packing,
    pack_pieces,
)
from changeflow.llm.token_files import load_part, read_token_files, write_token_files
from changeflow.llm.tokens import Encoder
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents


def decode_token_ids(data):
    return tuple(np.frombuffer(data, "<u4").tolist())


def test_chunked_encoding_matches_full_text_encoding(encoder, plain_ids):
    rng = random.Random(0)
    fragments = [
        *"   \n\n\xa0\x85\u3000\x1caaé7!..,'—",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(5000)),
    ]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  words,\nor three.", "", "é"]
    ids, offsets = Encoder(spark, tokenizer_path, end_id=70_000).encode(pa.array(texts))
    expected = [
        [*encoding.ids, 70_000]
        for encoding in Tokenizer.from_file(tokenizer_path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_token_files_round_trip_all_rows_in_order(
    as_if_huge, spark, rows, encoder, plain_ids, tmp_path
):
    write_token_files(documents(spark, rows), f"file://{tmp_path}", encoder)

    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("position").collect()
    expected = [(doc_id, tuple(plain_ids(text))) for doc_id, text in rows]
    assert_same_rows(
        [(row.doc_id, decode_token_ids(row.ids)) for row in stored_rows], expected
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(key for key, _ in rows if key is not None),
    ]
    assert [row.start for row in stored_rows] == [
        0,
        *accumulate(row.n_tokens for row in stored_rows),
    ][:-1]

    parts = spark.read.parquet(f"{tmp_path}/parts").orderBy("part").collect()
    all_ids = np.concatenate(
        [
            np.memmap(tmp_path / "data" / f"{part.name}.ids", "<u2", "r")
            for part in parts
        ]
    )
    assert len(parts) > 1 and all_ids.tolist() == [
        token for row in stored_rows for token in decode_token_ids(row.ids)
    ]
    assert load_part(str(tmp_path), parts[0].name, 2)[1][-1] == parts[1].first_token


def test_token_store_ignores_orphan_files_and_rejects_overwrite(
    spark, no_docs, encoder, tmp_path
):
    (tmp_path / "data").mkdir()
    (tmp_path / "data" / "000000-lost.ids").write_bytes(b"\1\0")
    write_token_files(no_docs, str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_docs, str(tmp_path), encoder)


def test_sequences_contain_every_token_once_without_gaps(
    as_if_huge, docs, rows, encoder, plain_ids
):
    packed_df = pack_pieces(split_into_pieces(docs, encoder, 128), 128, pool_pieces=60)
    pieces = packed_df.orderBy("offset").collect()
    expected = []
    for doc_id, ids in ((doc_id, plain_ids(text)) for doc_id, text in rows):
        ends = range(len(ids) % 128 or 128, len(ids) + 1, 128)
        expected += [
            (doc_id, i, start, tuple(ids[start:end]))
            for i, (start, end) in enumerate(pairwise([0, *ends]))
        ]
    assert_same_rows(
        [
            (row.doc_id, row.piece, row.start, decode_token_ids(row.ids))
            for row in pieces
        ],
        expected,
    )

    sequences = defaultdict(bytes)
    for row in pieces:
        assert (
            4 * row.offset == len(sequences[row.sequence_id])
            and row.offset + row.length <= 128
        )
        sequences[row.sequence_id] += row.ids
    assert_same_rows(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_empty_corpus_produces_no_sequences(no_docs, encoder):
    assert pack_pieces(split_into_pieces(no_docs, encoder)).collect() == []


def test_local_search_uses_fewer_bins_than_best_fit_and_reaches_local_optimum():
    rng = random.Random(0)
    sizes = [rng.randint(200, 520) for _ in range(1000)]
    lower_bound = math.ceil(sum(sizes) / 1024)
    best_fit_count = len(best_fit_decreasing(sizes, 1024))
    bins = [
        [sizes[item] for item in items]
        for items in improve_packing(best_fit_decreasing(sizes, 1024), sizes, 1024)
    ]
    assert len(bins) - lower_bound < 2 / 3 * (best_fit_count - lower_bound)

    def get_swap_sizes(item_sizes):
        return [0, *item_sizes, *map(sum, combinations(item_sizes, 2))]

    for source_bin, target_bin in combinations(sorted(bins, key=sum), 2):
        free_space = 1024 - sum(target_bin)
        assert not any(
            0 < size_in - size_out <= free_space
            for size_in in get_swap_sizes(source_bin)
            for size_out in get_swap_sizes(target_bin)
        )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    def get_loads(bins):
        return [sum(sizes[item] for item in items) for items in bins]

    initial_loads = get_loads(best_fit_decreasing(sizes, 20))
    bins = improve_packing(best_fit_decreasing(sizes, 20), sizes, 20)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < load <= 20 for load in get_loads(bins))
    assert sum(load**2 for load in get_loads(bins)) >= sum(
        load**2 for load in initial_loads
    )
