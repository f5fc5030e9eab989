"""Tests for the volume of shuffle data written to disk when encoding a corpus."""

from pyspark.sql import functions as F

from changeflow.llm.exchange import Exchange
from changeflow.llm.quality import train_kneser_ney
from changeflow.llm.steps import StepStore
from tests.helpers import assert_same_rows, create_df


def test_each_word_hash_is_shuffled_only_once(spark, monkeypatch):
    n_words = 30_000
    hash_bytes = 8
    shuffled_bytes = []
    original_per_shard = Exchange.per_shard

    def per_shard_spy(exchange, func, schema, *dfs):
        shuffled_bytes.extend(
            df.agg(F.sum(F.octet_length("payload"))).first()[0] or 0 for df in dfs
        )
        return original_per_shard(exchange, func, schema, *dfs)

    # Synthetic text in which every word is unique.
    docs = create_df(spark, "text string", (" ".join(f"w{i}" for i in range(n_words)),))
    with StepStore(spark) as steps:
        vocabulary, _ = train_kneser_ney(
            create_df(spark, "text string", ("w1 w2 w3",)), 2, steps
        )
        monkeypatch.setattr(Exchange, "per_shard", per_shard_spy)
        assert_same_rows(
            vocabulary.encode(docs, False, steps).documents.select("n_tokens"),
            [(n_words + 1,)],
        )
    assert n_words * hash_bytes < sum(shuffled_bytes) < 2 * n_words * hash_bytes
