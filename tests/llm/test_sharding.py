from itertools import groupby

from pyspark.sql import functions as F

from changeflow.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, final_plan


def test_shards_are_balanced_ranges_despite_key_skew(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 500, id) AS key", "IF(id % 3 = 0, 40, id % 97 + 1) AS size"
    )
    sharded_df = assign_shards(df, 8, F.col("size"), [F.col("key")])
    sorted_rows = sharded_df.orderBy("shard", "slot").collect()
    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted_rows, lambda row: row.shard)
    ]
    mean_size = sum(row.size for row in sorted_rows) / 8

    assert [row.key for row in sorted_rows] == sorted(row.key for row in df.collect())
    assert [shard_rows[0].shard for shard_rows in shards] == list(range(8))
    for shard_rows in shards:
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_size) <= mean_size / 64 + 97
        )
    assert not any(
        keyword in final_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_writes_all_edge_case_rows_and_colocates_small_groups(spark, docs, tmp_path):
    sharded_df = assign_shards(
        docs, 3, F.octet_length("text"), [F.col("text"), F.col("doc_id")]
    )
    write_shards(sharded_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(stored_df.drop("shard", "slot"), docs.drop("shard"))
    assert_same_rows(
        stored_df.where("text IS NULL").select("shard", "slot"), [(0, 0), (0, 1)]
    )


def test_empty_table(no_docs):
    assert (
        assign_shards(no_docs, 4, F.length("text"), [F.col("doc_id")]).collect() == []
    )
