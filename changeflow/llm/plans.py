"""Plans that run the corpus operators with production settings on the tables in a directory.

The directory contains the Parquet tables `documents`, `benchmark`, `labels` and `embeddings`. When an operator's output
is as large as the corpus, its plan returns per-document counts and checksums that can be used to compare runs.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.byte_repeats import remove_repeated_bytes
from changeflow.llm.decontamination import mark_contamination
from changeflow.llm.jaccard import similarity_groups
from changeflow.llm.katz import katz_scores
from changeflow.llm.neighbours import build_index, nearest_neighbours
from changeflow.llm.packing import split_into_pieces, pack_pieces
from changeflow.llm.passage_repeats import remove_repeated_passages
from changeflow.llm.quality import rate_quality
from changeflow.llm.sharding import assign_shards
from changeflow.llm.spans import covered_length
from changeflow.llm.token_files import read_token_files, write_token_files
from changeflow.llm.tokens import Encoder
from changeflow.storage.scratch import new_scratch_location

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 16


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def trusted_ids(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and are not labelled toxic."""
    return (
        read_table(spark, directory, "labels")
        .filter("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def standard_encoder(spark: SparkSession, tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE encoder from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Encoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def get_reference_sql(plan: str) -> str:
    """Return the DuckDB reference query for a plan. It expects views with the same names as the tables."""
    return (resources.files(__package__) / "sql" / f"{plan}.sql").read_text(
        encoding="utf-8"
    )


def benchmark_contamination(spark: SparkSession, directory: str) -> DataFrame:
    """Report how many words of each document match benchmark text, with a count and checksum of the matched items."""
    marked_df = mark_contamination(
        read_table(spark, directory, "documents"),
        read_table(spark, directory, "benchmark"),
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact("matches.item_id")))
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def perplexity_quality(spark: SparkSession, directory: str) -> DataFrame:
    """Score each document's perplexity with a model of the trusted documents and apply its language's threshold."""
    return rate_quality(
        read_table(spark, directory, "documents"), trusted_ids(spark, directory)
    )


def repeated_bytes(spark: SparkSession, directory: str) -> DataFrame:
    """Return per-document counts and checksums after removing 200-byte substrings that repeat in the corpus."""
    n_removed = covered_length(F.col("removed_spans"))
    return remove_repeated_bytes(read_table(spark, directory, "documents")).select(
        "doc_id",
        (F.octet_length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, directory: str) -> DataFrame:
    """Return per-document counts and checksums after removing 13-word passages that occur in an earlier document."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, directory, "documents")
    )
    n_bytes = F.octet_length("kept")
    n_kept_words = (
        n_bytes
        - F.octet_length(F.replace("kept", F.lit(" ")))
        + F.least(n_bytes, F.lit(1))
    )
    return deduplicated_df.select(
        "doc_id", "n_removed", _normalize_whitespace(F.col("text")).alias("kept")
    ).select(
        "doc_id",
        (n_kept_words + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_neighbours(spark: SparkSession, directory: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose `vec_id` is a multiple of 100."""
    vectors = read_table(spark, directory, "embeddings")
    return nearest_neighbours(build_index(vectors), vectors.filter("vec_id % 100 = 0"))


def token_store(
    spark: SparkSession, directory: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    location = out_dir or new_scratch_location(spark)
    write_token_files(
        read_table(spark, directory, "documents"), location, standard_encoder(spark)
    )
    return read_token_files(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, directory: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return similarity_groups(read_table(spark, directory, "documents"))


def balanced_shards(spark: SparkSession, directory: str) -> DataFrame:
    """Assign documents to 16 shards balanced by byte size, ordered by text hash so that duplicates are adjacent."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, directory, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    )
    return assign_shards(
        docs, SHARDS, F.col("size"), [F.col("copies"), F.col("doc_id")]
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_sequences(spark: SparkSession, directory: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the sequence and offset of each piece."""
    pieces_df = split_into_pieces(
        read_table(spark, directory, "documents"), standard_encoder(spark)
    )
    packed_df = pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))
    return packed_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def backoff_scores(spark: SparkSession, directory: str) -> DataFrame:
    """Score each document with a Katz backoff trigram model, holding out a seventh of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return katz_scores(read_table(spark, directory, "documents"), ~is_held_out)


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.coalesce(text, F.lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "
        )
    )
