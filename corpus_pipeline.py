"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the Spark session, the previous stage's output, and the directory containing the other tables.
Every stage except the last preserves its input columns, regardless of their names. Empty input yields empty output.
Long texts are never truncated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.decontamination import decontaminate
from changeflow.llm.jaccard import drop_near_duplicates
from changeflow.llm.packing import split_into_pieces, pack_pieces
from changeflow.llm.passage_repeats import WINDOW_WORDS, drop_repeated_passages
from changeflow.llm.plans import read_table, standard_encoder, trusted_ids
from changeflow.llm.quality import drop_low_quality
from changeflow.llm.steps import StepStore, keep, read_or_compute

# Use the operator's window size so that shared sentences and licence lines are removed along with long passages.
PASSAGE_WORDS = WINDOW_WORDS


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or blank text, or with perplexity above their language's threshold.

    Documents exactly at the threshold are retained. Rows with a null ID or language are evaluated like any other,
    and duplicate rows get the same result.
    """
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates, including identical rows.

    Null IDs sort last, and ties are broken by a hash of the text. All rows with null or blank text are retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, drop documents left with no words, and recompute `n_chars`.

    Rows with null or blank text or a null ID are unchanged. Rows sharing an ID are not deduplicated against each other.
    """
    deduped = drop_repeated_passages(docs, PASSAGE_WORDS)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Each row is evaluated independently, regardless of its ID. Rows with null or blank text are retained.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and its position in a 1024-token sequence.

    All rows are packed, including duplicates and rows with a null ID. Null or empty text yields only the EOS token.
    """
    return pack_pieces(split_into_pieces(docs, standard_encoder(spark))).drop(
        "piece_id"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_text),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with StepStore(spark) as steps:
        for _, stage in cleaning_stages:
            docs = steps.stage(stage(spark, docs, sf_dir))
        return keep(packing_stage(spark, docs, sf_dir))


def run_into(spark: SparkSession, sf_dir: str, out_dir: str) -> DataFrame:
    """Like `run`, but save each stage's output in `out_dir` so that a restart resumes at the first incomplete stage.

    Completed stages are reused as is, so use a different `out_dir` for different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = read_or_compute(
            spark, f"{out_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
