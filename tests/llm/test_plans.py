"""Tests for the LLM plans and the corpus pipeline, run on the sample corpus."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changeflow.llm import plans
from changeflow.llm.decontamination import mark_contamination
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import documents, sliding_windows, split_words
from tests.llm.test_jaccard import compute_expected_clusters


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "repeated_passages", "near_duplicate_groups"]
)
def test_plan_matches_reference_sql(spark, small_corpus, name):
    assert_matches_sql(
        getattr(plans, name)(spark, small_corpus),
        plans.get_reference_sql(name),
        small_corpus,
    )


def test_stored_and_packed_token_checksums_match_tokenizer_output(
    spark, small_corpus, plain_ids
):
    docs = (
        plans.read_table(spark, small_corpus, "documents").orderBy("doc_id").collect()
    )
    ids_by_doc = {row.doc_id: np.array(plain_ids(row.text), "<u4") for row in docs}
    expected = []
    start = 0
    for doc_id, token_ids in ids_by_doc.items():
        expected.append((doc_id, start, len(token_ids), crc32(token_ids)))
        start += len(token_ids)
    assert_same_rows(plans.token_store(spark, small_corpus), expected)

    pieces = plans.packed_sequences(spark, small_corpus).collect()
    assert all(
        row.ids_crc32 == crc32(ids_by_doc[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert (
        sum(row.length for row in pieces)
        == start
        > 0.95 * 1024 * len({row.sequence_id for row in pieces})
    )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_lake):
    held_out_df = plans.read_table(spark, sample_lake, "labels").filter(
        "quality = 0 OR toxic = 1"
    )
    scored_df = plans.perplexity_quality(spark, sample_lake).join(held_out_df, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.9 and keep_rates[0] <= 0.3


def run_stages(spark, docs, corpus_dir, output_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, results[-1], corpus_dir).write.parquet(f"{output_dir}/{name}")
        results.append(spark.read.parquet(f"{output_dir}/{name}"))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_processes_previous_stage_output(
    spark, small_corpus, plain_ids, tmp_path
):
    docs = plans.read_table(spark, small_corpus, "documents")
    trusted_df = plans.trusted_ids(spark, small_corpus)
    passage = " ".join(
        docs.join(trusted_df, "doc_id")
        .orderBy(F.desc("n_chars"))
        .first()
        .text.split()[:60]
    )
    text_with_passage = F.when(
        F.expr("doc_id % 10 = 0"), F.concat("text", F.lit(f"\n{passage}"))
    ).otherwise(F.col("text"))
    results = run_stages(
        spark, docs.withColumn("text", text_with_passage), small_corpus, tmp_path
    )
    raw, filtered, deduped, trimmed, decontaminated = (
        dict(result.select("doc_id", "text").collect()) for result in results[:-1]
    )

    trusted_ids = {row.doc_id for row in trusted_df.collect()}
    assert filtered.items() < raw.items() and len(
        trusted_ids & filtered.keys()
    ) >= 0.97 * len(trusted_ids)
    assert deduped == dict(map(min, compute_expected_clusters(list(filtered.items()))))

    seen = set()
    for doc_id, text in sorted(deduped.items()):
        windows = sliding_windows(split_words(text), corpus_pipeline.PASSAGE_WORDS)
        assert (trimmed.get(doc_id) == text) == seen.isdisjoint(windows)
        seen.update(windows)
    assert trimmed != deduped and results[3].filter("n_chars != length(text)").isEmpty()

    marked_df = mark_contamination(
        results[3], plans.read_table(spark, small_corpus, "benchmark")
    )
    assert (
        decontaminated
        == dict(marked_df.filter("NOT contaminated").select("doc_id", "text").collect())
        != trimmed
    )
    tokens = {doc_id: [] for doc_id in decontaminated}
    for piece in results[-1].orderBy("piece").collect():
        tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens == {
        doc_id: plain_ids(text) for doc_id, text in decontaminated.items()
    }


def test_pipeline_removes_repeated_passages_of_at_least_thirteen_words(
    spark, small_corpus
):
    # Synthetic text: later documents repeat the first 12, 13 and 49 words of the first document.
    words = [f"word{i}" for i in range(60)]
    texts = {
        0: " ".join(words),
        **{count: " ".join([f"own{count}", *words[:count]]) for count in (12, 13, 49)},
    }
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, list(texts.items())), small_corpus
    )
    expected = {0: words, 12: ["own12", *words[:12]], 13: ["own13"], 49: ["own49"]}
    assert {row.doc_id: row.text.split() for row in result_df.collect()} == expected


def test_all_stages_handle_edge_case_rows(spark, docs, small_corpus, tmp_path):
    *_, decontaminated_df, packed_df = run_stages(spark, docs, small_corpus, tmp_path)
    assert not decontaminated_df.isEmpty()
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        decontaminated_df.select("doc_id"),
    )


def test_empty_corpus_produces_no_pieces(spark, small_corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        plans.read_table(spark, small_corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_from_first_incomplete_stage(
    spark, small_corpus, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, directory):
        return docs.withColumn("text", F.raise_error("stopped").cast("string"))

    (first_name, drop_stage), (last_name, pack_stage) = corpus_pipeline.STAGES[-2:]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_name, drop_stage), (last_name, pack_stage)]
    )
    expected_df = corpus_pipeline.run(spark, small_corpus).select(
        "doc_id", "piece", "ids"
    )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, drop_stage), (last_name, failing_stage)],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_into(spark, small_corpus, str(tmp_path))
    # Simulate a partial file left by an attempt that was killed mid-write.
    partial_file = tmp_path / last_name / "0" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    partial_file.write_bytes(b"PAR1")

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_name, failing_stage), (last_name, pack_stage)],
    )
    assert_same_rows(
        corpus_pipeline.run_into(spark, small_corpus, str(tmp_path)).select(
            expected_df.columns
        ),
        expected_df,
    )
    assert partial_file.exists()
