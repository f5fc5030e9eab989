"""Merge byte ranges and remove them from documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.documents import DOC_KEY, annotate, join_results


def merge_spans(ranges_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Merge overlapping or adjacent byte ranges (`start`, `end`) into a sorted `spans` array per document key.

    `extra_aggs` are additional aggregations computed over the ranges in each merged span.
    """
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_df.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy(*DOC_KEY, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(extra_aggs[name].alias(name) for name in extra_aggs),
        )
        .groupBy(*DOC_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", *extra_aggs))).alias(
                "spans"
            )
        )
    )


def remove_spans(keyed_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Join keyed documents to their `spans` (empty if unmatched) and compute `kept`, the text bytes outside them."""
    joined_df = join_results(keyed_df, spans_df, DOC_KEY, "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return annotate(joined_df, _bytes_outside_spans, "kept binary")


def covered_length(
    spans: Column, start_field: str = "start", end_field: str = "end"
) -> Column:
    """Return the total length of non-overlapping spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span[end_field] - span[start_field],
    )


def _bytes_outside_spans(batch: pa.RecordBatch) -> list[pa.Array]:
    """Remove the spans from each text. Runs in Python because Spark's `substring` would copy the whole text per span."""
    texts = batch["text"].cast(pa.binary()).to_pylist()
    for row_idx, spans in enumerate(batch["spans"].to_pylist()):
        if spans:
            gaps = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), None],
                strict=True,
            )
            texts[row_idx] = b"".join(texts[row_idx][start:end] for start, end in gaps)
    return [pa.array(texts, pa.binary())]
