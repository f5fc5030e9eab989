"""Helpers for standardizing document columns and passing documents to Python in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeflow.llm.arrays import run_offsets, bounded_slices

# Maximum bytes of text a task holds at once, unless a single document is larger. Working arrays use about 40x as much.
BATCH_BYTES_SETTING = "spark.changeflow.llm.batchBytes"
BATCH_BYTES = 4 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32

# Non-null key for joining results back to their documents. Rows only share a key if they have the same `doc_id` and
# text, in which case their results are identical too.
DOC_KEY = ["id", "variant"]

Kernel = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def get_batch_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES)))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total uncompressed text size in bytes. File sizes are unreliable, as some corpora compress 100x."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def with_doc_key(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Compute the `DOC_KEY` columns and select them along with `doc_id`, `text` and `extra_columns`."""
    doc_id = F.col("doc_id").cast("long")
    text = F.col("text").cast("string")
    return docs.select(
        F.coalesce(doc_id, F.lit(0)).alias("id"),
        F.xxhash64(doc_id.isNull(), text.isNull(), text).alias("variant"),
        doc_id.alias("doc_id"),
        text.alias("text"),
        *extra_columns,
    )


def alias_passthrough_columns(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Like `with_doc_key`, but keep all other columns under positional aliases to avoid clashes with operator columns."""
    operator_columns = with_doc_key(docs, *extra_columns).columns
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    passthrough_columns = [
        name for name in _passthrough_aliases(docs) if name != "text"
    ]
    return (
        with_doc_key(docs, *extra_columns, "*")
        .toDF(*operator_columns, *aliases)
        .select(*operator_columns, *passthrough_columns)
    )


def restore_passthrough_columns(
    aliased_docs: DataFrame, docs: DataFrame, **results: Column
) -> DataFrame:
    """Restore the original columns after `alias_passthrough_columns(docs)`, overwriting or appending with `results`."""
    restored_columns = [
        results.pop(name.lower(), F.col(alias)).alias(name)
        for name, alias in zip(docs.columns, _passthrough_aliases(docs), strict=True)
    ]
    return aliased_docs.select(
        *restored_columns, *(column.alias(name) for name, column in results.items())
    )


def _passthrough_aliases(docs: DataFrame) -> list[str]:
    return [
        "text" if name.lower() == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]


def join_results(
    docs: DataFrame, results: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `results` with a shuffle hash join to avoid sorting texts. They grow with the corpus but are far smaller."""
    return docs.join(results.hint("shuffle_hash"), list(on), how)


def bounded_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most `limit` bytes of `text`, or a single oversized row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        yield from (batch[row_slice] for row_slice in bounded_slices(row_sizes, limit))


def map_texts(df: DataFrame, kernel: Kernel, schema: StructType | str) -> DataFrame:
    """Apply `kernel` to size-bounded batches of `df`, which must have a `text` column."""
    limit = get_batch_bytes(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, limit):
            yield from kernel(batch)

    return df.mapInArrow(map_partition, schema)


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence],
    result_ddl: str,
    keep_text: bool = False,
) -> DataFrame:
    """Append the columns declared in `result_ddl` by calling `compute_columns` on each size-bounded batch."""
    passthrough_schema = (df if keep_text else df.drop("text")).schema
    result_schema = StructType.fromDDL(result_ddl)

    def annotate_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [*batch.select(passthrough_schema.names).columns, *compute_columns(batch)],
            passthrough_schema.names + result_schema.names,
        )

    return map_texts(
        df, annotate_batch, StructType(passthrough_schema.fields + result_schema.fields)
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer `keys` so that no group spans two batches. Yields (batch, group offsets) pairs."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
            pending = [batch[offsets[-1] :]]
            yield batch[: offsets[-1]], offsets
    yield from ((batch, np.array([0, batch.num_rows])) for batch in pending)


def iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by integer `keys`."""
    for batch, offsets in align_batches_to_groups(batches, keys):
        yield from (
            batch[start:stop]
            for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
        )
