"""Store a corpus as flat files of token ids that a trainer can memory-map.

A token store is a directory containing a Parquet table, `parts`, and two files under `data` for each of its rows:

- `<name>.ids`: the concatenated token ids of the part's documents, as little-endian unsigned integers of `width`
  bytes (two if the vocabulary fits, otherwise four);
- `<name>.offsets`: `n_docs + 1` little-endian uint64 values, the start offset of each document plus the final end.

Each row of `parts` also holds its `doc_ids`, plus `first_token` and `first_doc`, prefix sums over the preceding parts.
This lets tasks write in parallel without knowing each other's output sizes. Each task attempt uses a unique file name,
and only successful attempts are recorded in `parts`, which is written last. A lost executor can only orphan files.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.arrays import list_array, bounded_slices
from changeflow.llm.documents import (
    get_batch_bytes,
    bounded_batches,
    with_doc_key,
    total_text_bytes,
)
from changeflow.llm.steps import StepStore
from changeflow.llm.tokens import Encoder, build_ids_column
from changeflow.sizes import get_shuffle_parallelism
from changeflow.storage.files import Folder

PART_TEXT_BYTES = 512 * 1024 * 1024

_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame, location: str, encoder: Encoder, part_bytes: int = PART_TEXT_BYTES
) -> None:
    """Write `docs` to a new token store, sorted by ascending `doc_id`, in parts of about `part_bytes` of text.

    `location` must be accessible from all executors, as a mounted path or a URI supported by `pyarrow.fs`. Rows are
    not deduplicated. Null ids sort first, ties are broken by a hash of the text, and a null or empty text encodes to
    just the end id. Empty input produces a store with no parts. Long texts are not truncated, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    if Folder(spark, location).exists("parts"):
        raise FileExistsError(f"{location} already holds a token store")
    num_partitions = max(
        get_shuffle_parallelism(spark), math.ceil(total_text_bytes(docs) / part_bytes)
    )
    # Salt with the input partition id to split large groups of identical rows, whose relative order doesn't matter.
    sorted_docs = with_doc_key(docs).repartitionByRange(
        num_partitions, "doc_id", "variant", F.spark_partition_id()
    )
    sorted_docs = sorted_docs.sortWithinPartitions("doc_id", "variant").select(
        "doc_id", "text"
    )
    schema = "part int, name string, width int, n_docs long, n_tokens long, doc_ids array<long>"
    with StepStore(spark) as steps:
        parts = steps.stage(
            sorted_docs.mapInArrow(
                partial(_write_part, location, encoder, get_batch_bytes(spark)), schema
            )
        )
        cumulative_window = Window.orderBy("part")
        part_offsets = parts.select(
            "part",
            (F.sum("n_docs").over(cumulative_window) - F.col("n_docs")).alias(
                "first_doc"
            ),
            (F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")).alias(
                "first_token"
            ),
        )
        parts.join(part_offsets, "part").write.parquet(f"{location}/parts")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read a token store as one row per document: `doc_id`, `position`, `start`, `n_tokens` and `ids`.

    `position` is the global document index, `start` is the global token offset, and `ids` are little-endian uint32.
    """
    parts = spark.read.parquet(f"{location}/parts")
    schema = "doc_id long, position long, start long, n_tokens long, ids binary"
    return parts.repartitionById(max(parts.count(), 1), "part").mapInArrow(
        partial(_read_parts, location), schema
    )


def load_part(location: str, name: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Load the token ids and offsets of one part. Local files are memory-mapped; remote files are downloaded."""
    filesystem, data_dir = _resolve_data_dir(location)

    def read_array(suffix: str, dtype: str) -> np.ndarray:
        with filesystem.open_input_file(f"{data_dir}/{name}.{suffix}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    return read_array("ids", f"<u{width}"), read_array("offsets", "<u8")


def _resolve_data_dir(location: str) -> tuple[fs.FileSystem, str]:
    uri = urlsplit(location)
    if uri.scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(f"{uri.path}/data")
    return fs.FileSystem.from_uri(f"{location.replace('s3a://', 's3://')}/data")


def _write_part(
    location: str, encoder: Encoder, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batches = bounded_batches(batches, limit)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    (filesystem, data_dir), partition_id = (
        _resolve_data_dir(location),
        TaskContext.get().partitionId(),
    )
    name = f"{partition_id:06d}-{uuid4().hex}"
    doc_ids = []
    tokens_written = 0
    filesystem.create_dir(data_dir)
    with (
        filesystem.open_output_stream(f"{data_dir}/{name}.ids") as ids_file,
        filesystem.open_output_stream(f"{data_dir}/{name}.offsets") as offsets_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            ids, offsets = encoder.encode(batch["text"])
            ids_file.write(ids)
            offsets_file.write((tokens_written + offsets[1:]).astype("<u8"))
            tokens_written += len(ids)
            doc_ids += batch["doc_id"].to_pylist()
    yield pa.record_batch(
        {
            "part": pa.array([partition_id], pa.int32()),
            "name": [name],
            "width": pa.array([encoder.dtype.itemsize], pa.int32()),
            "n_docs": [len(doc_ids)],
            "n_tokens": [tokens_written],
            "doc_ids": list_array([len(doc_ids)], pa.array(doc_ids, pa.int64())),
        }
    )


def _read_parts(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in batch.to_pylist()):
        ids, offsets = load_part(location, part["name"], part["width"])
        for doc_slice in bounded_slices(
            np.diff(offsets.view("<i8")), _TOKENS_PER_BATCH
        ):
            batch_offsets = offsets[doc_slice.start : doc_slice.stop + 1].astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(part["doc_ids"][doc_slice], pa.int64()),
                    "position": part["first_doc"]
                    + np.arange(doc_slice.start, doc_slice.stop),
                    "start": part["first_token"] + batch_offsets[:-1],
                    "n_tokens": np.diff(batch_offsets),
                    "ids": build_ids_column(ids, batch_offsets),
                }
            )
