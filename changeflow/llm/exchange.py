"""Shuffle one small record per word of the corpus using only a few bytes per record.

As a Spark row, such a record would be several times the size of its word. Instead, each task groups its records by
shard, and each shuffled row is a *message*: the compressed columns of thousands of records for one shard. With very
many shards, messages would shrink to single records, so they are routed to shard ranges and split in further shuffles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.arrays import (
    factorize,
    find_indices,
    splitmix64,
    run_offsets,
    stable_argsort,
    sum_by_code,
)
from changeflow.llm.columns import Columns, pack, unpack
from changeflow.llm.documents import total_text_bytes
from changeflow.sizes import get_shuffle_parallelism

MESSAGE_SCHEMA = "shard long, payload binary"

# Target bytes of input text per shard, up to MAX_SHARDS shards. That cap bounds the size of all per-shard tables.
SHARD_BYTES_SETTING = "spark.changeflow.llm.shardBytes"
SHARD_BYTES = 6 * 1024 * 1024
MAX_SHARDS = 1 << 20

# Maximum number of messages a task splits its records into at a time.
FAN_OUT_SETTING = "spark.changeflow.llm.fanOut"
FAN_OUT = 256

_SHARDS_PER_TASK = 16
_CHUNK_RECORDS = 1 << 19
_HOT_KEY_THRESHOLD = 8


@dataclass(frozen=True)
class Exchange:
    """Partitions records into `shards` shards, which `tasks` Spark tasks process one shard at a time."""

    shards: int
    tasks: int
    fan_out: int

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return splitmix64(keys) % self.shards

    def spread_crowds(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each record's shard, with hot keys salted, and a mask of the hot-key records.

        Only suitable for duplicate detection. A key that is frequent in this batch is already a known duplicate, so
        one of its records goes to the key's own shard and the rest are salted across all shards. However hot a key
        is, its shard receives only a few records per batch. Because routing depends on the batch, the sending task's
        input must be deterministic across retries.
        """
        sorted_keys = np.sort(keys)
        shifted_keys = sorted_keys[_HOT_KEY_THRESHOLD - 1 :]
        hot_key_codes = find_indices(
            np.unique(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]),
            keys,
        )
        hot_indices = np.flatnonzero(hot_key_codes >= 0)
        salted_indices = np.delete(
            hot_indices, factorize(hot_key_codes[hot_indices])[0]
        )
        shard = self.shard_of(keys)
        shard[salted_indices] = self.shard_of(keys[salted_indices] + salted_indices)
        return shard, hot_key_codes >= 0

    def send(self, shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Build the messages that route each record to its `shard`. Runs inside a task."""
        return _build_messages(shard, columns, self._ranges[0])

    def send_rows(self, rows: DataFrame) -> DataFrame:
        """Pack and route a DataFrame of integers whose first column is the target shard."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                self.send(*(column.to_numpy() for column in batch.columns))
                for batch in batches
            )

        return self.deliver(rows.mapInArrow(pack_batches, MESSAGE_SCHEMA))

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Shuffle and split messages until each one targets a single shard."""
        for width, next_width in pairwise(self._ranges):
            # The relay shard is deterministic per source partition, so a retried task routes each record the same way.
            route_hash = F.xxhash64(F.spark_partition_id(), "shard")
            relay_shard = F.col("shard") + F.pmod(
                route_hash, F.least(F.lit(width), self.shards - F.col("shard"))
            )
            messages = self.per_shard(
                partial(_forward_messages, next_width),
                MESSAGE_SCHEMA,
                messages.withColumn("shard", relay_shard),
            )
        return messages

    def totals(self, messages: DataFrame) -> DataFrame:
        """Sum (key, integer) records that were sent to their key's shard, returning `key` and `total`."""
        return self.per_shard(
            _sum_by_key, "key long, total long", self.deliver(messages)
        )

    def per_shard(
        self,
        func: Callable[[ShardReader], Iterable[pa.RecordBatch]],
        schema: str,
        *sides: DataFrame,
    ) -> DataFrame:
        """Apply `func` to every shard with rows in any of `sides`, which hold routed messages or stored `shard_row`s."""
        tagged_dfs = [
            side.select("shard", F.lit(index).alias("side"), "payload")
            for index, side in enumerate(sides)
        ]

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    batch["shard"].to_pylist(),
                    batch["side"].to_pylist(),
                    batch["payload"],
                    strict=True,
                )
            )
            for shard, shard_rows in groupby(rows, itemgetter(0)):
                yield from func(ShardReader(shard, shard_rows))

        partitioned_df = reduce(DataFrame.union, tagged_dfs).repartitionById(
            self.tasks, F.col("shard").cast("int")
        )
        return partitioned_df.sortWithinPartitions("shard", "side").mapInArrow(
            process_partition, schema
        )

    @property
    def legs(self) -> int:
        """Number of shuffles needed to route a record to its shard."""
        return len(self._ranges)

    @property
    def _ranges(self) -> list[int]:
        """Width of the shard range a message targets in each shuffle. The last width is always 1."""
        widths = [1]
        while widths[-1] * self.fan_out < self.shards:
            widths.append(widths[-1] * self.fan_out)
        return widths[::-1]


def create_exchange(docs: DataFrame) -> Exchange:
    """Create an exchange whose shards fit in task memory, assuming one record per word in the `text` of `docs`."""
    spark = docs.sparkSession
    required_shards = math.ceil(
        total_text_bytes(docs)
        / int(spark.conf.get(SHARD_BYTES_SETTING, str(SHARD_BYTES)))
    )
    num_shards = min(max(required_shards, get_shuffle_parallelism(spark)), MAX_SHARDS)
    num_tasks = max(get_shuffle_parallelism(spark), num_shards // _SHARDS_PER_TASK)
    return Exchange(
        num_shards, num_tasks, int(spark.conf.get(FAN_OUT_SETTING, str(FAN_OUT)))
    )


class ShardReader:
    """Streams the rows of one shard. Sides must be read in order and only once."""

    def __init__(self, shard: int, rows: Iterator[tuple[int, int, pa.BinaryScalar]]):
        self.shard = shard
        self._rows = rows
        self._next = next(rows, None)

    def parcels(self, side: int = 0) -> Iterator[Columns]:
        while self._next is not None and self._next[1] <= side:
            (_, row_side, payload), self._next = self._next, next(self._rows, None)
            if row_side == side:
                yield unpack(payload.as_buffer())

    def chunks(self, side: int = 0) -> Iterator[Columns]:
        """Yield the records of `side` in chunks of bounded size."""
        buffered, num_records = [], 0
        for message in self.parcels(side):
            buffered.append(message)
            num_records += len(message[0])
            if num_records >= _CHUNK_RECORDS:
                chunk = _concat_messages(buffered)
                buffered = []
                num_records = 0
                yield chunk
        if buffered:
            yield _concat_messages(buffered)

    def columns(self, side: int = 0) -> Columns:
        """Return all records of `side` as columns, or an empty list if it has none."""
        return _concat_messages(list(self.parcels(side)))


def shard_row(shard: int, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack `columns` into one row of a sharded table. The columns may differ in length."""
    return pa.record_batch(
        {"shard": [shard], "payload": pa.array([pack(columns)], pa.binary())}
    )


def map_payloads(
    rows: DataFrame,
    func: Callable[[int, Columns], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the shard and unpacked columns of each stored row, without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, payload in zip(
                batch["shard"].to_pylist(), batch["payload"], strict=True
            ):
                yield from func(shard, unpack(payload.as_buffer()))

    return rows.select("shard", "payload").mapInArrow(process_partition, schema)


def _concat_messages(messages: list[Columns]) -> Columns:
    return [np.concatenate(column) for column in zip(*messages, strict=True)]


def _build_messages(
    shard: np.ndarray, columns: Sequence[np.ndarray], width: int
) -> pa.RecordBatch:
    """Build one message per range of `width` shards, including the shard column if records still need forwarding."""
    target = shard // width
    order = stable_argsort(
        (target - target.min(initial=np.iinfo(np.int64).max)).astype(np.uint16)
    )
    columns = [
        column[order] for column in ([shard, *columns] if width > 1 else columns)
    ]
    offsets = run_offsets(target[order])
    payloads = [
        pack([column[start:stop] for column in columns])
        for start, stop in pairwise(offsets.tolist())
    ]
    return pa.record_batch(
        {
            "shard": target[order[offsets[:-1]]] * width,
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _forward_messages(width: int, inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    for shard, *columns in inbox.chunks():
        yield _build_messages(shard, columns, width)


def _sum_by_key(inbox: ShardReader) -> Iterator[pa.RecordBatch]:
    keys, values = inbox.columns()
    first_indices, codes = factorize(keys)
    yield pa.record_batch(
        {
            "key": keys[first_indices],
            "total": sum_by_code(codes, values, len(first_indices)),
        }
    )
