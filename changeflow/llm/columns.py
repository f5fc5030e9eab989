"""Serialize numeric columns to and from a single compressed binary payload."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

from changeflow.llm.arrays import run_offsets

Columns = list[np.ndarray]

# Column encodings: plain, run-length, or dictionary (for floats).
_PLAIN, _RUN_VALUES, _FLOAT_VALUES = range(3)
# Header for each array: encoding, bytes per value, value count and minimum value.
_HEADER_FORMAT = "<BBqq"


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize integer, boolean or double columns. Byte planes are compressed separately, as high bytes vary little."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for encoding, values in (
        encoded for column in columns for encoded in _encode_column(column)
    ):
        min_value, max_value = (
            (int(values.min()), int(values.max())) if len(values) else (0, 0)
        )
        byte_width = ((max_value - min_value).bit_length() + 7) // 8
        byte_planes = (values - min_value).astype("<i8", copy=False).view(np.uint8)
        chunks.append(
            compressor.compress(
                struct.pack(
                    _HEADER_FORMAT, encoding, byte_width, len(values), min_value
                )
            )
        )
        for byte_idx in range(byte_width):
            chunks += [
                compressor.compress(byte_planes[byte_idx::8].copy()),
                compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, compressor.flush()])


def unpack(payload: bytes) -> Columns:
    """Deserialize columns written by `pack`. Booleans and integers of any width are returned as 64-bit integers."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(payload)
    offset = 0
    encoded_arrays = []
    while offset < len(data):
        encoding, byte_width, count, min_value = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        values = np.zeros(count, "<i8")
        for byte_idx in range(byte_width):
            values.view(np.uint8)[byte_idx::8] = np.frombuffer(
                data, np.uint8, count, offset
            )
            offset += count
        values += min_value
        encoded_arrays.append((encoding, values))

    columns, remaining = [], iter(encoded_arrays)
    for encoding, values in remaining:
        if encoding == _RUN_VALUES:
            values = np.repeat(values, next(remaining)[1])
        elif encoding == _FLOAT_VALUES:
            values = values.view(np.float64)[next(remaining)[1]]
        columns.append(values)
    return columns


def _encode_column(column: np.ndarray) -> list[tuple[int, np.ndarray]]:
    if column.dtype == np.float64:
        distinct_values, codes = np.unique(column.view(np.int64), return_inverse=True)
        return [(_FLOAT_VALUES, distinct_values), (_PLAIN, codes)]
    column = column.astype(np.int64, copy=False)
    if 2 * np.count_nonzero(column[1:] != column[:-1]) < len(column) - 1:
        offsets = run_offsets(column)
        return [(_RUN_VALUES, column[offsets[:-1]]), (_PLAIN, np.diff(offsets))]
    return [(_PLAIN, column)]
