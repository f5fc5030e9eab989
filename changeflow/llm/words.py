"""Split a batch of texts into words and hash them, without allocating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from changeflow.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    spread,
    segment_sums,
)

_LOAD_BYTES = 8
_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_LOAD_BYTES + 1)], np.uint64
).view(np.int64)
_LENGTH_FACTOR = 0x2545F4914F6CDD1D


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching `pattern` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_WHITE_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TextBatch:
    """The concatenated UTF-8 bytes of a batch of texts. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Build from a string or binary column. Nulls are treated as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        if not len(column) or data is None:
            return cls(b"", np.zeros(len(column) + 1, np.int64))
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def lower(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(self.data.lower(), self.offsets)

    def loads(self) -> np.ndarray:
        """Return the eight bytes starting at each byte offset as a little-endian int64."""
        return np.ndarray(
            len(self.data), "<i8", self.data + bytes(_LOAD_BYTES), strides=1
        )

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
        blocks = self.loads()

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return splitmix64(
                (blocks[positions] & _BYTE_MASKS[np.minimum(remaining, _LOAD_BYTES)])
                + remaining * _LENGTH_FACTOR
            )

        hashes = hash_blocks(starts, lengths)
        long_ranges = np.flatnonzero(lengths > _LOAD_BYTES)
        num_extra_blocks = (lengths[long_ranges] - 1) // _LOAD_BYTES
        range_ids = np.repeat(long_ranges, num_extra_blocks)
        block_offsets = spread(1, num_extra_blocks) * _LOAD_BYTES
        hashes[long_ranges] += segment_sums(
            hash_blocks(
                starts[range_ids] + block_offsets, lengths[range_ids] - block_offsets
            ),
            lengths_to_offsets(num_extra_blocks),
        )
        return hashes

    def words(self, word_bytes: bytes = NOT_WHITE_SPACE) -> WordBatch:
        """Split each text into maximal runs of the bytes matched by `word_bytes`, a `byte_class` table."""
        in_word = np.frombuffer(b"\0" + self.data.translate(word_bytes) + b"\0", bool)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return WordBatch(
            self.fingerprints(starts, ends - starts),
            starts,
            np.searchsorted(starts, self.offsets),
        )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, as `hashes` and starting byte positions. `offsets` delimit the texts."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_segment_ids(counts), spread(self.offsets[:-1], counts)

    def window_hashes(
        self, window_starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of the `width` words at each window start. Different seeds give independent hashes."""
        num_windows = max(len(self.hashes) - width + 1, 0)
        rolling_hashes = np.zeros(num_windows, np.int64)
        for offset, multiplier in enumerate(
            splitmix64(np.arange(width) + seed * width) | 1
        ):
            rolling_hashes += self.hashes[offset : offset + num_windows] * multiplier
        return splitmix64(rolling_hashes[window_starts])
