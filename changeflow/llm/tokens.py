"""Encode texts using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from changeflow.llm.arrays import lengths_to_offsets, bounded_slices
from changeflow.llm.words import TextBatch, byte_class

_ASCII_LETTER = byte_class(rb"[A-Za-z]")
_ASCII_VISIBLE = byte_class(rb"[\x21-\x7E]")
# Bytes that never start a whitespace character in UTF-8.
_VISIBLE_LEAD_BYTE = byte_class(rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]")
_MAX_CACHED_CHUNKS = 1_000_000
_MAX_CACHED_CHUNK_BYTES = 32
_BYTES_PER_CALL = 1 << 12


class Encoder:
    """Encodes each text as its token ids followed by `end_id`. Create it once and reuse it across tasks.

    Byte-level tokenizers never merge across word boundaries. For these, texts are split at unambiguous boundaries and
    each worker caches the encoding of distinct chunks, which is several times faster and produces the same ids.
    Other tokenizers encode whole texts. Invalid UTF-8 bytes are decoded as U+FFFD.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        # Each worker loads a broadcast only once, so its copy of the chunk cache persists across tasks.
        self._shared = spark.sparkContext.broadcast(
            (tokenizer, _get_token_byte_lengths(tokenizer), {})
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of each text. A null text encodes to just the end id."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, token_lengths, _ = self._shared.value
        texts = [
            (text or b"").decode(errors="replace")
            for text in column.cast(pa.large_binary()).to_pylist()
        ]
        if token_lengths is None:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
            )
            offsets = lengths_to_offsets(list(map(len, encodings)))
        else:
            ids, offsets = self._encode_in_chunks(
                TextBatch.of(pa.array(texts, pa.large_string()))
            )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_in_chunks(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        is_split_point = _find_safe_split_points(texts.data)
        is_split_point[texts.offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = pc.dictionary_encode(_binary_array(texts.data, split_points))
        encoded = TextBatch.of(self._ids_of(chunks.dictionary).take(chunks.indices))
        offsets = (
            encoded.offsets[np.searchsorted(split_points, texts.offsets)]
            // self.dtype.itemsize
        )
        return np.frombuffer(encoded.data, self.dtype), offsets

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each distinct chunk, as bytes.

        Cache misses are encoded as one pretokenized sequence, and its tokens are mapped back to chunks by byte length.
        """
        tokenizer, token_lengths, cache = self._shared.value
        raw_chunks = chunks.to_numpy(False)
        chunk_lengths = pc.binary_length(chunks).to_numpy()
        encoded = np.fromiter(map(cache.get, raw_chunks), object, len(raw_chunks))
        misses = np.flatnonzero(~encoded.astype(bool))
        if len(cache) + len(misses) > _MAX_CACHED_CHUNKS:
            cache.clear()
        for indices in (
            misses[batch_slice]
            for batch_slice in bounded_slices(chunk_lengths[misses], _BYTES_PER_CALL)
        ):
            words = list(map(bytes.decode, raw_chunks[indices]))
            (encoding,) = tokenizer.encode_batch_fast(
                [words], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self.dtype)
            offsets = np.searchsorted(
                lengths_to_offsets(token_lengths[ids]),
                lengths_to_offsets(chunk_lengths[indices]),
            )
            encoded[indices] = _binary_array(ids, offsets * ids.itemsize).to_numpy(
                False
            )
        cacheable = misses[chunk_lengths[misses] <= _MAX_CACHED_CHUNK_BYTES]
        cache.update(zip(raw_chunks[cacheable], encoded[cacheable], strict=True))
        return pa.array(encoded, pa.large_binary())


def build_ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice `ids` at `offsets` into binary values of little-endian uint32, readable with `numpy.frombuffer`."""
    byte_offsets = pa.array(4 * (offsets - offsets[0]), pa.int32()).buffers()[1]
    values = pa.py_buffer(np.array(ids[offsets[0] : offsets[-1]], "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, values]
    )


def _binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the offsets, from 0 to `len(data)` inclusive, where a byte-level tokenizer always splits.

    It is safe to split before a space followed by a word, a period or comma after a letter, and a word after a
    single newline.
    """
    padded = b"\0\0" + data + b"\0\0"
    byte_values = np.frombuffer(padded, np.uint8)
    is_letter, is_visible, is_visible_lead = (
        np.frombuffer(padded.translate(table), bool)
        for table in (_ASCII_LETTER, _ASCII_VISIBLE, _VISIBLE_LEAD_BYTE)
    )
    two_before, before, current, after = (
        slice(start, start + len(data) + 1) for start in range(4)
    )
    return (
        ((byte_values[current] == ord(" ")) & is_visible_lead[after])
        | (
            ((byte_values[current] == ord(".")) | (byte_values[current] == ord(",")))
            & is_letter[before]
        )
        | (
            (byte_values[before] == ord("\n"))
            & is_visible[two_before]
            & is_visible_lead[current]
        )
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id.

    Returns None unless the tokenizer preserves every byte and is compatible with `_find_safe_split_points`.
    """
    config = json.loads(tokenizer.to_str())
    vocabulary = tokenizer.get_vocab()
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    supports_chunking = (
        config["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[!-+\-/-~]+", token["content"]) for token in added_tokens
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
    )
    if not supports_chunking:
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return lengths
