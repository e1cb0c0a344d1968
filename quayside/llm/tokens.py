"""Bulk tokenisation that encodes each distinct word once and reuses the result for every occurrence.

Token ids are serialised as binary strings of little-endian unsigned 32-bit integers.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import to_binary_array, to_byte_buffer, is_whitespace

ID_TYPE = np.dtype("<u4")
CHUNK_CACHE_SIZE = 2**19
_MAX_CACHED_CHUNK_LENGTH = 32

# Pre-tokenisation pattern that byte-level BPE applies before any merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def _build_safe_split_table() -> np.ndarray:
    """Build a table of flags per byte pair: 1 if the pattern always splits before the pair, 2 if within it.

    The pattern splits before the last whitespace preceding a word, and between an alphanumeric and punctuation.
    """
    values = np.arange(256)
    starts_word = (values > 0x20) & ~np.isin(values, _UNICODE_SPACE_LEAD_BYTES)
    is_alphanumeric = np.isin(
        values, list((string.ascii_letters + string.digits).encode())
    )
    is_punctuation = np.isin(values, list(string.punctuation.encode()))
    before = np.outer(is_whitespace(values), starts_word)
    between = np.outer(is_alphanumeric, is_punctuation)
    return (before + 2 * between).astype(np.uint8).ravel()


_SAFE_SPLIT_TABLE = _build_safe_split_table()


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets at which texts can be chunked without changing how ``SPLIT_PATTERN`` splits them."""
    split_flags = _SAFE_SPLIT_TABLE[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    # Ignore byte pairs that span two texts.
    split_flags[is_boundary[1:-1]] = 0
    is_boundary[: len(split_flags)] |= split_flags == 1
    is_boundary[1:-1] |= split_flags == 2
    return np.flatnonzero(is_boundary)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file to send to the tasks. Relative paths are resolved against ``$TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", "."), path).read_bytes()


class BulkEncoder:
    """Encodes texts chunk by chunk. Caches the first chunks it sees, since frequent ones tend to appear early."""

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_chunks = encode_chunks
        # Arrow arrays hold the cache in a quarter of the memory a dict would need.
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Null texts produce no tokens."""
        data, text_offsets = to_byte_buffer(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        input_positions = (
            pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        )
        indices = np.full(len(unique_chunks), -1)
        indices[input_positions[input_positions >= 0]] = np.flatnonzero(
            input_positions >= 0
        )
        uncached = unique_chunks.filter(indices < 0)
        new_ids = pa.array(
            self._encode_chunks(uncached.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        indices[indices < 0] = len(self._ids) + np.arange(len(new_ids))
        token_ids = pa.concat_arrays([self._ids, new_ids]).take(indices)

        is_cacheable = pc.binary_length(uncached).to_numpy() <= _MAX_CACHED_CHUNK_LENGTH
        to_cache = np.flatnonzero(is_cacheable)[: CHUNK_CACHE_SIZE - len(self._chunks)]
        if len(to_cache):
            self._chunks = pa.concat_arrays([self._chunks, uncached.take(to_cache)])
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return token_ids
