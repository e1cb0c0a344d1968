"""Byte-level BPE tokenization using dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*:
encoding the pair's bytes in isolation yields the same two tokens. Each prefix of a text therefore has
exactly one valid last token, the one compatible with the last token of the preceding prefix. A table of
these tokens stores the encoding of every prefix. Appending bytes only adds entries, and an edit leaves
all earlier entries valid.
"""

import base64
import math
import struct
from collections.abc import Callable
from functools import cache, lru_cache, partial
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import to_binary_array, to_byte_buffer
from quayside.llm.tasks import Columns, make_text_udf
from quayside.llm.tokens import (
    ID_TYPE,
    SPLIT_PATTERN,
    BulkEncoder,
    find_chunk_offsets,
    read_vocabulary,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_PAIR_CACHE_SIZE = 2**18


class _MergeStep(NamedTuple):
    """An intermediate merge state of a token: the rank of the next merge and the current first and last parts."""

    next_rank: float
    head: bytes
    tail: bytes


class PrefixCoder:
    """Executor-side BPE encoder and decoder, built from a file with one base64 token and its rank per line."""

    def __init__(self, rank_file: bytes):
        entries = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._spellings = pa.array(
            map(self._tokens.get, range(max(self._tokens) + 1)), pa.large_binary()
        )
        self._suffixes = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._suffixes.add_word(token.decode("latin-1"), (rank, len(token)))
        self._suffixes.make_automaton()
        self._longest = max(map(len, self._ranks))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._steps = cache(self._find_steps)
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._check_neighbours)
        self._bulk = BulkEncoder(self._encode_chunks)

    def _find_steps(self, token: int) -> list[_MergeStep]:
        """Return the merge steps that build a token from its bytes, or an empty list if it is unreachable."""
        parts = [bytes([value]) for value in self._tokens[token]]
        steps = []
        while len(parts) > 1:
            rank, pos = min(
                (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return []
            steps.append(_MergeStep(rank, parts[0], parts[-1]))
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [*steps, _MergeStep(math.inf, parts[0], parts[0])]

    def _check_neighbours(self, left: int | None, right: int) -> bool:
        """Return whether both tokens are fully merged before any merge across their boundary would apply."""
        if left is None or not self._steps(right):
            return bool(self._steps(right))
        left_steps = iter(self._steps(left))
        right_steps = iter(self._steps(right))
        left_step = next(left_steps)
        right_step = next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_step.tail + right_step.head, math.inf)
            # Merges of equal rank are applied left to right.
            if (
                boundary_rank < left_step.next_rank
                and boundary_rank <= right_step.next_rank
            ):
                return False
            if left_step.next_rank > right_step.next_rank:
                right_step = next(right_steps)
            elif left_step.next_rank < math.inf:
                left_step = next(left_steps)
            else:
                return True

    def extend(self, table: list[int | None], piece: bytes) -> list[int | None]:
        """Extend the table for a prefix of ``piece``, in place, to cover all of it.

        Entry ``n`` is the last token of the first ``n`` bytes. The table for the empty prefix is ``[None]``.
        """
        for end, (token, length) in self._suffixes.iter(
            piece.decode("latin-1"), max(len(table) - self._longest, 0)
        ):
            if end + 1 == len(table) and self._may_follow(table[-length], token):
                table.append(token)
        return table

    def read_back(self, table: list[int | None], n_bytes: int) -> list[int]:
        """Backtrack through the table to return the token ids of the first ``n_bytes`` bytes."""
        ids = []
        while n_bytes:
            ids.append(table[n_bytes])
            n_bytes -= len(self._tokens[ids[-1]])
        return ids[::-1]

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks as packed token ids. Pieces are sorted to reuse the table entries of common prefixes."""
        chunk_pieces = [
            [piece.encode() for piece in self._split(chunk.decode())]
            for chunk in chunks
        ]
        encoded, table, prev_piece = {}, [None], b""
        for piece in sorted(set(chain.from_iterable(chunk_pieces))):
            if piece in self._ranks:
                ids = [self._ranks[piece]]
            else:
                del table[len(commonprefix([prev_piece, piece])) + 1 :]
                ids = self.read_back(self.extend(table, piece), len(piece))
                prev_piece = piece
            encoded[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(encoded.get, pieces)) for pieces in chunk_pieces]

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._bulk.encode(texts)

    def decode(self, encoded: pa.Array) -> pa.Array:
        packed, offsets = to_byte_buffer(encoded)
        data, token_offsets = to_byte_buffer(self._spellings.take(packed.view(ID_TYPE)))
        return to_binary_array(data, token_offsets[offsets // ID_TYPE.itemsize])

    def edit(
        self,
        ids: bytes | None,
        start: int | None,
        n_removed: int | None,
        inserted: str | None,
    ) -> bytes:
        """Return the token ids after a text edit, re-encoding only the affected chunks."""
        ids = ids or b""
        data, token_offsets = to_byte_buffer(
            self._spellings.take(np.frombuffer(ids, ID_TYPE))
        )
        start = len(data) if start is None else min(max(start, 0), len(data))
        end = min(start + max(n_removed or 0, 0), len(data))
        bounds = find_chunk_offsets(data, np.array([0, len(data)]))
        # A chunk boundary depends on one byte before it and two after it, so those must lie outside the edit.
        low = bounds[bounds <= start - 2].max(initial=0)
        high = bounds[bounds > end].min(initial=len(data))
        edited = (
            data[low:start].tobytes()
            + (inserted or "").encode()
            + data[end:high].tobytes()
        )
        prefix_end, suffix_start = (
            np.searchsorted(token_offsets, [low, high]) * ID_TYPE.itemsize
        )
        return ids[:prefix_end] + self._encode_chunks([edited])[0] + ids[suffix_start:]

    def edit_each(self, *args: pa.Array) -> list[bytes]:
        return list(map(self.edit, *(arg.to_pylist() for arg in args)))


@lru_cache(maxsize=1)
def _get_coder(rank_file: bytes) -> PrefixCoder:
    return PrefixCoder(rank_file)


def _apply_coder(rank_file: bytes, method: Callable, *args: pa.Array) -> Columns:
    return (method(_get_coder(rank_file), *args),)


def _round_trip(rank_file: bytes, texts: pa.Array) -> Columns:
    ids = _get_coder(rank_file).encode(texts)
    return ids, _get_coder(rank_file).decode(ids)


class BytePairCodec:
    """BPE column functions for one vocabulary. Token ids match ``tiktoken`` for ordinary text.

    Rows are processed independently without a shuffle, so duplicates and other columns do not affect
    the result. Null text and null ids are treated as empty.
    """

    def __init__(self, spark: SparkSession, ranks: str = DEFAULT_RANK_FILE):
        self._spark = spark
        self._rank_file = read_vocabulary(ranks)

    def _call(self, method: Callable, *args: Column | str) -> Column:
        coder_udf = make_text_udf(
            self._spark, partial(_apply_coder, self._rank_file, method), "value binary"
        )
        return coder_udf(*args)["value"]

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, packed as little-endian unsigned 32-bit integers."""
        return self._call(PrefixCoder.encode, text)

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes."""
        return self._call(PrefixCoder.decode, ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""
        return make_text_udf(
            self._spark,
            partial(_round_trip, self._rank_file),
            "ids binary, decoded binary",
        )(text)

    def edit(
        self,
        ids: Column | str,
        start: Column | str,
        n_removed: Column | str,
        inserted: Column | str,
    ) -> Column:
        """Return the exact token ids after replacing ``n_removed`` bytes at byte offset ``start`` with ``inserted``.

        Both ends must fall on character boundaries. If ``start`` is null or past the end, the text is appended.
        """
        return self._call(PrefixCoder.edit_each, ids, start, n_removed, inserted)

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Return the exact token ids after appending ``text``, which may merge with the trailing tokens."""
        return self.edit(ids, F.lit(None).cast("long"), F.lit(0), text)
