"""Training sequence generation by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into maximum-length sequences, and the remainder is split according to the binary
representation of its length. Sequences of the same length form a bucket, so a batch sampled from one
bucket needs no padding, and no sequence crosses a document boundary.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_byte_buffer,
    enumerate_segments,
)
from quayside.llm.tasks import Columns, map_partitions, text_slices
from quayside.llm.tokens import ID_TYPE, BulkEncoder, read_vocabulary
from quayside.operators.skew import broadcast_if_small
from quayside.storage import materialize

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_LENGTH = 2048
EOS_TOKEN_ID = 1

_CHUNKS_PER_CALL = 256
_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, task int, place long"


@lru_cache(maxsize=1)
def _bulk_encoder(tokenizer_json: bytes) -> BulkEncoder:
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    # A byte-level token's string has one character per byte.
    token_byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_pretokenized(chunks: list[str]) -> list[int]:
        return tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode_chunks(chunks: list[bytes]) -> list[bytes]:
        texts = [chunk.decode() for chunk in chunks]
        batches = (
            texts[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(map(encode_pretokenized, batches)), ID_TYPE
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(token_byte_lengths[ids]),
            sizes_to_offsets(np.fromiter(map(len, chunks), int)),
        )
        return (
            to_binary_array(ids, token_offsets * ID_TYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    return BulkEncoder(encode_chunks)


def _require_byte_level(tokenizer_json: bytes) -> None:
    """Reject tokenizers for which encoding chunk by chunk would differ from encoding the whole text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    if (
        not uses_byte_level_regex
        or alters_text
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "packing needs a byte-level tokenizer without a normalizer, prefix space or added words"
        )


def split_power_of_two_lengths(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split token counts into powers of two. Return each sequence's document index and length, in order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = n_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices, buckets = np.divmod(
        enumerate_segments(counts.ravel())[0], len(lengths)
    )
    return doc_indices, lengths[buckets]


@dataclass(frozen=True)
class _Decomposer:
    definition: bytes
    max_length: int
    end_id: int

    def pieces(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield a partition's sequences, each with its partition-local position in its length bucket."""
        bucket_counts = Counter()
        for docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        ):
            token_buffer, byte_offsets = to_byte_buffer(
                _bulk_encoder(self.definition).encode(docs["text"])
            )
            ids = np.insert(
                token_buffer.view(ID_TYPE),
                byte_offsets[1:] // ID_TYPE.itemsize,
                self.end_id,
            )
            n_tokens = np.diff(byte_offsets) // ID_TYPE.itemsize + 1
            doc_indices, lengths = split_power_of_two_lengths(n_tokens, self.max_length)
            token_offsets = sizes_to_offsets(lengths)
            local_positions = np.zeros(len(lengths), np.int64)
            for length, n_sequences in zip(*np.unique(lengths, return_counts=True)):
                local_positions[lengths == length] = bucket_counts[length] + np.arange(
                    n_sequences
                )
                bucket_counts[length] += n_sequences
            starts = token_offsets[:-1] - sizes_to_offsets(n_tokens)[doc_indices]
            partition_ids = np.full(len(lengths), TaskContext.get().partitionId())
            sequence_tokens = to_binary_array(ids, token_offsets * ID_TYPE.itemsize)
            yield docs["doc_id"].take(
                doc_indices
            ), starts, lengths, sequence_tokens, n_tokens[
                doc_indices
            ], partition_ids, local_positions


def pack_documents(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER_FILE,
    max_length: int = MAX_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split it into sequences with power-of-two lengths.

    The result has ``doc_id``, ``start`` (the token offset in the document), ``length``, ``ids``,
    ``doc_tokens``, ``bucket_place`` and ``sequence_id``. The last two are contiguous 0-based indices, within
    the bucket and across all buckets (longest first) respectively; both follow input partition order.
    Only counts are shuffled, never tokens.

    Special token strings are encoded as plain text. A null or empty text yields only ``eos_token_id``.
    Every row is packed, including duplicates and rows with a null id. Other columns are ignored.
    """
    if max_length.bit_count() != 1 or max_length < 0:
        raise ValueError("the greatest length must be a power of two")
    tokenizer_json = read_vocabulary(tokenizer)
    _require_byte_level(tokenizer_json)
    decomposer = _Decomposer(tokenizer_json, max_length, eos_token_id)
    # Materialize so that partition-local positions cannot change if an executor is lost.
    sequences = materialize(
        map_partitions(docs.select("doc_id", "text"), decomposer.pieces, _PIECES_SCHEMA)
    )

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - F.col("count")
    partition_offsets = materialize(
        sequences.groupBy("length", "task")
        .count()
        .withColumn("earlier", preceding_count)
    )
    bucket_sizes = partition_offsets.groupBy("length").sum("count").collect()
    bucket_offset = sum(
        (
            F.when(F.col("length") < length, size).otherwise(0)
            for length, size in bucket_sizes
        ),
        F.expr("0L"),
    )
    bucket_position = F.col("earlier") + F.col("place")
    return sequences.join(
        broadcast_if_small(partition_offsets, partition_offsets), ["length", "task"]
    ).select(
        *("doc_id", "start", "length", "ids", "doc_tokens"),
        bucket_position.alias("bucket_place"),
        (bucket_offset + bucket_position).alias("sequence_id"),
    )


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Format sequences as a manifest, adding the CRC-32 of their token ids and an ``offset`` that is always 0."""
    return sequences.select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        *("bucket_place", "ids"),
    )


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences to a new folder as Parquet, partitioned by length so a trainer can sample batches per bucket."""
    sequences.write.partitionBy("length").parquet(folder)
