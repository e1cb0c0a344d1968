"""Near-duplicate document detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight byte positions.
The index has one posting list per (position, byte). For each pair in a list, matching bytes are counted
first, and the exact distance is computed only if the count reaches that minimum.

There are only 2,048 posting lists, so they grow with the corpus. A long list is therefore intersected with
the lists of later positions, which raises the shared byte count of all its pairs at once. Lists that are still
long when the count reaches the minimum are dense clusters of near duplicates, and are compared in tiles.
No matching pair is missed.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.arrays import WordSpans, to_byte_buffer, enumerate_segments
from quayside.llm.documents import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from quayside.llm.links import SpanningForest, map_tiles, with_component_ids
from quayside.llm.tasks import Columns, map_small_groups, map_texts
from quayside.operators.skew import broadcast_if_small, salted_join, with_key_totals
from quayside.storage import materialize, materialize_and_measure, materialize_step

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_N_BYTES = 8
_SHINGLE_BATCH_SIZE = 2**14
_EDGES_SCHEMA = "a long, b long"
# The text hash distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit ``fingerprint``, the bitwise majority of its shingle hashes.

    The text is ASCII-lowercased and its shingles, including duplicates, are hashed with XXH64. A text shorter
    than ``shingle_words`` is a single shingle. A text that is null or has no words gets fingerprint zero.
    """
    return _fingerprint_rows(docs, shingle_words).drop("text_hash")


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return map_texts(
        texts,
        partial(_fingerprint_batch, shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> Columns:
    words = WordSpans(pc.ascii_lower(batch["text"]))
    word_bytes, word_bounds = to_byte_buffer(words.array)
    joined_words = np.insert(word_bytes, word_bounds[1:], ord(" ")).tobytes()
    word_starts = word_bounds + np.arange(len(word_bounds))

    widths = np.minimum(words.per_text, shingle_words)
    n_shingles = np.where(widths > 0, words.per_text - widths + 1, 0)
    row_indices, offsets = enumerate_segments(n_shingles)
    bit_counts = np.zeros((len(batch), 64), np.int64)
    for chunk_start in range(0, len(row_indices), _SHINGLE_BATCH_SIZE):
        chunk_rows = row_indices[chunk_start : chunk_start + _SHINGLE_BATCH_SIZE]
        first_words = (
            words.first[chunk_rows]
            + offsets[chunk_start : chunk_start + _SHINGLE_BATCH_SIZE]
        )
        spans = zip(
            word_starts[first_words].tolist(),
            (word_starts[first_words + widths[chunk_rows]] - 1).tolist(),
        )
        hashes = np.array(
            [
                xxh64_intdigest(joined_words[start:end], _HASH_SEED)
                for start, end in spans
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        row_starts = np.flatnonzero(np.diff(chunk_rows, prepend=-1))
        bit_counts[chunk_rows[row_starts]] += np.add.reduceat(
            bits, row_starts, dtype=np.int16
        )
    majority = np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little")
    return batch["doc_id"], batch["text_hash"], majority.view("<i8")


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding fingerprints within ``max_distance`` bits. Other settings only affect performance."""

    max_distance: int = MAX_DISTANCE
    short_list: int = 256
    block_rows: int = 1024

    def __post_init__(self):
        if not 0 <= self.max_distance < _N_BYTES:
            raise ValueError(
                f"only distances from 0 to {_N_BYTES - 1} bits guarantee a shared byte"
            )

    @property
    def min_shared(self) -> int:
        return _N_BYTES - self.max_distance

    def edges(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) with the same connected components as the graph of all matching pairs.

        ``fingerprints`` is a materialized DataFrame with ``id`` and ``fingerprint`` columns.
        """
        entries = fingerprints.select(
            "id", "fingerprint", F.lit(0).alias("cell"), F.lit(-1).alias("position")
        )
        short_lists, edge_dfs = [], []
        for n_shared in range(1, self.min_shared + 1):
            entries = self._intersect(entries, n_shared)
            if n_shared == 1 < self.min_shared:
                # Single-byte posting lists are long in any real corpus, so skip counting them.
                continue
            sizes = (
                entries.groupBy("cell").count().filter(F.col("count") > self.short_list)
            )
            long_lists, n_long = materialize_and_measure(
                sizes.select("cell"), F.count("*")
            )
            if not n_long:
                short_lists.append(entries)
                break
            long_lists = broadcast_if_small(long_lists, long_lists)
            short_lists.append(entries.join(long_lists, "cell", "left_anti"))
            entries = materialize(entries.join(long_lists, "cell", "left_semi"))
        else:
            long_postings = entries.drop("position")
            edge_dfs.append(
                map_tiles(
                    long_postings,
                    long_postings,
                    self._link_tile,
                    _EDGES_SCHEMA,
                    self.block_rows,
                )
            )
        postings = reduce(DataFrame.unionByName, short_lists).drop("position")
        edge_dfs.append(
            map_small_groups(
                postings, "cell", self._link_lists, _EDGES_SCHEMA, at_once=2**16
            )
        )
        return reduce(DataFrame.union, edge_dfs)

    def _intersect(self, entries: DataFrame, n_shared: int) -> DataFrame:
        """Split each posting list by the byte at every later position from which ``min_shared`` is still reachable."""
        positions = F.sequence(
            F.col("position") + 1, F.lit(self.max_distance + n_shared - 1)
        )
        byte = F.expr("shiftrightunsigned(fingerprint, 8 * position) & 255")
        return entries.withColumn("position", F.explode(positions)).withColumn(
            "cell", F.xxhash64("cell", "position", byte)
        )

    def _matches(self, differences: np.ndarray) -> np.ndarray:
        """Given fingerprint XORs, return the indices that pass the byte count filter and the exact distance check."""
        shared_bytes = np.bitwise_count(
            (differences.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(shared_bytes >= self.min_shared)
        return candidates[
            np.bitwise_count(differences[candidates].view(np.uint64))
            <= self.max_distance
        ]

    def _link_lists(self, postings: pa.RecordBatch) -> Columns:
        cells = postings["cell"].to_numpy()
        fingerprints = postings["fingerprint"].to_numpy()
        forest = SpanningForest(postings["id"].to_numpy())
        list_ends = np.searchsorted(cells, cells, side="right")
        left, offset = np.arange(len(cells)), 1
        while len(left := left[left + offset < list_ends[left]]):
            matched = left[
                self._matches(fingerprints[left] ^ fingerprints[left + offset])
            ]
            forest.link(matched, matched + offset)
            offset += 1
        return forest.edges()

    def _link_tile(self, left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
        forest = SpanningForest(np.concatenate([left["id"], right["id"]]))
        differences = np.bitwise_xor.outer(
            left["fingerprint"].to_numpy(), right["fingerprint"].to_numpy()
        )
        left_indices, right_indices = np.divmod(
            self._matches(differences.ravel()), len(right)
        )
        forest.link(left_indices, len(left) + right_indices)
        return forest.edges()


def _find_group_representatives(
    fingerprints: DataFrame, index: HammingIndex
) -> DataFrame:
    """Map each distinct ``fingerprint`` in the materialized input to ``leader``, its group's minimum document key.

    The graph's nodes are fingerprints, so sharing an id does not connect two texts.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*_DOCUMENT_KEYS)).alias("first")
        )
    )
    nodes = distinct.withColumn("id", F.col("fingerprint"))
    components = materialize_step(
        lambda: with_component_ids(nodes, materialize_step(index.edges, nodes)).drop(
            "id"
        )
    )
    return with_key_totals(components, ["component_id"], leader=F.min("first")).select(
        "fingerprint", "leader"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its connected component.

    Texts that are null or have no words get fingerprint zero and are matched normally. Rows with a null id are
    excluded, duplicate rows are preserved, and rows that share an id are each grouped by their own text.
    Other columns are ignored. Identical fingerprints are indexed once, so exact duplicates add no comparisons.
    """
    fingerprints = materialize(
        _fingerprint_rows(docs.filter(F.col("doc_id").isNotNull()), shingle_words)
    )
    components = _find_group_representatives(fingerprints, index).selectExpr(
        "fingerprint", "leader.doc_id AS component_id"
    )
    return salted_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    index: HammingIndex = HammingIndex(),
) -> DataFrame:
    """Keep one row with the lowest ``doc_id`` per near-duplicate group, preserving all columns.

    Rows with a null id are always kept. Unrelated texts that share an id are deduplicated in their own
    groups. Within a group, ties on id are broken by the lower text hash.
    """
    fingerprints = materialize(
        _fingerprint_rows(docs.filter(F.col("doc_id").isNotNull()), shingle_words)
    )
    rows = alias_passthrough_columns(docs).withColumn("text_hash", F.xxhash64("text"))
    representatives = rows.join(
        _find_group_representatives(fingerprints, index).select("leader.*").distinct(),
        _DOCUMENT_KEYS,
        "left_semi",
    )
    return restore_passthrough_columns(
        representatives.dropDuplicates(_DOCUMENT_KEYS).unionByName(
            rows.filter("doc_id IS NULL")
        ),
        docs,
        {},
    )
