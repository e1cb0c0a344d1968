"""Exact substring deduplication using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* is its minimizer: the minimum hash of the
shorter n-grams inside it. Equal windows have equal anchors, so anchors partition repeated passages into
shards and determine which shard a span of text could match. Each document is split into *excerpts*,
runs of windows that share an anchor, and each excerpt is scanned only by its own shard's automaton.
The cost therefore scales with corpus size rather than corpus size times the number of shards.

1. Count anchors across the corpus. An excerpt with a unique anchor cannot match anything.
2. Deduplicate the remaining excerpts and send one copy of each text to its shard.
3. In each shard, verify the repeated passages, compile them into an automaton and find all occurrences.
4. Join the matched spans back to every copy of the excerpt and remove them from the documents.
"""

from dataclasses import dataclass, field, replace
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.arrays import WordSpans, enumerate_segments, splitmix64
from quayside.llm.documents import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from quayside.llm.tasks import Columns, map_small_groups, map_texts, make_text_udf
from quayside.operators.skew import HotKeys, salted_join
from quayside.storage import materialize_and_measure, materialize_step

WINDOW_WORDS = 35
EXCERPTS_PER_SHARD = 1024

_MAX_HOT_ANCHORS = 2**22
_HASH_BASE = 0x9E3779B97F4A7C15
# The text hash distinguishes rows with duplicate or null ids.
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_EXCERPTS_SCHEMA = (
    "doc_id long, text_hash int, start int, n_words int, anchor long, digest long"
)


class _RollingHash:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any span of words in constant time."""

    def __init__(self, word_hashes: np.ndarray):
        powers = np.full(len(word_hashes), _HASH_BASE, np.uint64).cumprod()
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
        )
        self._inverse_powers = np.full(
            len(word_hashes), pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        shifted = self._sums[starts + n_words] - self._sums[starts]
        return splitmix64(shifted * self._inverse_powers[starts]).view(np.int64)


def _windows(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's row index, word offset within its text, and first word's index within the batch."""
    row_indices, offsets = enumerate_segments(np.maximum(words.per_text - width + 1, 0))
    return row_indices, offsets, words.first[row_indices] + offsets


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


@dataclass(frozen=True)
class _ExcerptSplitter:
    """Splits documents into excerpts.

    A window with a hot anchor (one listed in ``crowded``) becomes a separate excerpt, anchored by its own hash.
    """

    window: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def cut(self, batch: pa.RecordBatch) -> Columns:
        words = WordSpans(batch["text"])
        encoded = words.array.dictionary_encode()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        hasher = _RollingHash(word_hashes[encoded.indices.to_numpy()])
        row_indices, offsets, window_starts = _windows(words, self.window)

        ngram_size = self.window // 3 + 1
        ngram_hashes = hasher.of(np.arange(len(encoded) - ngram_size + 1), ngram_size)
        anchors = _sliding_minimum(ngram_hashes, self.window - ngram_size + 1)[
            window_starts
        ]
        is_hot = np.searchsorted(self.crowded, anchors, "right") > np.searchsorted(
            self.crowded, anchors, "left"
        )
        # A run also ends when its anchor n-gram leaves the window, so no excerpt contains the same window twice.
        is_run_start = (offsets == 0) | is_hot
        is_run_start[1:] |= (anchors[1:] != anchors[:-1]) | (
            ngram_hashes[window_starts[:-1]] == anchors[:-1]
        )

        run_starts = np.flatnonzero(is_run_start)
        n_words = np.diff(run_starts, append=len(is_run_start)) + self.window - 1
        digests = hasher.of(window_starts[run_starts], n_words)
        keys = [batch[name].take(row_indices[run_starts]) for name in _DOCUMENT_KEYS]
        return (
            *keys,
            offsets[run_starts],
            n_words,
            np.where(is_hot[run_starts], digests, anchors[run_starts]),
            digests,
        )


def _candidate_excerpts(rows: DataFrame, window: int, shard_excerpts: int) -> DataFrame:
    """Return the excerpts whose anchor occurs more than once in the corpus, without their text.

    A common phrase can anchor more distinct excerpts than a shard should hold. One in ``shard_excerpts``
    digests is sampled, so an anchor with many distinct excerpts almost certainly has a sampled digest,
    whereas exact duplicates share a single digest. Such an anchor is hot if it also accounts for a minimum
    fraction of all excerpts, which bounds the number of hot anchors. This affects only routing, not results.
    """
    texts = rows.select(*_DOCUMENT_KEYS, "text")
    splitter = _ExcerptSplitter(window)
    anchor_stats = (
        map_texts(texts, splitter.cut, _EXCERPTS_SCHEMA)
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n_excerpts"),
            F.bool_or(F.col("digest") % shard_excerpts == 0).alias("varied"),
        )
    )
    repeated_anchors, total = materialize_and_measure(
        anchor_stats.filter("n_excerpts > 1"), F.sum("n_excerpts")
    )
    is_hot = F.col("varied") & (
        F.col("n_excerpts") > max(shard_excerpts, total // _MAX_HOT_ANCHORS)
    )
    hot_anchors = np.sort(
        repeated_anchors.filter(is_hot).select("anchor").toArrow()["anchor"].to_numpy()
    )

    # Self-anchored windows are kept whether or not they match a count, so they can be routed to any task.
    route = F.when(
        F.expr("anchor = digest"), F.xxhash64(*_DOCUMENT_KEYS, "start")
    ).otherwise(F.col("anchor"))
    excerpts = map_texts(
        texts, replace(splitter, crowded=hot_anchors).cut, _EXCERPTS_SCHEMA
    ).withColumn("route", route)
    counts = repeated_anchors.selectExpr("anchor AS route", "n_excerpts")
    joined = HotKeys.from_counts(counts, ["route"], counts.n_excerpts, total).join(
        excerpts, counts, "left"
    )
    return joined.filter("n_excerpts IS NOT NULL OR anchor = digest").drop(
        "route", "n_excerpts"
    )


def _extract_excerpt_texts(batch: pa.RecordBatch) -> Columns:
    words = WordSpans(batch["text"])
    # Duplicate rows list the same excerpts, so extract each digest only once.
    _, indices = np.unique(
        batch["wanted"].flatten().field("digest").to_numpy(), return_index=True
    )
    excerpts = batch["wanted"].flatten().take(indices)
    parents = pc.list_parent_indices(batch["wanted"]).take(indices)
    starts = words.first[parents.to_numpy()] + excerpts.field("start").to_numpy()
    excerpt_texts = list(
        map(words.span, starts, starts + excerpts.field("n_words").to_numpy())
    )
    return (
        excerpts.field("anchor"),
        excerpts.field("digest"),
        excerpts.field("n_copies"),
        excerpt_texts,
    )


@dataclass(frozen=True)
class _Shard:
    """Finds repeated passages in one shard's excerpts, which include every occurrence of their windows."""

    window: int

    def locate(self, excerpts: pa.RecordBatch) -> Columns:
        """Return the word spans of repeated passages in each excerpt. The automaton uses one symbol per word."""
        words = WordSpans(excerpts["text"])
        n_copies = excerpts["n_copies"].to_numpy()
        symbols = words.array.dictionary_encode().indices.to_numpy()
        starts, lengths = self._recurring_passages(words, symbols, n_copies)
        if not len(starts):
            return [], [], [], []

        sequence = tuple(symbols.tolist())
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        for passage_id, (start, length) in enumerate(
            zip(starts.tolist(), lengths.tolist())
        ):
            automaton.add_word(sequence[start : start + length], passage_id)
        automaton.make_automaton()
        matches = [
            (row_idx, last + 1, passage_id)
            for row_idx, (first, end) in enumerate(pairwise(words.first.tolist()))
            for last, passage_id in automaton.iter(sequence[first:end])
        ]
        row_indices, ends, passage_ids = np.array(matches).T
        # Passages were selected by hash; the automaton's exact match counts rule out hash collisions.
        is_repeated = np.bincount(passage_ids, n_copies[row_indices])[passage_ids] > 1
        matched_keys = excerpts.select(["anchor", "digest"]).take(
            row_indices[is_repeated]
        )
        return (
            *matched_keys.columns,
            (ends - lengths[passage_ids])[is_repeated],
            ends[is_repeated],
        )

    def _recurring_passages(
        self, words: WordSpans, symbols: np.ndarray, n_copies: np.ndarray
    ) -> Columns:
        """Return the starting word index and length of one occurrence of each repeated passage.

        A passage is a maximal chain of repeated windows that always occur together, so each
        occurrence of such a window belongs to an occurrence of exactly one passage.
        """
        row_indices, offsets, window_starts = _windows(words, self.window)
        hashes = _RollingHash(splitmix64(symbols.astype(np.uint64))).of(
            window_starts, self.window
        )
        _, first_seen, hash_ids, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        prev_ids = np.where(offsets > 0, np.roll(hash_ids, 1), -1)
        expected_prev = prev_ids[first_seen]
        has_same_prev = (expected_prev >= 0) & (
            np.bincount(hash_ids, prev_ids == expected_prev[hash_ids]) == counts
        )
        extends_chain = has_same_prev & (counts[expected_prev] == counts)

        repeated = np.sort(first_seen[np.bincount(hash_ids, n_copies[row_indices]) > 1])
        chain_starts = np.flatnonzero(~extends_chain[hash_ids[repeated]])
        return (
            window_starts[repeated[chain_starts]],
            np.diff(chain_starts, append=len(repeated)) + self.window - 1,
        )


def _remove_spans(texts: pa.Array, covered: pa.Array) -> Columns:
    """Remove the ``covered`` word spans from each text.

    Return the cleaned texts (null if a text has no spans), total and removed word counts, and merged spans.
    """
    words = WordSpans(texts)
    row_indices = pc.list_parent_indices(covered).to_numpy()
    spans = covered.flatten()
    merged = [[] for _ in texts]
    for row_idx, start, end in sorted(
        zip(row_indices.tolist(), *(spans.field(i).to_numpy().tolist() for i in (0, 1)))
    ):
        if merged[row_idx] and start <= merged[row_idx][-1][1]:
            start, prev_end = merged[row_idx].pop()
            end = max(end, prev_end)
        merged[row_idx].append((start, end))

    def clean_text(i: int) -> bytes:
        first, n_words = words.first[i], words.per_text[i]
        bounds = [words.text_bounds[i]]
        for start, end in merged[i]:
            if start:
                bounds += words.ends[first + start - 1], words.ends[first + end - 1]
            else:
                bounds += bounds[0], (
                    words.starts[first + end]
                    if end < n_words
                    else words.text_bounds[i + 1]
                )
        bounds.append(words.text_bounds[i + 1])
        return b"".join(
            words.data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    cleaned = [
        clean_text(i) if row_spans else None for i, row_spans in enumerate(merged)
    ]
    return (
        cleaned,
        words.per_text,
        [sum(end - start for start, end in row_spans) for row_spans in merged],
        merged,
    )


def _join_document_details(
    rows: DataFrame, details: DataFrame, output_col: str, how: str
) -> DataFrame:
    """Join each document to an array of its ``details``. All such joins in a plan reuse one shuffle of ``rows``."""
    item = F.struct(
        *(column for column in details.columns if column not in _DOCUMENT_KEYS)
    )
    grouped = (
        details.groupBy(*_DOCUMENT_KEYS)
        .agg(F.collect_set(item))
        .toDF("listed_id", "listed_hash", output_col)
    )
    join_condition = F.expr("doc_id <=> listed_id AND text_hash <=> listed_hash")
    return rows.join(grouped, join_condition, how).drop("listed_id", "listed_hash")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_excerpts: int = EXCERPTS_PER_SHARD,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within one document. Matching uses the original input
    and compares words exactly, ignoring the whitespace between them. A span is removed with its preceding
    whitespace, or its trailing whitespace at the start of a text. All other bytes are preserved.

    Input columns are preserved, and ``n_words``, ``n_removed`` and ``removed`` (half-open spans of word
    indices) are added, replacing any columns with those names. A null text has no words and stays null.
    Every row counts as an occurrence, even with a null id, so passages in duplicate rows are removed from all.
    ``shard_excerpts`` controls automaton size and does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    rows = alias_passthrough_columns(docs).withColumn("text_hash", F.hash("text"))
    excerpts = materialize_step(_candidate_excerpts, rows, window, shard_excerpts)

    # Any copy can supply the text, but the choice must be deterministic across task retries.
    tie_breaker = F.xxhash64(*_DOCUMENT_KEYS, "start")
    representative_cols = [
        F.min_by(name, tie_breaker).alias(name)
        for name in (*_DOCUMENT_KEYS, "start", "n_words")
    ]
    distinct = excerpts.groupBy("anchor", "digest").agg(
        F.count("*").alias("n_copies"), *representative_cols
    )
    texts = map_texts(
        _join_document_details(rows, distinct, "wanted", "inner"),
        _extract_excerpt_texts,
        "anchor long, digest long, n_copies long, text binary",
    )
    matches = map_small_groups(
        texts,
        "anchor",
        _Shard(window).locate,
        "anchor long, digest long, begin int, end int",
        shard_excerpts // 4 + 1,
    )
    occurrences = salted_join(excerpts, matches, ["anchor", "digest"]).selectExpr(
        *_DOCUMENT_KEYS, "start + begin AS start", "start + end AS end"
    )

    result_schema = "text string, n_words long, n_removed long, removed array<struct<start int, end int>>"
    remove_spans_udf = make_text_udf(docs.sparkSession, _remove_spans, result_schema)
    cleaned = _join_document_details(rows, occurrences, "covered", "left").withColumn(
        "cut", remove_spans_udf("text", "covered")
    )
    result_cols = {
        name: cleaned.cut[name] for name in ("n_words", "n_removed", "removed")
    }
    return restore_passthrough_columns(
        cleaned, docs, {"text": F.coalesce("cut.text", "text"), **result_cols}
    )
