"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram's vector binds its letter vectors, each permuted by
position, and a text's profile bundles all of its trigram vectors. A language's prototype is the profile of
all its training text. A document is assigned the language whose prototype has the highest cosine similarity.

Each trigram is weighted by the square root of its count, so that neither a heavily repeated word nor a
heavily duplicated document can dominate a profile.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm.arrays import splitmix64
from quayside.llm.documents import (
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from quayside.llm.tasks import (
    Columns,
    map_batches,
    map_partitions,
    make_text_udf,
    text_slices,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2048

_CODE_POINT_BITS = 21
_CHARS_AT_ONCE = 2**18
_TRIGRAM_BATCH_SIZE = 512
_TRIGRAMS_PER_TASK = 2**20


@cache
def _lowercase_letter_table() -> np.ndarray:
    """Build a lookup table mapping each letter to its lowercase code point and every non-letter to zero."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.array(
        [
            ord(character.lower()[0]) if character.isalpha() else 0
            for character in characters
        ],
        np.uint64,
    )


class _TrigramCounts(NamedTuple):
    """Distinct trigrams and their counts. Each trigram is three code points packed into one integer."""

    codes: np.ndarray = np.zeros(0, np.uint64)
    counts: np.ndarray = np.zeros(0, np.int64)

    @classmethod
    def of(cls, text: str) -> _TrigramCounts:
        """Count the trigrams centred on each letter, padding word boundaries. Long texts are processed in chunks."""
        padded = f" {text} "
        chunks = (
            padded[start : start + _CHARS_AT_ONCE + 2]
            for start in range(0, len(text) or 1, _CHARS_AT_ONCE)
        )
        return reduce(cls.plus, map(cls._inside, chunks))

    @classmethod
    def _inside(cls, chunk: str) -> _TrigramCounts:
        letters = _lowercase_letter_table()[
            np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        ]
        codes = (
            letters[:-2] << 2 * _CODE_POINT_BITS
            | letters[1:-1] << _CODE_POINT_BITS
            | letters[2:]
        )
        return cls(*np.unique(codes[letters[1:-1] > 0], return_counts=True))

    def plus(self, other: _TrigramCounts) -> _TrigramCounts:
        codes, inverse = np.unique(
            np.concatenate([self.codes, other.codes]), return_inverse=True
        )
        return _TrigramCounts(
            codes,
            np.bincount(inverse, np.concatenate([self.counts, other.counts])).astype(
                np.int64
            ),
        )

    def bundle(self, dimensions: int) -> np.ndarray:
        """Sum the trigram vectors, weighting each by the rounded square root of its count.

        Signs are bit-packed so that binding is an XOR. A letter's vector is a hash of its code point, and
        the permutation rotates a vector by 64 positions.
        """
        letters = np.stack(
            [
                self.codes >> shift * _CODE_POINT_BITS & 2**_CODE_POINT_BITS - 1
                for shift in range(3)
            ]
        )
        alphabet, letters = np.unique(letters, return_inverse=True)
        vectors = splitmix64(
            alphabet[:, None] << 32 | np.arange(dimensions // 64, dtype=np.uint64)
        )
        last, middle, first = (np.roll(vectors, shift, axis=1) for shift in range(3))

        weights = np.rint(np.sqrt(self.counts))
        total = int(weights.sum())
        weights = weights.astype(np.min_scalar_type(total))
        negative_sums = np.zeros(dimensions, np.int64)
        for start in range(0, len(weights), _TRIGRAM_BATCH_SIZE):
            batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
            trigram_vectors = (
                last[letters[0, batch]]
                ^ middle[letters[1, batch]]
                ^ first[letters[2, batch]]
            )
            negative_sums += np.einsum(
                "t,td->d",
                weights[batch],
                np.unpackbits(trigram_vectors.view(np.uint8), axis=1),
            )
        return total - 2 * negative_sums


def profile(text: str, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Compute a text's profile by bundling all of its trigram vectors."""
    return _TrigramCounts.of(text).bundle(dimensions)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield a partition's trigram counts per language, flushing early if the buffer grows too large."""
    buffer = defaultdict(_TrigramCounts)

    def flush() -> Iterator[Columns]:
        while buffer:
            language, trigrams = buffer.popitem()
            yield pa.repeat(language, len(trigrams.codes)), *trigrams

    for docs in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        for language, group in _group_by_language(docs).items():
            buffer[language] = buffer[language].plus(
                _TrigramCounts.of(" ".join(group["text"].to_pylist()))
            )
        if (
            sum(len(trigrams.codes) for trigrams in buffer.values())
            > _TRIGRAMS_PER_TASK
        ):
            yield from flush()
    yield from flush()


def _bundle_by_language(dimensions: int, batch: pa.RecordBatch) -> Columns:
    groups = _group_by_language(batch)
    trigrams = (
        _TrigramCounts(
            group["trigram"].to_numpy().view(np.uint64), group["n"].to_numpy()
        )
        for group in groups.values()
    )
    return list(groups), [counts.bundle(dimensions) for counts in trigrams]


def _group_by_language(batch: pa.RecordBatch) -> dict[str, pa.RecordBatch]:
    return {
        language.as_py(): batch.filter(pc.equal(batch["lang"], language))
        for language in batch["lang"].unique()
    }


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one unit-length prototype per language, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
        """Fit a model on all rows with non-null ``text`` and ``lang``. Rows are not deduplicated.

        Profiles are integer sums, so the model does not depend on how the rows are partitioned.
        Languages whose texts contain no letters are skipped. More than ``MAX_LANGUAGES`` raises an error.
        """
        if dimensions % 64 or dimensions < 256:
            raise ValueError("dimensions must be a multiple of 64, and at least 256")
        training_df = docs.select(F.col("lang").cast("string"), "text").dropna()
        counts_df = (
            map_partitions(
                training_df, _count_by_language, "lang string, trigram long, n long"
            )
            .groupBy("lang", "trigram")
            .agg(F.sum("n").alias("n"))
        )
        profiles_df = (
            map_batches(
                counts_df,
                partial(_bundle_by_language, dimensions),
                "lang string, profile array<long>",
            )
            .select("lang", F.posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("dimension", "value")))[
                    "value"
                ].alias("profile")
            )
            .filter(F.exists("profile", lambda value: value != 0))
        )
        rows = profiles_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
        if len(rows) > MAX_LANGUAGES:
            raise QuaysideError(
                f"the column lang holds more than {MAX_LANGUAGES} languages"
            )
        profiles = np.array([row.profile for row in rows], float).reshape(
            -1, dimensions
        )
        return cls(
            tuple(row.lang for row in rows),
            profiles / np.linalg.norm(profiles, axis=1, keepdims=True),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns ``lang_pred`` and ``score`` (cosine similarity, clipped at 0).

        Predictions use the full ``text`` and no other column. Text that is null or has no letters gets ``und``
        with score 0, as does all text if the model has no languages. Ties are broken alphabetically.
        """
        scored_df = self._judge(docs)
        return restore_passthrough_columns(
            scored_df,
            docs,
            {name: scored_df.verdict[name] for name in ("lang_pred", "score")},
        )

    def keep_recognised(
        self, docs: DataFrame, min_score: float | None = None
    ) -> DataFrame:
        """Filter to rows whose text is in a known language with at least ``min_score``, leaving them unchanged.

        The default is twice the standard deviation of the cosine similarity between unrelated profiles.
        A model with no languages drops only the texts that contain no letters.
        """
        if not self.languages:
            return docs.filter(F.col("text").rlike(r"\p{L}"))
        threshold = (
            2 / self.prototypes.shape[1] ** 0.5 if min_score is None else min_score
        )
        scored_df = self._judge(docs)
        is_recognised = (scored_df.verdict.lang_pred != UNDETERMINED) & (
            scored_df.verdict.score >= threshold
        )
        return restore_passthrough_columns(scored_df.filter(is_recognised), docs, {})

    def _judge(self, docs: DataFrame) -> DataFrame:
        classify_udf = make_text_udf(
            docs.sparkSession, self._classify, "lang_pred string, score double"
        )
        return alias_passthrough_columns(docs).withColumn(
            "verdict", classify_udf("text")
        )

    def _classify(self, texts: pa.Array) -> Columns:
        languages = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts.to_pylist()):
            text_profile = profile(text or "", self.prototypes.shape[1]).astype(float)
            if self.languages and text_profile.any():
                cosines = self.prototypes @ text_profile / np.linalg.norm(text_profile)
                languages[i], scores[i] = (
                    self.languages[cosines.argmax()],
                    cosines.max(),
                )
        return languages, scores.clip(0, 1)
