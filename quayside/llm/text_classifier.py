"""Lightweight text classifier: logistic regression on text statistics and lexicon features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.llm.arrays import (
    WordSpans,
    enumerate_segments,
    list_array_to_matrix,
    matrix_to_list_array,
)
from quayside.llm.sampling import bounded_sample
from quayside.llm.tasks import Columns, map_texts
from quayside.storage import materialize

LEXICON_SIZE = 20_000

_PROSE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    _PROSE_PUNCTUATION,
    "\n",
)
_N_SHAPE_FEATURES = len(_BYTE_CLASSES) + 6
# Chi-squared threshold; about one word in 100,000 reaches it by chance.
_MIN_SIGNIFICANCE = 20
_MIN_DOC_FREQUENCY = 3


class _TokenizedBatch:
    """A batch of texts and each text's distinct words, trimmed of punctuation and ASCII-lowercased."""

    def __init__(self, texts: pa.Array):
        self.size = len(texts)
        self._words = WordSpans(texts)
        trimmed = pc.ascii_trim(
            self._words.array.view(pa.large_string()), string.punctuation
        )
        encoded = pc.ascii_lower(trimmed).cast(pa.large_binary()).dictionary_encode()
        hashes = np.fromiter(
            map(xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        ).view(np.int64)
        self._pairs = (
            enumerate_segments(self._words.per_text)[0] << 32
            | encoded.indices.to_numpy()
        )
        unique_pairs, self._repeats = np.unique(self._pairs, return_counts=True)
        self.owners = unique_pairs >> 32
        self.word_hashes = hashes[unique_pairs & 0xFFFFFFFF]

    def _greatest(self, values: np.ndarray) -> np.ndarray:
        max_per_text = np.zeros(self.size, values.dtype)
        np.maximum.at(max_per_text, self.owners, values)
        return max_per_text

    def shape(self) -> list[np.ndarray]:
        """Compute per-text features for word count, mean word length, byte class ratios and repetition."""
        n_words = np.maximum(self._words.per_text, 1)
        n_bytes = np.diff(self._words.text_bounds)
        class_lookup = np.zeros(256, np.uint8)
        for class_id, chars in enumerate(_BYTE_CLASSES, 1):
            class_lookup[list(chars.encode())] = class_id
        classes = class_lookup[self._words.data]
        positions = (
            np.flatnonzero(classes == i + 1) for i in range(len(_BYTE_CLASSES))
        )
        ratios = [
            np.diff(np.searchsorted(pos, self._words.text_bounds))
            / np.maximum(n_bytes, 1)
            for pos in positions
        ]
        adjacent_repeats = self._pairs[1:][self._pairs[1:] == self._pairs[:-1]] >> 32
        counts = (
            np.bincount(self.owners, minlength=self.size),
            np.bincount(self.owners[self._repeats == 1], minlength=self.size),
            np.bincount(adjacent_repeats, minlength=self.size),
            self._greatest(self._repeats - 1),
        )
        return [
            np.log(n_words),
            np.log1p(n_bytes / n_words),
            *np.sqrt([*ratios, *(count / n_words for count in counts)]),
        ]

    def evidence(self, lexicon: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        """Compute each text's strongest positive and negative word weights and the arcsinh of its total weight."""
        indices = (
            pc.index_in(pa.array(self.word_hashes), pa.array(lexicon[0]))
            .fill_null(-1)
            .to_numpy()
        )
        weights = np.append(lexicon[1], 0.0)[indices]
        net_score = np.arcsinh(np.bincount(self.owners, weights, self.size))
        return [self._greatest(weights), self._greatest(-weights), net_score]


def _explode_word_labels(batch: pa.RecordBatch) -> Columns:
    tokenized = _TokenizedBatch(batch["text"])
    return tokenized.word_hashes, batch["label"].take(tokenized.owners)


def _learn_lexicon(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select the top words by chi-squared score against ``label`` and return their hashes and log odds ratios."""
    n_total, total_positive = examples.selectExpr(
        "count(*)", "coalesce(sum(label), 0)"
    ).first()
    prior = (total_positive + 1) / (n_total + 2)
    n, positive = F.col("n"), F.col("positive")
    chi_squared = (positive - n * prior) ** 2 / (
        n * prior * (1 - prior) * (1 - n / (n_total + 1))
    )
    odds_present = (positive + prior) / (n - positive + 1 - prior)
    odds_absent = (total_positive - positive + prior) / (
        n_total - n - total_positive + positive + 1 - prior
    )
    top_words = (
        map_texts(examples, _explode_word_labels, "word long, label double")
        .groupBy("word")
        .agg(F.count("*").alias("n"), F.sum("label").alias("positive"))
        .filter((n >= _MIN_DOC_FREQUENCY) & (chi_squared >= _MIN_SIGNIFICANCE))
        .orderBy(chi_squared.desc(), "word")
        .limit(LEXICON_SIZE)
        .select("word", F.log(odds_present / odds_absent).alias("weight"))
        .toArrow()
    )
    return top_words["word"].to_numpy(), top_words["weight"].to_numpy()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights by Newton's method with a standard normal prior, ignoring NaN labels."""
    design = design[~np.isnan(labels)]
    labels = labels[~np.isnan(labels)]
    weights = np.zeros(design.shape[1])
    for _ in range(40):
        predicted = _sigmoid(design @ weights)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, design.T @ (labels - predicted) - weights)
        weights += step / max(np.linalg.norm(step), 1)
    return weights


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on standardised features, with one lexicon and one weight column per target."""

    lexicons: list[tuple[np.ndarray, np.ndarray]]
    centre: np.ndarray | float = 0.0
    scale: np.ndarray | float = 1.0
    weights: np.ndarray | None = None

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        targets: Sequence[str],
        max_examples: int,
    ) -> TextClassifier:
        """Train on up to ``max_examples`` rows of ``labels``, which must be materialized and unique by ``doc_id``.

        The lexicons are learned on half of the sample and the weights on the other half, so the lexicon
        features behave in training as they will on unseen texts.
        """
        sample = bounded_sample(labels, "doc_id", max_examples)
        examples = materialize(
            docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
        )
        in_lexicon_split = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
        labelled = (
            examples.filter(in_lexicon_split).select(
                "text", F.col(target).alias("label")
            )
            for target in targets
        )
        model = cls([_learn_lexicon(df.dropna(subset=["label"])) for df in labelled])

        schema = ", ".join(
            [
                "doc_id long, features array<double>",
                *(f"{target} double" for target in targets),
            ]
        )
        features_df = map_texts(
            examples.filter(~in_lexicon_split).select("doc_id", "text", *targets),
            model._describe,
            schema,
        )
        table = features_df.dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
        features = list_array_to_matrix(
            table["features"].combine_chunks(), _N_SHAPE_FEATURES + 3 * len(targets)
        )
        if len(features):
            model = replace(
                model, centre=features.mean(axis=0), scale=features.std(axis=0) + 0.01
            )
        design = model._design(features)
        weights = [
            _fit_logistic(design, table[target].to_numpy()) for target in targets
        ]
        return replace(model, weights=np.column_stack(weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per target."""
        return _sigmoid(self._design(self._features(texts)) @ self.weights)

    def _features(self, texts: pa.Array) -> np.ndarray:
        batch = _TokenizedBatch(texts)
        return np.column_stack(
            [
                *batch.shape(),
                *(col for lexicon in self.lexicons for col in batch.evidence(lexicon)),
            ]
        )

    def _describe(self, batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            matrix_to_list_array(self._features(batch["text"])),
            *batch.columns[2:],
        )

    def _design(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix, with hinge terms at +/-1 standard deviation since both extremes can be bad."""
        z_scores = (features - self.centre) / self.scale
        return np.column_stack(
            [
                np.ones(len(z_scores)),
                z_scores,
                (z_scores - 1).clip(0),
                (-z_scores - 1).clip(0),
            ]
        )
