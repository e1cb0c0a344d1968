"""A naive Bayes classifier that keeps its vocabulary in a DataFrame, so it can scale to any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.skew import salted_join


@dataclass(frozen=True)
class NaiveBayes:
    """A trained model: label priors and, per feature, the log factor applied to each prior."""

    priors: dict[str, float]
    evidence: DataFrame

    @classmethod
    def train(
        cls, features: DataFrame, labels: Sequence[str], smoothing: float = 1.0
    ) -> NaiveBayes:
        """Train on rows of ``label``, ``feature`` and ``weight``.

        Every feature gets a pseudo-count of ``smoothing``, split across labels in proportion to
        the priors, so rare features have little influence.
        """
        labelled_df = features.filter(F.col("label").isin(*labels))
        weights = dict(labelled_df.groupBy("label").agg(F.sum("weight")).collect())
        priors = {
            label: (weights.get(label, 0) + 1) / (sum(weights.values()) + len(labels))
            for label in labels
        }

        log_factors = []
        for label, prior in priors.items():
            label_weight = F.sum(
                F.when(F.col("label") == label, F.col("weight")).otherwise(0)
            )
            log_factors.append(
                F.log(
                    (label_weight / prior + smoothing) / (F.sum("weight") + smoothing)
                )
            )
        return cls(
            priors,
            labelled_df.groupBy("feature").agg(
                F.array(*log_factors).alias("log_factors")
            ),
        )

    def predict(self, features: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the most likely label per key as ``prediction``, given rows of keys, ``feature`` and ``weight``.

        Unseen features are ignored, and ties go to the label listed first.
        """
        scores = [
            F.round(
                math.log(prior)
                + F.sum(
                    F.col("weight") * F.coalesce(F.get("log_factors", i), F.lit(0.0))
                ),
                9,
            )
            for i, prior in enumerate(self.priors.values())
        ]
        joined_df = salted_join(features, self.evidence, ["feature"], "left")
        scored_df = joined_df.groupBy(*keys).agg(F.array(*scores).alias("scores"))
        best_position = F.array_position("scores", F.array_max("scores")).cast("int")
        return scored_df.select(
            *keys,
            F.element_at(F.lit(list(self.priors)), best_position).alias("prediction"),
        )
