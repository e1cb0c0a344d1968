"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. Grouped sums then summarise the outcomes of other documents
with the same host, and with the same path on that host. A host's rate is shrunk towards the corpus rate
and a path's towards its host's. Shrinkage is stronger for smaller groups and when the variance between
hosts or paths is low. Finally, the path's posterior replaces the classifier's own prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import Columns, map_texts
from quayside.llm.text_classifier import TextClassifier
from quayside.operators.skew import salted_join
from quayside.storage import materialize

MAX_EXAMPLES = 50_000

_SITE_KEYS = ["host", "path"]
# Prior strength bounds, as document pseudo-counts. They stop one neighbour from dominating and keep priors finite.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e12


def parse_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercase host without ``www.`` and its first path directory, or nulls if it is invalid."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.regexp_replace(F.lower(host), r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


@dataclass(frozen=True)
class Priors:
    """The corpus base rate and the host and path prior strengths, expressed as document pseudo-counts."""

    rate: float
    host_strength: float
    path_strength: float


def estimate_priors(path_stats: DataFrame) -> Priors:
    """Estimate priors from the host, path and document variance components, using the method of moments.

    ``path_stats`` holds the outcome count ``n``, sum ``total`` and sum of ``squares`` for each ``host`` and path.
    """
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("n_paths"),
        *(F.sum(name).alias(name) for name in ("n", "total", "squares")),
        F.expr("sum(total * total / n) AS path_means"),
        F.expr("sum(pow(n, 2)) AS path_sizes"),
    )
    sums = host_stats.selectExpr(
        "count(*) AS n_hosts",
        *(f"sum({name}) AS {name}" for name in host_stats.columns[1:]),
        "sum(total * total / n) AS host_means",
        "sum(pow(n, 2)) AS host_sizes",
        "sum(path_sizes / n) AS nested_sizes",
    ).first()
    if not sums.n_hosts:
        return Priors(0.5, _STRONGEST_PRIOR, _STRONGEST_PRIOR)

    def estimate_variance(excess: float, weight: float) -> float:
        return max(excess, 0.0) / weight if weight > 1e-6 else 0.0

    rate = sums.total / sums.n
    within_var = estimate_variance(
        sums.squares - sums.path_means, sums.n - sums.n_paths
    )
    path_excess = (
        sums.path_means - sums.host_means - (sums.n_paths - sums.n_hosts) * within_var
    )
    path_var = estimate_variance(path_excess, sums.n - sums.nested_sizes)
    host_excess = sums.host_means - sums.total * rate - (sums.n_hosts - 1) * within_var
    host_excess -= path_var * (sums.nested_sizes - sums.path_sizes / sums.n)
    host_var = estimate_variance(host_excess, sums.n - sums.host_sizes / sums.n)
    strengths = (
        within_var / between_var if between_var else _STRONGEST_PRIOR
        for between_var in (host_var, path_var)
    )
    return Priors(
        rate,
        *(
            min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
            for strength in strengths
        ),
    )


def _log_odds(probability: Column) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(clipped / (1 - clipped))


def with_site_scores(df: DataFrame, target: str) -> DataFrame:
    """Add ``<target>_host``, ``<target>_path`` and ``<target>_score`` to materialized rows with ``host`` and ``path``.

    A row's outcome is its label ``<target>``, falling back to the text probability ``<target>_text``.
    The host posterior uses the host's other paths. The path posterior combines it with the path's other
    documents. This leave-one-out scheme avoids double counting and leaking a document's own outcome.
    """
    text_prob = F.col(f"{target}_text")
    outcome = F.coalesce(F.col(target), text_prob)
    aggs = (
        F.count("*").alias("n"),
        F.sum(outcome).alias("total"),
        F.sum(outcome * outcome).alias("squares"),
    )
    paths = materialize(df.groupBy(*_SITE_KEYS).agg(*aggs))
    priors = estimate_priors(paths)

    def effective_n(n: Column) -> Column:
        """Return the effective sample size of ``n`` documents at another level, bounded by the path prior strength."""
        return 1 / (1 / n + 1 / priors.path_strength)

    n, total = F.col("n"), F.col("total")
    weight = effective_n(n)
    weighted_rate = effective_n(n) * total / n
    hosts = materialize(
        paths.groupBy("host").agg(
            F.sum(weight).alias("weights"), F.sum(weighted_rate).alias("rates")
        )
    )
    host_weight = F.col("weights") - weight + priors.host_strength
    host_posterior = (
        F.col("rates") - weighted_rate + priors.host_strength * priors.rate
    ) / host_weight
    path_posterior = (total - outcome + effective_n(host_weight) * host_posterior) / (
        n - 1 + effective_n(host_weight)
    )
    log_odds = (
        _log_odds(text_prob) - _log_odds(F.lit(priors.rate)) + _log_odds(path_posterior)
    )
    return salted_join(df, paths.join(hosts, "host"), _SITE_KEYS).select(
        *df.columns,
        host_posterior.alias(f"{target}_host"),
        path_posterior.alias(f"{target}_path"),
        (1 / (1 + F.exp(-log_odds))).alias(f"{target}_score"),
    )


def _score_text_batch(classifier: TextClassifier, batch: pa.RecordBatch) -> Columns:
    return (
        batch["doc_id"],
        batch["host"],
        batch["path"],
        *classifier.probabilities(batch["text"]).T,
    )


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    targets: Sequence[str] = ("quality",),
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``path`` and predicted probabilities for each target.

    ``targets`` names binary columns of ``labels``. Each gets a text-only probability (``<target>_text``),
    host and path posteriors (``_host``, ``_path``) and a combined score (``_score``). The classifier is trained
    on at most ``max_examples`` labelled documents, sampled by hash; site rates use every document and label.

    A null text, host or path is treated as an empty string. Null labels are ignored, multiple labels for
    one document are averaged, and scores default to 0.5 if there are no labels at all. Every row is returned,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    means = (F.avg(F.col(target).cast("double")).alias(target) for target in targets)
    doc_labels = materialize(
        labels.groupBy("doc_id").agg(*means).dropna(how="all", subset=list(targets))
    )
    classifier = TextClassifier.fit(docs, doc_labels, targets, max_examples)

    site_cols = (
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for col, name in zip((host, path), _SITE_KEYS)
    )
    schema = ", ".join(
        [
            "doc_id long, host string, path string",
            *(f"{target}_text double" for target in targets),
        ]
    )
    text_scores = map_texts(
        docs.select("doc_id", "text", *site_cols),
        partial(_score_text_batch, classifier),
        schema,
    )
    scored = text_scores.join(doc_labels, "doc_id", "left")
    for target in targets:
        scored = with_site_scores(materialize(scored), target)
    return scored.drop(*targets)
