"""Tests for quality scoring: shrinkage towards the priors and accuracy on held-out labels."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import plans
from quayside.llm.quality import estimate_priors, score_documents, parse_site
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

PAGES = "doc_id long, text string, url string"
LABELS = "doc_id long, quality int"


def score(spark, pages, labels, **settings):
    docs = with_conflicting_columns(
        make_df(spark, PAGES, pages), "host", "quality", "quality_score"
    )
    return score_documents(
        docs, make_df(spark, LABELS, labels), *parse_site(F.col("url")), **settings
    )


def test_parse_site_extracts_host_and_path(spark):
    urls = [
        "https://WWW.Example.com:80/news/2025/a?b=/c/",
        "http://example.com/page",
        "not a url",
        None,
    ]
    sites = make_df(spark, "url string", zip(urls)).select(*parse_site(F.col("url")))
    assert_rows(
        sites,
        [("example.com", "news"), ("example.com", ""), (None, None), (None, None)],
    )


def test_estimate_priors_recovers_known_parameters(spark):
    rng, path_stats = np.random.default_rng(1), []
    for host, host_rate in enumerate(rng.beta(6, 4, 1500)):
        for path_rate in rng.beta(30 * host_rate, 30 * (1 - host_rate), 5):
            n = int(rng.integers(1, 80))
            n_positive = float(rng.binomial(n, path_rate))
            path_stats.append((host, n, n_positive, n_positive))
    priors = estimate_priors(
        make_df(spark, "host long, n long, total double, squares double", path_stats)
    )
    assert (priors.rate, priors.host_strength, priors.path_strength) == pytest.approx(
        (0.6, 10, 30), rel=0.15
    )


def test_scores_identical_texts_by_site_and_shrinks_sparse_sites_to_prior(spark):
    rng = random.Random(1)
    rates = {
        f"site{i}.example/{path}": i % 2 * 0.8 + 0.1
        for i in range(20)
        for path in ("news", "blog")
    }
    rates["site1.example/spam"] = 0.0
    labelled = [
        (site, int(rng.random() < rate))
        for site, rate in rates.items()
        for _ in range(40)
    ]
    labelled.append(("sparse.example/news", 0))
    eval_sites = [
        "site0.example/news",
        *(f"site1.example/{path}" for path in ("news", "spam", "new")),
        labelled[-1][0],
    ]
    sites = [*eval_sites, *(site for site, _ in labelled)]
    pages = [
        (i, "the same text everywhere", f"http://{site}/page")
        for i, site in enumerate(sites)
    ]
    labels = [(i, label) for i, (_, label) in enumerate(labelled, len(eval_sites))]

    scores = dict(
        collect_rows(
            score(spark, pages, labels, max_examples=1000).select(
                "doc_id", "quality_score"
            )
        )
    )
    bad_host, good_host, bad_path, unseen_path, sparse_host = (
        scores[i] for i in range(len(eval_sites))
    )
    assert bad_host < 0.25 < sparse_host < 0.55 and good_host > 0.7
    assert bad_path < 0.35 and bad_path < unseen_path < good_host


@pytest.mark.parametrize(
    "labels", [[], [(0, 1)], [(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (999, 1)]]
)
def test_edge_case_rows_get_valid_probabilities(spark, labels):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 100_000)]
    pages = [
        *((i, text, None) for i, text in enumerate(texts)),
        *[(None, "twin", "http://a.example/")] * 2,
    ]
    scores = [
        value
        for (value,) in collect_rows(
            score(spark, pages, labels).select("quality_score")
        )
    ]
    assert len(scores) == len(pages) and all(0 < value < 1 for value in scores)
    assert labels or scores == pytest.approx([0.5] * len(pages))


def test_empty_input_returns_no_scores(spark):
    assert score(spark, [], [(1, 1)]).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = plans.quality_scores(spark, input_dir).join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    )
    accuracy_exprs = (
        f"avg(int(({name}_score > 0.5) = ({name} = 1)))"
        for name in ("quality", "toxic")
    )
    assert min(scored_df.filter("held_out").selectExpr(*accuracy_exprs).first()) >= 0.97
