"""Tests that estimates stay within their error bounds and models are accurate on held-out data."""

import random

import pytest
from pyspark.sql import functions as F

from quayside.jobs.estimates import estimate_frequent_words
from tests.awkward_archive import generate_edge_case_tables, write_archive
from tests.compare import connect_duckdb, collect_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def archive(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    tables = generate_edge_case_tables(seed=2) if request.param == "awkward" else {}
    return write_archive(tmp_path_factory.mktemp(request.param), tables)


def query_duckdb(archive: str, sql: str) -> list[tuple]:
    return connect_duckdb(archive).execute(sql).fetchall()


def compute_accuracy(pairs: list[tuple]) -> float:
    return sum(label == prediction for label, prediction in pairs) / len(pairs)


def assert_heavy_hitters(
    estimates: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    assert {word for word, count in exact_counts.items() if count >= total / 1000} <= {
        word for word, _, _ in estimates
    }
    for word, estimate, n_words in estimates:
        assert (
            n_words == total
            and exact_counts[word] >= total / 2000
            and abs(estimate - exact_counts[word]) <= total / 2000
        )


def test_early_heavy_hitter_is_not_evicted_by_rare_words(spark):
    word = (
        F.when(F.col("id") < 1000, "early")
        .when(F.col("id") >= 999_501, "late")
        .otherwise(F.hex("id"))
    )
    estimates = collect_rows(
        estimate_frequent_words(
            spark.range(0, 10**6, 1, 3).select(word.alias("line_text"))
        )
    )
    assert_heavy_hitters(estimates, {"early": 1000, "late": 499}, 10**6)
