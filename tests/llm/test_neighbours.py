"""Tests comparing nearest-neighbour search over learned partitions with brute-force search."""

import numpy as np
import pytest

from quayside.llm import plans
from quayside.llm.neighbours import (
    PartitionIndex,
    partition_graph,
    find_nearest_neighbours,
    build_knn_graph,
)
from quayside.llm.vectors import collect_sample, normalize_rows
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_VECTORS,
    make_embeddings_df,
    with_conflicting_columns,
)


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(40, 16))[np.arange(n_rows) % 37]
        + 0.3 * rng.normal(size=(n_rows, 16))
    ).astype("f4")


def compute_recall(
    results: list[tuple], matrix: np.ndarray, queries: range, k: int
) -> float:
    """Return recall@k after asserting that the results are complete, ordered and exactly scored."""
    results, hits = sorted(results), 0
    assert [row[:2] for row in results] == [
        (query, rank + 1) for query in queries for rank in range(k)
    ]
    for i, query in enumerate(queries):
        top_k, scores = results[i * k : (i + 1) * k], matrix.astype(float) @ matrix[
            query
        ].astype(float)
        assert [row[3] for row in top_k] == pytest.approx(
            [scores[row[2]] for row in top_k], abs=1e-12
        )
        assert (
            top_k == sorted(top_k, key=lambda row: (-row[3], row[2]))
            and len({row[2] for row in top_k} - {query}) == k
        )
        hits += sum(
            row[3] >= np.sort(np.delete(scores, query))[-k] - 1e-9 for row in top_k
        )
    return hits / len(results)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = normalize_rows(make_clustered_vectors(3000))
    graph = build_knn_graph(points)
    partition_ids = partition_graph(points, graph, 12)
    assert (
        np.bincount(partition_ids).max() <= 1.06 * 3000 / 12
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.85
    )


def test_clustered_vectors_need_few_probes(spark):
    index = PartitionIndex.build(
        make_embeddings_df(spark, enumerate(make_clustered_vectors(6400))),
        sample_rows=2000,
    )
    assert (len(index.sizes), index.sizes.sum()) == (20, 6400)
    assert index.recall_by_probes(collect_sample(index.members, 200), k=10)[2] >= 0.95


@pytest.mark.parametrize(
    "shape", ["clustered", "uniform", "lengths differ", "a third are copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(2)
    matrix = (
        rng.normal(size=(3000, 16)).astype("f4")
        if shape == "uniform"
        else make_clustered_vectors(3000)
    )
    if shape == "lengths differ":
        matrix *= rng.lognormal(size=(3000, 1)).astype("f4")
    if shape == "a third are copies":
        matrix[::3] = matrix[0]
    embeddings_df = make_embeddings_df(spark, enumerate(matrix))
    results = collect_rows(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 4 = 0"), k=10, block_rows=200
        )
    )
    assert compute_recall(results, matrix, range(0, 3000, 4), 10) >= 0.9


def test_breaks_ties_by_smaller_id_across_blocks(spark):
    embeddings_df = make_embeddings_df(
        spark, [(i, make_clustered_vectors(1)[0]) for i in range(300)]
    )
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 1"), k=3, block_rows=50
    )
    assert_rows(result_df.drop("score"), [(1, 1, 0), (1, 2, 2), (1, 3, 3)])


def test_search_does_not_scan_every_block_of_duplicate_vectors(spark):
    embeddings_df = make_embeddings_df(
        spark, [(i, make_clustered_vectors(1)[0]) for i in range(1000)]
    )
    hits = PartitionIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id % 20 = 0"), k=3, recall=0.95, block_rows=50
    )
    assert hits.count() == 50 * 3


def test_ignores_invalid_and_duplicate_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_VECTORS, 10),
        (None, [9.0] * 16),
        *[(1, [1.0] * 16), (2, [-2.0] * 16)] * 2,
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows), "cell", "score", "vector"
    )
    assert_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df),
        [(1, 1, 2, -32.0), (2, 1, 1, -32.0)],
    )


def test_empty_input_or_single_vector_returns_no_rows(spark):
    single_df = make_embeddings_df(spark, [(0, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert all(
        find_nearest_neighbours(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    embeddings_df = spark.read.parquet(f"{input_dir}/embeddings.parquet").orderBy(
        "vec_id"
    )
    matrix = np.array(
        [vector for (vector,) in collect_rows(embeddings_df.select("embedding"))]
    )
    assert (
        compute_recall(
            collect_rows(plans.neighbour_search(spark, input_dir)),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.9
    )
