"""Approximate nearest neighbours over learned partitions (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions that cut few edges. A small classifier trained
on these partitions extends them to the whole vector space. Each vector is assigned to its most probable
partition, each query probes several of its most probable ones, and the candidates are ranked exactly. The
probe count is calibrated by measuring recall against brute force, as it depends on how clustered the data is.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.links import map_tiles
from quayside.llm.tasks import Columns, map_batches
from quayside.llm.vectors import (
    collect_sample,
    normalize_rows,
    filter_valid_vectors,
    vector_hashes,
    batch_to_matrix,
)
from quayside.storage import materialize

SAMPLE_ROWS = 16_384
TRIAL_QUERIES = 500
BLOCK_ROWS = 2048

_GRAPH_DEGREE = 10
_MAX_IMBALANCE = 1.05
_SAMPLE_ROWS_PER_PARTITION = 32
_HITS_SCHEMA = "query_id long, vec_id long, score double, cell int"


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each unit vector's nearest neighbours, including itself."""
    degree = min(_GRAPH_DEGREE + 1, len(points))
    similarity_blocks = (
        points[start : start + 256] @ points.T for start in range(0, len(points), 256)
    )
    return np.concatenate(
        [
            np.argpartition(block, -degree, axis=1)[:, -degree:].copy()
            for block in similarity_blocks
        ]
    )


def _assign_balanced(scores: np.ndarray) -> np.ndarray:
    """Assign each row to its best partition with spare capacity. On overflow, the highest scores take priority."""
    n_rows, n_partitions = scores.shape
    assignments = np.full(n_rows, -1)
    capacity = np.full(n_partitions, math.ceil(_MAX_IMBALANCE * n_rows / n_partitions))
    while len(unassigned := np.flatnonzero(assignments < 0)):
        targets = np.where(capacity > 0, scores[unassigned], -np.inf).argmax(axis=1)
        order = np.lexsort((-scores[unassigned, targets], targets))
        unassigned = unassigned[order]
        targets = targets[order]
        within_capacity = (
            np.arange(len(targets)) - np.searchsorted(targets, targets)
            < capacity[targets]
        )
        assignments[unassigned[within_capacity]] = targets[within_capacity]
        capacity -= np.bincount(targets[within_capacity], minlength=n_partitions)
    return assignments


def _neighbour_mean(graph: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sum(values[column] for column in graph.T) / graph.shape[1]


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Partition the graph by size-constrained label propagation, starting from clusters around random seeds."""
    one_hot = np.eye(n_partitions, dtype=np.float32)
    centroids = points[
        np.random.default_rng(0).choice(len(points), n_partitions, replace=False)
    ]
    for _ in range(5):
        assignments = _assign_balanced(points @ centroids.T)
        centroids = one_hot[assignments].T @ points
    for _ in range(8):
        neighbour_votes = _neighbour_mean(graph, one_hot[assignments])
        assignments = _assign_balanced(
            neighbour_votes + _neighbour_mean(graph, neighbour_votes)
        )
    return assignments


@dataclass(frozen=True)
class PartitionRouter:
    """A softmax classifier that predicts from a vector's direction which partitions contain its neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int) -> PartitionRouter:
        """Train with Adam, using the partition distribution of each vector's neighbours as its soft label."""
        points = normalize_rows(sample).astype(np.float32)
        graph = build_knn_graph(points)
        soft_labels = _neighbour_mean(
            graph,
            np.eye(n_partitions, dtype=np.float32)[
                partition_graph(points, graph, n_partitions)
            ],
        )
        mean = points.mean(axis=0)
        std = max((points - mean).std(), 1e-6)
        inputs = np.column_stack(
            [(points - mean) / std, np.ones(len(points), np.float32)]
        )
        weights, first_moment, second_moment = (
            np.zeros((inputs.shape[1], n_partitions), np.float32) for _ in range(3)
        )
        for step in range(1, 81):
            logits = inputs @ weights
            exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
            gradient = (
                inputs.T
                @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
                / len(inputs)
            )
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            weights -= (
                0.05
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
        return cls(weights[:-1] / std, weights[-1] - mean @ weights[:-1] / std)

    def _logits(self, batch: pa.RecordBatch) -> np.ndarray:
        return normalize_rows(batch_to_matrix(batch)) @ self.weights + self.biases

    def ranking(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-self._logits(batch), axis=1, kind="stable")

    def file(self, batch: pa.RecordBatch) -> Columns:
        return batch["id"], batch["vector"], self._logits(batch).argmax(axis=1)

    def route(
        self, n_probes: int, partition_sizes: np.ndarray, k: int, batch: pa.RecordBatch
    ) -> Columns:
        """Select each query's top ``n_probes`` partitions, adding more until they contain ``k`` other vectors."""
        ranking = self.ranking(batch)
        probe_counts = np.maximum(
            (partition_sizes[ranking].cumsum(axis=1) <= k).sum(axis=1) + 1, n_probes
        )
        return (
            batch["id"],
            batch["vector"],
            [
                partitions[:count]
                for partitions, count in zip(ranking.astype(np.int32), probe_counts)
            ],
        )


def _search_top_k(k: int, members: pa.RecordBatch, queries: pa.RecordBatch) -> Columns:
    """Return each query's top ``k`` members by inner product, excluding self-matches.

    Rounding in a matrix product varies by position, so duplicate vectors share one column, and the
    returned scores are recomputed with a fixed summation order. This keeps ties consistent across tasks.
    """
    members = members.sort_by("id")
    member_ids = members["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    member_vectors = batch_to_matrix(members)
    query_vectors = batch_to_matrix(queries)
    unique_vectors, inverse_indices = np.unique(
        member_vectors, axis=0, return_inverse=True
    )
    is_not_self = query_ids[:, None] != member_ids
    approx_scores = np.where(
        is_not_self, (query_vectors @ unique_vectors.T)[:, inverse_indices], -np.inf
    )
    kth_score = np.partition(approx_scores, max(len(members) - k, 0), axis=1)[
        :, [max(len(members) - k, 0)]
    ]
    is_above = approx_scores > kth_score
    is_tied = approx_scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    query_indices, member_indices = np.nonzero(
        is_not_self
        & (
            is_above
            | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots)
        )
    )
    scores = sum(
        query_col[query_indices] * member_col[member_indices]
        for query_col, member_col in zip(query_vectors.T, member_vectors.T)
    )
    return (
        query_ids[query_indices],
        member_ids[member_indices],
        scores,
        members["cell"].take(member_indices),
    )


def _prune_duplicate_candidates(members: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Ties go to the smaller id and a query excludes only itself, so only the first ``k + 1`` copies of a
    vector can ever be returned. Spark applies this limit in each task, before the shuffle.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*vector_hashes().values()).orderBy("id")
    )
    return (
        members.withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class PartitionIndex:
    """A table's valid vectors, each materialized with the partition (``cell``) assigned by the router."""

    members: DataFrame
    router: PartitionRouter
    sizes: np.ndarray

    @classmethod
    def build(
        cls, embeddings: DataFrame, sample_rows: int = SAMPLE_ROWS
    ) -> PartitionIndex | None:
        """Train on at most ``sample_rows`` vectors and index all valid ones. Return ``None`` if there are none."""
        vectors = filter_valid_vectors(embeddings)
        if not vectors.size:
            return None
        sample = batch_to_matrix(collect_sample(vectors.rows, sample_rows))
        n_partitions = max(
            min(
                math.isqrt(vectors.size) // 4, len(sample) // _SAMPLE_ROWS_PER_PARTITION
            ),
            1,
        )
        router = PartitionRouter.fit(sample, n_partitions)
        members = materialize(
            map_batches(vectors.rows, router.file, f"{vectors.layout}, cell int")
        )
        partition_sizes = dict(members.groupBy("cell").count().collect())
        return cls(
            members,
            router,
            np.array([partition_sizes.get(cell, 0) for cell in range(n_partitions)]),
        )

    def recall_by_probes(self, query_sample: pa.RecordBatch, k: int) -> np.ndarray:
        """Return the recall of sampled queries at 1, 2, ... probes, measured against brute-force ground truth."""
        brute_force_hits = map_batches(
            self.members, partial(_search_top_k, k, queries=query_sample), _HITS_SCHEMA
        )
        ground_truth = (
            _top_k_hits(brute_force_hits, k).select("query_id", "cell").toArrow()
        )
        if not ground_truth.num_rows:
            return np.ones(len(self.sizes))
        query_indices = np.searchsorted(
            query_sample["id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        probe_ranks = self.router.ranking(query_sample).argsort(axis=1)[
            query_indices, ground_truth["cell"].to_numpy()
        ]
        return np.bincount(probe_ranks, minlength=len(self.sizes)).cumsum() / len(
            probe_ranks
        )

    def search(
        self, queries: DataFrame, k: int, recall: float, block_rows: int = BLOCK_ROWS
    ) -> DataFrame:
        """Return candidate hits, probing enough partitions to reach ``recall`` on up to ``TRIAL_QUERIES`` queries."""
        valid_queries = filter_valid_vectors(
            queries.filter(F.size("embedding") == len(self.router.weights))
        )
        query_sample = collect_sample(valid_queries.rows, TRIAL_QUERIES)
        n_probes = (
            int(np.searchsorted(self.recall_by_probes(query_sample, k), recall)) + 1
            if query_sample
            else 1
        )
        route = partial(self.router.route, n_probes, self.sizes, k)
        routed = materialize(
            map_batches(
                valid_queries.rows, route, f"{valid_queries.layout}, cells array<int>"
            )
        )
        query_probes = routed.select("id", "vector", F.explode("cells").alias("cell"))
        return map_tiles(
            materialize(_prune_duplicate_candidates(self.members, k)),
            query_probes,
            partial(_search_top_k, k),
            _HITS_SCHEMA,
            block_rows,
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's approximate top ``k`` neighbours by inner product, excluding the row with its own id.

    Both inputs need ``vec_id`` and ``embedding``. Other columns are ignored, as are rows rejected by
    ``filter_valid_vectors``. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact
    double-precision ``score``. Ties go to the smaller id. A query gets fewer than ``k`` rows only if the
    table has no more, and the result is empty if either input is. Partitions are learned from at most
    ``sample_rows`` vectors, at least 32 per partition, so use a larger sample for very large tables.
    """
    index = PartitionIndex.build(embeddings, sample_rows)
    hits = (
        index.search(queries, k, recall, block_rows)
        if index
        else queries.sparkSession.createDataFrame([], _HITS_SCHEMA)
    )
    return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")
