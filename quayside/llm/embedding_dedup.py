"""Near-duplicate embedding detection using product quantisation over inverted lists (Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest coarse centroid, and its residual is
encoded with one byte per subspace. Each vector then probes its own list and every list whose boundary is
within the probe distance, estimates distances from PQ lookup tables, and verifies the candidates by exact
cosine similarity. The cut-off for each code is widened by its quantisation error, so the table lookups
cause no false negatives.

A dense cluster of near-duplicates would attract many centroids and require an all-pairs comparison. It gets
a *dense* list instead, holding the vectors whose exact cosine puts them within half the threshold angle of
its centroid. Any two of those are linked by the triangle inequality, so only non-members probe a dense list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import (
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
)
from quayside.llm.links import SpanningForest, map_tiles, with_component_ids
from quayside.llm.tasks import Columns, map_batches
from quayside.llm.vectors import (
    Vectors,
    collect_sample,
    normalize_rows,
    filter_valid_vectors,
    vector_hashes,
    batch_to_matrix,
)
from quayside.operators.skew import salted_join
from quayside.storage import materialize, materialize_and_measure

COSINE_THRESHOLD = 0.95
SAMPLE_ROWS = 32_768
BLOCK_VALUES = 2**21

_SUBSPACE_DIM = 8
_CODEBOOK_SIZE = 256
_SAMPLE_ROWS_PER_LIST = 32
_MAX_DENSE_LISTS = 256
_MIN_CELLS = 4
_CHUNK_ROWS = 2048
# Tolerances for rounding error in single-precision distances and double-precision cosines, respectively.
_TOLERANCE = 2e-3
_COSINE_TOLERANCE = 1e-9
_LINK_COUNTS_SCHEMA = "id long, n_links long, lowest long"


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split_into_chunks(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    return np.concatenate(
        [
            (chunk @ centroids.T - half_sq_norms).argmax(axis=1)
            for chunk in _split_into_chunks(points)
        ]
    )


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), min(n_clusters, len(points)), replace=False)
    ]
    for _ in range(8):
        labels = _nearest_centroid(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
    return centroids


def _dense_cosine_threshold(threshold: float) -> float:
    """Return the minimum cosine similarity to a shared centroid that guarantees vectors are pairwise linked."""
    return math.cos(math.acos(threshold) / 2) + _COSINE_TOLERANCE


def _extract_dense_clusters(
    points: np.ndarray, threshold: float, min_size: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Find large dense clusters around random seed points, and return their centroids and the remaining points."""
    centroids = []
    unassigned = np.ones(len(points), bool)
    for seed in rng.permutation(len(points))[:_MAX_DENSE_LISTS]:
        if not unassigned[seed]:
            continue
        neighbour_sum = points[unassigned & (points @ points[seed] >= threshold)].sum(
            axis=0
        )
        centroid = (
            normalize_rows(neighbour_sum[None])[0]
            if neighbour_sum.any()
            else points[seed]
        )
        in_cluster = unassigned & (
            points @ centroid >= _dense_cosine_threshold(threshold)
        )
        if in_cluster.sum() >= min_size:
            centroids.append(centroid)
            unassigned &= ~in_cluster
    return np.reshape(centroids, (-1, points.shape[1])), points[unassigned]


def _split_into_subspaces(points: np.ndarray) -> list[np.ndarray]:
    return np.split(
        points.astype(np.float32),
        range(_SUBSPACE_DIM, points.shape[1], _SUBSPACE_DIM),
        axis=1,
    )


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser with coarse centroids and per-subspace codebooks, fitted for one similarity threshold.

    The first ``n_tight`` centroids belong to dense lists.
    """

    centroids: np.ndarray
    n_tight: int
    codebooks: list[np.ndarray]
    threshold: float
    reach_share: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, threshold: float, reach_share: float
    ) -> Quantiser:
        rng = np.random.default_rng(0)
        points = normalize_rows(sample)
        dense_centroids, rest = _extract_dense_clusters(
            points, threshold, len(points) // n_lists, rng
        )
        centroids = np.concatenate(
            [
                dense_centroids,
                _k_means(rest if len(rest) else dense_centroids, n_lists, rng),
            ]
        )
        coarse = cls(centroids, len(dense_centroids), [], threshold, reach_share)
        residuals = points - centroids[coarse._place(points)[0]]
        return replace(
            coarse,
            codebooks=[
                _k_means(part, _CODEBOOK_SIZE, rng)
                for part in _split_into_subspaces(residuals)
            ],
        )

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors whose cosine similarity equals the threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def reach(self) -> float:
        """The maximum distance to a list's boundary at which that list is probed.

        If two linked vectors are in different lists, at least one is within half the radius of the boundary.
        """
        return self.reach_share * self.radius / 2 + _TOLERANCE

    def _borders(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest regular list and its distance to the bisecting hyperplane with each other one."""
        centroids = self.centroids[self.n_tight :]
        distances = _squared_distances(points, centroids)
        nearest = distances.argmin(axis=1)
        separations = np.sqrt(_squared_distances(centroids, centroids).clip(1e-12))
        return self.n_tight + nearest, (
            distances - distances.min(axis=1, keepdims=True)
        ) / (2 * separations[nearest])

    def _place_strip(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest, margins = self._borders(points)
        cosines = points @ self.centroids[: self.n_tight].T
        dense_ids = np.arange(self.n_tight)
        eligible_lists = np.where(
            cosines >= _dense_cosine_threshold(self.threshold),
            dense_ids,
            nearest[:, None],
        )
        list_ids = np.column_stack([eligible_lists, nearest]).min(axis=1, keepdims=True)
        in_range = (
            cosines
            >= math.cos(min(1.5 * math.acos(self.threshold), math.pi))
            - _COSINE_TOLERANCE
        )
        probe_masks = in_range & (dense_ids < list_ids), (margins <= self.reach) & (
            list_ids >= self.n_tight
        )
        return list_ids[:, 0], np.column_stack(probe_masks)

    def _place(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's assigned list and a mask of the lists it probes.

        A point is assigned to the first dense list it qualifies for, otherwise to the nearest regular list.
        A link to a member of a dense list is always found by the other endpoint, which is in a later list.
        """
        list_ids, probe_mask = map(
            np.concatenate, zip(*map(self._place_strip, _split_into_chunks(points)))
        )
        return list_ids, probe_mask

    def encode(self, batch: pa.RecordBatch) -> Columns:
        """Append each row's assigned list, probed lists, PQ codes and quantisation error."""
        points = normalize_rows(batch_to_matrix(batch))
        list_ids, probe_mask = self._place(points)
        residuals = points - self.centroids[list_ids]
        codes = [
            _nearest_centroid(part, codebook)
            for part, codebook in zip(_split_into_subspaces(residuals), self.codebooks)
        ]
        decoded = np.column_stack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes)]
        )
        probes = to_list_array(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
        packed = matrix_to_list_array(
            np.column_stack(codes).astype(np.uint8).view(np.int8)
        )
        return (
            *batch.columns,
            list_ids,
            probes,
            packed,
            np.linalg.norm(residuals - decoded, axis=1),
        )

    def _close_by_code(
        self, members: pa.RecordBatch, query_vectors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the member-query pairs that may be within the radius, based on the members' PQ codes."""
        codes = list_array_to_matrix(members["codes"], len(self.codebooks)).view(
            np.uint8
        )
        residuals = _split_into_subspaces(
            query_vectors - self.centroids[members["home"][0].as_py()]
        )
        distances = np.zeros((len(members), len(query_vectors)), np.float32)
        for codebook, part, code in zip(self.codebooks, residuals, codes.T):
            distances += _squared_distances(codebook, part)[code]
        return (
            distances
            <= (self.radius + _TOLERANCE + members["error"].to_numpy()[:, None]) ** 2
        )

    def _compare(
        self, members: pa.RecordBatch, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return one list's candidate member and query indices, and a mask of the pairs verified by exact cosine."""
        query_vectors = normalize_rows(batch_to_matrix(queries))
        probe_mask = np.zeros((len(members), len(self.centroids)), bool)
        probe_mask[
            members["probes"].value_parent_indices(), members["probes"].flatten()
        ] = True
        # Vectors that probe each other's lists are paired twice, so count only the pair whose query has the lower id.
        is_higher = members["id"].to_numpy()[:, None] > queries["id"].to_numpy()
        candidates = (
            is_higher | ~probe_mask[:, queries["home"].to_numpy()]
        ) & self._close_by_code(members, query_vectors)

        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        cosines = (
            normalize_rows(batch_to_matrix(members))[rows] @ query_vectors[columns].T
        )
        return (
            rows,
            columns,
            candidates[np.ix_(rows, columns)] & (cosines >= self.threshold),
        )

    def link(self, members: pa.RecordBatch, queries: pa.RecordBatch) -> Columns:
        """Return one tile's per-vector link counts and spanning forest edges, without emitting every linked pair."""
        ids, n_copies = (
            np.concatenate([members[name], queries[name]])
            for name in ("id", "n_copies")
        )
        n_links = np.zeros(len(ids), np.int64)
        forest = SpanningForest(ids)
        for member_indices, query_indices in _iter_candidate_blocks(members, queries):
            rows, columns, linked = self._compare(
                members.take(member_indices), queries.take(query_indices)
            )
            left = member_indices[rows]
            right = len(members) + query_indices[columns]
            n_links[left] += linked @ n_copies[right]
            n_links[right] += n_copies[left] @ linked
            for start in range(0, len(left), 256):
                member_pos, query_pos = np.nonzero(linked[start : start + 256])
                forest.link(left[start + member_pos], right[query_pos])
        return ids[n_links > 0], n_links[n_links > 0], forest.lowest()[n_links > 0]


def _iter_candidate_blocks(
    members: pa.RecordBatch, queries: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of member and query row index chunks for each inverted list in a tile."""
    list_ids = members["home"].to_numpy()
    probes = queries["probes"]
    probed = probes.flatten().to_numpy()
    query_indices = probes.value_parent_indices().to_numpy()
    for list_id in np.intersect1d(list_ids, probed):
        yield from product(
            _split_into_chunks(np.flatnonzero(list_ids == list_id)),
            _split_into_chunks(query_indices[probed == list_id]),
        )


def _count_dense_list_links(encoded_df: DataFrame, n_dense: int) -> DataFrame:
    """Count the links within dense lists from list sizes alone. At most ``_MAX_DENSE_LISTS`` rows are broadcast."""
    dense_df = encoded_df.filter(F.col("home") < n_dense)
    totals_df = dense_df.groupBy("home").agg(
        F.sum("n_copies").alias("size"), F.min("id").alias("lowest")
    )
    return dense_df.join(F.broadcast(totals_df), "home").selectExpr(
        "id", "size - n_copies AS n_links", "lowest"
    )


def _count_links(
    distinct: Vectors,
    threshold: float,
    reach_share: float,
    sample_rows: int,
    block_rows: int | None,
) -> DataFrame:
    """Compute partial link counts and spanning edges for the distinct vectors.

    Small lists share a shuffle cell, so a vector is shuffled once per cell rather than once per list.
    """
    if not distinct.size:
        return distinct.rows.sparkSession.createDataFrame([], _LINK_COUNTS_SCHEMA)
    sample = batch_to_matrix(collect_sample(distinct.rows, sample_rows))
    n_lists = max(
        min(math.isqrt(distinct.size) // 2, len(sample) // _SAMPLE_ROWS_PER_LIST), 1
    )
    quantiser = Quantiser.fit(sample, n_lists, threshold, reach_share)
    schema = f"{distinct.layout}, n_copies long, home int, probes array<int>, codes array<byte>, error double"
    encoded_df = materialize(map_batches(distinct.rows, quantiser.encode, schema))

    block_rows = block_rows or math.ceil(BLOCK_VALUES / sample.shape[1])
    n_cells = max(2 * distinct.size // block_rows, _MIN_CELLS)
    members_df = encoded_df.withColumn("cell", F.col("home") % n_cells)
    queries_df = (
        encoded_df.drop("codes", "error")
        .withColumn(
            "cell",
            F.explode(
                F.array_distinct(F.transform("probes", lambda probe: probe % n_cells))
            ),
        )
        .withColumn(
            "probes", F.filter("probes", lambda probe: probe % n_cells == F.col("cell"))
        )
    )
    tile_counts_df = map_tiles(
        members_df, queries_df, quantiser.link, _LINK_COUNTS_SCHEMA, block_rows
    )
    return materialize(
        tile_counts_df.union(_count_dense_list_links(encoded_df, quantiser.n_tight))
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    reach_share: float = 1.0,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int | None = None,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the lowest id in its connected
    component) and ``kept`` (whether it has that id). There are no false positives or false negatives by
    default. A ``reach_share`` below 1 probes fewer lists but misses a few links near the threshold.
    The quantiser is fitted on at most ``sample_rows`` vectors. All vectors are indexed, exact duplicates once.
    Each task holds two blocks of about ``block_rows`` vectors, by default ``BLOCK_VALUES`` elements each.

    Vectors rejected by ``filter_valid_vectors`` have no links. Duplicate ids produce one row, null ids
    are dropped, and columns other than ``vec_id`` and ``embedding`` are ignored.
    """
    if not -1 < threshold < 1:
        raise ValueError("the threshold must lie between -1 and 1")
    hash_cols = vector_hashes()
    vectors_df = filter_valid_vectors(embeddings).rows.withColumns(hash_cols)
    aggs = (
        F.min("id").alias("id"),
        F.first("vector").alias("vector"),
        F.count("*").alias("n_copies"),
    )
    distinct_df, n_distinct = materialize_and_measure(
        vectors_df.groupBy(*hash_cols).agg(*aggs), F.count("*")
    )
    counts_df = _count_links(
        Vectors(distinct_df.drop(*hash_cols), n_distinct),
        threshold,
        reach_share,
        sample_rows,
        block_rows,
    )

    components_df = with_component_ids(
        distinct_df.drop("vector"), counts_df.selectExpr("id AS a", "lowest AS b")
    )
    components_df = components_df.join(
        counts_df.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
    ).selectExpr(
        *hash_cols, "component_id", "coalesce(n_links, 0) + n_copies - 1 AS n_links"
    )
    joined_df = salted_join(
        vectors_df.selectExpr("id AS vec_id", *hash_cols),
        components_df,
        list(hash_cols),
    )
    ids_df = embeddings.select(F.col("vec_id").cast("long")).dropna().distinct()
    return ids_df.join(joined_df, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "coalesce(component_id = vec_id, true) AS kept",
    )
