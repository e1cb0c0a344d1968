"""Iterative graph algorithms. Each iteration is materialized to shared storage to truncate lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.skew import SALT_COLUMN, HotKeys, with_key_totals
from quayside.session import get_parallelism
from quayside.storage import release_materialized, materialize, materialize_and_measure

_ITERATIONS_PER_ORDER = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the ``lowest`` node and the ``size`` of its connected component.

    ``edges`` connects nodes ``a`` and ``b``. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): every node merges into its first neighbour in a random ordering, shrinking the
    graph by a constant factor per iteration, so a chain of n nodes takes about log n iterations.
    Each ordering is reused for a few iterations, enough to contract a star of any size. The first
    ordering is by node id, which contracts stars centred on their lowest node in one iteration.
    """
    mappings = []
    active_edges, n_edges = materialize_and_measure(
        _deduplicate_edges(edges), F.count("*")
    )
    while n_edges:
        mappings.append(
            materialize(
                _choose_representatives(
                    active_edges, seed=len(mappings) // _ITERATIONS_PER_ORDER
                )
            )
        )
        contracted = _map_to_representatives(
            _map_to_representatives(active_edges, "a", mappings[-1]), "b", mappings[-1]
        )
        prev_edges, (active_edges, n_edges) = active_edges, materialize_and_measure(
            _deduplicate_edges(contracted), F.count("*")
        )
        release_materialized(prev_edges)

    labelled = nodes.select("node", F.col("node").alias("leader"))
    if mappings:
        representatives = mappings.pop()
        while mappings:
            representatives = _map_to_representatives(
                mappings.pop(), "leader", representatives
            )
        labelled = _map_to_representatives(labelled, "leader", representatives)
    return with_key_totals(
        materialize(labelled), ["leader"], lowest=F.min("node"), size=F.count("*")
    ).drop("leader")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""

    def rank(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column) if seed else F.col(column)

    min_endpoint = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", rank("leader")).alias("leader")
    )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one.

    Neither side is pre-partitioned by node, so AQE can split the skewed partition of a high-degree node.
    """
    lookup = representatives.select(
        F.col("node").alias(column), F.col("leader").alias("_next")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations.

    ``edges`` has ``node``, ``target`` and ``weight``. Every node must appear in ``node``, with a null
    target if necessary; dangling nodes distribute their score over all nodes. Edges are shuffled once,
    with high-degree nodes salted across tasks, after which only scores are shuffled.
    """
    edges = materialize(edges)
    has_target = F.col("target").isNotNull()
    out_weights = edges.groupBy("node").agg(
        F.sum(F.when(has_target, F.col("weight"))).alias("out_weight")
    )
    nodes, n_nodes = materialize_and_measure(
        out_weights.withColumn("received", F.lit(0.0)), F.count("*")
    )

    hot_keys = HotKeys.find(edges, ["node"])
    salted = hot_keys.scatter(edges.filter(has_target), F.hash("target"))
    salted = salted.repartition(
        get_parallelism(edges.sparkSession), "node", SALT_COLUMN
    ).sortWithinPartitions("node", SALT_COLUMN)

    def score(total_received: float) -> Column:
        """Compute the score, evenly redistributing mass not received over an edge so that scores sum to 1."""
        return (1 - damping * total_received) / max(n_nodes, 1) + damping * F.col(
            "received"
        )

    state, total = nodes, 0.0
    salted.persist()
    try:
        for _ in range(iterations):
            score_per_weight = state.select(
                "node", (score(total) / F.col("out_weight")).alias("per_weight")
            )
            contributions = salted.join(
                hot_keys.replicate(score_per_weight), ["node", SALT_COLUMN]
            ).select(
                F.col("target").alias("node"),
                (F.col("weight") * F.col("per_weight")).alias("received"),
            )
            aggregated = (
                nodes.unionByName(contributions, allowMissingColumns=True)
                .groupBy("node")
                .agg(
                    F.max("out_weight").alias("out_weight"),
                    F.sum("received").alias("received"),
                )
            )
            prev_state, (state, total) = state, materialize_and_measure(
                aggregated, F.sum("received")
            )
            if prev_state is not nodes:
                release_materialized(prev_state)
    finally:
        salted.unpersist()
    return state.select("node", score(total).alias("score"))
