"""Tiled pairwise comparison within large groups, and connected components over the resulting edges."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import Columns, arrow_schema, to_record_batch, prepare_workers
from quayside.operators.graphs import connected_components
from quayside.operators.skew import broadcast_if_small
from quayside.session import get_parallelism
from quayside.storage import materialize


def map_tiles(
    members: DataFrame,
    queries: DataFrame,
    function: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``function`` to tiles so that exactly one call covers each member-query pair in a ``cell``.

    Both inputs are scanned twice and need the columns ``cell`` and ``id``, which is unique within a cell.
    Each side of a cell is split into blocks of about ``block_rows`` rows. A call receives one block from
    each side, sorted by ``id``, so a cell of any size is spread across tasks with bounded memory.
    """
    spark = members.sparkSession
    prepare_workers(spark)
    output_schema = arrow_schema(schema)
    sides = members.select("cell", F.lit("member").alias("side")).union(
        queries.select("cell", F.lit("visitor"))
    )
    block_counts = [
        F.ceil(F.count_if(F.col("side") == side) / block_rows).alias(side)
        for side in ("member", "visitor")
    ]
    oversized_cells = materialize(
        sides.groupBy("cell").agg(*block_counts).filter("member > 1 OR visitor > 1")
    )
    oversized_cells = broadcast_if_small(oversized_cells, oversized_cells)
    tile_keys = ["cell", "member_block", "visitor_block"]

    def group_by_tile(df: DataFrame, this_side: str, other_side: str):
        block_id = F.pmod(F.xxhash64("id"), F.greatest(this_side, F.lit(1)))
        other_block_ids = F.sequence(
            F.lit(0).cast("long"), F.greatest(other_side, F.lit(1)) - 1
        )
        replicated = df.join(oversized_cells, "cell", "left").select(
            *df.columns,
            block_id.alias(f"{this_side}_block"),
            F.explode(other_block_ids).alias(f"{other_side}_block"),
        )
        # toDF assigns new attribute ids, avoiding self-join ambiguity when both sides come from one table.
        return (
            replicated.toDF(*replicated.columns)
            .repartition(get_parallelism(spark), *tile_keys)
            .groupBy(*tile_keys)
        )

    def process_tile(member_block: pa.Table, query_block: pa.Table) -> pa.Table:
        if not member_block.num_rows or not query_block.num_rows:
            return output_schema.empty_table()
        batches = [
            block.sort_by("id").combine_chunks().to_batches()[0]
            for block in (member_block, query_block)
        ]
        return pa.Table.from_batches(
            [to_record_batch(function(*batches), output_schema)]
        )

    return (
        group_by_tile(members, "member", "visitor")
        .cogroup(group_by_tile(queries, "visitor", "member"))
        .applyInArrow(process_tile, schema)
    )


class SpanningForest:
    """A task-local union-find structure. It emits fewer edges than ids, regardless of how many were added."""

    def __init__(self, ids: np.ndarray):
        self._ids, self._slots = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union pairs of ids, given as positions in the array passed to the constructor."""
        left = self._slots[left]
        right = self._slots[right]
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def lowest(self) -> np.ndarray:
        """Return the minimum id in the component of each input position."""
        return self._ids[self._roots[self._slots]]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root ids and the root of each, which is the minimum id in its component."""
        root_ids = self._ids[self._roots]
        return self._ids[root_ids != self._ids], root_ids[root_ids != self._ids]


def with_component_ids(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum id connected to each row's unique ``id`` by materialized edges (``a``, ``b``)."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(nodes, edges).select(
        F.col("node").alias("id"), "lowest"
    )
    return (
        df.join(components, "id", "left")
        .withColumn("component_id", F.coalesce("lowest", "id"))
        .drop("lowest")
    )
