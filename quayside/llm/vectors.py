"""Embedding validation and preprocessing for the indexing operators."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import list_array_to_matrix
from quayside.llm.sampling import bounded_sample
from quayside.storage import materialize


class Vectors(NamedTuple):
    """A materialized DataFrame with a unique ``id`` and a ``vector`` per row, and its row count."""

    rows: DataFrame
    size: int

    @property
    def layout(self) -> str:
        return f"id long, vector {self.rows.schema['vector'].dataType.simpleString()}"


def filter_valid_vectors(embeddings: DataFrame) -> Vectors:
    """Return the valid ``vec_id`` and ``embedding`` rows, leaving vector values unchanged.

    Drops null ids and vectors that are null, are all zero, contain a null or non-finite component,
    or differ from the most common dimension. Deduplicates by id, keeping the minimum vector.
    """
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    renamed_df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    valid_df = materialize(
        renamed_df.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    dim_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    return Vectors(valid_df.filter(F.size("vector") == dim), n_rows)


def vector_hashes() -> dict[str, Column]:
    """Return two named 64-bit hashes of ``vector`` for detecting exact duplicates."""
    return {"hash_1": F.xxhash64("vector"), "hash_2": F.xxhash64(F.lit(2), "vector")}


def collect_sample(df: DataFrame, max_rows: int) -> pa.RecordBatch | None:
    """Collect a sample of up to ``max_rows`` rows sorted by id, or return None if it is empty."""
    sample = bounded_sample(df, "id", max_rows).toArrow()
    return (
        sample.sort_by("id").combine_chunks().to_batches()[0]
        if sample.num_rows
        else None
    )


def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a non-empty batch to a float64 matrix with one vector per row."""
    return list_array_to_matrix(batch["vector"], len(batch["vector"][0])).astype(
        np.float64
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm. Values are rescaled before squaring to avoid overflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
