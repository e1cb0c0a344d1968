"""Deterministic sampling for fitting classifiers and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest key hashes, regardless of partitioning.

    ``df`` should be materialized and ``key`` must be unique. Rows are prefiltered by hash, so only about
    ``2 * max_rows`` of them are sorted.
    """
    normalized_hash = F.xxhash64(F.lit("sample"), key) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 64) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )
