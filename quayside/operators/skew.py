"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import get_parallelism

MAX_BROADCAST_ROWS = 500_000
SALT_COLUMN = "_lane"

# Use several buckets per task so the load stays balanced when hashing assigns them unevenly.
_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 4096


def broadcast_if_small(
    df: DataFrame, bounded_by: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a DataFrame of fixed-width columns if it is known to be small.

    ``bounded_by`` must be cheap to count and have at least as many rows as ``df``. Above ``max_rows``,
    fall back to a shuffle join, whose skewed partitions are split by adaptive query execution (AQE).
    """
    return F.broadcast(df) if bounded_by.count() <= max_rows else df


def merge_group_id(spark: SparkSession) -> Column:
    """Assign each input partition a group, so partial aggregates merge in two stages rather than in one task."""
    return F.pmod(
        F.spark_partition_id(), F.lit(math.isqrt(get_parallelism(spark)))
    ).alias("merge_task")


def _bucket_count(spark: SparkSession) -> int:
    return min(_BUCKETS_PER_TASK * get_parallelism(spark), _MAX_BUCKETS)


def quantile_boundaries(df: DataFrame, *columns: Column) -> list[list[float]]:
    """Estimate quantiles of each non-null numeric column that split the rows into several buckets per task."""
    n_buckets = _bucket_count(df.sparkSession)
    fractions = F.expr(
        f"array({', '.join(f'{i / n_buckets}D' for i in range(n_buckets + 1))})"
    )
    names = [f"value_{i}" for i in range(len(columns))]
    quantiles = [
        F.percentile_approx(name, fractions, 4 * n_buckets).alias(name)
        for name in names
    ]
    group_quantiles = (
        df.select(
            merge_group_id(df.sparkSession),
            *(column.alias(name) for column, name in zip(columns, names)),
        )
        .groupBy("merge_task")
        .agg(F.count("*").alias("n_rows"), *quantiles)
        .select("n_rows", F.inline(F.arrays_zip(*names)))
    )
    (boundaries,) = group_quantiles.agg(
        *(F.percentile(name, fractions, F.col("n_rows")) for name in names)
    ).collect()
    return [column_boundaries or [] for column_boundaries in boundaries]


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. There are few, since each holds a sizeable fraction of all rows."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    lanes: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        (boundaries,) = quantile_boundaries(df, F.hash(*keys))
        return cls.from_boundaries(keys, boundaries)

    @classmethod
    def from_boundaries(
        cls, keys: Sequence[str], boundaries: Sequence[float]
    ) -> HotKeys:
        """Detect hot keys from quantile boundaries: a hash that appears twice fills an entire bucket."""
        hashes = tuple(
            int(value) for value, count in Counter(boundaries).items() if count > 1
        )
        return cls(tuple(keys), hashes, lanes=max(len(boundaries) - 1, 1))

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], n_rows: Column, total: int
    ) -> HotKeys:
        """Detect hot keys from precomputed per-key counts. ``total`` must be at least the sum of ``n_rows``."""
        n_buckets = _bucket_count(counts.sparkSession)
        hot_hashes = (
            counts.filter(n_rows > total / n_buckets).select(F.hash(*keys)).collect()
        )
        return cls(
            tuple(keys), tuple(value for (value,) in hot_hashes), lanes=n_buckets
        )

    def match(self) -> Column:
        return F.hash(*self.keys).isin(*self.hashes)

    def scatter(self, df: DataFrame, salt: Column) -> DataFrame:
        """Distribute rows with hot keys across the salt buckets. All other rows get salt 0."""
        bucket = F.pmod(salt, F.lit(self.lanes))
        return df.withColumn(SALT_COLUMN, F.when(self.match(), bucket).otherwise(0))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate rows with hot keys to every salt bucket, so they match the rows salted by ``scatter``."""
        max_salt = F.when(self.match(), self.lanes - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def join(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join on the keys and salt. The salt includes the partition id, so identical rows are spread too."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
        # Hashes depend on type as well as value, so join key types must match on both sides.
        lookup = lookup.withColumns(
            {key: F.col(key).try_cast(df.schema[key].dataType) for key in self.keys}
        )
        salted_df = self.scatter(df, F.hash(F.spark_partition_id(), *df.columns))
        return salted_df.join(
            self.replicate(lookup), [*self.keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with few rows per key, salting hot keys.

    Detecting hot keys takes an extra scan, so ``df`` should be materialized or cheap to recompute.
    """
    return HotKeys.find(df, keys).join(df, lookup, how)


def with_key_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to rows with non-null keys. Avoids a window, which would put each key in one task."""
    totals_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(df, totals_df, keys)
