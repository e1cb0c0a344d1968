"""Distributed sorting and row numbering. Strings sort by their UTF-8 bytes."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import get_parallelism
from quayside.storage import ensure_checkpoint_root

_ROW_BITS = 33
# Spark pads part file numbers to five digits, so with more partitions the files would not sort by name.
_MAX_RANGES = 100_000


def row_index_in_partition() -> Column:
    """Return a row's 0-based index in its partition: the low bits of ``monotonically_increasing_id``."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def is_first_in_partition(key: Column) -> Column:
    """Flag the first occurrence of each 64-bit key within a partition.

    A window would need a shuffle and could not run on a stream. Only the key leaves the JVM.
    """

    def flag_first_occurrences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(0, np.int64)
        for keys in batches:
            unique_keys, first_indices = np.unique(keys.to_numpy(), return_index=True)
            is_first = np.zeros(len(keys), bool)
            is_first[first_indices] = ~np.isin(unique_keys, seen)
            seen = np.union1d(seen, unique_keys)
            yield pa.array(is_first)

    return F.arrow_udf(flag_first_occurrences, "boolean").asNondeterministic()(key)


def sort_by_key(df: DataFrame, *keys: str, total: bool = True) -> DataFrame:
    """Sort globally or, if ``total`` is false, only within partitions, which avoids a shuffle."""
    return df.orderBy(*keys) if total else df.sortWithinPartitions(*keys)


def sort_and_number(df: DataFrame, *keys: str, number: str) -> DataFrame:
    """Sort rows and add 1-based row numbers without using a single-partition window.

    A row's number is its position in its range partition plus the sizes of all earlier partitions.
    Range boundaries are sampled, so a checkpoint fixes the partitions before they are counted.
    """
    ensure_checkpoint_root(df.sparkSession)
    n_partitions = min(get_parallelism(df.sparkSession), _MAX_RANGES)
    sorted_df = (
        df.repartitionByRange(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .checkpoint()
    )
    partition_sizes = dict(sorted_df.groupBy(F.spark_partition_id()).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.lit(list(offsets)).cast("array<bigint>")[F.spark_partition_id()]
    return sorted_df.select((offset + row_index_in_partition()).alias(number), "*")
