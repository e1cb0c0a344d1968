"""Helpers for running NumPy and Arrow code on bounded-size batches inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib.resources import files
from itertools import pairwise
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.session import get_parallelism
from quayside.storage import SharedPath, scratch_folder

# Equal-length NumPy arrays, Arrow arrays or lists, in schema order.
Columns = Sequence[Any]

# Intermediate arrays use tens of bytes of memory per byte of text.
SLICE_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_DISTRIBUTION_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable in the session's Python workers, wherever they were started.

    Also limit the Arrow batch size unless it is already configured. Batches live outside the JVM heap
    on both the JVM and Python sides, where executors have the least memory headroom.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    with _DISTRIBUTION_LOCK:
        _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(sc: SparkContext) -> None:
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("quayside", files("quayside"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    spark = SparkSession.active()
    zip_path = (
        SharedPath(spark, scratch_folder(spark)).qualified() / "quayside-workers.zip"
    )
    zip_path.create(zip_buffer.getvalue())
    sc.addPyFile(zip_path.uri)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``SLICE_BYTES`` of text each. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of non-empty Arrow batches."""
    prepare_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(columns, output_schema)
            for columns in func(filter(len, batches))
        )

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each non-empty Arrow batch."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Like ``map_batches``, but limit each batch by the byte size of its ``text`` column."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )

    return map_partitions(df, process_partition, schema)


def map_small_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    at_once: int,
) -> DataFrame:
    """Shuffle by an integer key and apply ``func`` to batches of complete groups, about ``at_once`` rows per batch.

    Unlike a grouped map, this avoids one call per group. The caller must ensure that group sizes are bounded.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            buffer = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(np.diff(buffer[key].to_numpy())) + 1
            start = 0
            while (next_group := np.searchsorted(group_starts, start + at_once)) < len(
                group_starts
            ):
                end = int(group_starts[next_group])
                yield func(buffer[start:end])
                start = end
            pending = [buffer[start:]]
        yield from map(func, pending)

    # Hash the key to force a shuffle. After a join on the raw key, Spark would skip it and could split partitions.
    repartitioned = df.repartition(get_parallelism(df.sparkSession), F.xxhash64(key))
    return map_partitions(
        repartitioned.sortWithinPartitions(key), process_partition, schema
    )


def make_text_udf(
    spark: SparkSession, func: Callable[..., Columns], schema: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that returns a struct. The first array must contain the texts.

    Columns that are not passed to the UDF stay in the JVM.
    """
    prepare_workers(spark)
    output_schema = arrow_schema(schema)

    def run(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in text_slices(arrays[0])
        )
        return pa.concat_batches(
            [to_record_batch(columns, output_schema) for columns in results]
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it in every filter on its result.
    return F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()
