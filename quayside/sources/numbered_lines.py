"""Per-file line numbers and cumulative sums for text files that may be split across tasks."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.csv_fields import BYTE_ORDER_MARK
from quayside.operators.sorting import is_first_in_partition
from quayside.storage import materialize

SPLIT_THRESHOLD_BYTES = 32 * 2**20
COMPRESSED_EXTENSIONS = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")


def is_large_file(split_above_bytes: int) -> Column:
    """Return whether a file must be read line by line. Others can be read whole, which identifies their first line."""
    is_compressed = reduce(
        or_, map(F.col("_metadata.file_name").endswith, COMPRESSED_EXTENSIONS)
    )
    return is_compressed | (F.col("_metadata.file_size") > split_above_bytes)


def whole_text_without_bom() -> Column:
    """Strip the leading byte order mark from a whole-file ``line_text``, as line-based readers do."""
    text = F.col("line_text")
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def is_first_line() -> Column:
    """Return whether a row of a text scan is line 0 of its file. Select this before filtering out any lines."""
    block_start = F.col("_metadata.file_block_start")
    return is_first_in_partition(F.xxhash64("_metadata.file_path", block_start)) & (
        block_start == 0
    )


def number_lines(scan_df: DataFrame, **increments: Column) -> DataFrame:
    """Return ``file_path``, a zero-based ``line_no`` and ``line_text`` for each row of a text scan.

    Each keyword argument adds a column with its cumulative sum over the file's preceding lines. Sums are
    computed within each file block, then shifted by a per-block offset. The files are scanned only once,
    because Spark may split them differently when executors are added or removed.
    """
    increments = {"line_no": F.lit(1), **increments}
    block_keys = ["file_path", "block_start"]
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lines = materialize(
        scan_df.select(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("position"),
            "line_text",
        )
        .withColumns(
            {f"own_{name}": increment for name, increment in increments.items()}
        )
        .withColumns(
            {
                name: F.sum(f"own_{name}").over(block_window) - F.col(f"own_{name}")
                for name in increments
            }
        )
        .drop("position")
    )

    file_window = (
        Window.partitionBy("file_path")
        .orderBy("block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = [
        F.zeroifnull(F.sum(F.sum(f"own_{name}")).over(file_window)).alias(
            f"base_{name}"
        )
        for name in increments
    ]
    offsets_df = materialize(lines.groupBy(*block_keys).agg(*offsets))
    totals = [(F.col(f"base_{name}") + F.col(name)).alias(name) for name in increments]
    return lines.join(offsets_df, block_keys).select("file_path", *totals, "line_text")
