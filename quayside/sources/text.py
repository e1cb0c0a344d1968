"""Read and write plain text files and tally files (unquoted, tab-separated word counts)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_fields import BYTE_ORDER_MARK
from quayside.functions.text import is_tally, format_count_line
from quayside.operators.sorting import row_index_in_partition, sort_by_key
from quayside.storage import require_absent


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files, folders or glob patterns as one ``line_text`` row per line. Large files are split across tasks."""
    return spark.read.schema("line_text string").text(paths, recursiveFileLookup=True)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_lines``, but streaming, with each file's modification time as ``arrived_at``."""
    lines = spark.readStream.schema("line_text string").text(
        folder, recursiveFileLookup=True
    )
    return lines.select(
        "line_text", F.col("_metadata.file_modification_time").alias("arrived_at")
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write ``line_text`` to a new folder, one file per task, preserving row order."""
    require_absent(lines.sparkSession, folder)
    line = F.col("line_text")
    # Readers strip a byte order mark at the start of a file, so prepend another when it is part of the data.
    needs_extra_bom = (row_index_in_partition() == 0) & line.startswith(BYTE_ORDER_MARK)
    escaped_df = lines.select(
        F.when(needs_extra_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(line)
    )
    escaped_df.write.option("maxRecordsPerFile", 0).text(folder)


def write_tallies(counts: DataFrame, folder: str, total_order: bool = False) -> None:
    """Write ``word`` and ``count`` to a new folder of tally files, each sorted by word in ascending order.

    With ``total_order``, rows are sorted globally across files, at the cost of a shuffle.
    """
    sorted_df = sort_by_key(counts, "word", total=total_order)
    write_lines(
        sorted_df.select(
            format_count_line(F.col("word"), F.col("count")).alias("line_text")
        ),
        folder,
    )


def parse_tallies(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the parsed ``word`` and ``count``, dropping invalid tally lines.

    Words are read literally, whereas a CSV reader would interpret quotes and backslashes.
    """
    line = F.col("line_text")
    fields = {
        "word": F.substring_index(line, "\t", 1),
        "count": F.substring_index(line, "\t", -1).try_cast("bigint"),
    }
    return lines.filter(is_tally(line)).withColumns(fields).drop("line_text")


def read_tallies(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read tally files into a single DataFrame of ``word`` and ``count``."""
    return parse_tallies(read_lines(spark, paths))
