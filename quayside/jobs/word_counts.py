"""Batch and incremental word counts over text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import is_tally
from quayside.operators.words import count_words
from quayside.sources.text import parse_tallies, read_lines, write_lines, write_tallies
from quayside.storage import materialize, require_absent
from quayside.warehouse import VersionedTable

_TOTALS_SCHEMA = "word string, count bigint, last_added bigint"


def run_word_count(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Count the words in all text files and write sorted word count files to a new folder.

    Uses a single shuffle: counts are aggregated map-side, and each word's total is written to one file.
    """
    write_tallies(count_words(read_lines(spark, input_folder)), output_folder)


def merge_word_counts(
    spark: SparkSession,
    run_folders: str | Sequence[str],
    output_folder: str,
    rejects_folder: str,
) -> DataFrame:
    """Merge the word count files of previous runs, each stored in its own folder.

    The totals are written as globally sorted word count files and returned with ``n_runs``, the number of
    folders containing the word. Malformed lines are written unchanged to the rejects folder.
    """
    require_absent(spark, output_folder, rejects_folder)
    lines = read_lines(spark, run_folders)
    run_folder = F.left(
        "_metadata.file_path",
        F.length("_metadata.file_path") - F.length("_metadata.file_name"),
    )
    totals = materialize(
        parse_tallies(lines.withColumn("run", run_folder))
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count_distinct("run").alias("n_runs"))
    )
    write_lines(lines.filter(~is_tally(F.col("line_text"))), rejects_folder)
    write_tallies(totals, output_folder, total_order=True)
    return totals


def add_word_counts(totals: VersionedTable, counts: DataFrame, batch_id: str) -> None:
    """Add a batch of ``word`` and ``count`` rows to the stored totals, unless it was already applied.

    The batch ID is committed atomically with the new totals, so retries are idempotent.
    """
    totals.create(_TOTALS_SCHEMA)
    applied_batch_ids = totals.current().notes.get("deliveries", [])
    if batch_id in applied_batch_ids:
        return

    def merge_counts(existing: DataFrame) -> DataFrame:
        increments = counts.select("word", "count", F.col("count").alias("last_added"))
        return (
            existing.select("word", "count", F.lit(0).alias("last_added"))
            .unionByName(increments)
            .groupBy("word")
            .agg(F.sum("count").alias("count"), F.sum("last_added").alias("last_added"))
        )

    totals.rewrite(merge_counts, {"deliveries": [*applied_batch_ids, batch_id]})


def get_latest_increments(totals: VersionedTable) -> DataFrame:
    """Return each word's previous count, increment from the latest batch and current total."""
    return totals.read().selectExpr(
        "word", "count - last_added AS old_count", "last_added AS added_count", "count"
    )
