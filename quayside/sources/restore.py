"""Restore archived lines to files for jobs that need file input.

Each task writes the lines in its partition, preceded by a copy of their header. A large file is restored
as many part files and many small files are compacted into a few, without having to shuffle lines by file.
"""

import hashlib
import time
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_fields import BYTE_ORDER_MARK, is_blank
from quayside.operators.sorting import is_first_in_partition
from quayside.operators.staged_lines import is_hidden
from quayside.sources.objects import ObjectStore
from quayside.storage import SharedPath, materialize

# Spark lists a folder with many subfolders using one task per subfolder, so per-file folders are sharded.
_NUM_SHARDS = 128
_MAX_LABELLED_LAYOUTS = 32
_LABEL_SEPARATOR = ":"


class RestoredStore(ObjectStore):
    """A folder-backed object store. Keys are hashed, since keys such as ``a`` and ``a/b`` would conflict as paths."""

    def locate(self, bucket: str, key: str) -> str:
        address = f"{len(bucket)}/{bucket}/{key}"
        return f"{self.root}/address={hashlib.sha256(address.encode()).hexdigest()}"

    def restore(self, objects: DataFrame, records: DataFrame) -> DataFrame:
        """Write all listed objects that have a header in a single pass, and return their listing."""
        headers = records.filter("record_no = 0").select(
            "object_id", F.col("record_text").alias("header")
        )
        address = F.sha2(
            F.concat_ws("/", F.length("bucket_name"), "bucket_name", "object_key"), 256
        )
        listing = materialize(
            objects.join(headers, "object_id").withColumn("address", address)
        )
        body = F.when(F.col("record_no") > 0, F.col("record_text"))
        _write_parts(records.join(listing, "object_id"), body, ["address"], self.root)
        return listing.select(*objects.columns)


def restore_staged_lines(
    files: DataFrame, lines: DataFrame, folder: str, labelled: bool = False
) -> None:
    """Restore the listed files to a staging folder, preserving headers and blank lines. Hidden files stay hidden.

    Files with the same header share part files. Use ``labelled`` for readers that map fields by position and need
    each line's source file: data lines are prefixed with their ``file_id``, which ``split_labels`` strips.
    Files with different headers may then share a part file under one header, which bounds the number of parts.
    """
    layout = F.xxhash64("header")
    text = F.col("line_text")
    if labelled:
        layout = F.pmod(layout, F.lit(_MAX_LABELLED_LAYOUTS))
        label = F.concat(F.col("file_id").cast("string"), F.lit(_LABEL_SEPARATOR))
        text = F.when(is_blank(text), text).otherwise(F.concat(label, text))
    headers = materialize(_with_headers(files, lines).withColumn("layout", layout))
    tmp_path = _new_temp_path(files, folder)
    _write_parts(
        lines.join(headers, "file_id"),
        F.when(F.col("line_no") > 0, text),
        ["hidden", "layout"],
        tmp_path.uri,
    )
    _publish_folder(tmp_path, folder)


def split_labels(lines: DataFrame) -> DataFrame:
    """Split labelled data lines into ``file_id`` and the original ``line_text``."""
    text = F.col("line_text")
    label = F.substring_index(text, _LABEL_SEPARATOR, 1)
    return lines.select(
        label.cast("long").alias("file_id"),
        F.substr(text, F.length(label) + 2).alias("line_text"),
    )


def restore_staged_files(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """Like ``restore_staged_lines``, but write each file separately, in a single task, with mtimes in arrival order."""
    tmp_path = _new_temp_path(files, folder)
    shard = F.pmod(F.xxhash64("file_id"), F.lit(_NUM_SHARDS))
    sharded_df = lines.join(
        materialize(_with_headers(files, lines)), "file_id"
    ).withColumn("shelf", shard)
    body = F.when(F.col("line_no") > 0, F.col("line_text"))
    _write_parts(
        sharded_df.repartition("shelf"),
        body,
        ["hidden", "shelf", "file_id"],
        tmp_path.uri,
    )

    part_files = files.sparkSession.read.format("binaryFile").load(
        tmp_path.uri, recursiveFileLookup=True
    )
    paths = materialize(part_files.select("path", archived_file_id(part_files.path)))
    first_mtime_ms = time.time_ns() // 10**6 - paths.count()
    sorted_paths = (
        paths.join(files, "file_id").orderBy("arrived_at", "file_id").select("path")
    )
    for mtime_ms, (path,) in enumerate(sorted_paths.toLocalIterator(), first_mtime_ms):
        SharedPath(files.sparkSession, path).set_modified(mtime_ms)
    _publish_folder(tmp_path, folder)


def archived_file_id(path: Column) -> Column:
    """Extract the source ``file_id`` from the path of a part file written by ``restore_staged_files``."""
    return (
        F.regexp_extract(path, r"file_id=(-?\d+)/[^/]*\z", 1)
        .cast("long")
        .alias("file_id")
    )


def restore_tally_runs(tally_lines: DataFrame, folder: str) -> None:
    """Write tally lines as text files partitioned by ``run_id``."""
    line = F.col("line_text")
    # Readers strip a byte order mark at the start of a file, so prepend an empty line to words that start with one.
    text = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\n"), line)
    ).otherwise(line)
    tally_lines.select("run_id", text).write.partitionBy("run_id").text(folder)


def _with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``file_id`` with its ``hidden`` flag and ``header`` (empty if the file has no line 0)."""
    return files.join(lines.filter("line_no = 0"), "file_id", "left").select(
        "file_id",
        is_hidden(F.col("file_name")).alias("hidden"),
        F.coalesce("line_text", F.lit("")).alias("header"),
    )


def _write_parts(
    df: DataFrame, body: Column, partition_by: list[str], folder: str
) -> None:
    """Write one part file per task and output partition. A row with a null body only ensures that the file exists."""
    flagged = df.withColumn(
        "opens_part", is_first_in_partition(F.xxhash64(*partition_by))
    )
    text = F.concat_ws("\n", F.when(F.col("opens_part"), F.col("header")), body)
    lines = flagged.select(*partition_by, "opens_part", text).sortWithinPartitions(
        *partition_by, F.desc("opens_part")
    )
    lines.drop("opens_part").write.option("maxRecordsPerFile", 0).partitionBy(
        *partition_by
    ).text(folder)


def _new_temp_path(df: DataFrame, folder: str) -> SharedPath:
    return SharedPath(df.sparkSession, folder) / f"_{uuid.uuid4().hex}"


def _publish_folder(tmp_path: SharedPath, folder: str) -> None:
    if (hidden_path := tmp_path / "hidden=true").exists():
        hidden_path.rename(tmp_path / "_hidden")
    tmp_path.rename(SharedPath(tmp_path.spark, folder) / uuid.uuid4().hex)
