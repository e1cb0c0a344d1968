"""Ingest raw files into the archive tables used by the checks and reports.

Each function returns DataFrames keyed by table name. Spark skips hidden and empty files, so they are
not listed. A file's modification time is used as its arrival time.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import UnreadableObjectError
from quayside.functions.csv_fields import null_if_empty
from quayside.operators.sorting import sort_and_number
from quayside.sources.csv_records import read_ordered_records
from quayside.sources.numbered_lines import number_lines
from quayside.sources.objects import ObjectStore, reporting_unreadable
from quayside.sources.text import read_lines
from quayside.storage import SharedPath, escape_glob, materialize


def capture_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Ingest a folder of staged CSV files, using each file's subfolder, if any, as its producer."""
    files_df, lines_df = _capture_folder(spark, folder, "file_id", "producer")
    return {"staged_files": files_df, "staged_lines": lines_df}


def capture_text(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Recursively ingest a folder of text files."""
    files_df, lines_df = _capture_folder(spark, folder, "text_id", "folder")
    return {"text_files": files_df, "text_lines": lines_df}


def capture_objects(
    spark: SparkSession, store: ObjectStore, locations: Sequence[tuple[str, str]]
) -> dict[str, DataFrame]:
    """Ingest the CSV object at each (bucket, key). Each must be a single file with no unclosed quotes."""
    listing_dfs, record_dfs = [], []
    for object_id, (bucket, key) in enumerate(locations, start=1):
        path = SharedPath(spark, store.locate(bucket, key))
        if not path.is_file():
            raise UnreadableObjectError(f"{path} is not a file")
        with reporting_unreadable(path.uri):
            numbered_df = sort_and_number(
                read_ordered_records(spark, path.uri),
                "line_no",
                "place",
                number="number",
            )
        records_df = numbered_df.select(
            (F.col("number") - 1).alias("record_no"), "record_text"
        )
        metadata = {
            "object_id": F.lit(object_id),
            "bucket_name": F.lit(bucket),
            "object_key": F.lit(key),
        }
        listing_dfs.append(
            _list_files(spark, path.uri)
            .withColumns(metadata)
            .withColumnRenamed("arrived_at", "uploaded_at")
        )
        record_dfs.append(records_df.withColumn("object_id", F.lit(object_id)))
    return {
        "csv_objects": reduce(DataFrame.union, listing_dfs),
        "csv_records": reduce(DataFrame.union, record_dfs),
    }


def _capture_folder(
    spark: SparkSession, folder: str, id_col: str, subfolder_col: str
) -> tuple[DataFrame, DataFrame]:
    relative_path = F.substr(
        "path", F.lit(len(SharedPath(spark, folder).qualified().uri) + 2)
    )
    files_df = materialize(
        sort_and_number(
            _list_files(spark, folder), "file_path", number=id_col
        ).withColumns(
            {
                "file_name": F.substring_index("path", "/", -1),
                subfolder_col: null_if_empty(
                    F.regexp_extract(relative_path, "(?s)(.*)/", 1)
                ),
            }
        )
    )
    lines_df = number_lines(read_lines(spark, escape_glob(folder)))
    return files_df, lines_df.join(files_df.select("file_path", id_col), "file_path")


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    listing_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(path))
    )
    return listing_df.select(
        F.col("_metadata.file_path"),
        "path",
        F.col("modificationTime").alias("arrived_at"),
    )
