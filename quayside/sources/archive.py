"""An archive of ingested data: a folder of Parquet tables that store raw files as rows of text."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.rows import as_schema
from quayside.storage import SharedPath, require_absent

TABLE_SCHEMAS = {
    "csv_objects": "object_id bigint, bucket_name string, object_key string, uploaded_at timestamp",
    "csv_records": "object_id bigint, record_no bigint, record_text string",
    "staged_files": "file_id bigint, file_name string, producer string, arrived_at timestamp",
    "staged_lines": "file_id bigint, line_no bigint, line_text string",
    "people_feed": (
        "row_id bigint, id bigint, name string, age int, gender string, producer string, "
        "exported_at timestamp, arrived_at timestamp"
    ),
    "erase_requests": "request_id bigint, id bigint, requested_at timestamp",
    "age_bands": "rule_no bigint, scheme string, from_age int, below_age int, band string",
    "text_files": "text_id bigint, folder string, file_name string, arrived_at timestamp",
    "text_lines": "text_id bigint, line_no bigint, line_text string",
    "tally_lines": "run_id bigint, file_no int, line_no bigint, line_text string",
}

_REPARTITION_BYTES_PER_TASK = 256 * 2**10
_MIN_SPLIT_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Archive:
    """Tables stored at ``<folder>/<name>.parquet``. Those in ``TABLE_SCHEMAS`` are read without schema inference."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def size(self, name: str) -> int:
        """Return the table's storage size in bytes."""
        return SharedPath(self.spark, self.path(name)).usage().n_bytes

    def table(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLE_SCHEMAS[name])
            if name in TABLE_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def save(self, tables: Mapping[str, DataFrame]) -> None:
        """Write new tables, conforming each to its schema. Raise an error if any already exists."""
        require_absent(self.spark, *map(self.path, tables))
        for name, df in tables.items():
            df.to(as_schema(TABLE_SCHEMAS[name])).write.parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for expensive per-row processing, repartitioning it if it is small.

        Spark does not create input splits smaller than 4 MB, so a small table would otherwise
        leave most cores idle. Other tables are read as is, without a shuffle.
        """
        size_bytes = self.size(name)
        num_partitions = min(
            self.spark.sparkContext.defaultParallelism,
            size_bytes // _REPARTITION_BYTES_PER_TASK,
        )
        should_repartition = num_partitions >= 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
        return (
            self.table(name).repartition(num_partitions)
            if should_repartition
            else self.table(name)
        )
