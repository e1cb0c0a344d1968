"""An isolated warehouse and staging area where a plan replays archived data in batches."""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.functions.ranges import in_range
from quayside.sources.archive import Archive
from quayside.sources.objects import DEFAULT_BUCKET, DEFAULT_KEY
from quayside.sources.restore import RestoredStore, restore_staged_lines
from quayside.sources.staging import StagingFolder
from quayside.storage import scratch_folder
from quayside.streaming.run import StreamRun
from quayside.warehouse import Warehouse

# Cutoffs that split the archive's three months of data into consecutive batches.
FEBRUARY = datetime(2025, 2, 1, tzinfo=timezone.utc)
MARCH = datetime(2025, 3, 1, tzinfo=timezone.utc)
MONTHLY_CUTOFFS = (FEBRUARY, MARCH)


def split_by_cutoffs(
    df: DataFrame, *cutoffs: datetime, by: str = "arrived_at"
) -> list[DataFrame]:
    """Split rows into batches: before the first cutoff, between consecutive cutoffs, and from the last onward."""
    return [
        df.filter(in_range(F.col(by), start, end))
        for start, end in pairwise([None, *cutoffs, None])
    ]


def is_object(bucket: str = DEFAULT_BUCKET, key: str = DEFAULT_KEY) -> Column:
    return (F.col("bucket_name") == bucket) & (F.col("object_key") == key)


class Workspace:
    """A scratch folder on shared storage and a unique namespace that isolate a plan's state from other plans."""

    def __init__(self, spark: SparkSession, archive_folder: str):
        self.spark = spark
        self.archive = Archive(spark, archive_folder)
        self.folder = scratch_folder(spark)
        self.namespace = f"people_db_{uuid.uuid4().hex[:12]}"
        self.warehouse = Warehouse(spark, self.path("warehouse"))
        self.store = RestoredStore(self.path("objects"))
        self.run = StreamRun(self.path("checkpoint"), drain=True)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def later_warehouse(self) -> Warehouse:
        """Reopen the warehouse in a new Spark session using only its root path."""
        return Warehouse(self.spark.newSession(), self.warehouse.root.uri)

    def restore_objects(self, condition: Column) -> list[Row]:
        """Restore matching objects that have a header to ``store`` and return their locations, oldest first."""
        objects_df = self.archive.table("csv_objects").filter(condition)
        listing_df = self.store.restore(objects_df, self.archive.table("csv_records"))
        return sorted(
            listing_df.select(
                F.unix_micros("uploaded_at"), "object_id", "bucket_name", "object_key"
            ).collect()
        )

    def deliver_staged_files(self, *cutoffs: datetime) -> Iterator[StagingFolder]:
        """Restore the archived CSV files to one staging folder, yielding the folder after each batch."""
        staging = StagingFolder(self.spark, self.path("staging"))
        for files_df in split_by_cutoffs(self.archive.table("staged_files"), *cutoffs):
            restore_staged_lines(
                files_df, self.archive.table("staged_lines"), staging.path
            )
            yield staging

    def staged_files(self) -> StagingFolder:
        """Return a staging folder containing all archived CSV files."""
        return next(self.deliver_staged_files())

    def deliver(
        self, name: str, df: DataFrame, *cutoffs: datetime, by: str = "arrived_at"
    ) -> Iterator[StagingFolder]:
        """Append typed rows to a staging folder as Parquet, yielding the folder after each batch."""
        staging = StagingFolder(self.spark, self.path(name), df.schema, "parquet")
        for batch_df in split_by_cutoffs(df, *cutoffs, by=by):
            staging.append(batch_df)
            yield staging

    def deliver_feed(self, *cutoffs: datetime) -> Iterator[StagingFolder]:
        return self.deliver("feed", self.archive.table("people_feed"), *cutoffs)
