"""Incremental export of new table rows to numbered CSV directories in an object store."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import TableError
from quayside.functions.csv_fields import OBJECT_CSV
from quayside.sources.objects import ObjectStore
from quayside.sources.staging import FORMAT_OPTIONS
from quayside.storage import SharedPath, escape_glob
from quayside.streaming.run import await_termination
from quayside.warehouse import FileTable, Table, VersionedTable

_CSV_OPTIONS = FORMAT_OPTIONS["csv"] | {"escape": OBJECT_CSV.escape}
_COMPLETE = "_COMPLETE"


def export_new_rows(
    table: Table | VersionedTable, store: ObjectStore, bucket: str
) -> SharedPath:
    """Write the rows committed since the last export to ``<bucket>/<table>/export-<n>`` and return that path.

    The table is read as a file stream. A checkpoint stored next to the exports tracks the processed files, so
    duplicate rows are handled correctly. A ``_COMPLETE`` marker identifies a finished export, even an empty one.
    The next call resumes an interrupted export without writing any row twice.
    """
    if not isinstance(table, FileTable):
        raise TableError(
            f"{table.name} is not a plain table, whose files are only ever added to"
        )
    root_dir = _export_root(table, store, bucket)
    candidate_dirs = (root_dir / f"export-{export_no:06}" for export_no in count(1))
    export_dir = next(
        path for path in candidate_dirs if not (path / _COMPLETE).exists()
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_dir = export_dir / f"{table.identity()}-{batch_id}"
        if not batch_dir.exists():
            batch_dir.create_folder(batch.write.options(**_CSV_OPTIONS).csv)

    writer = (
        table.stream().writeStream.foreachBatch(write_batch).trigger(availableNow=True)
    )
    await_termination(
        writer.start(
            checkpointLocation=(root_dir / "_checkpoint" / table.identity()).uri
        )
    )
    (export_dir / _COMPLETE).create_json({"table": str(table.name)})
    return export_dir


def read_exports(table: FileTable, store: ObjectStore, bucket: str) -> DataFrame:
    """Read all exports using the table's schema and add ``export_no``. Empty strings are read as null."""
    reader = table.spark.read.schema(table.read().schema).options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n"
    )
    df = reader.csv(
        escape_glob(_export_root(table, store, bucket).uri), recursiveFileLookup=True
    )
    export_no = F.regexp_extract(
        "_metadata.file_path", r"/export-(\d+)/[^/]*/[^/]*\z", 1
    )
    return df.select(export_no.cast("int").alias("export_no"), "*")


def _export_root(table: Table, store: ObjectStore, bucket: str) -> SharedPath:
    return SharedPath(
        table.spark, store.locate(bucket, f"{table.name.namespace}.{table.name.table}")
    )
