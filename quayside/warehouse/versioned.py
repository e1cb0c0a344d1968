"""Versioned tables with atomic commits: data files are written first, then published.

Spark cannot atomically replace part of a Parquet table. Each write (a load) therefore becomes a new
partition of the backing table ``<name>__loads``, and ``<name>`` is a view over the active partitions.
Altering that view publishes a change atomically: readers never see a partial write, a failed job
leaves the table unchanged, and earlier versions stay readable.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import datetime, timezone
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from quayside.errors import TableError
from quayside.operators.rows import as_schema, quote_name
from quayside.storage import SharedPath
from quayside.warehouse.journal import Journal
from quayside.warehouse.names import TableName, quote_sql_string
from quayside.warehouse.tables import LOADS_SUFFIX, FileTable, require_matching_schema

LOAD_NO = "load_no"
STREAM_BATCH = "stream_batch"
TARGET_FILE_BYTES = 128 * 2**20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

Transform = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, Any]


class FileGroup(NamedTuple):
    """The files one load wrote to one partition, or all of the load's files in an unpartitioned table."""

    load_no: int
    partition: str | None = None


class TableVersion(NamedTuple):
    """A table snapshot. Its metadata (``notes``) is committed with the data and inherited by later versions."""

    number: int
    schema: StructType
    pieces: tuple[FileGroup, ...]
    last_load: int
    notes: CommitMetadata

    @property
    def partition_by(self) -> str | None:
        return self.notes.get("partition_by")


class VersionedTable:
    """A table that supports appends, rewrites, compaction and rollback alongside concurrent reads.

    Assumes a single writer at a time. A commit based on a stale version is rejected.
    """

    KIND = "versioned"

    def __init__(self, root: SharedPath, name: TableName):
        self.spark = root.spark
        self.name = name
        self._loads = FileTable(root, name._replace(table=name.table + LOADS_SUFFIX))
        self._journal = Journal(self._loads.folder / "_versions")
        self._plain_folder = root / name.namespace / name.table
        self._published: TableVersion | None = None
        self._registered: set[FileGroup] = set()
        self._own_last_used: dict[FileGroup, int] = {}

    def exists(self) -> bool:
        return self._journal.last_number() >= 0

    def create(self, schema: StructType | str, partition_by: str | None = None) -> None:
        """Create the table if it does not exist, optionally partitioned by a date or integer column."""
        if partition_by and as_schema(schema)[
            partition_by
        ].dataType.simpleString() not in ("date", "int", "bigint"):
            raise ValueError(
                f"the partition column {partition_by} is neither a date nor an integer"
            )
        self._create(as_schema(schema), [], {"partition_by": partition_by})

    def take_over(self, source_table: FileTable) -> None:
        """Create the table by copying an unversioned table, leaving the source unchanged.

        Any stream writing to the source must be stopped first. It can then resume here from its checkpoint.
        """
        if self.exists():
            raise TableError(f"{self.name} exists already")
        df = source_table.read()
        stream_metadata = {STREAM_BATCH: source_table.last_stream_batch()}
        self._create(df.schema, [], {"partition_by": None}, source_table.identity())
        self.append(df, stream_metadata)

    def refresh(self) -> None:
        """Publish the latest version if another session committed it or its writer failed before publishing."""
        while (number := self._journal.last_number()) >= 0:
            if self._published is not None and self._published.number == number:
                return
            self._publish(self._load(number))
        raise TableError(f"there is no table {self.name}")

    def current(self) -> TableVersion:
        self.refresh()
        return self._published

    def recent_versions(self, limit: int) -> list[TableVersion]:
        """Return up to ``limit`` of the most recent versions, newest first."""
        return [
            self._load(number) for number in range(self.current().number, 0, -1)[:limit]
        ]

    def version(self, number: int) -> TableVersion:
        """Return the given version, checking that its data files still exist."""
        if not 0 <= number <= self.current().number:
            raise TableError(f"{self.name} has no version {number}")
        version = self._load(number)
        if not all(self._folder(version, group).exists() for group in version.pieces):
            raise TableError(
                f"the files of version {number} of {self.name} have been released"
            )
        return version

    def unused_folders(self) -> list[SharedPath]:
        """List directories left by earlier versions or failed jobs, for a retention policy to clean up.

        Loads after the last committed one are excluded, since a job may still be writing them.
        """
        version = self.current()
        loads = [
            FileGroup(int(load_no))
            for load_no in _list_partition_values(self._loads.folder)
            if int(load_no) <= version.last_load
        ]
        stored_groups = {
            group for load in loads for group in self._pieces_in(version, load.load_no)
        }
        return [
            self._folder(version, group)
            for group in sorted(stored_groups - set(version.pieces))
        ]

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current version through the catalog, or time travel to an earlier ``version``."""
        if version is not None:
            snapshot = self.version(version)
            return self._rows(snapshot, snapshot.pieces)
        self.refresh()
        return self.spark.table(str(self.name))

    def append(self, df: DataFrame, metadata: CommitMetadata | None = None) -> int:
        """Append ``df`` as a new version, even if it is empty, and return the version number."""
        if not self.exists():
            self.create(df.schema)
        base = self.current()
        return self._commit(
            base, base.pieces + self._write(base, self._prepare(base, df)), metadata
        )

    def rewrite(
        self, transform: Transform, metadata: CommitMetadata | None = None
    ) -> int:
        """Overwrite the table with the result of applying ``transform`` to its rows."""
        base = self.current()
        return self._rewrite(base, base.pieces, transform, metadata)

    def rewrite_partitions(
        self,
        partition_values: Iterable[Any],
        transform: Transform,
        metadata: CommitMetadata | None = None,
    ) -> int:
        """Rewrite the given partitions with ``transform``. Other partitions are not scanned."""
        base = self.current()
        return self._rewrite(
            base, self._pieces_of(base, partition_values), transform, metadata
        )

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Compact only the file groups whose average file size is under half the target size."""
        base = self.current()
        usage_by_group = {
            group: self._folder(base, group).usage() for group in base.pieces
        }
        small_groups = {
            group: usage
            for group, usage in usage_by_group.items()
            if usage.n_bytes < usage.n_files * target_file_bytes / 2
        }
        n_files = max(
            math.ceil(
                sum(usage.n_bytes for usage in small_groups.values())
                / target_file_bytes
            ),
            len({group.partition for group in small_groups}),
        )
        if sum(usage.n_files for usage in small_groups.values()) <= n_files:
            return base.number
        return self._rewrite(
            base,
            small_groups,
            lambda df: df if base.partition_by else df.repartition(n_files),
        )

    def roll_back(self, version: int) -> int:
        """Restore an earlier version's data and metadata as a new version, without copying or modifying files.

        The latest stream batch ID is preserved so that a stream does not replay the rolled-back batches.
        """
        base = self.current()
        target = self.version(version)
        stream_metadata = {STREAM_BATCH: self.last_stream_batch()}
        return self._commit(
            base._replace(notes=target.notes), target.pieces, stream_metadata
        )

    def add_column(
        self, column: str, column_type: str, transform: Transform | None = None
    ) -> None:
        """Add a column if it is missing, without rewriting files. Existing rows read it as null.

        If ``transform`` is given, all rows are also rewritten, in the same commit as the schema change.
        """
        base = evolved = self.current()
        if column not in base.schema.names:
            self._loads.add_column(column, column_type)
            evolved = base._replace(
                schema=StructType([*base.schema, self._loads.read().schema[column]])
            )
        if transform:
            self._rewrite(evolved, base.pieces, transform)
        elif evolved is not base:
            self._commit(evolved, base.pieces)

    def release_own_loads(self, keep_versions: int) -> None:
        """Drop files written by this instance that no retained version references.

        Streams call this to keep obsolete files from accumulating. Files from other runs are not affected.
        """
        version = self.current()
        for group, last_used in list(self._own_last_used.items()):
            if last_used < version.number - keep_versions:
                self.spark.sql(
                    f"ALTER TABLE {self._loads.name} DROP IF EXISTS {self._spec(version, group)}"
                )
                del self._own_last_used[group]

    def drop(self) -> None:
        """Drop the table and all its versions through the catalog, if it exists."""
        if self._loads.exists():
            self.spark.sql(f"DROP VIEW IF EXISTS {self.name}")
            self._loads.drop()
        self._published, self._registered, self._own_last_used = None, set(), {}

    def kind(self) -> str:
        """Return the ``KIND`` of the class that created the table."""
        return self._journal.read(0)["notes"]["kind"]

    def identity(self) -> str:
        return self._loads.identity()

    def last_stream_batch(self) -> int:
        return self.current().notes.get(STREAM_BATCH, -1)

    def _create(
        self,
        schema: StructType,
        hidden_fields: list[StructField],
        properties: CommitMetadata,
        identity: str | None = None,
    ) -> None:
        """Create a table that stores ``hidden_fields`` alongside the columns exposed to readers."""
        if self.exists():
            existing = self.current()
            require_matching_schema(self.name, existing.schema, schema)
            if any(
                existing.notes[key] != expected for key, expected in properties.items()
            ):
                raise TableError(
                    f"{self.name} exists, but was not created with {properties}"
                )
            return
        if self._plain_folder.exists() or self.spark.catalog.tableExists(
            str(self.name)
        ):
            raise TableError(f"{self.name} exists, but not as a {self.KIND} table")
        initial_version = TableVersion(
            number=0,
            schema=schema,
            pieces=(),
            last_load=0,
            notes={"kind": self.KIND, **properties},
        )
        partition_by = (
            [LOAD_NO, initial_version.partition_by]
            if initial_version.partition_by
            else [LOAD_NO]
        )
        storage_schema = StructType(
            [*schema, *hidden_fields, StructField(LOAD_NO, LongType())]
        )
        column_names = [
            name for name in storage_schema.names if name not in partition_by
        ] + partition_by
        self._loads.create(
            StructType([storage_schema[name] for name in column_names]),
            partition_by,
            identity,
        )
        self._save(initial_version)

    def _prepare(self, version: TableVersion, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the table schema and return it in its storage representation."""
        require_matching_schema(self.name, version.schema, df.schema)
        return df

    def _select(self, version: TableVersion, file_groups: Collection[FileGroup]) -> str:
        """Build the SELECT statement that exposes the given file groups to readers."""
        return f"SELECT {', '.join(map(quote_name, version.schema.names))} FROM {self._source(version, file_groups)}"

    def _source(self, version: TableVersion, file_groups: Collection[FileGroup]) -> str:
        return f"{self._loads.name} WHERE {_build_partition_filter(file_groups, version.partition_by)}"

    def _rows(
        self, version: TableVersion, file_groups: Collection[FileGroup]
    ) -> DataFrame:
        self._register(version, file_groups)
        return self.spark.sql(self._select(version, file_groups))

    def _pieces_of(
        self, version: TableVersion, partition_values: Iterable[Any]
    ) -> list[FileGroup]:
        partitions = {
            _NULL_PARTITION if value is None else str(value)
            for value in partition_values
        }
        return [group for group in version.pieces if group.partition in partitions]

    def _pieces_in(self, version: TableVersion, load_no: int) -> tuple[FileGroup, ...]:
        if not version.partition_by:
            return (FileGroup(load_no),)
        return tuple(
            FileGroup(load_no, value)
            for value in _list_partition_values(
                self._folder(version, FileGroup(load_no))
            )
        )

    def _rewrite(
        self,
        base: TableVersion,
        file_groups: Collection[FileGroup],
        transform: Transform,
        metadata: CommitMetadata | None = None,
    ) -> int:
        new_groups = self._write(
            base, self._prepare(base, transform(self._rows(base, file_groups)))
        )
        replaced_groups = set(file_groups)
        return self._commit(
            base,
            (
                *(group for group in base.pieces if group not in replaced_groups),
                *new_groups,
            ),
            metadata,
        )

    def _write(self, base: TableVersion, df: DataFrame) -> tuple[FileGroup, ...]:
        """Stage a new load, skipping load numbers used by failed jobs. It is not yet visible to readers."""
        load_no = next(
            candidate
            for candidate in count(base.last_load + 1)
            if not self._folder(base, FileGroup(candidate)).exists()
        )
        if base.partition_by:
            # Rebalancing coalesces small partitions into few files and splits a skewed one across tasks.
            writer = df.hint("rebalance", base.partition_by).write.partitionBy(
                base.partition_by
            )
        else:
            writer = df.write
        writer.option(_SUCCESS_MARKER, False).parquet(
            self._folder(base, FileGroup(load_no)).uri
        )
        return self._pieces_in(base, load_no)

    def _commit(
        self,
        base: TableVersion,
        file_groups: tuple[FileGroup, ...],
        metadata: CommitMetadata | None = None,
    ) -> int:
        new_groups = [group for group in file_groups if group.load_no > base.last_load]
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        version = base._replace(
            number=base.number + 1,
            pieces=file_groups,
            last_load=new_groups[0].load_no if new_groups else base.last_load,
            notes={**base.notes, **(metadata or {}), "committed_at": now},
        )
        self._save(version)
        self._own_last_used.update(dict.fromkeys(new_groups, version.number))
        return version.number

    def _save(self, version: TableVersion) -> None:
        self._journal.write(
            version.number, version._asdict() | {"schema": version.schema.jsonValue()}
        )
        self._publish(version)

    def _load(self, number: int) -> TableVersion:
        entry = self._journal.read(number)
        if entry["notes"]["kind"] != self.KIND or not self._loads.exists():
            raise TableError(f"{self.name} exists, but not as a {self.KIND} table")
        file_groups = tuple(FileGroup(*group) for group in entry["pieces"])
        return TableVersion(
            **entry
            | {"schema": StructType.fromJson(entry["schema"]), "pieces": file_groups}
        )

    def _publish(self, version: TableVersion) -> None:
        self._register(version, version.pieces)
        command = (
            "ALTER" if self.spark.catalog.tableExists(str(self.name)) else "CREATE"
        )
        self.spark.sql(
            f"{command} VIEW {self.name} AS {self._select(version, version.pieces)}"
        )
        self._published = version
        for group in self._own_last_used.keys() & version.pieces:
            self._own_last_used[group] = version.number

    def _register(
        self, version: TableVersion, file_groups: Collection[FileGroup]
    ) -> None:
        partition_specs = [
            self._spec(version, group)
            for group in file_groups
            if group not in self._registered
        ]
        if partition_specs:
            self.spark.sql(
                f"ALTER TABLE {self._loads.name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
            self._registered.update(file_groups)

    def _spec(self, version: TableVersion, group: FileGroup) -> str:
        if group.partition is None:
            return f"PARTITION ({LOAD_NO} = {group.load_no})"
        value = (
            "NULL"
            if group.partition == _NULL_PARTITION
            else quote_sql_string(group.partition)
        )
        return f"PARTITION ({LOAD_NO} = {group.load_no}, {quote_name(version.partition_by)} = {value})"

    def _folder(self, version: TableVersion, group: FileGroup) -> SharedPath:
        load_dir = self._loads.folder / f"{LOAD_NO}={group.load_no}"
        return (
            load_dir
            if group.partition is None
            else load_dir / f"{version.partition_by}={group.partition}"
        )


def _list_partition_values(folder: SharedPath) -> list[str]:
    return [name.partition("=")[2] for name in folder.names() if "=" in name]


def _build_partition_filter(
    file_groups: Collection[FileGroup], partition_by: str | None
) -> str:
    """Build a predicate on partition columns only, so partition pruning limits file listing to these groups."""
    if not file_groups:
        return "false"
    partitions_by_load = defaultdict(list)
    for group in file_groups:
        partitions_by_load[group.load_no].append(quote_sql_string(group.partition))
    load_filter = f"{LOAD_NO} IN ({', '.join(map(str, partitions_by_load))})"
    if partition_by is None:
        return load_filter
    partition_expr = (
        f"coalesce(CAST({quote_name(partition_by)} AS STRING), '{_NULL_PARTITION}')"
    )
    cases = " ".join(
        f"WHEN {load_no} THEN {partition_expr} IN ({', '.join(values)})"
        for load_no, values in partitions_by_load.items()
    )
    return f"{load_filter} AND CASE {LOAD_NO} {cases} END"
