"""Unversioned catalog tables with idempotent creation, schema validation and appends."""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.errors import SchemaMismatchError, TableError
from quayside.operators.rows import quote_name
from quayside.storage import SharedPath, escape_glob
from quayside.warehouse.definitions import (
    DefinitionHistory,
    create_namespace,
    describe_table,
)
from quayside.warehouse.journal import find_last_index
from quayside.warehouse.names import SESSION_CATALOG, TableName, quote_sql_string

LOADS_SUFFIX = "__loads"

_ID_PROPERTY = "quayside.id"


def schema_to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL column list in which every column is nullable."""
    return ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def require_matching_schema(
    name: TableName, expected: StructType, actual: StructType
) -> None:
    """Raise if column names, types or order differ. Spark would accept the write and only fail on read."""
    if schema_to_ddl(expected) != schema_to_ddl(actual):
        raise SchemaMismatchError(
            f"{name} has the columns ({schema_to_ddl(expected)}), not ({schema_to_ddl(actual)})"
        )


class Table:
    """A table whose files and commits are managed by its catalog, such as an Iceberg table."""

    def __init__(self, spark: SparkSession, name: TableName, table_format: str):
        self.spark = spark
        self.name = name
        self.table_format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self.name))

    def create(
        self,
        schema: StructType,
        partition_by: Sequence[str] = (),
        table_id: str | None = None,
    ) -> None:
        """Create the namespace and table if needed. If the table exists, only validate its schema."""
        if self.exists():
            require_matching_schema(
                self.name, self.spark.table(str(self.name)).schema, schema
            )
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
            if partition_by
            else ""
        )
        table_id = uuid.uuid4().hex if table_id is None else table_id
        self._create(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_to_ddl(schema)}) USING {self.table_format} {partition_clause} "
            f"TBLPROPERTIES ({quote_sql_string(_ID_PROPERTY)} = {quote_sql_string(table_id)})"
        )

    def refresh(self) -> None:
        """Refresh cached metadata so that commits from streams and other sessions are visible."""
        if not self.exists():
            raise TableError(f"there is no table {self.name}")
        self.spark.catalog.refreshTable(str(self.name))

    def read(self) -> DataFrame:
        """Read the latest committed data using the fully qualified table name."""
        self.refresh()
        return self.spark.table(str(self.name))

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.create(df.schema)
        df.write.insertInto(str(self.name))

    def add_column(self, column: str, column_type: str) -> None:
        """Add a column without rewriting data files. The column is null for existing rows."""
        if column not in self.read().columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({quote_name(column)} {column_type})"
            )

    def drop(self) -> None:
        """Drop the table and its data through the catalog, if the table exists."""
        if self.exists():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def identity(self) -> str:
        """Return the ID that distinguishes this table from earlier tables with the same name.

        The ID is empty if another tool created the table.
        """
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            _ID_PROPERTY, ""
        )

    def last_stream_batch(self) -> int | None:
        """Return the last committed micro-batch ID, or None if the table format tracks it internally."""
        return None

    def _create(self, statement: str) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name.catalog}.{self.name.namespace}"
        )
        self.spark.sql(statement)


class FileTable(Table):
    """A session catalog table, stored in ``<warehouse>/<namespace>/<table>`` when created by a job.

    Its definition is also persisted in the warehouse, so later sessions can resolve it by name
    without a metastore. It accepts batch loads, SQL inserts and a single streaming writer. Each
    micro-batch is written to its own subdirectory, which is renamed into place once complete.
    """

    def __init__(
        self, root: SharedPath, name: TableName, table_format: str = "parquet"
    ):
        if name.catalog != SESSION_CATALOG:
            raise ValueError(
                f"a {table_format} table belongs in {SESSION_CATALOG}, not in {name.catalog}"
            )
        super().__init__(root.spark, name, table_format)
        self.folder = root / name.namespace / name.table
        self._definition = DefinitionHistory(root, name)
        self._root = root
        self._namespace_ready = False

    def exists(self) -> bool:
        """Return whether the table exists, restoring its catalog entry from an earlier session if needed."""
        if super().exists():
            self._prepare_namespace()
            return True
        # Skip partition recovery for versioned tables, which register only the partitions they use.
        if self._definition.restore(
            find_partitions=not self.name.table.endswith(LOADS_SUFFIX)
        ):
            return True
        if self.folder.names():
            raise TableError(f"{self.folder} exists but was not created as a table")
        return False

    def stored_format(self) -> str:
        """Return the table's format, or the configured format if it does not exist yet."""
        return (
            describe_table(self.spark, self.name).get("provider", "view")
            if self.exists()
            else self.table_format
        )

    def add_column(self, column: str, column_type: str) -> None:
        super().add_column(column, column_type)
        self._definition.note()

    def drop(self) -> None:
        """Drop the table if it exists. Data files are deleted unless the table is external."""
        super().drop()
        self._definition.note()

    def take_in_partitions(self) -> None:
        """Recover partitions added by other writers."""
        self.refresh()
        if describe_table(self.spark, self.name).get("partition_columns"):
            self.spark.catalog.recoverPartitions(str(self.name))

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and future files."""
        reader = self.spark.readStream.schema(self.read().schema).format(
            self.stored_format()
        )
        details = describe_table(self.spark, self.name)
        options = details.get("storage_properties", {}) | {
            "recursiveFileLookup": "partition_columns" not in details
        }
        return reader.load(escape_glob(self._location().uri), **options)

    def admit_stream(self) -> None:
        """Enable recursive file lookup so that readers include the micro-batch subdirectories."""
        details = describe_table(self.spark, self.name)
        if (
            details.get("partition_columns")
            or details.get("provider", "").lower() != self.table_format
        ):
            raise TableError(
                f"{self.name} is not an unpartitioned {self.table_format} table"
            )
        if "recursiveFileLookup" not in details.get("storage_properties", {}):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')"
            )
            self._definition.note()

    def append_stream_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping the write if it is already committed."""
        location = self._location()
        batch_dir = location / f"batch-{batch_id}"
        if not batch_dir.exists():
            batch_dir.create_folder(batch_df.write.format(self.table_format).save)
        self._forget_files(location)

    def last_stream_batch(self) -> int:
        location = self._location()
        return find_last_index(lambda batch_id: location / f"batch-{batch_id}")

    def _create(self, statement: str) -> None:
        self._prepare_namespace()
        self.folder.make_folder()
        self._definition.create_managed(statement, self.folder.uri)
        self._definition.note()

    def _forget_files(self, location: SharedPath) -> None:
        """Invalidate the cached file listing. Avoids ``refreshTable``, which would eagerly list every batch."""
        session_state = self.spark._jsparkSession.sessionState()
        name = f"{self.name.namespace}.{self.name.table}"
        session_state.catalog().invalidateCachedTable(
            session_state.sqlParser().parseTableIdentifier(name)
        )
        self.spark.catalog.refreshByPath(location.uri)

    def _prepare_namespace(self) -> None:
        if not self._namespace_ready:
            create_namespace(self._root, self.name.namespace)
            self._namespace_ready = True

    def _location(self) -> SharedPath:
        """Return the location from the catalog, which differs from ``folder`` for tables created directly in SQL."""
        return SharedPath(
            self.spark, unquote(describe_table(self.spark, self.name)["location"])
        )
