"""Resolve tables in a warehouse directory by name, for both jobs and SQL."""

from collections.abc import Mapping
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from quayside.errors import TableError
from quayside.storage import SharedPath
from quayside.warehouse.definitions import (
    DEFAULT_NAMESPACE,
    DEFINITIONS_FOLDER,
    NAMESPACE_SUFFIX,
    DefinitionHistory,
    create_namespace,
    describe_table,
    set_namespace_location,
    extract_identifiers,
)
from quayside.warehouse.keyed import UpsertTable
from quayside.warehouse.names import (
    SESSION_CATALOG,
    TableName,
    normalize_identifier,
    quote_sql_string,
)
from quayside.warehouse.tables import LOADS_SUFFIX, FileTable, Table
from quayside.warehouse.versioned import VersionedTable

FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")

# Keywords of statements that may involve tables they do not name, and of those that may change a definition.
_CATALOG_WIDE_KEYWORDS = {"show", "cascade"}
_DDL_KEYWORDS = {"create", "replace", "alter", "drop", "comment"}


class Warehouse:
    """Provides table handles by ``namespace.table`` or ``catalog.namespace.table``. The table need not exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.root = SharedPath(spark, folder).qualified()

    def create_namespace(self, namespace: str) -> None:
        create_namespace(self.root, normalize_identifier(namespace))

    def table(self, name: str, table_format: str = "parquet") -> Table:
        """Return an unversioned table. Formats not built into Spark need their runtime on the classpath."""
        table_name = TableName.parse(name)
        if table_format in FILE_FORMATS:
            if self.versioned(name).exists():
                raise TableError(f"{table_name} exists, but as a versioned table")
            return FileTable(self.root, table_name, table_format)
        if table_format == "iceberg":
            self.declare_iceberg_catalog(table_name.catalog)
        return Table(self.spark, table_name, normalize_identifier(table_format))

    def versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.root, TableName.parse(name))

    def upserted(self, name: str) -> UpsertTable:
        return UpsertTable(self.root, TableName.parse(name))

    def open(self, name: str) -> Table | VersionedTable:
        """Open a warehouse table as the type it was created with, or as unversioned if it does not exist."""
        versioned_table = self.versioned(name)
        if not versioned_table.exists():
            return self.table(
                name, FileTable(self.root, versioned_table.name).stored_format()
            )
        return (
            self.upserted(name)
            if versioned_table.kind() == UpsertTable.KIND
            else versioned_table
        )

    def register(
        self, name: str, location: str, file_format: str = "parquet"
    ) -> FileTable:
        """Register existing files as a persistent external table. They are never copied, modified or deleted.

        ``column=value`` subdirectories become partition columns. CSV files are assumed to have headers.
        """
        table = FileTable(
            self.root, TableName.parse(name), normalize_identifier(file_format)
        )
        data_dir = SharedPath(self.spark, location).qualified()
        if table.exists():
            if (
                unquote(
                    describe_table(self.spark, table.name).get("location", "")
                ).replace(":///", ":/")
                != data_dir.uri
            ):
                raise TableError(
                    f"{table.name} exists, but not for the files at {data_dir}"
                )
            return table
        if not data_dir.exists():
            raise TableError(f"there are no files at {data_dir}")
        self.create_namespace(table.name.namespace)
        options = (
            "OPTIONS (header true, inferSchema true)"
            if table.table_format == "csv"
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {table.name} USING {table.table_format} {options} LOCATION {quote_sql_string(data_dir)}"
        )
        history = DefinitionHistory(self.root, table.name)
        history.note()
        if history.last()["partitioned"]:
            table.take_in_partitions()
        return table

    def hold_default_namespace(self) -> None:
        """Point the session's default namespace at this warehouse, so new unqualified tables are stored here."""
        set_namespace_location(
            DEFAULT_NAMESPACE, self.root / f"{DEFAULT_NAMESPACE}{NAMESPACE_SUFFIX}"
        )

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a Spark SQL statement against the latest committed data.

        ``parameters`` binds ``:name`` markers, including table names via ``IDENTIFIER(:name)``. Only
        tables referenced in the statement or its parameters are refreshed. DDL changes are persisted
        for later sessions, and new namespaces are always located in the warehouse directory. Versioned
        tables are exposed as views, so Spark rejects inserts into them.
        """
        parameters = dict(parameters or {})
        identifiers = extract_identifiers(
            " ".join([statement, *map(str, parameters.values())])
        )
        self._bring_up_to_date(identifiers, set())
        if not identifiers & _DDL_KEYWORDS:
            return self.spark.sql(statement, args=parameters)
        existing_namespaces = self._catalog_namespaces()
        try:
            return self.spark.sql(statement, args=parameters)
        finally:
            for namespace in (
                self._catalog_namespaces() - existing_namespaces & identifiers
            ):
                set_namespace_location(
                    namespace, self.root / f"{namespace}{NAMESPACE_SUFFIX}"
                )
            self._note_changes(identifiers)

    def _catalog_namespaces(self) -> set[str]:
        return {
            namespace
            for (namespace,) in self.spark.sql(
                f"SHOW NAMESPACES IN {SESSION_CATALOG}"
            ).collect()
        }

    def _namespaces_among(self, identifiers: set[str]) -> set[str]:
        """Return the warehouse namespaces, including dropped ones, that these identifiers may refer to."""
        namespaces = {
            name.removesuffix(NAMESPACE_SUFFIX) for name in self.root.names()
        } | {DEFAULT_NAMESPACE}
        return (
            namespaces
            if identifiers & _CATALOG_WIDE_KEYWORDS
            else namespaces & {*identifiers, self.spark.catalog.currentDatabase()}
        )

    def _noted_among(self, namespace: str, identifiers: set[str]) -> set[str]:
        persisted_tables = (self.root / namespace / DEFINITIONS_FOLDER).names()
        return {
            table
            for table in persisted_tables
            if identifiers & _CATALOG_WIDE_KEYWORDS
            or table.removesuffix(LOADS_SUFFIX) in identifiers
        }

    def _bring_up_to_date(self, identifiers: set[str], visited: set[TableName]) -> None:
        """Register or refresh the referenced tables in the catalog, resolving view dependencies first."""
        for namespace in self._namespaces_among(identifiers):
            if (self.root / f"{namespace}{NAMESPACE_SUFFIX}").exists():
                self.create_namespace(namespace)
            for table in self._noted_among(namespace, identifiers):
                name = TableName(SESSION_CATALOG, namespace, table)
                if name in visited or not (
                    entry := DefinitionHistory(self.root, name).last()
                ):
                    continue
                visited.add(name)
                if entry["view_text"]:
                    self._bring_up_to_date(
                        extract_identifiers(
                            "{view_text} {view_catalog_and_namespace}".format(**entry)
                        ),
                        visited,
                    )
                is_versioned = table.endswith(LOADS_SUFFIX)
                (
                    self.open(str(name).removesuffix(LOADS_SUFFIX))
                    if is_versioned
                    else FileTable(self.root, name)
                ).refresh()

    def _note_changes(self, identifiers: set[str]) -> None:
        for namespace in self._namespaces_among(identifiers):
            existing_tables = set()
            if namespace in self._catalog_namespaces():
                table_rows = self.spark.sql(
                    f"SHOW TABLES IN {SESSION_CATALOG}.{namespace}"
                ).collect()
                existing_tables = {
                    row.tableName for row in table_rows if not row.isTemporary
                }
            for table in existing_tables & identifiers | self._noted_among(
                namespace, identifiers
            ):
                # Skip a versioned table's view, which is derived from the table's version history.
                if table + LOADS_SUFFIX not in existing_tables:
                    DefinitionHistory(
                        self.root, TableName(SESSION_CATALOG, namespace, table)
                    ).note()

    def declare_iceberg_catalog(self, catalog: str) -> None:
        """Configure an Iceberg Hadoop catalog at the warehouse root, unless the catalog is already configured."""
        conf_key = f"spark.sql.catalog.{catalog}"
        if self.spark.conf.get(conf_key, None) is None:
            self.spark.conf.set(conf_key, "org.apache.iceberg.spark.SparkCatalog")
            self.spark.conf.set(f"{conf_key}.type", "hadoop")
            self.spark.conf.set(f"{conf_key}.warehouse", self.root.uri)
