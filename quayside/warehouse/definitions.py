"""Persist table and view definitions in the warehouse directory for sessions without a metastore.

Definitions are stored as Spark's ``SHOW CREATE TABLE`` output, so tables created by jobs and by
user SQL are handled the same way.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from quayside.errors import TableError
from quayside.storage import SharedPath
from quayside.warehouse.journal import Journal
from quayside.warehouse.names import SESSION_CATALOG, TableName, quote_sql_string

DEFINITIONS_FOLDER = "_definitions"
NAMESPACE_SUFFIX = ".db"
DEFAULT_NAMESPACE = "default"


def get_namespace_location(spark: SparkSession, namespace: str) -> SharedPath:
    details = dict(
        spark.sql(f"DESCRIBE NAMESPACE {SESSION_CATALOG}.{namespace}").collect()
    )
    return SharedPath(spark, unquote(details["Location"])).qualified()


def set_namespace_location(namespace: str, location: SharedPath) -> None:
    """Set the location for new tables in a namespace. Existing tables are not moved."""
    location.make_folder()
    location.spark.sql(
        f"ALTER NAMESPACE {SESSION_CATALOG}.{namespace} SET LOCATION {quote_sql_string(location)}"
    )


def create_namespace(root: SharedPath, namespace: str) -> None:
    """Create a namespace under ``root`` if needed, raising if it exists elsewhere. No-op for the default namespace."""
    if namespace == DEFAULT_NAMESPACE:
        return
    location = root / f"{namespace}{NAMESPACE_SUFFIX}"
    root.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {SESSION_CATALOG}.{namespace} LOCATION {quote_sql_string(location)}"
    )
    if (
        actual_location := get_namespace_location(root.spark, namespace)
    ).uri != location.uri:
        raise TableError(
            f"the namespace {namespace} lies at {actual_location}, not under {root}"
        )


def describe_table(spark: SparkSession, name: TableName) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").collect()[0][0]
    )


def extract_identifiers(sql_text: str) -> set[str]:
    """Return all lowercased tokens that could be part of a table name, including SQL keywords."""
    return set(re.findall(r"\b[a-z][a-z0-9_]*", sql_text.lower()))


class DefinitionHistory:
    """Definition history of a warehouse table or view. The latest entry is empty if it was dropped."""

    def __init__(self, root: SharedPath, name: TableName):
        self._root = root
        self._spark = root.spark
        self._name = name
        self._journal = Journal(root / name.namespace / DEFINITIONS_FOLDER / name.table)

    def last(self) -> dict[str, Any]:
        sequence_number = self._journal.last_number()
        return self._journal.read(sequence_number) if sequence_number >= 0 else {}

    def note(self) -> None:
        """Persist the current definition from the session catalog if it has changed."""
        entry = {}
        if self._spark.catalog.tableExists(str(self._name)):
            details = describe_table(self._spark, self._name)
            entry = {
                key: details.get(key)
                for key in (
                    "type",
                    "location",
                    "view_text",
                    "view_catalog_and_namespace",
                )
            }
            entry["statement"] = self._spark.sql(
                f"SHOW CREATE TABLE {self._name}"
            ).collect()[0][0]
            entry["partitioned"] = bool(details.get("partition_columns"))
        if entry != self.last():
            self._journal.write(self._journal.last_number() + 1, entry)

    def restore(self, find_partitions: bool = True) -> bool:
        """Recreate a missing catalog entry from its persisted definition, or return False if there is none.

        A view's source tables must already be in the catalog.
        """
        if not (entry := self.last()):
            return False
        create_namespace(self._root, self._name.namespace)
        if entry["type"] == "VIEW":
            with self._using(entry["view_catalog_and_namespace"]):
                self._spark.sql(entry["statement"])
        elif entry["type"] == "MANAGED":
            self.create_managed(entry["statement"], unquote(entry["location"]))
        else:
            self._spark.sql(entry["statement"])
        if entry["partitioned"] and find_partitions:
            self._spark.catalog.recoverPartitions(str(self._name))
        return True

    def create_managed(self, statement: str, location: str) -> None:
        """Create a managed table over the files at ``location``.

        A LOCATION clause would make the table external, so DROP would not delete its data. Spark also
        rejects a table whose default directory is not empty, so in that case the namespace location
        is changed temporarily.
        """
        namespace = self._name.namespace
        namespace_location = get_namespace_location(self._spark, namespace)
        existing_files = (namespace_location / self._name.table).names()
        if existing_files:
            set_namespace_location(namespace, namespace_location / "_vacant")
        try:
            self._spark.sql(statement)
        finally:
            if existing_files:
                set_namespace_location(namespace, namespace_location)
        self._spark.sql(
            f"ALTER TABLE {self._name} SET LOCATION {quote_sql_string(location)}"
        )

    @contextmanager
    def _using(self, namespace: str) -> Iterator[None]:
        catalog = self._spark.catalog
        previous_namespace = f"{catalog.currentCatalog()}.{catalog.currentDatabase()}"
        self._spark.sql(f"USE {namespace}")
        try:
            yield
        finally:
            self._spark.sql(f"USE {previous_namespace}")
