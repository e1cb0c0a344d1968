"""Tables stored under a warehouse directory and accessible through the Spark catalog and SQL."""

from quayside.warehouse.catalog import Warehouse
from quayside.warehouse.keyed import UpsertTable
from quayside.warehouse.tables import FileTable, Table
from quayside.warehouse.versioned import VersionedTable

__all__ = ["FileTable", "Table", "UpsertTable", "VersionedTable", "Warehouse"]
