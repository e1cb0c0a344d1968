"""Validate table names and quote string literals for use in SQL statements."""

from __future__ import annotations

import re
from typing import NamedTuple

SESSION_CATALOG = "spark_catalog"


def normalize_identifier(name: str) -> str:
    """Validate an identifier and lowercase it to match the catalog. It is also used as a directory name."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a letter followed by letters, digits and underscores"
        )
    return name.lower()


def quote_sql_string(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableName(NamedTuple):
    catalog: str
    namespace: str
    table: str

    @classmethod
    def parse(cls, name: str) -> TableName:
        """Parse ``catalog.namespace.table`` or ``namespace.table``, defaulting to the session catalog."""
        parts = [normalize_identifier(part) for part in name.split(".")]
        if len(parts) not in (2, 3):
            raise ValueError(
                f"{name!r} is neither namespace.table nor catalog.namespace.table"
            )
        return cls(*[SESSION_CATALOG, *parts][-3:])

    def __str__(self) -> str:
        return ".".join(self)
