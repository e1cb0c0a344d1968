"""Run multi-statement SQL scripts against a warehouse."""

import re
from collections.abc import Mapping
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from quayside.errors import SqlStatementError
from quayside.warehouse.catalog import Warehouse

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = (
    r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments. Scripts starting with BEGIN are not split."""

    def strip_comments(sql_text: str) -> str:
        return re.sub(_COMMENT_PATTERN, "", sql_text, flags=re.DOTALL).strip()

    if re.match(r"(?i)begin\b", strip_comments(script)):
        return [script]
    return [
        part.strip()
        for part in re.findall(
            rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", script, re.DOTALL
        )
        if strip_comments(part)
    ]


def run_script(
    warehouse: Warehouse, script: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame | None:
    """Run statements in order and return the last result, or None if there are no statements.

    Raises ``SqlStatementError`` on the first failure. Earlier statements are not rolled back.
    """
    statements = split_statements(script)
    result_df = None
    for statement_number, statement in enumerate(statements, start=1):
        try:
            result_df = warehouse.sql(statement, parameters)
            if result_df.columns and statement_number < len(statements):
                result_df.write.format("noop").mode("append").save()
        except (PySparkException, Py4JJavaError) as error:
            raise SqlStatementError(
                f"statement {statement_number} failed: {statement}\n{str(error).strip()[:2000]}"
            ) from error
    return result_df
