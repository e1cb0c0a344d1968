"""Tests for warehouse SQL: table persistence, write visibility and fail-fast script execution."""

import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

import quayside
from quayside.errors import SqlStatementError, TableError
from quayside.warehouse import Table, Warehouse
from quayside.warehouse.scripts import run_script, split_statements
from tests.compare import assert_rows
from tests.helpers import list_data_files


def run_script_in_subprocess(warehouse: Warehouse, script: str, cwd: Path) -> str:
    """Run a script through the CLI and return its stdout. The process starts in ``cwd`` with an empty catalog."""
    path_setup = (
        f"import sys; sys.path.insert(0, {str(Path(quayside.__file__).parents[1])!r})"
    )
    bootstrap = f"{path_setup}; from quayside.cli import main; sys.exit(main())"
    command = [
        sys.executable,
        "-c",
        bootstrap,
        "sql",
        "--warehouse",
        warehouse.root.uri,
        script,
    ]
    result = subprocess.run(
        command, cwd=cwd, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr[-3000:]
    return result.stdout


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    script = "SELECT ';', \"\\\";\", `;` -- it's;\n; /* ; */ ;; SELECT r'\\' ; -- end"
    assert split_statements(script) == [
        "SELECT ';', \"\\\";\", `;` -- it's;",
        "SELECT r'\\'",
    ]
    assert len(split_statements("-- a block\nBEGIN SELECT 1; SELECT 2; END")) == 1


def test_versioned_table_rejects_sql_insert(spark, warehouse, db):
    warehouse.versioned(f"{db}.t").append(spark.range(1))
    with pytest.raises(AnalysisException):
        warehouse.sql(f"INSERT INTO {db}.t VALUES (1)")


def test_refreshes_only_referenced_tables(spark, warehouse, db, monkeypatch):
    for name in ("named", "other"):
        warehouse.table(f"{db}.{name}").append(spark.range(1))
    refreshed = []
    monkeypatch.setattr(
        Table, "refresh", lambda table: refreshed.append(table.name.table)
    )
    warehouse.sql("SELECT * FROM IDENTIFIER(:name)", {"name": f"{db}.NAMED"})
    assert refreshed == ["named"]


@pytest.mark.parametrize(
    "fault", ["SELECT nothing", "SELEC 1", "SELECT raise_error('made to fail')"]
)
def test_failing_statement_aborts_script_without_rollback(warehouse, db, fault):
    script = f"CREATE NAMESPACE {db}; CREATE TABLE {db}.t AS SELECT 1 AS id; {fault}; INSERT INTO {db}.t VALUES (2)"
    with pytest.raises(SqlStatementError, match="statement 3"):
        run_script(warehouse, script)
    assert_rows(warehouse.open(f"{db}.t").read(), [(1,)])
    assert list_data_files(warehouse.root)


def test_external_table_registration_is_idempotent_and_drop_keeps_files(
    spark, warehouse, db, tmp_path
):
    folder = str(tmp_path / "my files")
    spark.range(1).write.json(f"{folder}/day=1")
    table = warehouse.register(f"{db}.t", folder, "json")
    spark.range(1).write.json(f"{folder}/day=2")
    files = list_data_files(folder)
    assert_rows(table.read(), [(0, 1)])
    for _ in range(2):
        warehouse.register(f"{db}.t", folder, "json").take_in_partitions()
        assert_rows(table.read(), [(0, 1), (0, 2)])
    for name, invalid_location in (
        (f"{db}.t", f"{folder}/day=1"),
        (f"{db}.other", f"{folder}/absent"),
    ):
        with pytest.raises(TableError):
            warehouse.register(name, invalid_location, "json")
    warehouse.open(f"{db}.t").drop()
    assert not table.exists() and list_data_files(folder) == files
