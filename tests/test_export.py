"""Tests that each committed row is exported exactly once, even if an export is interrupted."""

import csv

import pytest

from quayside.errors import TableError
from quayside.jobs.export import export_new_rows, read_exports
from quayside.sources.objects import ObjectStore
from quayside.storage import SharedPath
from tests.compare import assert_rows
from tests.helpers import (
    simulate_crash_before_commit,
    list_data_files,
    make_df,
    to_local_path,
)

ROWS = [
    (1, ' Ray, "Jo" \\'),
    (1, ' Ray, "Jo" \\'),
    (None, None),
    (2, "NA"),
    (3, "two\r\nlines"),
]


@pytest.fixture
def store(tmp_path) -> ObjectStore:
    return ObjectStore(str(tmp_path / "store"))


@pytest.fixture
def table(spark, warehouse, db):
    table = warehouse.table(f"{db}.people")
    table.append(make_df(spark, "id int, name string", ROWS).coalesce(1))
    return table


def test_exports_only_new_rows_including_duplicates_of_exported_rows(
    warehouse, table, store
):
    (path,) = list_data_files(export_new_rows(table, store, "out"))
    with path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["id", "name"],
            *([str(value or "") for value in row] for row in ROWS),
        ]
    export_new_rows(table, store, "out")
    warehouse.sql(f"INSERT INTO {table.name} VALUES (2, 'NA')")
    export_new_rows(warehouse.open(str(table.name)), store, "out")
    assert_rows(
        read_exports(table, store, "out"), [*((1, *row) for row in ROWS), (3, 2, "NA")]
    )


def test_export_recovers_from_crash_before_publish(table, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(SharedPath, "rename", lambda source, target: 1 / 0)
        export_new_rows(table, store, "out")
    export_new_rows(table, store, "out")
    assert_rows(read_exports(table, store, "out"), [(1, *row) for row in ROWS])


def test_export_recovers_from_crash_after_publish_without_duplicates(table, store):
    export_dir = to_local_path(export_new_rows(table, store, "out"))
    (export_dir / "_COMPLETE").unlink()
    simulate_crash_before_commit(export_dir.parent / "_checkpoint" / table.identity())
    assert to_local_path(export_new_rows(table, store, "out")) == export_dir
    assert_rows(read_exports(table, store, "out"), [(1, *row) for row in ROWS])


def test_rejects_table_that_rewrites_data_files(warehouse, db, store):
    with pytest.raises(TableError):
        export_new_rows(warehouse.versioned(f"{db}.t"), store, "out")
