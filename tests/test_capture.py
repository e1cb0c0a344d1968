"""Tests for ingesting raw files into tables of numbered lines and records."""

import pytest

from quayside.errors import FolderInUseError, UnreadableObjectError
from quayside.sources.archive import Archive
from quayside.sources.capture import capture_objects, capture_text
from quayside.sources.objects import ObjectStore
from tests.compare import assert_rows
from tests.helpers import configured, write_file


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    lines = [f"line {i}" if i % 7 else "" for i in range(2000)]
    write_file(tmp_path / "my text/long.txt", "\r\n".join(lines))
    write_file(tmp_path / "my text/a b/c/short 1.txt", "only\n")
    archive = Archive(spark, str(tmp_path / "archive"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        tables = capture_text(spark, str(tmp_path / "my text"))
    archive.save(tables)

    assert_rows(
        archive.table("text_files").drop("arrived_at"),
        [(1, "a b/c", "short 1.txt"), (2, None, "long.txt")],
    )
    assert_rows(
        archive.table("text_lines"),
        [(1, 0, "only"), *((2, *line) for line in enumerate(lines))],
    )
    with pytest.raises(FolderInUseError):
        archive.save(tables)


def test_csv_records_preserve_raw_text(spark, tmp_path):
    write_file(tmp_path / "bucket/sound.csv", 'a,b\r\n1,"x\r\n""y"""\r\n\r\n2,z')
    # The truncated file is synthetic test data.
    write_file(tmp_path / "bucket/unclosed.csv", 'a,b\n1,"x\n')
    store = ObjectStore(str(tmp_path))
    records = capture_objects(spark, store, [("bucket", "sound.csv")])["csv_records"]
    assert_rows(
        records.drop("object_id"),
        [(0, "a,b"), (1, '1,"x\r\n""y"""'), (2, ""), (3, "2,z")],
    )
    for key in ("unclosed.csv", "absent.csv"):
        with pytest.raises(UnreadableObjectError):
            capture_objects(spark, store, [("bucket", key)])
