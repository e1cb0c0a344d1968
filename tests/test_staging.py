"""Tests for reading CSV objects and staging them losslessly."""

import csv
import gzip
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quayside.errors import FolderInUseError, UnreadableObjectError
from quayside.jobs.stage import read_with_inferred_schema, stage_object, stage_objects
from quayside.sources.objects import ObjectStore, normalize_column_names, read_object
from quayside.sources.staging import FORMAT_OPTIONS, StagingFolder
from quayside.streaming.run import await_termination
from tests.compare import assert_rows
from tests.helpers import (
    timestamp_at,
    configured,
    list_data_files,
    make_df,
    read_file_lines,
    get_query_plan,
    write_file,
)

SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": 2000}


@pytest.fixture
def store(tmp_path) -> ObjectStore:
    write_file(
        tmp_path / "store/mybucket/people.csv",
        "id,name,age,gender\n1,Ada,+030,F\n2,NA,,M\n",
    )
    write_file(tmp_path / "store/other/people.csv", "id,name,age,gender\n3,Jo,40,X\n")
    return ObjectStore(str(tmp_path / "store"))


@pytest.fixture
def staging(spark, tmp_path) -> StagingFolder:
    return StagingFolder(spark, str(tmp_path / "staging"))


def generate_text_with_special_chars(rng: random.Random, alphabet: str) -> str:
    """Return a short random string from ``alphabet`` to exercise CSV special characters."""
    return "".join(rng.choices(alphabet, k=rng.randint(1, 6)))


def test_object_store_defaults_to_s3():
    assert (
        ObjectStore().locate("mybucket", "2025/people.csv")
        == "s3a://mybucket/2025/people.csv"
    )


def test_normalizes_empty_and_duplicate_column_names():
    assert normalize_column_names(["", "tag", "Tag", "tag.1", "tag"]) == [
        "Unnamed: 0",
        "tag",
        "Tag.1",
        "tag.1.1",
        "tag.2",
    ]


def test_infers_schema_from_all_values(spark, tmp_path):
    text = (
        "n,gap,ratio,flag,code,day,void,note\n"
        '1,30,1.5,True,F,2024-01-01,,"say ""hi"", then go"\n'
        '2,NA,2,false,F,2024-01-02,,"two\nlines"\n'
        "3,,1e3,TRUE,T,2024-01-03,,null\n"
    )
    typed_df = read_with_inferred_schema(
        spark, str(write_file(tmp_path / "object.csv", text))
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "boolean",
        *["string"] * 4,
    ]
    assert_rows(
        typed_df,
        [
            (1, 30, 1.5, True, "F", "2024-01-01", None, 'say "hi", then go'),
            (2, None, 2.0, False, "F", "2024-01-02", None, "two\nlines"),
            (3, None, 1000.0, True, "T", "2024-01-03", None, None),
        ],
    )


@pytest.mark.parametrize("split_above_bytes", [0, 10**9], ids=["split", "whole"])
def test_reads_spreadsheet_export(spark, tmp_path, split_above_bytes):
    path = write_file(
        tmp_path / "sheet [1] *.csv", '\ufeff"a,1",b\r\n1,x\r\n\r\n  \r\n2\r\n"3","y",z'
    )
    df = read_object(spark, str(path), split_above_bytes)
    assert df.columns == ["a,1", "b"]
    assert df.count() == 3
    assert_rows(df, [("1", "x"), ("2", None), ("3", "y")])


def test_reads_quoted_fields_spanning_file_splits(spark, tmp_path):
    rng = random.Random(1)
    records = [
        tuple(generate_text_with_special_chars(rng, 'ab",\\ \n\n\r') for _ in range(3))
        for _ in range(1500)
    ]
    records.insert(700, ("spans", "several\n" * 1000, "splits"))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("a", "two\nlines", "c"), *records])
    path = str(write_file(tmp_path / "large.csv", buffer.getvalue()))
    with configured(spark, SMALL_PARTITION_CONF):
        assert_rows(read_object(spark, path, split_above_bytes=0), records)


@pytest.mark.parametrize("split_above_bytes", [0, 10**9], ids=["split", "whole"])
@pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]], ids=repr
)
def test_split_and_whole_file_reads_match_python_csv_reader(
    spark, tmp_path, line_ends, split_above_bytes
):
    rng = random.Random(1)

    def generate_field() -> str:
        """Return a random field, either properly quoted or unquoted with possible stray quotes."""
        quoted = (
            '"'
            + generate_text_with_special_chars(rng, 'a", \n\r').replace('"', '""')
            + '"'
        )
        return rng.choice([quoted, "x" + generate_text_with_special_chars(rng, 'b" ')])

    text = "".join(
        f"{generate_field()},{generate_field()}{rng.choice(line_ends)}"
        for _ in range(600)
    )
    path = str(write_file(tmp_path / "object.csv", text))
    with configured(spark, SMALL_PARTITION_CONF):
        assert_rows(
            read_object(spark, path, split_above_bytes),
            list(csv.reader(io.StringIO(text, newline="")))[1:],
        )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"], ids=repr)
def test_large_file_of_single_line_records_is_split_without_shuffle(
    spark, tmp_path, line_end
):
    lines = ["id,name", *(f'{i},"Ray, Jo"' for i in range(1000)), "id,name"]
    path = write_file(tmp_path / "large.csv", line_end.join(lines))
    with configured(spark, SMALL_PARTITION_CONF):
        df = read_object(spark, str(path), split_above_bytes=0)
        assert "Exchange" not in get_query_plan(df) and df.inputFiles() == [
            path.as_uri()
        ]
        assert df.select(F.spark_partition_id()).distinct().count() > 5
        assert_rows(df, [*((str(i), "Ray, Jo") for i in range(1000)), ("id", "name")])


def test_reads_compressed_object(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'a,b\r\n1,"x\r\ny"\r\n'))
    assert_rows(read_object(spark, str(tmp_path / "a.csv.gz")), [("1", "x\r\ny")])


@pytest.mark.parametrize("file_format", FORMAT_OPTIONS)
def test_staging_round_trip_preserves_values(spark, staging, file_format):
    rng = random.Random(1)
    rows = [
        (
            generate_text_with_special_chars(rng, 'aé",\\ \t\n\r#'),
            i,
            timestamp_at(microseconds=i),
        )
        for i in range(2000)
    ] + [(None,) * 3]
    folder = replace(
        staging,
        schema="text string, no bigint, time timestamp",
        file_format=file_format,
    )
    folder.replace(make_df(spark, folder.schema, rows))
    assert_rows(folder.read(), rows)


def test_single_column_preserves_nulls_and_spaces(spark, staging):
    rows = [(None,), (" ",), ("a",)]
    folder = replace(staging, schema="`a.b` string")
    folder.replace(make_df(spark, folder.schema, rows))
    assert_rows(folder.read(), rows)


def test_staged_files_have_headers_and_preserve_nullable_integers(store, staging):
    stage_object(store, staging)
    assert [read_file_lines(file) for file in list_data_files(staging.path)] == [
        ["id,name,age,gender", "1,Ada,30,F", "2,,,M"]
    ]


def test_staging_overwrites_unless_append_is_set(store, staging):
    stage_object(store, staging)
    assert_rows(stage_object(store, staging, "other").read(), [(3, "Jo", 40, "X")])
    assert stage_object(store, staging, append=True).read().count() == 3


@pytest.mark.parametrize(
    "key", ["absent.csv", "empty.csv", "cut off.csv", "damaged.csv.gz"]
)
def test_unreadable_object_leaves_staging_unchanged(tmp_path, store, staging, key):
    write_file(tmp_path / "store/mybucket/empty.csv", "")
    # Synthetic truncated and corrupt files.
    write_file(tmp_path / "store/mybucket/cut off.csv", 'a,b\n1,x\n2,"y')
    write_file(tmp_path / "store/mybucket/damaged.csv.gz", "not gzip")
    stage_object(store, staging)
    files_before = list_data_files(staging.path)
    with pytest.raises(UnreadableObjectError):
        stage_object(store, staging, key=key)
    assert list_data_files(staging.path) == files_before


def test_staging_recovers_from_interrupted_overwrite(spark, tmp_path, store, staging):
    stage_object(store, staging)
    with pytest.raises(Exception, match="made to fail"):
        staging.replace(
            spark.range(2).select("id", F.raise_error("made to fail").cast("string"))
        )
    write_file(tmp_path / "staging/part-left-behind.csv", "id\n9\n")
    assert_rows(stage_object(store, staging, "other").read(), [(3, "Jo", 40, "X")])


def test_large_file_alongside_part_files_is_split_across_partitions(
    spark, tmp_path, staging
):
    staging.append(make_df(spark, staging.schema, [(-1, "two\nlines", 30, "F")]))
    lines = [f"{i},Ada,30,F" for i in range(2000)]
    write_file(tmp_path / "staging/desk/bulk.csv", "\n".join(["7,header,30,F", *lines]))
    staging = replace(staging, split_above_bytes=2000)
    with configured(spark, SMALL_PARTITION_CONF):
        assert staging.read().select(F.spark_partition_id()).distinct().count() > 10
        assert_rows(
            staging.read(),
            [(-1, "two\nlines", 30, "F"), *((i, "Ada", 30, "F") for i in range(2000))],
        )


def test_folder_with_unrelated_files_is_not_overwritten(tmp_path, store, staging):
    unrelated_file = write_file(tmp_path / "staging/notes.txt", "mine")
    stage_object(store, staging, append=True)
    with pytest.raises(FolderInUseError):
        stage_object(store, staging)
    assert unrelated_file.exists()


def test_staging_does_not_overwrite_source_object(tmp_path, store, staging):
    stage_object(store, staging)
    (staged_file,) = list_data_files(staging.path)
    with pytest.raises(FolderInUseError):
        stage_object(ObjectStore(str(tmp_path)), staging, "staging", staged_file.name)
    assert staged_file.exists()


def test_same_key_in_different_buckets_is_staged_to_separate_folders(store, staging):
    folders = stage_objects(
        store, staging, [("mybucket", "people.csv"), ("other", "people.csv")]
    )
    assert [folder.read().count() for folder in folders] == [2, 1]


def test_fields_bind_by_position_unless_headers_are_checked(tmp_path, staging):
    write_file(tmp_path / "staging/swapped.csv", "age,name,id,gender\n40,Ada,7,F\n")
    assert_rows(staging.read(), [(40, "Ada", 7, "F")])
    with pytest.raises(Exception, match="header does not conform"):
        replace(staging, check_header=True).read().collect()


def test_raw_lines_are_streamed_unchanged(tmp_path, staging, warehouse, db, run):
    rng = random.Random(1)
    lines = [
        generate_text_with_special_chars(rng, 'aé",\\ #\0')
        + "x"
        + generate_text_with_special_chars(rng, '",\\ \t')
        for _ in range(2000)
    ]
    write_file(
        tmp_path / "staging/a.csv", "\r\n".join(["id,name,age,gender", *lines, "", " "])
    )
    table = warehouse.table(f"{db}.lines")
    await_termination(run.append(staging.stream_lines(), table))
    assert_rows(table.read().select("line_text"), [(line,) for line in lines])
