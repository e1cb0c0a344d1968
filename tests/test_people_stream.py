"""Tests for the people stream: incremental loads, restarts, crash recovery and misconfiguration."""

import shutil
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.errors import StreamingQueryException

from quayside.errors import CheckpointMismatchError, SchemaMismatchError, TableError
from quayside.functions.people import AgeRules
from quayside.sources.staging import StagingFolder
from quayside.streaming.people import (
    rebuild_people_table,
    start_band_counts,
    start_people_etl,
    start_with_quarantine,
)
from quayside.streaming.run import StreamRun, await_termination
from tests.awkward_archive import LONG_TEXT, STAGED_FILES
from tests.compare import assert_rows
from tests.helpers import (
    simulate_crash_before_commit,
    make_df,
    to_local_path,
    write_file,
)

CURATED_SCHEMA = "id int, name string, age string, gender string"


@pytest.fixture
def staging(spark, tmp_path) -> StagingFolder:
    return StagingFolder(spark, str(tmp_path / "staging"))


@pytest.fixture(params=["table", "versioned"])
def people(request, warehouse, db):
    return getattr(warehouse, request.param)(f"{db}.people")


def deliver(staging: StagingFolder, file_name: str, *lines: str) -> None:
    write_file(
        to_local_path(staging.path) / file_name,
        "\n".join(["id,name,age,gender", *lines, ""]),
    )


def deliver_ids(staging: StagingFolder, file_name: str, *ids: int) -> None:
    deliver(staging, file_name, *(f"{person_id},Ada,30,F" for person_id in ids))


def load(staging, people, run) -> list[int]:
    await_termination(start_people_etl(staging, people, run))
    return sorted(row.id for row in people.read().collect())


def test_age_boundaries_and_malformed_lines(staging, people, run):
    # Synthetic lines, some deliberately malformed.
    deliver(
        staging,
        "dirty.csv",
        *(
            "1,below,24,Male",
            "2,lowest,25,FEMALE",
            "3,top,34,Male",
            "4,low,35,female",
            "5,top,49,Non-Binary",
        ),
        *(
            "6,low,50,",
            "7,blank,,Male",
            "8,float,30.0,Male",
            "9,text,abc,Male",
            "10,padded, 30,Male",
        ),
        *(
            "11,overflow,2147483648,Male",
            "12,short,40",
            "13,long,41,F,extra",
            "x,bad,60,M",
            "2,lowest,25,FEMALE",
        ),
    )
    await_termination(start_people_etl(staging, people, run))
    assert_rows(
        people.read(),
        [
            (2, "lowest", "young", "female"),
            (2, "lowest", "young", "female"),
            (3, "top", "young", "male"),
            (4, "low", "middle-aged", "female"),
            (5, "top", "middle-aged", "non-binary"),
            (6, "low", "senior", None),
            (12, "short", "middle-aged", None),
            (13, "long", "middle-aged", "f"),
            (None, "bad", "senior", "m"),
        ],
    )


@pytest.mark.parametrize("split_above_bytes", [0, 10**9], ids=["split", "whole"])
def test_ingests_edge_case_producer_files(staging, people, run, split_above_bytes):
    staging = replace(staging, split_above_bytes=split_above_bytes)
    for (name, lines), line_end in zip(
        STAGED_FILES.items(), cycle(["\n", "\r\n", "\r"])
    ):
        write_file(
            to_local_path(staging.path) / name,
            "".join(f"{line or ''}{line_end}" for line in lines),
        )
    await_termination(start_people_etl(staging, people, run))
    expected_per_dirty_file = [
        *[(2, "lowest", "young", "female")] * 2,
        (3, "top", "young", "éf"),
        (4, "low", "middle-aged", " f "),
        (5, "q", "middle-aged", None),
        (6, "senior", "senior", None),
        (12, "short", "middle-aged", None),
        (13, "long", "middle-aged", "f"),
        (None, "bad id", "senior", "m"),
        (None, "NA", "senior", "null"),
        (-(2**31), "least", "senior", "m"),
        (None, "wide id", "senior", "m"),
        (14, 'Ray, "Jo"', "young", "f"),
        (15, "c\\o\\", "young", "f"),
        (16, "back\\slash", "young", "f"),
        (None, "hash", "young", "f"),
        (19, LONG_TEXT, "young", "f"),
        (20, None, "young", None),
    ]
    rows_after_nonstandard_headers = [(30, "Ada"), (31, " ADA "), (33, "second")]
    assert_rows(
        people.read(),
        4 * expected_per_dirty_file
        + [(*row, "middle-aged", "f") for row in rows_after_nonstandard_headers],
    )


def test_each_file_name_is_ingested_once(staging, people, run):
    assert load(staging, people, run) == []
    deliver_ids(staging, "a.csv", 1)
    assert load(staging, people, run) == [1]
    deliver_ids(staging, "a.csv", 99)
    deliver_ids(staging, "_unfinished.csv", 99)
    deliver_ids(staging, ".hidden.csv", 99)
    deliver_ids(staging, "header only.csv")
    assert load(staging, people, run) == [1]
    deliver_ids(staging, "a again.csv", 1, 2)
    assert load(staging, people, run) == [1, 1, 2]


def test_part_files_and_producer_files_are_ingested_once_across_runs(
    spark, staging, people, run
):
    # Synthetic edge-case lines and file names.
    deliver(staging, "a.csv", "1,Ada,30,F", "1,Ada,30,F", "", ",,,")
    assert load(staging, people, run) == [1, 1]
    staging.append(
        make_df(spark, staging.schema, [(2, "two\nlines", 40, None), (None,) * 4])
    )
    assert load(staging, people, run) == [1, 1, 2]
    deliver_ids(staging, "desk/no suffix", 3)
    assert load(staging, people, run) == [1, 1, 2, 3]
    simulate_crash_before_commit(run.checkpoint_of(people))
    deliver(staging, "part-time.csv", ",,50,")
    replace(staging, path=f"{staging.path}/desk").append(
        make_df(spark, staging.schema, [(4, None, 50, "M")])
    )
    for _ in range(2):
        await_termination(start_people_etl(staging, people, run))
    young_rows = [(person_id, "Ada", "young", "f") for person_id in (1, 1, 3)]
    older_rows = [
        (2, "two\nlines", "middle-aged", None),
        (4, None, "senior", "m"),
        (None, None, "senior", None),
    ]
    assert_rows(people.read(), young_rows + older_rows)


def test_max_files_per_batch_counts_part_files_and_producer_files_together(
    spark, staging, warehouse, db, run
):
    people = warehouse.versioned(f"{db}.people")
    deliver_ids(staging, "a.csv", 1)
    staging.append(make_df(spark, staging.schema, [(2, "Jo", 30, "M")]).coalesce(1))
    assert load(replace(staging, max_files_per_batch=1), people, run) == [1, 2]
    assert people.read(version=1).count() == 1


def test_batch_interrupted_after_write_is_not_duplicated(staging, people, run):
    deliver_ids(staging, "a.csv", 1)
    load(staging, people, run)
    simulate_crash_before_commit(run.checkpoint_of(people))
    deliver_ids(staging, "b.csv", 2)
    assert load(staging, people, run) == [1, 2]


def test_uncommitted_batch_is_invisible_and_written_once_on_restart(
    staging, warehouse, db, run
):
    people = warehouse.table(f"{db}.people")
    for person_id in (1, 2):
        deliver_ids(staging, f"{person_id}.csv", person_id)
        load(staging, people, run)
    simulate_crash_before_commit(run.checkpoint_of(people))
    to_local_path(people.folder / "batch-1").rename(
        to_local_path(people.folder / ".batch-1.draft")
    )
    assert_rows(warehouse.sql(f"SELECT id FROM {people.name}"), [(1,)])
    assert load(staging, people, run) == [1, 2]


def test_rejects_new_or_stale_checkpoint(staging, people, run, tmp_path):
    deliver_ids(staging, "a.csv", 1)
    load(staging, people, run)
    shutil.copytree(run.checkpoint, tmp_path / "outdated")
    deliver_ids(staging, "b.csv", 2)
    load(staging, people, run)
    for checkpoint in ("new", "outdated"):
        with pytest.raises(CheckpointMismatchError):
            start_people_etl(
                staging, people, replace(run, checkpoint=str(tmp_path / checkpoint))
            )


def test_rejects_table_with_missing_batches(staging, warehouse, db, run):
    people = warehouse.table(f"{db}.people")
    deliver_ids(staging, "a.csv", 1)
    load(staging, people, run)
    warehouse.sql(f"TRUNCATE TABLE {people.name}")
    with pytest.raises(CheckpointMismatchError):
        start_people_etl(staging, people, run)


def test_rebuild_replays_all_input(staging, people, run):
    deliver(staging, "a.csv", "1,Ada,20,F", "2,Jo,70,M")
    assert load(staging, people, run) == [2]
    await_termination(
        rebuild_people_table(
            staging, people, run, AgeRules(18, (65,), ("working", "retired"))
        )
    )
    assert_rows(people.read(), [(1, "Ada", "working", "f"), (2, "Jo", "retired", "m")])


@pytest.mark.parametrize("keep_years", [False, True])
def test_schema_mismatch_raises_and_leaves_table_unchanged(
    spark, staging, people, run, keep_years
):
    people.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        start_people_etl(staging, people, run, keep_years=keep_years)
    assert_rows(people.read(), [(0,)])


def test_plain_table_accepts_stream_batch_and_sql_writes(
    spark, staging, warehouse, db, run
):
    people = warehouse.table(f"{db}.people")
    people.append(make_df(spark, CURATED_SCHEMA, [(1, "Jo", "young", "m")]))
    deliver_ids(staging, "a.csv", 2)
    assert load(staging, people, run) == [1, 2]
    people.append(make_df(spark, CURATED_SCHEMA, [(3, "Jo", "young", "m")]))
    warehouse.sql(f"INSERT INTO {people.name} VALUES (4, 'Al', 'senior', NULL)")
    deliver_ids(staging, "b.csv", 5)
    assert load(staging, people, run) == [1, 2, 3, 4, 5]


def test_partitioned_plain_table_rejects_streaming_writes(
    spark, staging, warehouse, db, run
):
    people = warehouse.table(f"{db}.people")
    people.create(make_df(spark, CURATED_SCHEMA, []).schema, partition_by=["gender"])
    with pytest.raises(TableError):
        start_people_etl(staging, people, run)


def test_versioned_table_is_compacted_while_streaming(staging, warehouse, db, run):
    people = warehouse.versioned(f"{db}.people")
    for person_id in range(4):
        deliver_ids(staging, f"{person_id}.csv", person_id)
    compacting_run = replace(run, compact_every=2, keep_versions=0)
    assert load(replace(staging, max_files_per_batch=1), people, compacting_run) == [
        0,
        1,
        2,
        3,
    ]
    assert len(list(to_local_path(warehouse.root).rglob("part-*"))) == 1


def test_stream_defaults_to_ten_second_trigger_and_has_no_shuffle(
    staging, warehouse, db, run, capsys
):
    assert (StreamRun("anywhere").drain, StreamRun("anywhere").interval_seconds) == (
        False,
        10,
    )
    people = warehouse.table(f"{db}.people")
    query = start_people_etl(
        staging, people, replace(run, drain=False, interval_seconds=1)
    )
    try:
        deliver_ids(staging, "_a.csv", 1)
        (to_local_path(staging.path) / "_a.csv").rename(
            to_local_path(staging.path) / "a.csv"
        )
        query.processAllAvailable()
        assert query.isActive
        query.explain()
    finally:
        query.stop()
    assert "Exchange" not in capsys.readouterr().out
    assert load(staging, people, run) == [1]


def test_failure_between_sink_writes_causes_no_loss_or_duplicates(
    staging, warehouse, db, run, monkeypatch
):
    people = warehouse.versioned(f"{db}.people")
    quarantine = warehouse.versioned(f"{db}.quarantine")
    # Synthetic invalid lines.
    errors_by_line = {
        "3,short": "field_count",
        "4,a,,F": "missing_age",
        ' "5",a, 30,F ': "bad_age",
        '"x\\"",a,9,F': "bad_id",
    }
    deliver(staging, "a.csv", "1,sound,30,F", "2,too young,24,F", *errors_by_line)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(quarantine, "append", lambda df, notes: 1 / 0)
        await_termination(
            start_with_quarantine(staging.stream_lines(), people, quarantine, run)
        )
    assert (people.read().count(), quarantine.read().count()) == (1, 0)

    await_termination(
        start_with_quarantine(staging.stream_lines(), people, quarantine, run)
    )
    assert_rows(people.read(), [(1, "sound", "young", "f")])
    assert_rows(
        quarantine.read().filter("file_path LIKE '%/a.csv'").drop("file_path"),
        errors_by_line.items(),
    )


def test_cached_batch_keeps_raw_text_only_for_invalid_lines(
    spark, staging, warehouse, db, run, monkeypatch
):
    people = warehouse.versioned(f"{db}.people")
    quarantine = warehouse.versioned(f"{db}.quarantine")
    # The invalid line is synthetic.
    deliver(staging, "a.csv", "1,sound,30,F", "2,too young,24,F", "3,short")
    cached_rows = []
    monkeypatch.setattr(
        type(spark.range(0)),
        "persist",
        lambda batch_df: cached_rows.extend(batch_df.collect()),
    )
    await_termination(
        start_with_quarantine(staging.stream_lines(), people, quarantine, run)
    )
    assert [row.line_text for row in cached_rows if row.line_text or row.file_path] == [
        "3,short"
    ]
    assert set(cached_rows[0].asDict()) == {
        *people.read().columns,
        *quarantine.read().columns,
    }


def test_routes_null_empty_and_duplicate_lines_to_correct_table(
    spark, staging, warehouse, db, run
):
    people = warehouse.versioned(f"{db}.people")
    quarantine = warehouse.versioned(f"{db}.quarantine")
    # Synthetic lines, some deliberately malformed.
    valid_lines = [
        (1, "1,Ada,30,F"),
        (1, "1,Ada,30,F"),
        (None, "1,,50,"),
        (1, "2,too young,24,F"),
    ]
    invalid_lines = [
        (1, None, "missing_age"),
        (1, "", "field_count"),
        (None, ",,,", "missing_age"),
    ]
    invalid_lines += [(2, "x,too young,9,F", "bad_id")] * 2
    source = replace(
        staging, schema="file_id bigint, line_text string", file_format="parquet"
    )
    source.append(
        make_df(
            spark, source.schema, [line[:2] for line in valid_lines + invalid_lines]
        )
    )
    await_termination(start_with_quarantine(source.stream(), people, quarantine, run))
    assert_rows(
        people.read(),
        [(1, "Ada", "young", "f"), (1, "Ada", "young", "f"), (1, None, "senior", None)],
    )
    assert_rows(quarantine.read(), invalid_lines)


def test_band_counts_are_current_after_every_batch(staging, warehouse, db, run):
    counts = warehouse.upserted(f"{db}.counts")
    deliver(staging, "a.csv", "1,a,25,", "2,b,60,M")
    await_termination(start_band_counts(staging, counts, run))
    assert_rows(counts.read(), [("young", None, 1, 25.0), ("senior", "m", 1, 60.0)])
    simulate_crash_before_commit(run.checkpoint_of(counts))
    deliver(staging, "b.csv", "3,c,30,")
    await_termination(start_band_counts(staging, counts, run))
    assert_rows(counts.read(), [("young", None, 2, 27.5), ("senior", "m", 1, 60.0)])


def test_stream_does_not_reload_rolled_back_batch(staging, warehouse, db, run):
    people = warehouse.versioned(f"{db}.people")
    for person_id in (1, 2):
        deliver_ids(staging, f"{person_id}.csv", person_id)
        load(staging, people, run)
    people.roll_back(1)
    deliver_ids(staging, "3.csv", 3)
    assert load(staging, people, run) == [1, 3]
