"""Per-file and per-batch streaming overhead, which adds up over many files. All person records are synthetic."""

import pytest
from quayside.sources import restore
from quayside.sources.staging import StagingFolder
from quayside.streaming.people import start_band_counts, start_people_etl
from quayside.streaming.run import await_termination
from tests.awkward_archive import HEADER
from tests.compare import assert_rows
from tests.helpers import (
    timestamp_at,
    configured,
    list_data_files,
    make_df,
    get_listing_metrics,
    write_file,
)

LISTING_SETTINGS = [
    f"spark.sql.sources.parallelPartitionDiscovery.{name}"
    for name in ("threshold", "parallelism")
]


@pytest.fixture
def first_staging(spark, tmp_path) -> StagingFolder:
    """Clear the listing settings left in the session by earlier streams and return a staging folder."""
    for key in LISTING_SETTINGS:
        spark.conf.unset(key)
    return StagingFolder(spark, str(tmp_path / "staging"))


def test_small_batch_starts_no_listing_job(spark, tmp_path, warehouse, db, run):
    for person_id in range(80):
        write_file(
            tmp_path / f"staging/{person_id}.csv", f"{HEADER}\n{person_id},Ada,30,F\n"
        )
    staging = StagingFolder(spark, str(tmp_path / "staging"), max_files_per_batch=40)
    people = warehouse.table(f"{db}.people")
    metrics_before = get_listing_metrics(spark)
    await_termination(start_people_etl(staging, people, run))
    assert (get_listing_metrics(spark) - metrics_before)["jobs"] == 0
    assert_rows(people.read().select("id"), [(person_id,) for person_id in range(80)])


def test_small_batches_and_restarts_start_no_listing_jobs(
    spark, tmp_path, first_staging, warehouse, db, run
):
    counts = warehouse.upserted(f"{db}.counts")
    metrics_before = get_listing_metrics(spark)
    for file_ids in (range(0), range(40), range(40, 80)):
        for file_id in file_ids:
            # Synthetic duplicate, blank and incomplete lines.
            write_file(
                tmp_path / f"staging/{file_id}.csv",
                f"{HEADER}\n1,Ada,30,F\n1,Ada,30,F\n\n,,,\n,,60,\n",
            )
        await_termination(start_band_counts(first_staging, counts, run))
    assert_rows(counts.read(), [("young", "f", 160, 30.0), ("senior", None, 80, 60.0)])
    assert (get_listing_metrics(spark) - metrics_before)["jobs"] == 0


def test_large_batch_listing_avoids_one_task_per_file(
    spark, tmp_path, first_staging, warehouse, db, run
):
    for person_id in range(150):
        write_file(
            tmp_path / f"staging/{person_id}.csv", f"{HEADER}\n{person_id},Ada,30,F\n"
        )
    counts = warehouse.upserted(f"{db}.counts")
    tracker = spark.sparkContext.statusTracker()
    query = start_band_counts(first_staging, counts, run)
    await_termination(query)
    assert_rows(counts.read(), [("young", "f", 150, 30.0)])
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(query.runId))
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_stream_preserves_user_listing_settings(spark, first_staging):
    with configured(spark, dict.fromkeys(LISTING_SETTINGS, 5)):
        first_staging.stream()
        assert [spark.conf.get(key) for key in LISTING_SETTINGS] == ["5", "5"]


def test_batch_is_visible_in_session_without_listing_earlier_batches(
    spark, warehouse, db
):
    spark.catalog.clearCache()
    table = warehouse.table(f"{db}.numbers")
    batch_df = spark.range(1)
    table.create(batch_df.schema)
    table.admit_stream()
    for batch_id in range(3):
        metrics_before = get_listing_metrics(spark)
        table.append_stream_batch(batch_df, batch_id)
        assert get_listing_metrics(spark) == metrics_before
        assert spark.table(str(table.name)).count() == batch_id + 1


def test_batch_is_visible_in_cached_table(spark, warehouse, db):
    table = warehouse.table(f"{db}.numbers")
    batch_df = spark.range(1)
    table.create(batch_df.schema)
    table.admit_stream()
    spark.catalog.cacheTable(str(table.name))
    try:
        for batch_id in range(2):
            table.append_stream_batch(batch_df, batch_id)
            assert spark.table(str(table.name)).count() == batch_id + 1
    finally:
        spark.catalog.uncacheTable(str(table.name))


def test_restored_files_use_bounded_number_of_directories(spark, tmp_path):
    file_ids = range(-100, 100)
    files_df = make_df(
        spark,
        "staged_files",
        [
            (file_id, f"{file_id}.csv", "desk", timestamp_at(minutes=file_id))
            for file_id in file_ids
        ],
    )
    lines_df = make_df(
        spark, "staged_lines", [(file_id, 0, HEADER) for file_id in file_ids]
    )
    restore.restore_staged_files(files_df, lines_df, str(tmp_path))
    assert len(list_data_files(tmp_path)) == len(file_ids)
    assert 1 < len(list(tmp_path.glob("*/hidden=false/*"))) <= 128


@pytest.mark.parametrize("split_above_bytes", [0, 10**9], ids=["split", "whole"])
def test_labelled_lines_round_trip(
    spark, tmp_path, warehouse, db, run, split_above_bytes
):
    # Synthetic edge-case lines.
    texts = ["7:a", ":", " padded ", "\t", "\ufeffmark", "é😀", HEADER]
    visible_ids = [-(2**63), 0, 2**63 - 1]
    files = [
        (1, "_hidden.csv", None, timestamp_at()),
        *((file_id, f"{file_id}.csv", None, timestamp_at()) for file_id in visible_ids),
    ]
    lines = [
        (file_id, *line)
        for file_id in (1, 2, *visible_ids)
        for line in enumerate([HEADER, "", *texts, "  "])
    ]
    staging = StagingFolder(
        spark, str(tmp_path / "staging"), split_above_bytes=split_above_bytes
    )
    source_dfs = make_df(spark, "staged_files", files), make_df(
        spark, "staged_lines", lines
    )
    restore.restore_staged_lines(*source_dfs, staging.path, labelled=True)
    table = warehouse.table(f"{db}.lines")
    await_termination(run.append(restore.split_labels(staging.stream_lines()), table))
    assert_rows(
        table.read(), [(file_id, text) for file_id in visible_ids for text in texts]
    )
