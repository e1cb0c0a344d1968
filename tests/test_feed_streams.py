"""Tests for streaming queries on the typed feed. A simulated crash after each batch forces a replay."""

import pytest

from quayside.sources.archive import TABLE_SCHEMAS
from quayside.sources.staging import StagingFolder
from quayside.streaming.alerts import start_erasure_alerts
from quayside.streaming.feed import (
    find_bursts,
    start_dedupe,
    start_export_spans,
    start_hourly_intake,
    start_upsert,
)
from quayside.streaming.run import await_termination
from tests.compare import assert_rows
from tests.helpers import (
    timestamp_at,
    simulate_crash_before_commit,
    make_feed_row,
    make_df,
)


@pytest.fixture
def feed(spark, tmp_path) -> StagingFolder:
    return StagingFolder(
        spark, str(tmp_path / "feed"), TABLE_SCHEMAS["people_feed"], "parquet"
    )


@pytest.fixture
def play(spark, feed, run):
    def run_batches_with_crashes(start_query, tables, *batches):
        for rows in batches:
            feed.append(make_df(spark, "people_feed", rows))
            await_termination(start_query(feed.stream(), *tables, run))
            simulate_crash_before_commit(run.checkpoint_of(tables[0]))

    return run_batches_with_crashes


def test_deduplicates_exports_regardless_of_lateness(warehouse, db, play):
    exports = warehouse.versioned(f"{db}.exports")
    play(
        start_dedupe,
        [exports],
        [
            make_feed_row(1),
            make_feed_row(1),
            make_feed_row(2, name=None, exported=None),
        ],
        [
            make_feed_row(3, arrived=timestamp_at(days=900)),
            make_feed_row(4, name=None, exported=None),
            make_feed_row(5, name="", exported=None),
        ],
    )
    assert_rows(exports.read().select("name"), [("Ada",), (None,), ("",)])


def test_deduplicates_exports_across_tasks(spark, warehouse, db, feed, run):
    exports = warehouse.versioned(f"{db}.exports")
    for n_files in (2, 7):
        feed.append(
            make_df(
                spark, "people_feed", [make_feed_row(i) for i in range(100)]
            ).repartition(n_files)
        )
        await_termination(start_dedupe(feed.stream(), exports, run))
    assert_rows(exports.read().select("name"), [("Ada",)])


def test_stale_upsert_does_not_overwrite_newer_row_or_undo_delete(warehouse, db, play):
    people = warehouse.upserted(f"{db}.people")
    play(
        start_upsert,
        [people],
        [make_feed_row(1, 1), make_feed_row(2, 2)],
        [
            make_feed_row(3, 1, age=None, exported=timestamp_at(days=2)),
            make_feed_row(4, 2, name=None, age=50, exported=timestamp_at(days=2)),
        ],
        [
            make_feed_row(5, 1, exported=timestamp_at(days=1)),
            make_feed_row(6, 2, exported=None),
            make_feed_row(7, 3),
        ],
    )
    assert_rows(
        people.read(), [(2, None, "senior", "f", 4), (3, "Ada", "young", "f", 7)]
    )


def test_every_row_is_counted_or_quarantined(warehouse, db, play):
    counts = warehouse.versioned(f"{db}.counts")
    quarantine = warehouse.versioned(f"{db}.set_aside")
    rejected_rows = [
        make_feed_row(1, arrived=timestamp_at(hours=24, microseconds=1)),
        make_feed_row(2, exported=None),
    ]
    play(
        start_hourly_intake,
        [counts, quarantine],
        [
            rejected_rows[0],
            make_feed_row(3, producer=None, arrived=timestamp_at(hours=24)),
        ],
        [
            rejected_rows[1],
            make_feed_row(4, producer=None, age=24, exported=timestamp_at(minutes=59)),
        ],
    )
    assert_rows(counts.read(), [(timestamp_at(), None, 2, 1, timestamp_at().date())])
    assert_rows(quarantine.read(), rejected_rows)


def test_late_row_merges_two_bursts(warehouse, db, play):
    spans = warehouse.versioned(f"{db}.spans")
    rows = [
        make_feed_row(minute, exported=timestamp_at(minutes=minute))
        for minute in (0, 10, 70, 80, 111)
    ]
    play(start_export_spans, [spans], rows)
    assert find_bursts(spans.read()).count() == 2
    play(
        start_export_spans,
        [spans],
        [
            rows[-1],
            make_feed_row(
                40, exported=timestamp_at(minutes=40), arrived=timestamp_at(days=900)
            ),
        ],
    )
    assert_rows(
        find_bursts(spans.read()), [(1, timestamp_at(), timestamp_at(minutes=80), 5)]
    )


@pytest.mark.parametrize("first", ["requests", "rows"])
def test_alerts_are_independent_of_stream_arrival_order(
    spark, warehouse, db, feed, run, tmp_path, first
):
    seen = warehouse.versioned(f"{db}.seen")
    alerts = warehouse.versioned(f"{db}.alerts")
    requests = StagingFolder(
        spark, str(tmp_path / "requests"), TABLE_SCHEMAS["erase_requests"], "parquet"
    )
    arrival_times = [
        timestamp_at(),
        timestamp_at(microseconds=1),
        timestamp_at(hours=168),
        timestamp_at(hours=168, microseconds=1),
        timestamp_at(days=900),
    ]
    feed_df = make_df(
        spark,
        "people_feed",
        [
            make_feed_row(i, arrived=arrived_at)
            for i, arrived_at in enumerate(arrival_times)
        ],
    )
    requests_df = make_df(
        spark,
        "erase_requests",
        [
            (1, 1, timestamp_at()),
            (2, 1, timestamp_at(hours=168)),
            (3, None, timestamp_at()),
            (4, 2, timestamp_at(days=900)),
        ],
    )

    batches = (
        [(requests, requests_df), (feed, feed_df)]
        if first == "requests"
        else [(feed, feed_df), (requests, requests_df)]
    )
    for source, batch_df in [*batches, (feed, feed_df)]:
        source.append(batch_df)
        await_termination(
            start_erasure_alerts(feed.stream(), requests.stream(), seen, alerts, run)
        )
        simulate_crash_before_commit(run.checkpoint_of(seen))
    assert_rows(alerts.read().select("request_id", "row_id"), [(1, 1), (1, 2), (2, 3)])
