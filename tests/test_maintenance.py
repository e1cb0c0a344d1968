"""Table maintenance operations are idempotent and rewrite only the affected data."""

import pytest
from pyspark.sql import functions as F

from quayside.jobs import maintenance
from quayside.jobs.word_counts import add_word_counts, get_latest_increments
from tests.compare import assert_rows
from tests.helpers import timestamp_at, configured, make_feed_row, make_df


@pytest.fixture
def delivery(spark):
    return lambda *rows: make_df(spark, "people_feed", rows)


def get_current_files(table) -> set[str]:
    return {
        name
        for (name,) in table.read().select(F.input_file_name()).distinct().collect()
    }


def test_upsert_is_idempotent_and_file_count_ignores_shuffle_partitions(
    spark, warehouse, db, delivery
):
    persons = warehouse.versioned(f"{db}.persons")
    maintenance.upsert_people(
        persons,
        delivery(*(make_feed_row(person_id, person_id) for person_id in range(40))),
    )
    for shuffle_partitions in (8, 512):
        with configured(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
            maintenance.upsert_people(
                persons,
                delivery(
                    make_feed_row(50, 7, "Jo"),
                    make_feed_row(51, 7, "Old", exported=None),
                ),
            )
        assert_rows(
            persons.read().filter("outcome <> 'kept'"),
            [(7, "Jo", 30, "F", timestamp_at(), 50, "updated")],
        )
        assert (
            len(get_current_files(persons)),
            len(persons.current().pieces),
            persons.read().count(),
        ) == (1, 1, 40)


def test_summary_refresh_applies_each_pending_merge_once(warehouse, db, delivery):
    persons = warehouse.versioned(f"{db}.persons")
    summary = warehouse.versioned(f"{db}.summary")
    maintenance.upsert_people(
        persons,
        delivery(
            make_feed_row(1, 1), make_feed_row(2, 2), make_feed_row(3, 3, gender=None)
        ),
    )
    maintenance.refresh_summary(summary, persons)
    for row in (
        make_feed_row(4, 1, age=35),
        make_feed_row(5, 3, age=None),
        make_feed_row(4, 1, age=35),
    ):
        maintenance.upsert_people(persons, delivery(row))
    for _ in range(2):
        maintenance.refresh_summary(summary, persons)
        expected = [
            ("young", "f", 2, 0, 1, 1),
            ("young", None, 1, 0, 1, 0),
            ("middle-aged", "f", 0, 1, 0, 1),
        ]
        assert_rows(summary.read(), expected)


def test_late_export_splits_existing_validity_period(warehouse, db, delivery):
    history = warehouse.versioned(f"{db}.history")
    exports = warehouse.versioned(f"{db}.exports")
    maintenance.merge_history(
        history,
        exports,
        delivery(
            make_feed_row(1),
            make_feed_row(2, exported=timestamp_at(days=2)),
            make_feed_row(3, 2),
        ),
    )
    for _ in range(2):
        maintenance.merge_history(
            history,
            exports,
            delivery(make_feed_row(4, name=None, exported=timestamp_at(days=1))),
        )
    assert_rows(
        history.read().drop("age", "gender"),
        [
            (1, 1, "Ada", timestamp_at(), timestamp_at(days=1)),
            (1, 2, None, timestamp_at(days=1), timestamp_at(days=2)),
            (1, 3, "Ada", timestamp_at(days=2), None),
            (2, 1, "Ada", timestamp_at(), None),
        ],
    )


def test_repeated_dedupe_preserves_duplicate_counts(spark, warehouse, db):
    table = warehouse.versioned(f"{db}.people")
    table.append(make_df(spark, "id int", [(None,), (None,), (1,)]))
    for _ in range(2):
        maintenance.dedupe(table, count_copies=True)
        assert_rows(table.read(), [(None, 2), (1, 1)])


def test_failed_dedupe_leaves_schema_and_rows_unchanged(
    spark, warehouse, db, monkeypatch
):
    table = warehouse.versioned(f"{db}.people")
    duplicates_df = make_df(spark, "id int", [(1,), (1,)])
    table.append(duplicates_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "_write", lambda base, df: 1 / 0)
        maintenance.dedupe(table, count_copies=True)
    assert_rows(table.read(), [(1,), (1,)])
    table.append(duplicates_df)
    maintenance.dedupe(table, count_copies=True)
    assert_rows(table.read(), [(1, 4)])


def test_erase_removes_rows_from_current_files(spark, warehouse, db, delivery):
    table = warehouse.versioned(f"{db}.feed")
    retained_rows = [
        make_feed_row(1, arrived=timestamp_at(microseconds=1)),
        make_feed_row(2, None),
        *(make_feed_row(i, i) for i in range(3, 30)),
    ]
    table.append(delivery(make_feed_row(0), *retained_rows))
    files_before = get_current_files(table)
    for _ in range(2):
        maintenance.erase(
            table,
            make_df(
                spark,
                "erase_requests",
                [
                    (1, 1, timestamp_at(days=-1)),
                    (2, 1, timestamp_at()),
                    (3, None, timestamp_at()),
                ],
            ),
        )
        assert_rows(spark.read.parquet(*get_current_files(table)), retained_rows)
    assert not files_before & get_current_files(table)


def test_backfill_rewrites_only_affected_partitions(warehouse, db, delivery):
    table = warehouse.versioned(f"{db}.days")
    initial_rows = [
        make_feed_row(1),
        make_feed_row(2, exported=timestamp_at(days=1)),
        make_feed_row(3, exported=None),
    ]
    late_rows = [
        make_feed_row(4, exported=timestamp_at(days=1, hours=23)),
        make_feed_row(5, exported=None),
    ]
    maintenance.backfill_daily_partitions(table, delivery(*initial_rows, *initial_rows))
    files_before = get_current_files(table)
    for _ in range(2):
        maintenance.backfill_daily_partitions(table, delivery(*late_rows))
        assert_rows(table.read().drop("export_day"), initial_rows + late_rows)
    (unchanged_file,) = files_before & get_current_files(table)
    assert "export_day=2025-01-01" in unchanged_file


def test_add_word_counts_is_idempotent_per_batch(spark, warehouse, db):
    totals = warehouse.versioned(f"{db}.totals")
    batches = {"first": [("a", 2**40), ("b", 1)], "second": [("b", 2), ("c", 3)]}
    for name in ("first", "second", "second", "first"):
        add_word_counts(
            totals, make_df(spark, "word string, count bigint", batches[name]), name
        )
    assert_rows(
        get_latest_increments(totals),
        [("a", 2**40, 0, 2**40), ("b", 1, 2, 3), ("c", 0, 3, 3)],
    )

    totals.roll_back(1)
    add_word_counts(
        totals, make_df(spark, "word string, count bigint", [("b", 5)]), "second"
    )
    assert_rows(get_latest_increments(totals), [("a", 2**40, 0, 2**40), ("b", 1, 5, 6)])


def test_erase_matches_requests_with_narrower_id_type(spark, warehouse, db, delivery):
    table = warehouse.versioned(f"{db}.feed")
    table.append(delivery(*(make_feed_row(i) for i in range(50)), make_feed_row(50, 2)))
    maintenance.erase(
        table, make_df(spark, "id int, requested_at timestamp", [(1, timestamp_at())])
    )
    assert_rows(table.read(), [make_feed_row(50, 2)])
