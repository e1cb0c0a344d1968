"""Streaming plans for the typed feed. Data arrives monthly, and the query restarts after each delivery."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.shared_sql import LATEST_RECORDS_SQL, curated_sql
from quayside.plans.workspace import MARCH, MONTHLY_CUTOFFS, Workspace
from quayside.streaming import feed as streams
from quayside.streaming.alerts import start_erasure_alerts
from quayside.streaming.people import start_people_etl
from quayside.streaming.run import await_termination


def stream_dedupe(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate exports that are redelivered by retries and restaging."""
    workspace = Workspace(spark, archive_dir)
    exports = workspace.warehouse.versioned(workspace.name("exports"))
    for feed in workspace.deliver_feed(*MONTHLY_CUTOFFS):
        await_termination(streams.start_dedupe(feed.stream(), exports, workspace.run))
    return exports.read()


DISTINCT_EXPORTS_SQL = (
    "SELECT DISTINCT id, name, age, gender, producer, exported_at FROM people_feed"
)


def stream_upsert(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Upsert the feed into the age-banded people table, keeping one current row per person."""
    workspace = Workspace(spark, archive_dir)
    people = workspace.warehouse.upserted(workspace.name("people"))
    for feed in workspace.deliver_feed(*MONTHLY_CUTOFFS):
        await_termination(streams.start_upsert(feed.stream(), people, workspace.run))
    return people.read()


CURRENT_PEOPLE_SQL = f"WITH {LATEST_RECORDS_SQL} {curated_sql('latest', ', row_id')}"


def stream_hourly_intake(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count rows per export hour and producer, excluding late arrivals."""
    workspace = Workspace(spark, archive_dir)
    counts, quarantine = (
        workspace.warehouse.versioned(workspace.name(table))
        for table in ("intake", "set_aside")
    )
    for feed in workspace.deliver_feed(*MONTHLY_CUTOFFS):
        await_termination(
            streams.start_hourly_intake(
                feed.stream(), counts, quarantine, workspace.run
            )
        )
    return counts.read().drop("export_day")


HOURLY_INTAKE_SQL = """
SELECT to_timestamp(epoch_us(exported_at) // 3600000000 * 3600) AS hour_start, producer,
       count(*) AS n_rows, count(*) FILTER (age >= 25) AS n_kept
FROM people_feed WHERE arrived_at <= exported_at + INTERVAL 24 HOURS GROUP BY ALL
"""


def stream_resend_bursts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find bursts of repeated exports of the same person's record."""
    workspace = Workspace(spark, archive_dir)
    spans = workspace.warehouse.versioned(workspace.name("export_spans"))
    for feed in workspace.deliver_feed(*MONTHLY_CUTOFFS):
        await_termination(
            streams.start_export_spans(feed.stream(), spans, workspace.run)
        )
    return streams.find_bursts(spans.read())


BURSTS_SQL = """
WITH exports AS (
    SELECT DISTINCT row_id, id, exported_at FROM people_feed WHERE id IS NOT NULL AND exported_at IS NOT NULL),
paused AS (
    SELECT *, exported_at > lag(exported_at) OVER (PARTITION BY id ORDER BY exported_at) + INTERVAL 30 MINUTES AS pause
    FROM exports),
numbered AS (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY id ORDER BY exported_at) AS burst_no FROM paused)
SELECT id, min(exported_at) AS first_at, max(exported_at) AS last_at, count(*) AS n_rows
FROM numbered GROUP BY id, burst_no HAVING count(*) >= 2
"""


def stream_erased_alerts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return alerts for a person's records that arrive in the week after their erasure request."""
    workspace = Workspace(spark, archive_dir)
    seen, alerts = (
        workspace.warehouse.versioned(workspace.name(table))
        for table in ("seen", "alerts")
    )
    request_deliveries = workspace.deliver(
        "requests",
        workspace.archive.table("erase_requests"),
        *MONTHLY_CUTOFFS,
        by="requested_at",
    )
    for feed, requests in zip(
        workspace.deliver_feed(*MONTHLY_CUTOFFS), request_deliveries
    ):
        await_termination(
            start_erasure_alerts(
                feed.stream(), requests.stream(), seen, alerts, workspace.run
            )
        )
    return alerts.read()


ALERTS_SQL = """
SELECT DISTINCT request_id, row_id, id, producer, requested_at, arrived_at
FROM people_feed JOIN erase_requests USING (id)
WHERE arrived_at > requested_at AND arrived_at <= requested_at + INTERVAL 168 HOURS
"""


def stream_table_sink(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the feed into a named table and return the committed rows."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.warehouse.table(workspace.name("feed"))
    await_termination(
        workspace.run.append(next(workspace.deliver_feed()).stream(), table)
    )
    return table.read()


def stream_checkpoint(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream the feed, stopping halfway and resuming from the checkpoint without rereading any file."""
    workspace = Workspace(spark, archive_dir)
    table = workspace.warehouse.table(workspace.name("feed"))
    for feed in workspace.deliver_feed(MARCH):
        await_termination(workspace.run.append(feed.stream(), table))
    return table.read()


def stream_append(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the people table in append-only mode, keeping duplicate ids and rows."""
    workspace = Workspace(spark, archive_dir)
    people = workspace.warehouse.versioned(workspace.name("people"))
    await_termination(
        start_people_etl(next(workspace.deliver_feed()), people, workspace.run)
    )
    return people.read()


def stream_trigger(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the people table with a processing-time trigger while a second delivery arrives."""
    workspace = Workspace(spark, archive_dir)
    people = workspace.warehouse.table(workspace.name("people"))
    deliveries = workspace.deliver_feed(MARCH)
    query = start_people_etl(
        next(deliveries),
        people,
        replace(workspace.run, drain=False, interval_seconds=1),
    )
    try:
        next(deliveries)
        query.processAllAvailable()
    finally:
        query.stop()
    return people.read()
