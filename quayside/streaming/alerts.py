"""Alert on producers that keep sending a person's records after an erasure request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import micros, period_no
from quayside.operators.skew import HotKeys
from quayside.streaming.run import StreamRun
from quayside.warehouse import VersionedTable
from quayside.warehouse.versioned import STREAM_BATCH, CommitMetadata

ALERT_WINDOW = timedelta(hours=168)

_SEEN_SCHEMA = "id bigint, row_id bigint, producer string, at bigint, request_id bigint, period_no bigint, batch_id bigint"
_ALERTS_SCHEMA = "request_id bigint, row_id bigint, id bigint, producer string, requested_at timestamp, arrived_at timestamp"


def start_erasure_alerts(
    feed: DataFrame,
    requests: DataFrame,
    events_table: VersionedTable,
    alerts_table: VersionedTable,
    run: StreamRun,
    alert_window: timedelta = ALERT_WINDOW,
) -> StreamingQuery:
    """Emit one alert per erasure request and row for that person arriving within ``alert_window`` after it.

    Both streams are persisted in ``events_table``, and each alert is emitted by the batch that completes
    the match, so either stream may lag without late data being dropped. A batch reads back only the periods
    it affects, each of length ``alert_window``. A stream-stream join would need a watermark to do that,
    and would send all of a person's rows to a single task.
    """
    feed_events = feed.select(
        "id", "row_id", "producer", F.col("arrived_at").alias("at")
    )
    request_events = requests.select(
        "id", "request_id", F.col("requested_at").alias("at")
    )
    events = (
        feed_events.unionByName(request_events, allowMissingColumns=True)
        .dropna(subset=["id"])
        .withColumns(
            {
                "at": F.unix_micros("at"),
                "period_no": period_no(F.col("at"), alert_window),
            }
        )
    )

    def append_events(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        events_table.append(
            batch_df.withColumn(
                "batch_id", F.lit(metadata[STREAM_BATCH]).cast("bigint")
            ),
            metadata,
        )

    def append_alerts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        pairs = find_alerts(
            events_table.read(), _get_affected_periods(batch_df), alert_window
        )
        alerts_table.append(
            pairs.filter(F.col("completed_by") == metadata[STREAM_BATCH]).drop(
                "completed_by"
            ),
            metadata,
        )

    events_table.create(_SEEN_SCHEMA, partition_by="period_no")
    alerts_table.create(_ALERTS_SCHEMA)
    return run.commit_batches(
        events, {events_table: append_events, alerts_table: append_alerts}
    )


def _candidate_periods() -> Column:
    """Return the periods in which a row can match a request: the request's own period and the next."""
    return F.array("period_no", F.col("period_no") + 1)


def _get_affected_periods(batch_df: DataFrame) -> list[int]:
    """Return the arrival periods of the batch's feed rows and the candidate periods of its requests."""
    periods = F.when(F.col("request_id").isNull(), F.array("period_no")).otherwise(
        _candidate_periods()
    )
    return [
        period for (period,) in batch_df.select(F.explode(periods)).distinct().collect()
    ]


def find_alerts(
    events: DataFrame, periods: list[int], alert_window: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Return alerts for rows that arrived in ``periods``, each with the first batch in which both sides were available.

    Rows are joined to requests on person and period, with hot keys salted to mitigate skew.
    """

    def filter_events(target_periods: list[int], key: str) -> DataFrame:
        return events.filter(F.col("period_no").isin(target_periods)).dropna(
            subset=[key]
        )

    def deduplicate(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("id", "period_no", "at", *keys).agg(
            F.min("batch_id").alias("batch_id")
        )

    feed_events = filter_events(periods, "row_id")
    requests = deduplicate(
        filter_events([*periods, *(p - 1 for p in periods)], "request_id"), "request_id"
    ).select(
        *("id", "request_id"),
        F.explode(_candidate_periods()).alias("period_no"),
        F.col("at").alias("asked_at"),
        F.col("batch_id").alias("asked_in"),
    )
    return (
        HotKeys.find(feed_events, ["id", "period_no"])
        .join(deduplicate(feed_events, "row_id", "producer"), requests, "inner")
        .filter((F.col("at") - F.col("asked_at")).between(1, micros(alert_window)))
        .select(
            "request_id",
            "row_id",
            "id",
            "producer",
            F.timestamp_micros("asked_at").alias("requested_at"),
            F.timestamp_micros("at").alias("arrived_at"),
            F.greatest("batch_id", "asked_in").alias("completed_by"),
        )
    )
