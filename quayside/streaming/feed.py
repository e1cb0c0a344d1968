"""Streaming jobs over the typed people feed, which contains late, duplicate and out-of-order rows."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules
from quayside.functions.times import (
    micros,
    micros_between,
    period_no,
    utc_day,
    utc_hour,
)
from quayside.operators.grouping import get_latest_records
from quayside.operators.rows import replace_columns
from quayside.operators.skew import SALT_COLUMN
from quayside.streaming.run import StreamRun
from quayside.warehouse import UpsertTable, VersionedTable
from quayside.warehouse.versioned import CommitMetadata

EXPORT_COLUMNS = ("id", "name", "age", "gender", "producer", "exported_at")
BURST_GAP = timedelta(minutes=30)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, regardless of how late duplicates arrive.

    A single ``dropDuplicates`` would shuffle every duplicate of a row to one task, so rows are first
    deduplicated within each input partition.
    """
    return (
        stream.withColumn(SALT_COLUMN, F.spark_partition_id())
        .dropDuplicates()
        .drop(SALT_COLUMN)
        .dropDuplicates()
    )


def start_dedupe(
    feed: DataFrame, exports: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Append each export once, dropping duplicates caused by retries and restaging."""
    new_exports = deduplicate_stream(feed.select(*EXPORT_COLUMNS))
    exports.create(new_exports.schema)
    return run.commit_batches(new_exports, {exports: exports.append})


def start_upsert(
    feed: DataFrame,
    people: UpsertTable,
    run: StreamRun,
    rules: AgeRules = DEFAULT_AGE_RULES,
) -> StreamingQuery:
    """Upsert each person's latest record with its age band, or delete the person if it fails the age rules.

    The streaming state also retains the latest record of deleted people, so a late-arriving
    older row cannot reinsert them.
    """
    age = F.col("age")
    latest = get_latest_records(
        feed.select("id", "name", "age", "gender", "row_id", "exported_at")
    ).drop("exported_at")
    updates = replace_columns(
        latest,
        {
            "age": F.when(rules.admits(age), rules.band(age)),
            "gender": F.lower("gender"),
        },
    )
    people.create(updates.schema, keys=["id"])
    return run.commit_batches(
        updates, {people: partial(people.upsert, remove_if=age.isNull())}, "update"
    )


def start_hourly_intake(
    feed: DataFrame,
    counts_table: VersionedTable,
    set_aside: VersionedTable,
    run: StreamRun,
    max_delay: timedelta = timedelta(hours=24),
    rules: AgeRules = DEFAULT_AGE_RULES,
) -> StreamingQuery:
    """Count rows by export hour and producer, routing late rows and rows missing a timestamp to ``set_aside``.

    Lateness depends only on a row's export and arrival times. A watermark would make it depend on batch boundaries
    and would delay the latest hours. Counts are partitioned by day, and a batch rewrites only the affected partitions.
    """
    on_time = F.coalesce(
        micros_between(F.col("exported_at"), F.col("arrived_at")) <= micros(max_delay),
        F.lit(False),
    )

    def to_increments(df: DataFrame) -> DataFrame:
        return df.filter(on_time).select(
            utc_hour(F.col("exported_at")).alias("hour_start"),
            "producer",
            F.lit(1).cast("bigint").alias("n_rows"),
            F.when(rules.admits(F.col("age")), 1)
            .otherwise(0)
            .cast("bigint")
            .alias("n_kept"),
            utc_day(F.col("exported_at")).alias("export_day"),
        )

    def update_counts(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        def merge_counts(existing: DataFrame) -> DataFrame:
            hourly = existing.unionByName(to_increments(batch_df)).groupBy(
                "export_day", "hour_start", "producer"
            )
            return hourly.agg(
                F.sum("n_rows").alias("n_rows"), F.sum("n_kept").alias("n_kept")
            ).select(*existing.columns)

        affected_days = [
            day
            for (day,) in to_increments(batch_df)
            .select("export_day")
            .distinct()
            .collect()
        ]
        counts_table.rewrite_partitions(affected_days, merge_counts, metadata)

    def append_late_rows(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        set_aside.append(batch_df.filter(~on_time), metadata)

    counts_table.create(to_increments(feed).schema, partition_by="export_day")
    set_aside.create(feed.schema)
    return run.commit_batches(
        feed, {counts_table: update_counts, set_aside: append_late_rows}
    )


def start_export_spans(
    feed: DataFrame, spans: VersionedTable, run: StreamRun, gap: timedelta = BURST_GAP
) -> StreamingQuery:
    """Aggregate each batch's new rows into one span per person and period of length ``gap``, and append the spans.

    Rows in the same period always belong to the same burst, so spans are sufficient for ``find_bursts``. Unlike a
    session window, this needs no watermark and splits a hot person key by period.
    """
    new_spans = deduplicate_stream(
        feed.select("row_id", "id", "exported_at").dropna()
    ).select(
        "id",
        period_no(F.col("exported_at"), gap).alias("period_no"),
        F.col("exported_at").alias("first_at"),
        F.col("exported_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("n_rows"),
    )

    def append_spans(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        spans.append(_merge_spans(batch_df, "period_no"), metadata)

    spans.create(new_spans.schema)
    return run.commit_batches(new_spans, {spans: append_spans})


def find_bursts(spans: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize spans into bursts: two or more exports for a person, each within ``gap`` of the previous one.

    The window contains at most one row per person and period, so its size is bounded by the data's time range.
    """
    person_window = Window.partitionBy("id").orderBy("period_no")
    exceeds_gap = micros_between(
        F.lag("last_at").over(person_window), F.col("first_at")
    ) > micros(gap)
    sessionized_df = (
        _merge_spans(spans, "period_no")
        .withColumn("after_pause", exceeds_gap)
        .withColumn("burst_no", F.count_if("after_pause").over(person_window))
    )
    return (
        _merge_spans(sessionized_df, "burst_no")
        .filter(F.col("n_rows") >= 2)
        .drop("burst_no")
    )


def _merge_spans(spans: DataFrame, group_key: str) -> DataFrame:
    return spans.groupBy("id", group_key).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("n_rows").alias("n_rows"),
    )
