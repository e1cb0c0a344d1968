"""Maintenance jobs for people tables: upserts, backfills, deduplication and erasure.

Each change is idempotent and commits atomically, so a failure leaves the table unchanged. Even a small
batch has ids spread across the whole table, so a merge is implemented as a single full rewrite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules
from quayside.functions.times import utc_day
from quayside.operators.grouping import deduplicate_exports
from quayside.operators.rows import curate_people_with_band
from quayside.operators.skew import salted_join
from quayside.operators.timeline import Timeline, following, previous, running_sum
from quayside.storage import materialize
from quayside.warehouse import VersionedTable

_HISTORY_SCHEMA = "id bigint, version_no bigint, name string, age int, gender string, valid_from timestamp, valid_to timestamp"
_SUMMARY_SCHEMA = "band string, gender string, n_before bigint, n_entered bigint, n_left bigint, n_after bigint"


def upsert_people(persons: VersionedTable, batch: DataFrame) -> None:
    """Upsert a batch into the table holding the latest record for each person.

    ``outcome`` is ``kept`` for records unchanged since the initial load, and ``inserted`` or ``updated``
    for those written by a later batch. Late-arriving records older than the stored one are ignored.
    """
    incoming = batch.filter(F.col("id").isNotNull()).select(
        "id",
        "name",
        "age",
        "gender",
        "exported_at",
        "row_id",
        F.lit(None).cast("string").alias("outcome"),
    )
    persons.create(incoming.schema)
    insert_outcome = "inserted" if persons.current().number > 0 else "kept"

    def merge(existing: DataFrame) -> DataFrame:
        # Only existing rows have a non-null outcome, so they win ties against redelivered duplicates.
        latest = F.max(
            F.struct("exported_at", "row_id", "outcome", "name", "age", "gender")
        )
        change_type = F.when(F.count("outcome") > 0, "updated").otherwise(
            insert_outcome
        )
        merged = (
            existing.unionByName(incoming)
            .groupBy("id")
            .agg(latest.alias("latest"), change_type.alias("change"))
        )
        flattened = merged.select("id", "latest.*", "change")
        return flattened.withColumn("outcome", F.coalesce("outcome", "change")).select(
            *existing.columns
        )

    persons.rewrite(merge)


def refresh_summary(
    summary: VersionedTable,
    persons: VersionedTable,
    rules: AgeRules = DEFAULT_AGE_RULES,
) -> None:
    """Incrementally update person counts by age band and gender with the changes since the last refresh.

    The summary records the last processed version of ``persons``, so each change is applied exactly once.
    """
    summary.create(_SUMMARY_SCHEMA)
    from_version = summary.current().notes.get("persons_version", 0)
    to_version = persons.current().number
    if from_version == to_version:
        return
    before = persons.read(from_version)
    after = persons.read(to_version)
    signed_rows = before.withColumn("step", F.lit(-1)).unionByName(
        after.withColumn("step", F.lit(1))
    )
    diffs = (
        curate_people_with_band(signed_rows, rules)
        .groupBy("id", "band", "gender")
        .agg(F.sum("step").alias("step"))
    )

    def apply_diffs(existing: DataFrame) -> DataFrame:
        return (
            existing.select("band", "gender", "n_after")
            .unionByName(diffs, allowMissingColumns=True)
            .groupBy("band", "gender")
            .agg(
                F.coalesce(F.sum("n_after"), F.lit(0)).alias("n_before"),
                F.count_if(F.col("step") > 0).alias("n_entered"),
                F.count_if(F.col("step") < 0).alias("n_left"),
            )
            .withColumn(
                "n_after", F.col("n_before") + F.col("n_entered") - F.col("n_left")
            )
            .filter(F.col("n_before") + F.col("n_after") > 0)
        )

    summary.rewrite(apply_diffs, {"persons_version": to_version})


def merge_history(
    history: VersionedTable, exports: VersionedTable, batch: DataFrame
) -> None:
    """Merge a batch into the SCD Type 2 history table, correcting past validity periods.

    A late-arriving row can split a period in two, and the start of the second half is known only from
    exports that were no-ops at the time. ``exports`` therefore retains them all and is used to rebuild
    the history of each id in the batch. The history of other ids is unchanged.
    """
    incoming = batch.dropna(subset=["id", "exported_at"]).select(
        "id", "exported_at", "row_id", "name", "age", F.lower("gender").alias("gender")
    )
    exports.create(incoming.schema)
    history.create(_HISTORY_SCHEMA)
    exports.append(incoming)
    if not history.current().pieces:
        history.append(build_version_history(exports.read()))
        return

    # Materialize the ids so Spark knows their size: it broadcasts a small set and splits skewed partitions otherwise.
    affected_ids = materialize(incoming.select("id").distinct())
    versions = build_version_history(exports.read(), only_ids=affected_ids)
    history.rewrite(
        lambda existing: existing.join(affected_ids, "id", "left_anti").unionByName(
            versions
        )
    )


def build_version_history(
    exports: DataFrame, only_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row for each period in which a person's name, age and gender were unchanged (SCD Type 2)."""
    timeline = Timeline(exports, "id", "exported_at")
    if only_ids is not None:
        exports = timeline.hot_keys.join(exports, only_ids, "left_semi")
    attributes = F.struct("name", "age", "gender")
    start = F.col("exported_at")
    with_previous = timeline.scan(
        deduplicate_exports(exports), before=previous(attributes)
    )
    changes = materialize(
        with_previous.filter(~attributes.eqNullSafe(F.col("before"))).drop(
            "before", "row_id"
        )
    )
    periods = timeline.scan(
        changes, version_no=running_sum(F.lit(1)), valid_to=following(start)
    )
    return periods.select(
        "id",
        "version_no",
        "name",
        "age",
        "gender",
        start.alias("valid_from"),
        "valid_to",
    )


def dedupe(table: VersionedTable, count_copies: bool = False) -> None:
    """Remove exact duplicate rows.

    ``count_copies`` adds an ``n_copies`` column with the number of occurrences of each row. After that,
    streams that do not write this column can no longer append to the table.
    """
    if not count_copies and "n_copies" not in table.current().schema.names:
        table.rewrite(lambda existing: existing.distinct())
        return

    def merge_duplicates(existing: DataFrame) -> DataFrame:
        n_copies = F.sum(F.coalesce("n_copies", F.lit(1))).alias("n_copies")
        return (
            existing.groupBy(*existing.drop("n_copies").columns)
            .agg(n_copies)
            .select(*existing.columns)
        )

    table.add_column("n_copies", "bigint", merge_duplicates)


def erase(table: VersionedTable, requests: DataFrame) -> None:
    """Delete feed rows that arrived at or before the latest erasure request for their id.

    Rows are removed from the current version only. They remain in earlier versions until those are dropped.
    """
    latest_requests = (
        requests.dropna(subset=["id"])
        .groupBy("id")
        .agg(F.max("requested_at").alias("erase_until"))
    )

    def drop_erased_rows(existing: DataFrame) -> DataFrame:
        should_keep = F.col("erase_until").isNull() | (
            F.col("arrived_at") > F.col("erase_until")
        )
        return (
            salted_join(existing, latest_requests, ["id"], "left")
            .filter(should_keep)
            .select(*existing.columns)
        )

    table.rewrite(drop_erased_rows)


def backfill_daily_partitions(table: VersionedTable, batch: DataFrame) -> None:
    """Merge a batch into its ``export_day`` partitions and deduplicate them. Other partitions are not rewritten."""
    incoming = batch.withColumn("export_day", utc_day(F.col("exported_at")))
    table.create(incoming.schema, partition_by="export_day")
    affected_days = [
        day for (day,) in incoming.select("export_day").distinct().collect()
    ]
    table.rewrite_partitions(
        affected_days, lambda existing: existing.unionByName(incoming).distinct()
    )
