"""Properties of the physical plans that small inputs would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.jobs.maintenance import build_version_history
from quayside.jobs.text_reports import with_folders
from quayside.operators.sorting import sort_and_number
from quayside.operators.staged_lines import data_lines
from quayside.operators.words import count_words
from quayside.plans import people, staging, text
from quayside.sources.archive import Archive
from quayside.storage import materialize
from quayside.streaming.alerts import find_alerts
from tests.helpers import configured, max_partition_rows, to_local_path, get_query_plan

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def archive(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def exports(spark):
    """Return 24,000 distinct exports, skewed so that half belong to person 0."""
    return spark.range(0, 24_000, 1, 8).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("id"),
        F.timestamp_seconds("id").alias("exported_at"),
        F.col("id").alias("row_id"),
        F.hex("id").alias("name"),
        F.lit(30).alias("age"),
        F.lit("f").alias("gender"),
    )


@pytest.mark.parametrize(
    "report", [staging.staging_load_audit, staging.staging_feed_reconcile]
)
def test_staged_lines_are_parsed_once(spark, archive, report):
    assert get_query_plan(report(spark, archive)).count("regexp_extract_all") == 1


def test_scan_pushes_down_age_filter_and_prunes_columns(spark, archive):
    plan = get_query_plan(people.people_cube(spark, archive))
    assert "GreaterThanOrEqual(age,25)" in plan
    assert "ReadSchema: struct<id:bigint,age:int,gender:string,producer:string>" in plan


def test_word_count_partially_aggregates_before_single_shuffle(spark, archive):
    _, before_shuffle = get_query_plan(
        count_words(Archive(spark, archive).table("text_lines"))
    ).split("Exchange")
    assert "partial_count" in before_shuffle


def test_version_history_spreads_hot_key_across_partitions(spark, exports):
    with configured(spark, CLUSTER_LIKE_CONF):
        assert (
            max_partition_rows(
                build_version_history(exports, only_ids=spark.range(24_000))
            )
            < 6000
        )


def test_alerts_split_hot_key_and_prune_unaffected_periods(
    spark, exports, warehouse, db
):
    common_exprs = "0L AS period_no", "0L AS batch_id"
    feed_df = exports.selectExpr(
        "id", "row_id", "name AS producer", "row_id + 1 AS at", *common_exprs
    )
    request_df = spark.range(1).selectExpr(
        "id", "0L AS at", "1L AS request_id", *common_exprs
    )
    events_df = feed_df.union(feed_df.withColumn("period_no", F.lit(5))).unionByName(
        request_df, allowMissingColumns=True
    )
    events_table = warehouse.versioned(f"{db}.seen")
    events_table.create(events_df.schema, partition_by="period_no")
    events_table.append(events_df)
    # Corrupt the other period's files so that reading them would fail.
    for file in to_local_path(warehouse.root).rglob("period_no=5/part-*"):
        file.write_bytes(b"unreadable")
    with configured(spark, CLUSTER_LIKE_CONF):
        alerts_df = find_alerts(events_table.read(), [0, 9])
        assert alerts_df.count() == 12_000 and max_partition_rows(alerts_df) < 4000


@pytest.mark.parametrize(
    "join", [data_lines, with_folders], ids=["staged files", "text files"]
)
def test_file_metadata_join_spreads_hot_key_across_partitions(spark, exports, join):
    join_key_exprs = "id AS file_id", "id AS text_id"
    lines_df = materialize(
        exports.selectExpr(
            *join_key_exprs, "row_id + 1 AS line_no", "sha1(name) AS line_text"
        )
    )
    files_df = materialize(
        spark.range(24_000).selectExpr(
            *join_key_exprs, "'a.csv' AS file_name", "'a' AS folder"
        )
    )
    with configured(spark, CLUSTER_LIKE_CONF | SMALL_PARTITIONS_CONF):
        assert max_partition_rows(join(files_df, lines_df)) < 4000


def test_row_numbers_are_stable_after_losing_shuffle_files_and_cached_blocks(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        numbered_df = sort_and_number(
            spark.range(50_000).select(F.xxhash64("id").alias("key")),
            "key",
            number="no",
        )
    rows_before = numbered_df.collect()

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert numbered_df.select("*").collect() == rows_before
