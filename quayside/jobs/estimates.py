"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.times import seconds_between, utc_day
from quayside.jobs.text_reports import with_folders
from quayside.operators.skew import merge_group_id
from quayside.operators.words import tokenize
from quayside.storage import materialize

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error of 0.8%.
PERSON_SKETCH_BITS = 14
# An intersection accumulates the errors of three estimates, so use larger sketches: 32 KB, 0.4% standard error.
VOCABULARY_SKETCH_BITS = 16
# KLL sketch of about 100 KB, with rank error below 0.07% at 99% confidence.
DELAY_SKETCH_SIZE = 4096


def build_person_sketches(feed: DataFrame) -> DataFrame:
    """Build an HLL sketch of ids per producer and arrival day, which can be stored and merged later."""
    return (
        feed.dropna(subset=["id"])
        .groupBy("producer", utc_day(F.col("arrived_at")).alias("arrival_day"))
        .agg(F.hll_sketch_agg("id", PERSON_SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_persons(sketches: DataFrame) -> DataFrame:
    """Estimate distinct person counts from sketches: per producer and day, per producer, and overall.

    An id that appears in several sketches is counted once, so sketches from later batches can simply be appended.
    """
    scope = (
        F.when(F.grouping("producer") == 1, "all")
        .when(F.grouping("arrival_day") == 1, "producer")
        .otherwise("day")
    )
    return (
        sketches.rollup("producer", "arrival_day")
        .agg(
            scope.alias("scope"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_ids"),
        )
        .select("scope", "producer", "arrival_day", "approx_ids")
    )


def estimate_delay_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate export-to-arrival delay percentiles per producer, in seconds. Each result is an observed value."""
    delay = seconds_between(F.col("exported_at"), F.col("arrived_at")).alias("delay")
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([percentile / 100 for percentile in percentiles])
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    ).alias("pct", "delay_seconds")
    return (
        feed.dropna(subset=["exported_at"])
        .select("producer", delay, merge_group_id(feed.sparkSession))
        .groupBy("producer", "merge_task")
        .agg(F.kll_sketch_agg_double("delay", DELAY_SKETCH_SIZE).alias("sketch"))
        .groupBy("producer")
        .agg(F.kll_merge_agg_double("sketch", DELAY_SKETCH_SIZE).alias("sketch"))
        .select(
            "producer",
            F.kll_sketch_get_n_double("sketch").alias("n_rows"),
            by_percentile,
        )
        .select("producer", "pct", "n_rows", "delay_seconds")
    )


def estimate_frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all words with a relative frequency of at least ``min_share``, and none below half of it.

    Spark's frequent-items sketch overcounts by at most 3.5 / n_counters of the total word count. Here that is
    under a quarter of ``min_share``, so a threshold of 0.75 * ``min_share`` satisfies both guarantees.
    """
    n_counters = math.ceil(16 / min_share)
    sketch = (
        tokenize(lines)
        .select("word", merge_group_id(lines.sparkSession))
        .groupBy("merge_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {n_counters})").alias("summary"),
            F.count("*").alias("n_words"),
        )
        # Group by a constant so that input with no words yields no rows instead of a null sketch.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(summary, {n_counters})").alias("summary"),
            F.sum("n_words").alias("n_words"),
        )
    )
    top_words = F.inline(F.expr(f"approx_top_k_estimate(summary, {n_counters})")).alias(
        "word", "approx_count"
    )
    return sketch.select(top_words, "n_words").filter(
        F.col("approx_count") >= 0.75 * min_share * F.col("n_words")
    )


def estimate_vocabulary_overlap(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate vocabulary union and intersection sizes for every pair of folders, including self-pairs.

    The text is aggregated to one sketch per folder. Only the sketches are joined, once per output row.
    """
    lines_with_folder = with_folders(files.dropna(subset=["folder"]), lines)
    sketches = materialize(
        tokenize(lines_with_folder)
        .select("folder", "word", merge_group_id(lines.sparkSession))
        .groupBy("folder", "merge_task")
        .agg(F.hll_sketch_agg("word", VOCABULARY_SKETCH_BITS).alias("sketch"))
        .groupBy("folder")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )
    cumulative_folders = F.collect_list("folder").over(Window.orderBy("folder"))
    pairs = sketches.select(cumulative_folders.alias("earlier"), "folder").select(
        F.explode("earlier"), "folder"
    )

    size_a = F.hll_sketch_estimate("sketch_a")
    size_b = F.hll_sketch_estimate("sketch_b")
    union = F.col("approx_union")
    overlap = F.when(F.col("folder_a") == F.col("folder_b"), union).otherwise(
        size_a + size_b - union
    )
    return (
        pairs.toDF("folder_a", "folder_b")
        .join(sketches.toDF("folder_a", "sketch_a"), "folder_a")
        .join(sketches.toDF("folder_b", "sketch_b"), "folder_b")
        .withColumn(
            "approx_union", F.hll_sketch_estimate(F.hll_union("sketch_a", "sketch_b"))
        )
        .select(
            "folder_a",
            "folder_b",
            union,
            F.greatest(F.lit(0), F.least(union, overlap)).alias("approx_shared"),
        )
    )
