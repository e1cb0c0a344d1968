"""Data quality checks for silent data loss, swapped columns and duplicate loads in the people stream.

``files`` lists the staging folder by ``file_id``, ``file_name`` and ``arrived_at``. ``lines`` holds
its raw lines as ``file_id``, ``line_no`` and ``line_text``. Lines are aggregated per file before
being joined to the listing, so a large file does not become a hot key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_fields import (
    STAGED_CSV,
    parse_lenient_integer,
    null_if_empty,
    header_index,
)
from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules
from quayside.operators.rows import curate_people
from quayside.operators.skew import with_key_totals
from quayside.operators.staged_lines import (
    filter_data_lines,
    parse_headers,
    is_hidden,
    parse_people,
    visible_files,
)
from quayside.sources.staging import PEOPLE_COLUMNS
from quayside.storage import materialize


def check_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Check each file's header against the people columns, returning its status and data line count."""
    names = F.col("names")
    expected = F.lit(list(PEOPLE_COLUMNS))
    status = (
        F.when(is_hidden(F.col("file_name")), "hidden")
        .when(names.isNull(), "empty")
        .when(names == expected, "ok")
        .when(F.slice(names, 1, len(PEOPLE_COLUMNS)) == expected, "extra_columns")
        .when(F.size(F.array_except(expected, names)) == 0, "reordered")
        .when(F.arrays_overlap(expected, names), "missing_columns")
        .otherwise("unknown")
    )
    return (
        files.join(parse_headers(lines), "file_id", "left")
        .join(filter_data_lines(lines).groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            status.alias("status"),
            F.coalesce("count", F.lit(0)).alias("n_lines"),
        )
    )


def audit_load(
    files: DataFrame, lines: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES
) -> DataFrame:
    """Count each visible file's data lines by outcome: loaded, underage, missing age or unparseable age."""
    age, has_age = F.col("age"), F.col("has_age")
    outcome_counts = (
        parse_people(filter_data_lines(lines))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~has_age).alias("n_no_age"),
            F.count_if(has_age & age.isNull()).alias("n_bad_age"),
            F.count_if(~rules.admits(age)).alias("n_too_young"),
            F.count_if(rules.admits(age)).alias("n_loaded"),
            F.count_if(rules.admits(age) & F.col("id").isNull()).alias(
                "n_loaded_no_id"
            ),
            F.count_if(F.col("n_fields") != len(PEOPLE_COLUMNS)).alias("n_ragged"),
        )
    )
    return (
        visible_files(files)
        .select("file_id")
        .join(outcome_counts, "file_id", "left")
        .fillna(0)
    )


def producer_quality(
    files: DataFrame, lines: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES
) -> DataFrame:
    """Aggregate the load audit by the listing's ``producer`` to identify sources of bad data.

    A line counts as lost if its age is missing or unparseable, and a file as wasted if all its lines are lost.
    """
    n_lines = F.col("n_lines")
    n_lost = F.col("n_no_age") + F.col("n_bad_age")
    return (
        audit_load(files, lines, rules)
        .join(files.select("file_id", "producer"), "file_id")
        .groupBy("producer")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if((n_lines > 0) & (n_lost == n_lines)).alias("n_wasted_files"),
            F.sum(n_lines).alias("n_lines"),
            F.sum(n_lost).alias("n_lost"),
            F.try_divide(F.sum(n_lost), F.sum(n_lines)).alias("lost_share"),
        )
    )


def recover_lost_rows(
    files: DataFrame, lines: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES
) -> DataFrame:
    """Recover rows that the stream dropped for a null age even though the raw line contains an age.

    These lines are reparsed by column name if the header has an age column, accepting values such as
    30.0. The stream's curation rules apply, and appending the result does not duplicate loaded rows.
    """
    names = F.when(F.array_contains("names", "age"), F.col("names")).otherwise(
        F.lit(list(PEOPLE_COLUMNS))
    )
    index_cols = [header_index(names, name).alias(name) for name in PEOPLE_COLUMNS]
    layouts = (
        visible_files(files)
        .join(parse_headers(lines), "file_id", "left")
        .select("file_id", *index_cols)
    )
    values = [
        null_if_empty(STAGED_CSV.field(F.col("raw_fields"), F.col(name))).alias(name)
        for name in PEOPLE_COLUMNS
    ]
    dropped_lines = (
        parse_people(filter_data_lines(lines))
        .filter(F.col("age").isNull())
        .select(*lines.columns)
    )
    # Materialize the layouts so Spark knows their size: it broadcasts them if small, or else splits skewed partitions.
    reparsed = (
        dropped_lines.join(materialize(layouts), "file_id")
        .withColumn("raw_fields", STAGED_CSV.raw_fields_once(F.col("line_text")))
        .select("file_id", "line_no", *values)
        .withColumns(
            {name: parse_lenient_integer(F.col(name)) for name in ("id", "age")}
        )
    )
    return curate_people(reparsed, rules)


def find_duplicate_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find visible files with the same data lines as an earlier file, ignoring line order.

    A file's fingerprint is the sum of its lines' SHA-256 digests, each reduced to three 64-bit hashes.
    Summing is order-independent, accounts for duplicate lines and supports partial aggregation.
    """
    hashes = {
        f"sum_{i}": F.xxhash64(F.substring("digest", 21 * i + 1, 21)).cast(
            "decimal(20)"
        )
        for i in range(3)
    }
    fingerprints = (
        filter_data_lines(lines)
        .withColumn("digest", F.sha2("line_text", 256))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.sum(hash_col).alias(name) for name, hash_col in hashes.items()),
        )
        .join(visible_files(files).select("file_id", "arrived_at"), "file_id")
    )
    earliest_file_id = F.min_by("file_id", F.struct("arrived_at", "file_id"))
    return (
        with_key_totals(
            materialize(fingerprints),
            ["n_lines", *hashes],
            original_id=earliest_file_id,
        )
        .filter(F.col("file_id") != F.col("original_id"))
        .select("file_id", "original_id", "n_lines")
    )


def reconcile_people(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ids that appear only in staging, only in the feed, or in both with no matching name."""

    def normalize_and_tag(people: DataFrame, in_feed: bool) -> DataFrame:
        name = null_if_empty(F.lower(F.trim("name")))
        return people.select(
            F.col("id").cast("bigint"),
            name.alias("name"),
            F.lit(in_feed).alias("in_feed"),
        )

    n_staged = F.col("n_staged")
    n_feed = F.col("n_feed")
    name_matches = F.col("name").isNotNull() & (n_staged > 0) & (n_feed > 0)
    finding = (
        F.when(n_feed == 0, "staging_only")
        .when(n_staged == 0, "feed_only")
        .otherwise("name_mismatch")
    )
    return (
        normalize_and_tag(staged, in_feed=False)
        .unionByName(normalize_and_tag(feed, in_feed=True))
        .dropna(subset=["id"])
        .groupBy("id", "name")
        .agg(
            F.count_if(~F.col("in_feed")).alias("n_staged"),
            F.count_if("in_feed").alias("n_feed"),
        )
        .groupBy("id")
        .agg(
            F.sum(n_staged).alias("n_staged"),
            F.sum(n_feed).alias("n_feed"),
            F.bool_or(name_matches).alias("agree"),
        )
        .filter(~F.col("agree"))
        .select("id", finding.alias("finding"), "n_staged", "n_feed")
    )
