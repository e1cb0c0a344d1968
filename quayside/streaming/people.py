"""Streaming jobs that read people records from the staging folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules
from quayside.operators.rows import curate_people_with_band, curate_people
from quayside.operators.staged_lines import parse_people
from quayside.sources.staging import PEOPLE_COLUMNS, StagingFolder
from quayside.streaming.run import StreamRun
from quayside.warehouse import Table, UpsertTable, VersionedTable

# Default target table for the stream.
PEOPLE_TABLE = "people_db.people"


def start_people_etl(
    staging: StagingFolder,
    table: Table | VersionedTable,
    run: StreamRun,
    rules: AgeRules = DEFAULT_AGE_RULES,
    keep_years: bool = False,
) -> StreamingQuery:
    """Append staged people who meet the minimum age to ``table``, lowercasing gender and replacing age with its band.

    No deduplication or shuffle is performed. With ``keep_years``, the numeric age is also stored
    in ``age_years``; the column is added to an existing table without rewriting its data.
    """
    people = staging.stream().select(*PEOPLE_COLUMNS)
    if keep_years:
        if not table.exists() or "age_years" not in table.read().columns:
            table.create(curate_people(people, rules).schema)
            table.add_column("age_years", people.schema["age"].dataType.simpleString())
        people = people.withColumn("age_years", F.col("age"))
    return run.append(curate_people(people, rules), table)


def rebuild_people_table(
    staging: StagingFolder,
    table: Table | VersionedTable,
    run: StreamRun,
    rules: AgeRules = DEFAULT_AGE_RULES,
) -> StreamingQuery:
    """Drop the table, regardless of its layout, and reload it from all staged data."""
    table.drop()
    return start_people_etl(staging, table, run, rules)


def start_with_quarantine(
    lines: DataFrame,
    people_table: VersionedTable,
    quarantine_table: VersionedTable,
    run: StreamRun,
    rules: AgeRules = DEFAULT_AGE_RULES,
) -> StreamingQuery:
    """Load valid lines from a ``line_text`` stream and route invalid lines to a quarantine table.

    Quarantined lines keep their source columns, and ``reason`` records the first failed validation check.
    """
    reason = (
        F.when(F.col("n_fields") != len(PEOPLE_COLUMNS), "field_count")
        .when(~F.col("has_age"), "missing_age")
        .when(F.col("age").isNull(), "bad_age")
        .when(F.col("id").isNull(), "bad_id")
    )
    is_invalid = F.col("reason").isNotNull()
    # Each batch is cached for both writes. Neither needs the raw text or source of valid lines, so null them out.
    raw_if_invalid = (
        F.when(is_invalid, F.col(name)).alias(name) for name in lines.columns
    )
    validated_df = (
        parse_people(lines)
        .withColumn("reason", reason)
        .select(*raw_if_invalid, *PEOPLE_COLUMNS, "reason")
    )

    def curate_valid_rows(df: DataFrame) -> DataFrame:
        return curate_people(df.filter(~is_invalid).select(*PEOPLE_COLUMNS), rules)

    def select_invalid_rows(df: DataFrame) -> DataFrame:
        return df.filter(is_invalid).select(*lines.columns, "reason")

    people_table.create(curate_valid_rows(validated_df).schema)
    quarantine_table.create(select_invalid_rows(validated_df).schema)
    return run.commit_batches(
        validated_df,
        {
            people_table: lambda df, metadata: people_table.append(
                curate_valid_rows(df), metadata
            ),
            quarantine_table: lambda df, metadata: quarantine_table.append(
                select_invalid_rows(df), metadata
            ),
        },
    )


def start_band_counts(
    staging: StagingFolder,
    counts_table: UpsertTable,
    run: StreamRun,
    rules: AgeRules = DEFAULT_AGE_RULES,
) -> StreamingQuery:
    """Maintain the row count and mean age per age band and gender, upserting the results after every batch."""
    totals = (
        curate_people_with_band(staging.stream(), rules)
        .groupBy("band", "gender")
        .agg(F.count("*").alias("n_rows"), F.avg("age").alias("mean_age"))
    )
    counts_table.create(totals.schema, keys=["band", "gender"])
    return run.commit_batches(totals, {counts_table: counts_table.upsert}, "update")
