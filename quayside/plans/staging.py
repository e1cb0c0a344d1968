"""Plans for writing, reading and auditing the staging folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.jobs import staging_checks
from quayside.operators.staged_lines import data_lines, parse_people
from quayside.plans.shared_sql import (
    MARCH_SQL,
    STAGED_PEOPLE_SQL,
    curated_sql,
    integer_sql,
)
from quayside.plans.workspace import MARCH, Workspace, split_by_cutoffs
from quayside.session import run_concurrently
from quayside.sources.archive import Archive
from quayside.sources.staging import PEOPLE_COLUMNS, StagingFolder
from quayside.storage import scratch_folder

_TYPED_FORMATS = ("parquet", "json", "orc")


def _load_files_and_lines(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, folder)
    return archive.table("staged_files"), archive.spread("staged_lines")


def _round_trip_formats(df: DataFrame) -> DataFrame:
    """Stage ``df`` in each typed format, read it back and union the results with a ``file_format`` column."""
    spark = df.sparkSession
    root = scratch_folder(spark)

    def round_trip(file_format: str) -> DataFrame:
        staging = StagingFolder(spark, f"{root}/{file_format}", df.schema, file_format)
        staging.replace(df)
        return staging.read().select(F.lit(file_format).alias("file_format"), "*")

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, round_trip, _TYPED_FORMATS)
    )


def stage_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the typed feed through Parquet, JSON and ORC, all of which preserve its values."""
    return _round_trip_formats(Archive(spark, folder).spread("people_feed"))


FEED_PER_FORMAT_SQL = (
    "SELECT unnest(['parquet', 'json', 'orc']) AS file_format, * FROM people_feed"
)


def format_sinks(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the CSV staging folder to Parquet, JSON and ORC."""
    return _round_trip_formats(Workspace(spark, folder).staged_files().read())


STAGED_PER_FORMAT_SQL = f"""
WITH {STAGED_PEOPLE_SQL}
SELECT unnest(['parquet', 'json', 'orc']) AS file_format, id, name, age, gender FROM staged_people
"""


def csv_overwrite_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Stage two batches to the same CSV folder, so the second overwrites the first."""
    feed_df = Archive(spark, folder).table("people_feed")
    staging = StagingFolder(
        spark,
        f"{scratch_folder(spark)}/staging",
        feed_df.select(*PEOPLE_COLUMNS).schema,
    )
    for batch_df in split_by_cutoffs(feed_df, MARCH):
        staging.replace(batch_df.select(*PEOPLE_COLUMNS))
    return staging.read()


LAST_DELIVERY_AS_CSV_SQL = f"""
SELECT id, nullif(name, '') AS name, age, nullif(gender, '') AS gender FROM people_feed WHERE arrived_at >= {MARCH_SQL}
"""


def staging_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the staging folder with the declared schema and no filters, exactly as the stream reads it."""
    return Workspace(spark, folder).staged_files().read()


STAGED_ROWS_SQL = (
    f"WITH {STAGED_PEOPLE_SQL} SELECT id, name, age, gender FROM staged_people"
)


def staging_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each staged file's header against the declared schema."""
    archive = Archive(spark, folder)
    return staging_checks.check_headers(
        archive.table("staged_files"), archive.table("staged_lines")
    )


HEADER_STATUS_SQL = f"""
WITH {STAGED_PEOPLE_SQL},
headers AS (
    SELECT file_id, ['id', 'name', 'age', 'gender'] AS expected,
           list_transform(fields, lambda f: lower(trim(f, ' '))) AS names
    FROM split_lines WHERE line_no = 0)
SELECT file_id,
       CASE WHEN file_name[1] IN ('_', '.') THEN 'hidden' WHEN names IS NULL THEN 'empty'
            WHEN names = expected THEN 'ok' WHEN names[1:4] = expected THEN 'extra_columns'
            WHEN list_has_all(names, expected) THEN 'reordered'
            WHEN list_has_any(names, expected) THEN 'missing_columns' ELSE 'unknown' END AS status,
       (SELECT count(*) FROM split_lines l WHERE l.file_id = f.file_id AND line_no > 0) AS n_lines
FROM staged_files f LEFT JOIN headers USING (file_id)
"""


def staging_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each staged file's lines by their load outcome in the people stream."""
    return staging_checks.audit_load(*_load_files_and_lines(spark, folder))


LOAD_AUDIT_SQL = f"""
WITH {STAGED_PEOPLE_SQL}
SELECT file_id, count(fields) AS n_lines, count(fields) FILTER (coalesce(fields[3], '') = '') AS n_no_age,
       count(*) FILTER (fields[3] <> '' AND age IS NULL) AS n_bad_age, count(*) FILTER (age < 25) AS n_too_young,
       count(*) FILTER (age >= 25) AS n_loaded, count(*) FILTER (age >= 25 AND id IS NULL) AS n_loaded_no_id,
       count(*) FILTER (len(fields) <> 4) AS n_ragged
FROM visible_files LEFT JOIN staged_people USING (file_id) GROUP BY file_id
"""


def staging_producer_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per producer, how many staged rows the people stream drops for a missing or invalid age."""
    return staging_checks.producer_quality(*_load_files_and_lines(spark, folder))


PRODUCER_QUALITY_SQL = f"""
WITH {STAGED_PEOPLE_SQL},
per_file AS (
    SELECT producer, count(fields) AS n, count(fields) - count(age) AS lost
    FROM visible_files LEFT JOIN staged_people USING (file_id) GROUP BY producer, file_id)
SELECT producer, count(*) AS n_files, count(*) FILTER (n > 0 AND lost = n) AS n_wasted_files,
       CAST(sum(n) AS BIGINT) AS n_lines, CAST(sum(lost) AS BIGINT) AS n_lost, n_lost / nullif(n_lines, 0) AS lost_share
FROM per_file GROUP BY producer
"""


def staging_recover_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Recover rows dropped by the people stream using lenient, header-aware parsing."""
    return staging_checks.recover_lost_rows(*_load_files_and_lines(spark, folder))


def _field_by_name_sql(column_name: str) -> str:
    return f"nullif(fields[list_position(names, '{column_name}')], '')"


def _lenient_integer_sql(column_name: str) -> str:
    return integer_sql(
        f"regexp_replace(trim({_field_by_name_sql(column_name)}, ' '), '[.]0+$', '')"
    )


RECOVERED_ROWS_SQL = f"""
WITH {STAGED_PEOPLE_SQL},
headers AS (
    SELECT file_id, list_transform(fields, lambda f: lower(trim(f, ' '))) AS own_names
    FROM split_lines WHERE line_no = 0 AND list_contains(own_names, 'age')),
reread AS (
    SELECT file_id, line_no, coalesce(own_names, ['id', 'name', 'age', 'gender']) AS names,
           {_lenient_integer_sql("id")} AS id, {_field_by_name_sql("name")} AS name,
           {_lenient_integer_sql("age")} AS age, {_field_by_name_sql("gender")} AS gender
    FROM staged_people p LEFT JOIN headers USING (file_id) WHERE p.age IS NULL)
SELECT file_id, line_no, id, name, age, gender FROM ({curated_sql("reread", ", file_id, line_no")})
"""


def staging_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate files that were restaged under a new name."""
    return staging_checks.find_duplicate_files(*_load_files_and_lines(spark, folder))


DUPLICATE_FILES_SQL = f"""
WITH {STAGED_PEOPLE_SQL},
contents AS (SELECT file_id, arrived_at, list(line_text ORDER BY line_text) AS content FROM staged_people GROUP BY ALL)
SELECT file_id, first(file_id) OVER (PARTITION BY content ORDER BY arrived_at, file_id) AS original_id,
       len(content) AS n_lines
FROM contents QUALIFY file_id <> original_id
"""


def staging_feed_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the CSV staging folder with the typed feed and return the mismatches by person ID."""
    staged_df = parse_people(data_lines(*_load_files_and_lines(spark, folder)))
    return staging_checks.reconcile_people(
        staged_df, Archive(spark, folder).table("people_feed")
    )


RECONCILIATION_SQL = f"""
WITH {STAGED_PEOPLE_SQL},
s AS (SELECT id, count(*) AS n, list(nullif(lower(trim(name, ' ')), '')) AS names FROM staged_people GROUP BY id),
f AS (SELECT id, count(*) AS n, list(nullif(lower(trim(name, ' ')), '')) AS names FROM people_feed GROUP BY id)
SELECT CAST(id AS BIGINT) AS id,
       CASE WHEN f.n IS NULL THEN 'staging_only' WHEN s.n IS NULL THEN 'feed_only' ELSE 'name_mismatch' END AS finding,
       coalesce(s.n, 0) AS n_staged, coalesce(f.n, 0) AS n_feed
FROM s FULL JOIN f USING (id) WHERE id IS NOT NULL AND NOT coalesce(list_has_any(s.names, f.names), false)
"""
