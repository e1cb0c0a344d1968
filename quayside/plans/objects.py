"""Plans for staging CSV objects and for profiling and validating them before staging."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import UnreadableObjectError
from quayside.jobs import object_checks
from quayside.jobs.stage import (
    compute_control_totals,
    read_with_inferred_schema,
    stage_object,
    stage_objects,
)
from quayside.operators.inference import nullify_missing_values
from quayside.operators.rows import empty_dataframe
from quayside.plans.shared_sql import OBJECT_CELLS_SQL, curated_sql, integer_sql
from quayside.plans.workspace import Workspace, is_object
from quayside.session import run_concurrently
from quayside.sources.archive import Archive
from quayside.sources.objects import DEFAULT_BUCKET, DEFAULT_KEY, read_object
from quayside.sources.staging import PEOPLE_SCHEMA, StagingFolder
from quayside.streaming.people import start_people_etl
from quayside.streaming.run import await_termination

_PEOPLE_STRING_SCHEMA = "id string, name string, age string, gender string"
_CONTROL_TOTALS_SCHEMA = "object_id bigint, column_no int, column_type string, n_rows bigint, n_null bigint, control_total double"
_PREVIOUS_BUCKET = "archive"


def _load_objects_and_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, folder)
    return archive.table("csv_objects"), archive.spread("csv_records")


def stage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the default object and read it back as strings. Return no rows if the object is missing."""
    workspace = Workspace(spark, folder)
    if not workspace.restore_objects(is_object()):
        return empty_dataframe(spark, _PEOPLE_STRING_SCHEMA)
    staging = stage_object(
        workspace.store, StagingFolder(spark, workspace.path("staging"))
    )
    return replace(staging, schema=_PEOPLE_STRING_SCHEMA).read()


STAGED_TEXT_SQL = f"""
WITH {OBJECT_CELLS_SQL}
SELECT staged[1] AS id, staged[2] AS name, staged[3] AS age, staged[4] AS gender FROM default_people
"""


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the default object and read it back with the people stream's declared schema."""
    workspace = Workspace(spark, folder)
    if not workspace.restore_objects(is_object()):
        return empty_dataframe(spark, PEOPLE_SCHEMA)
    staging = StagingFolder(spark, workspace.path("staging"))
    stage_object(workspace.store, staging)
    return staging.read()


STAGED_OBJECT_ROWS_SQL = (
    f"WITH {OBJECT_CELLS_SQL} SELECT id, name, age, gender FROM default_people"
)


def people_object_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Run both jobs end to end: stage the default object, then stream it into the people table."""
    workspace = Workspace(spark, folder)
    staging = StagingFolder(spark, workspace.path("staging"))
    sink = workspace.warehouse.table(workspace.name("people"))
    if workspace.restore_objects(is_object()):
        stage_object(workspace.store, staging)
    await_termination(start_people_etl(staging, sink, workspace.run))
    return sink.read()


OBJECT_PEOPLE_SQL = f"WITH {OBJECT_CELLS_SQL} {curated_sql('default_people')}"


def people_restage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage a bucket's objects to the same folder in upload order, then restage the default object.

    The same stream ingests each set of staged files before the next overwrites it. Every write
    generates new file names, so an object that is staged twice is ingested twice.
    """
    workspace = Workspace(spark, folder)
    staging = StagingFolder(spark, workspace.path("staging"))
    sink = workspace.warehouse.table(workspace.name("people"))
    keys = [
        entry.object_key
        for entry in workspace.restore_objects(F.col("bucket_name") == DEFAULT_BUCKET)
    ]
    for key in [*keys, DEFAULT_KEY]:
        with suppress(UnreadableObjectError):
            stage_object(workspace.store, staging, DEFAULT_BUCKET, key)
        await_termination(start_people_etl(staging, sink, workspace.run))
    return sink.read()


RESTAGED_PEOPLE_SQL = f"""
WITH {OBJECT_CELLS_SQL},
restaged AS (SELECT * FROM object_people WHERE bucket_name = 'mybucket' UNION ALL SELECT * FROM default_people)
{curated_sql("restaged")}
"""


def stage_all_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each object to its own folder and compute control totals from the staged files."""
    workspace = Workspace(spark, folder)
    objects = workspace.restore_objects(F.lit(True))
    locations = [(entry.bucket_name, entry.object_key) for entry in objects]
    folders = stage_objects(
        workspace.store, StagingFolder(spark, workspace.path("staging")), locations
    )
    totals_folder = StagingFolder(
        spark, workspace.path("totals"), _CONTROL_TOTALS_SCHEMA, "parquet"
    )
    totals_folder.append(empty_dataframe(spark, _CONTROL_TOTALS_SCHEMA))

    def write_control_totals(i: int) -> None:
        df = compute_control_totals(folders[i].read()).withColumn(
            "object_id", F.lit(objects[i].object_id).cast("bigint")
        )
        df.write.parquet(f"{totals_folder.path}/{i}")

    run_concurrently(spark, write_control_totals, range(len(objects)))
    return totals_folder.read()


CONTROL_TOTALS_SQL = f"""
WITH {OBJECT_CELLS_SQL}
SELECT object_id, column_no, column_type, count(record_no) AS n_rows, count(record_no) - count(value) AS n_null,
       coalesce(sum(CASE column_type WHEN 'string' THEN length(value) WHEN 'boolean' THEN CAST(staged = 'true' AS INT)
                    ELSE abs(TRY_CAST(value AS DOUBLE)) END), 0) AS control_total
FROM typed_cells GROUP BY ALL
"""


def csv_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Read the default object as strings, converting empty fields and missing-value markers to null."""
    workspace = Workspace(spark, folder)
    if not workspace.restore_objects(is_object()):
        return empty_dataframe(spark, _PEOPLE_STRING_SCHEMA)
    return nullify_missing_values(
        read_object(spark, workspace.store.locate(DEFAULT_BUCKET, DEFAULT_KEY))
    )


NULL_NORMALIZED_TEXT_SQL = f"""
WITH {OBJECT_CELLS_SQL} SELECT raw[1] AS id, raw[2] AS name, raw[3] AS age, raw[4] AS gender FROM default_people
"""


def apply_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Read the default object with its inferred schema."""
    workspace = Workspace(spark, folder)
    if not workspace.restore_objects(is_object()):
        return empty_dataframe(spark, _PEOPLE_STRING_SCHEMA)
    return read_with_inferred_schema(
        spark, workspace.store.locate(DEFAULT_BUCKET, DEFAULT_KEY)
    )


TYPED_OBJECT_SQL = f"""
WITH {OBJECT_CELLS_SQL}
SELECT CAST(raw[1] AS BIGINT) AS id, raw[2] AS name, CAST(raw[3] AS BIGINT) AS age, raw[4] AS gender
FROM default_people
"""


def csv_object_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the records of all objects into a single DataFrame."""
    return object_checks.parse_records(*_load_objects_and_records(spark, folder))


SPLIT_RECORDS_SQL = f"""
WITH {OBJECT_CELLS_SQL}
SELECT object_id, record_no, fields, len(fields) <> len(names) AS ragged
FROM data_records LEFT JOIN headers USING (object_id)
"""


def csv_infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of every object."""
    return object_checks.infer_schemas(*_load_objects_and_records(spark, folder))


COLUMN_TYPES_SQL = f"WITH {OBJECT_CELLS_SQL} SELECT * FROM column_types"


def csv_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every object."""
    return object_checks.profile_columns(*_load_objects_and_records(spark, folder))


COLUMN_PROFILES_SQL = f"""
WITH {OBJECT_CELLS_SQL},
counted AS (SELECT *, count(value) OVER (PARTITION BY object_id, column_no, value) AS times FROM cells)
SELECT object_id, column_no, count(record_no) FILTER (field = '') AS n_empty,
       count(*) FILTER (field <> '' AND value IS NULL) AS n_marker, count(value) AS n_values,
       count(DISTINCT value) AS n_distinct, CAST(max(length(value)) AS INT) AS max_length,
       first(value ORDER BY times DESC, value) AS top_value
FROM counted GROUP BY ALL
"""


def csv_schema_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each object against the people stream's schema and count values that would fail to parse."""
    return object_checks.validate_people_objects(
        *_load_objects_and_records(spark, folder)
    )


SCHEMA_VALIDATION_SQL = f"""
WITH {OBJECT_CELLS_SQL},
losses AS (
    SELECT object_id, count(record_no) AS n_records,
           list_transform(names[1:4], lambda n: lower(trim(n, ' '))) = ['id', 'name', 'age', 'gender'] AS names_match,
           count(raw[1]) - count(id) AS lost_ids, count(raw[3]) - count(age) AS lost_ages
    FROM headers LEFT JOIN object_people USING (object_id) GROUP BY object_id, names)
SELECT *, names_match AND lost_ids = 0 AND lost_ages = 0 AS accepted FROM losses
"""


def csv_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Union the people exports by column name and write them to a single table."""
    workspace = Workspace(spark, folder)
    exports_table = workspace.warehouse.table(workspace.name("people_exports"))
    exports_table.append(
        object_checks.union_people_by_name(*_load_objects_and_records(spark, folder))
    )
    return exports_table.read()


PEOPLE_BY_NAME_SQL = f"""
WITH {OBJECT_CELLS_SQL},
named AS (
    SELECT *, lower(trim(column_name, ' ')) AS role, regexp_replace(trim(value, ' '), '[.]0+$', '') AS digits
    FROM cells WHERE record_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, record_no, role ORDER BY column_no) = 1)
SELECT object_id, record_no, max({integer_sql("digits", "BIGINT")}) FILTER (role = 'id') AS id,
       max(value) FILTER (role = 'name') AS name, max({integer_sql("digits")}) FILTER (role = 'age') AS age,
       max(value) FILTER (role = 'gender') AS gender
FROM named GROUP BY ALL HAVING count(*) FILTER (role IN ('id', 'name', 'age')) = 3
"""


def csv_export_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the archived people export against the current one."""
    objects_df, records_df = _load_objects_and_records(spark, folder)
    exports_df = objects_df.filter(
        is_object(_PREVIOUS_BUCKET) | is_object(DEFAULT_BUCKET)
    )
    ids = dict(exports_df.select("bucket_name", "object_id").collect())
    return object_checks.diff_exports(
        objects_df, records_df, ids.get(_PREVIOUS_BUCKET), ids.get(DEFAULT_BUCKET)
    )


EXPORT_DIFF_SQL = f"""
WITH {OBJECT_CELLS_SQL},
sides AS (
    SELECT bucket_name, raw[1] AS id, count(*) AS n, list_sort(list(DISTINCT [raw[2], raw[3], raw[4]])) AS content
    FROM object_rows WHERE object_key = 'people.csv' AND raw[1] IS NOT NULL GROUP BY ALL)
SELECT id, CASE WHEN o.n IS NULL THEN 'added' WHEN c.n IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       coalesce(o.n, 0) AS n_old, coalesce(c.n, 0) AS n_new
FROM (FROM sides WHERE bucket_name = 'archive') o FULL JOIN (FROM sides WHERE bucket_name = 'mybucket') c USING (id)
WHERE o.content IS DISTINCT FROM c.content
"""
