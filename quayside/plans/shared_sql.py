"""SQL fragments shared by the plans' DuckDB queries."""

from quayside.functions.csv_fields import MISSING_MARKERS

FEBRUARY_SQL = "TIMESTAMPTZ '2025-02-01 00:00:00+00'"
MARCH_SQL = "TIMESTAMPTZ '2025-03-01 00:00:00+00'"
END_SQL = "TIMESTAMPTZ 'infinity'"

BAND_SQL = """
CASE WHEN age < 25 THEN 'under-25' WHEN age < 35 THEN 'young'
     WHEN age < 50 THEN 'middle-aged' WHEN age >= 50 THEN 'senior' END
"""
MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def integer_sql(expr: str, integer_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {integer_type}) END"


def utc_day_sql(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


def curated_sql(source_table: str, extra_columns: str = "") -> str:
    columns = f"id, name, {BAND_SQL} AS age, lower(gender) AS gender {extra_columns}"
    return f"SELECT {columns} FROM {source_table} p WHERE p.age >= 25"


OBJECT_CELLS_SQL = f"""
split_records AS (
    SELECT object_id, record_no, record_text,
           list_transform(
               regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM csv_records JOIN csv_objects USING (object_id)),
headers AS (SELECT object_id, fields AS names FROM split_records WHERE record_no = 0),
data_records AS (SELECT * FROM split_records WHERE record_no > 0 AND trim(record_text, ' ') <> ''),
header_columns AS (
    SELECT object_id, CAST(generate_subscripts(names, 1) AS INT) AS column_no, unnest(names) AS column_name
    FROM headers),
cells AS (
    SELECT object_id, record_no, column_no, column_name, coalesce(fields[column_no], '') AS field,
           CASE WHEN field NOT IN ('', {MARKERS_SQL}) THEN field END AS value
    FROM header_columns LEFT JOIN data_records USING (object_id)),
column_types AS (
    SELECT object_id, column_no, column_name,
           CASE WHEN count(value) = 0 THEN 'string'
                WHEN count({integer_sql("value", "BIGINT")}) = count(value) THEN 'bigint'
                WHEN bool_and(regexp_full_match(value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
                    THEN 'double'
                WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS column_type
    FROM cells GROUP BY ALL),
typed_cells AS (
    SELECT *, CASE column_type WHEN 'bigint' THEN CAST(TRY_CAST(value AS BIGINT) AS VARCHAR)
                               WHEN 'double' THEN CAST(TRY_CAST(value AS DOUBLE) AS VARCHAR)
                               WHEN 'boolean' THEN lower(value) ELSE value END AS staged
    FROM cells JOIN column_types USING (object_id, column_no, column_name)),
object_rows AS (
    SELECT object_id, record_no, bucket_name, object_key,
           list(value ORDER BY column_no) AS raw, list(staged ORDER BY column_no) AS staged
    FROM typed_cells JOIN csv_objects USING (object_id) WHERE record_no IS NOT NULL GROUP BY ALL),
object_people AS (
    SELECT *, {integer_sql("staged[1]")} AS id, staged[2] AS name, {integer_sql("staged[3]")} AS age,
           staged[4] AS gender
    FROM object_rows),
default_people AS (SELECT * FROM object_people WHERE bucket_name = 'mybucket' AND object_key = 'people.csv')
"""

STAGED_PEOPLE_SQL = rf"""
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || regexp_replace(line_text, if(line_no = 0, '^\x{{FEFF}}', '^'), ''),
                           ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g') ELSE f END) AS fields
    FROM staged_lines WHERE trim(line_text, ' ') <> ''),
visible_files AS (SELECT * FROM staged_files WHERE file_name[1] NOT IN ('_', '.')),
staged_people AS (
    SELECT file_id, line_no, arrived_at, line_text, fields, {integer_sql("fields[1]")} AS id,
           nullif(fields[2], '') AS name, {integer_sql("fields[3]")} AS age, nullif(fields[4], '') AS gender
    FROM split_lines JOIN visible_files USING (file_id) WHERE line_no > 0)
"""

LATEST_RECORDS_SQL = f"""
latest AS (
    SELECT * FROM people_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1),
latest_before_march AS (
    SELECT * FROM people_feed WHERE id IS NOT NULL AND arrived_at < {MARCH_SQL}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, row_id DESC) = 1)
"""

WORDS_SQL = r"""
words AS (
    SELECT text_id, line_no, CAST(generate_subscripts(items, 1) AS INT) AS word_no, unnest(items) AS word
    FROM (SELECT *, regexp_extract_all(line_text, '[^ \t\n\r\f]+') AS items FROM text_lines))
"""

TALLIES_SQL = r"""
tallies AS (
    SELECT run_id, split_part(line_text, chr(9), 1) AS word,
           TRY_CAST(split_part(line_text, chr(9), 2) AS BIGINT) AS "count"
    FROM tally_lines WHERE regexp_full_match(line_text, '[^\t]+\t[0-9]{1,15}'))
"""
