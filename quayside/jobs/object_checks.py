"""Batch profiling and validation of CSV objects before staging.

``objects`` lists the objects by ``object_id``. ``records`` holds their raw records as ``object_id``,
``record_no`` and ``record_text``, where record 0 is the header. Records are aggregated map-side,
so one very large object costs no more than many small ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.column_types import infer_column_type
from quayside.functions.csv_fields import (
    OBJECT_CSV,
    normalize_header_names,
    is_missing_marker,
    parse_lenient_integer,
    null_if_missing,
    header_index,
    strict_integer,
)
from quayside.operators.skew import broadcast_if_small
from quayside.sources.objects import filter_data_records
from quayside.sources.staging import PEOPLE_COLUMNS

_COLUMN_KEYS = ["object_id", "column_no"]


def parse_records(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Parse each data record into ``fields``, flagging it ``ragged`` if its field count differs from the header's."""
    return (
        _with_header_width(objects, records)
        .withColumn("fields", OBJECT_CSV.fields(F.col("record_text")))
        .select(
            "object_id",
            "record_no",
            "fields",
            (F.size("fields") != F.col("width")).alias("ragged"),
        )
    )


def infer_schemas(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Return each column's name and the type that staging would infer from all records."""
    values = _explode_fields(records).withColumn(
        "value", null_if_missing(F.col("value"))
    )
    types = values.groupBy(*_COLUMN_KEYS).agg(
        infer_column_type(F.col("value")).alias("column_type")
    )
    return (
        _header_columns(objects, records)
        .join(types, _COLUMN_KEYS, "left")
        .fillna({"column_type": "string"})
    )


def profile_columns(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Profile each column: empty, missing-marker, value and distinct counts, maximum length and mode."""
    value, count = F.col("value"), F.col("count")
    has_value = null_if_missing(value).isNotNull()
    profiles = (
        _explode_fields(records)
        .groupBy(*_COLUMN_KEYS, "value")
        .count()
        .groupBy(*_COLUMN_KEYS)
        .agg(
            F.sum(count).alias("n_cells"),
            F.sum(F.when(is_missing_marker(value), count)).alias("n_marker"),
            F.sum(F.when(has_value, count)).alias("n_values"),
            F.count_if(has_value).alias("n_distinct"),
            F.max(F.when(has_value, F.length(value))).alias("max_length"),
            F.min(F.when(has_value, F.struct(-count, value))).value.alias("top_value"),
        )
    )
    # Every record has at least one field, so an object's maximum cell count equals its record count.
    n_records = F.max("n_cells").over(Window.partitionBy("object_id"))
    return (
        _header_columns(objects, records)
        .join(profiles, _COLUMN_KEYS, "left")
        .fillna(0, ["n_cells", "n_marker", "n_values", "n_distinct"])
        .withColumn("n_empty", n_records - F.col("n_marker") - F.col("n_values"))
        .select(
            *_COLUMN_KEYS,
            "n_empty",
            "n_marker",
            "n_values",
            "n_distinct",
            "max_length",
            "top_value"
        )
    )


def validate_people_objects(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Validate each object against the people stream's schema, counting ids and ages that would parse as null."""

    def count_unparseable(name: str) -> Column:
        value = F.col(name)
        # Staging writes every value of a double column with a decimal point, so none parses as an integer.
        n_parseable = F.when(infer_column_type(value) == "double", 0).otherwise(
            F.count(strict_integer(value))
        )
        return F.count(value) - n_parseable

    parse_stats = (
        _map_fields_by_position(objects, records)
        .groupBy("object_id")
        .agg(
            F.count("*").alias("n_records"),
            count_unparseable("id").alias("lost_ids"),
            count_unparseable("age").alias("lost_ages"),
        )
    )
    names_match = F.slice(
        normalize_header_names(F.col("names")), 1, len(PEOPLE_COLUMNS)
    ) == F.lit(list(PEOPLE_COLUMNS))
    return (
        _parse_headers(objects, records)
        .join(parse_stats, "object_id", "left")
        .select(
            "object_id",
            "n_records",
            names_match.alias("names_match"),
            "lost_ids",
            "lost_ages",
        )
        .fillna(0)
        .withColumn(
            "accepted",
            F.col("names_match") & (F.col("lost_ids") + F.col("lost_ages") == 0),
        )
    )


def union_people_by_name(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Union typed people rows from every object with id, name and age columns, in any column order."""
    names = normalize_header_names(F.col("names"))
    index_cols = [header_index(names, name).alias(name) for name in PEOPLE_COLUMNS]
    layouts = (
        _parse_headers(objects, records)
        .select("object_id", *index_cols)
        .dropna(subset=["id", "name", "age"])
    )

    def extract_field(name: str) -> Column:
        return null_if_missing(
            OBJECT_CSV.field(F.col("raw_fields"), F.col(name))
        ).alias(name)

    return (
        filter_data_records(records)
        .join(broadcast_if_small(layouts, bounded_by=objects), "object_id")
        .withColumn("raw_fields", OBJECT_CSV.raw_fields(F.col("record_text")))
        .select("object_id", "record_no", *map(extract_field, PEOPLE_COLUMNS))
        .withColumns(
            {
                "id": parse_lenient_integer(F.col("id"), "bigint"),
                "age": parse_lenient_integer(F.col("age")),
            }
        )
    )


def diff_exports(
    objects: DataFrame, records: DataFrame, old_id: int | None, new_id: int | None
) -> DataFrame:
    """Return the ids that were added, removed or changed between two people exports.

    Exports are identified by ``object_id``; None means an empty export.
    Uses two aggregations instead of a join to avoid row explosion on ids with many records.
    """
    is_old = F.col("object_id") == F.lit(old_id)
    is_new = F.col("object_id") == F.lit(new_id)
    export_rows = _map_fields_by_position(
        objects.filter(is_old | is_new), records.filter(is_old | is_new)
    )
    n_old, n_new = F.col("n_old"), F.col("n_new")
    is_unmatched = (n_old == 0) | (n_new == 0)
    change_type = (
        F.when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("changed")
    )
    return (
        export_rows.dropna(subset=["id"])
        .groupBy(*PEOPLE_COLUMNS)
        .agg(F.count_if(is_old).alias("n_old"), F.count_if(is_new).alias("n_new"))
        .groupBy("id")
        .agg(
            F.sum(n_old).alias("n_old"),
            F.sum(n_new).alias("n_new"),
            F.bool_or(is_unmatched).alias("differs"),
        )
        .filter("differs")
        .select("id", change_type.alias("change_type"), "n_old", "n_new")
    )


def _parse_headers(
    objects: DataFrame, records: DataFrame, how: str = "inner"
) -> DataFrame:
    headers = objects.join(records.filter(F.col("record_no") == 0), "object_id", how)
    return headers.select(
        "object_id", OBJECT_CSV.fields(F.col("record_text")).alias("names")
    )


def _header_columns(objects: DataFrame, records: DataFrame) -> DataFrame:
    columns = _parse_headers(objects, records).select(
        "object_id", F.posexplode("names").alias("column_no", "column_name")
    )
    return columns.withColumn("column_no", F.col("column_no") + 1)


def _explode_fields(records: DataFrame) -> DataFrame:
    raw = filter_data_records(records).select(
        "object_id", F.posexplode(OBJECT_CSV.raw_fields(F.col("record_text")))
    )
    return raw.select(
        "object_id", F.col("pos") + 1, OBJECT_CSV.unquote(F.col("col"))
    ).toDF(*_COLUMN_KEYS, "value")


def _with_header_width(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Return the listed objects' data records with the header's field count as ``width`` (null if no header)."""
    widths = _parse_headers(objects, records, "left").select(
        "object_id", F.array_size("names").alias("width")
    )
    return filter_data_records(records).join(
        broadcast_if_small(widths, bounded_by=objects), "object_id"
    )


def _map_fields_by_position(objects: DataFrame, records: DataFrame) -> DataFrame:
    """Map each data record's first four fields to the people columns; fields beyond the header width are null."""
    values = [
        null_if_missing(OBJECT_CSV.field(F.col("raw_fields"), position)).alias(name)
        for position, name in enumerate(PEOPLE_COLUMNS)
    ]
    return (
        _with_header_width(objects, records)
        .withColumn("raw_fields", OBJECT_CSV.raw_fields_once(F.col("record_text")))
        .withColumn("raw_fields", F.slice("raw_fields", 1, F.col("width")))
        .select("object_id", *values)
    )
