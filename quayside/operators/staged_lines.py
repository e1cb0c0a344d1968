"""Parsing of raw lines from staged CSV files, consistent with how the people stream reads them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.csv_fields import (
    STAGED_CSV,
    normalize_header_names,
    is_blank,
    null_if_empty,
    strict_integer,
    strip_byte_order_mark,
)


def is_hidden(file_name: Column) -> Column:
    """Check whether a name marks an in-progress or auxiliary file, which Spark skips."""
    return file_name.startswith("_") | file_name.startswith(".")


def visible_files(files: DataFrame) -> DataFrame:
    return files.filter(~is_hidden(F.col("file_name")))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines."""
    return lines.filter((F.col("line_no") > 0) & ~is_blank(F.col("line_text")))


def data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines the stream reads: the data lines of the non-hidden files in ``files``."""
    return filter_data_lines(lines).join(visible_files(files), "file_id", "left_semi")


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return the normalised header ``names`` for each ``file_id`` whose first line is not blank."""
    header = F.col("line_text")
    names = normalize_header_names(STAGED_CSV.fields(strip_byte_order_mark(header)))
    return lines.filter((F.col("line_no") == 0) & ~is_blank(header)).select(
        "file_id", names.alias("names")
    )


def parse_people(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the people columns, adding diagnostics that a typed read would lose.

    ``n_fields`` is the line's field count, and ``has_age`` is whether the third field is non-empty.
    """
    fields = F.col("_fields")
    id_text, name, age_text, gender = (F.get(fields, position) for position in range(4))
    return lines.withColumn(
        "_fields", STAGED_CSV.fields_once(F.col("line_text"))
    ).select(
        *lines.columns,
        strict_integer(id_text).alias("id"),
        null_if_empty(name).alias("name"),
        strict_integer(age_text).alias("age"),
        null_if_empty(gender).alias("gender"),
        F.size(fields).alias("n_fields"),
        null_if_empty(age_text).isNotNull().alias("has_age"),
    )
