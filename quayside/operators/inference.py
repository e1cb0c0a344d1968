"""Schema inference and type casting for raw string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from quayside.functions.column_types import infer_column_type
from quayside.functions.csv_fields import null_if_missing
from quayside.operators.rows import quote_name

_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def _columns(df: DataFrame) -> list[Column]:
    return [F.col(quote_name(name)) for name in df.columns]


def nullify_missing_values(raw_df: DataFrame) -> DataFrame:
    """Replace empty fields and missing-value markers such as ``NA`` with null in every column."""
    return raw_df.select(*map(null_if_missing, _columns(raw_df))).toDF(*raw_df.columns)


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer each column's type from all of its values, in a single pass that yields one row per column.

    Missing values are ignored, so integer columns that have them stay integers. Spark's ``inferSchema``
    would infer string for a numeric column containing ``NA``, and would parse text as dates.
    """
    cells = raw_df.select(
        F.posexplode(F.array(*_columns(raw_df))).alias("position", "value")
    )
    values = cells.withColumn("value", null_if_missing(F.col("value")))
    inferred_types = dict(
        values.groupBy("position").agg(infer_column_type(F.col("value"))).collect()
    )
    return StructType(
        [
            StructField(name, _SPARK_TYPES[inferred_types.get(i, "string")])
            for i, name in enumerate(raw_df.columns)
        ]
    )


def apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. An invalid cast fails the job."""
    pairs = zip(_columns(raw_df), schema, strict=True)
    return raw_df.select(
        *(column.cast(field.dataType).alias(field.name) for column, field in pairs)
    )
