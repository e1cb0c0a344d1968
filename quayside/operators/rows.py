"""Row filters and column transformations. None needs a shuffle, so they work in both batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules


def quote_name(name: str) -> str:
    """Quote a column name as an identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_schema(schema)
    ]
    return spark.range(0).select(*null_columns).filter(F.lit(False))


def filter_min(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """Keep rows where ``column`` is at least ``minimum``. Nulls are dropped."""
    return df.filter(F.col(column) >= minimum)


def replace_columns(df: DataFrame, replacements: Mapping[str, Column]) -> DataFrame:
    """Replace existing columns, preserving their names and positions. Types may change."""
    missing_columns = sorted(set(replacements) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"cannot replace {missing_columns}: the columns are {df.columns}"
        )
    return df.withColumns(dict(replacements))


def curate_people(people: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES) -> DataFrame:
    """Prepare people table rows: filter by minimum age, lowercase gender and replace age with its band."""
    return replace_columns(
        filter_min(people, "age", rules.min_age),
        {"age": rules.band(F.col("age")), "gender": F.lower("gender")},
    )


def curate_people_with_band(
    people: DataFrame, rules: AgeRules = DEFAULT_AGE_RULES
) -> DataFrame:
    """Like ``curate_people``, but keep the numeric age and add ``band`` as a new column."""
    return filter_min(people, "age", rules.min_age).withColumns(
        {"band": rules.band(F.col("age")), "gender": F.lower("gender")}
    )
