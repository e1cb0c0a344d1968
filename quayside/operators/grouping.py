"""Per-key counts, deduplication and top-N selection.

Each operator reduces rows map-side before the shuffle, so even a heavily skewed key shuffles
only a few rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` for each key, including null keys."""
    return df.groupBy(*keys).count()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key in the given order, with a 1-based rank in ``place``.

    Spark plans the filter as a partial window group limit, so each task shuffles only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def get_latest_records(people: DataFrame) -> DataFrame:
    """Return the latest record per non-null ``id`` by export time, breaking ties by latest delivery."""
    return latest_per_key(
        people.filter(F.col("id").isNotNull()), ["id"], ["exported_at", "row_id"]
    )


def deduplicate_exports(people: DataFrame) -> DataFrame:
    """Deduplicate on ``id`` and ``exported_at``, keeping the last delivered row."""
    return latest_per_key(people, ["id", "exported_at"], ["row_id"])
