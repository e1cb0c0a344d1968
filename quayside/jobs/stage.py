"""Stage CSV objects with inferred schemas in the streams' source folders."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import FolderInUseError
from quayside.operators.inference import (
    apply_schema,
    nullify_missing_values,
    infer_schema,
)
from quayside.operators.rows import quote_name
from quayside.session import run_concurrently
from quayside.sources.objects import (
    DEFAULT_BUCKET,
    DEFAULT_KEY,
    ObjectStore,
    object_folder_name,
    read_object,
    reporting_unreadable,
)
from quayside.sources.staging import StagingFolder
from quayside.storage import SharedPath


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read an object, converting missing values to null and casting each column to its inferred type."""
    raw_df = read_object(spark, path)
    with reporting_unreadable(path):
        return apply_schema(nullify_missing_values(raw_df), infer_schema(raw_df))


def stage_object(
    store: ObjectStore,
    staging: StagingFolder,
    bucket: str = DEFAULT_BUCKET,
    key: str = DEFAULT_KEY,
    append: bool = False,
) -> StagingFolder:
    """Overwrite the staging folder with one object and return the folder with the inferred schema.

    Schema inference scans the whole object before any write, so an unreadable object leaves the folder
    unchanged. ``append`` keeps existing files, which a stream may not have processed yet.
    """
    spark = staging.spark
    path = store.locate(bucket, key)
    if f"{SharedPath(spark, path).qualified()}/".startswith(
        f"{SharedPath(spark, staging.path).qualified()}/"
    ):
        raise FolderInUseError(f"the object {path} lies inside the staging folder")
    df = read_with_inferred_schema(spark, path)
    if append:
        staging.append(df)
    else:
        staging.replace(df)
    return replace(staging, schema=df.schema)


def stage_objects(
    store: ObjectStore, staging: StagingFolder, objects: Sequence[tuple[str, str]]
) -> list[StagingFolder]:
    """Stage (bucket, key) objects concurrently, each with its own schema and subfolder."""

    def stage(location: tuple[str, str]) -> StagingFolder:
        return stage_object(
            store,
            replace(staging, path=f"{staging.path}/{object_folder_name(*location)}"),
            *location,
        )

    return run_concurrently(staging.spark, stage, objects)


def compute_control_totals(staged: DataFrame) -> DataFrame:
    """Compute per-column control totals for source-to-target reconciliation.

    ``control_total`` sums absolute values for numbers, 1 per true for booleans, and lengths for strings.
    """
    total_exprs = []
    for column_no, (name, column_type) in enumerate(staged.dtypes, start=1):
        quoted_name = quote_name(name)
        measure = f"length({quoted_name})" if column_type == "string" else quoted_name
        total_exprs.append(
            f"struct({column_no} AS column_no, '{column_type}' AS column_type, count(*) AS n_rows, "
            f"count_if({quoted_name} IS NULL) AS n_null, coalesce(sum(abs(double({measure}))), 0) AS control_total)"
        )
    return staged.selectExpr(f"array({', '.join(total_exprs)}) AS totals").select(
        F.inline("totals")
    )
