"""Test data builders and inspection helpers shared across test modules."""

from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.archive import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an archive table."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def make_feed_row(
    row_id,
    person_id=1,
    name="Ada",
    age=30,
    gender="F",
    producer="desk",
    exported=BASE_TIMESTAMP,
    arrived=BASE_TIMESTAMP,
):
    """Build a synthetic ``people_feed`` row."""
    return (row_id, person_id, name, age, gender, producer, exported, arrived)


def write_file(path: Path, text: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def to_local_path(path) -> Path:
    return Path(str(path).removeprefix("file:"))


def list_data_files(folder) -> list[Path]:
    return sorted(to_local_path(folder).rglob("part-*"))


def read_file_lines(path: Path) -> list[str]:
    return path.read_bytes().decode().split("\n")[:-1]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def get_listing_metrics(spark: SparkSession) -> Counter:
    """Return the application's cumulative counts of discovered ``files`` and parallel listing ``jobs``."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    files = metrics.METRIC_FILES_DISCOVERED()
    jobs = metrics.METRIC_PARALLEL_LISTING_JOB_COUNT()
    return Counter(files=files.getCount(), jobs=jobs.getCount())


@contextmanager
def configured(spark: SparkSession, overrides: dict[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def simulate_crash_before_commit(checkpoint) -> None:
    """Delete the checkpoint's latest commit file to simulate a crash just before that batch was committed."""
    commits_dir = to_local_path(checkpoint) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
