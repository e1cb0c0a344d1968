"""Read CSV objects from an object store as string columns."""

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.errors import UnreadableObjectError
from quayside.functions.csv_fields import OBJECT_CSV, is_blank, null_if_empty
from quayside.sources.csv_records import (
    SPLIT_THRESHOLD_BYTES,
    UNCLOSED_QUOTE_MESSAGE,
    read_records,
)
from quayside.storage import SharedPath

# The object to stage when none is specified.
DEFAULT_BUCKET = "mybucket"
DEFAULT_KEY = "people.csv"


@dataclass(frozen=True)
class ObjectStore:
    """A store of objects at ``<root>/<bucket>/<key>``. The endpoint and credentials come from the Spark session.

    An object is either a single CSV file or a folder of part files that each start with the header.
    """

    root: str = "s3a://"

    def locate(self, bucket: str, key: str) -> str:
        return f"{self.root.removesuffix('/')}/{bucket}/{key}"


def object_folder_name(bucket: str, key: str) -> str:
    """Return a readable folder name that is unique to the object and safe on any file system."""
    slug = re.sub(r"[^A-Za-z0-9]+", "-", f"{bucket} {key}")[:80]
    return f"{slug}-{hashlib.sha256(repr((bucket, key)).encode()).hexdigest()[:16]}"


def read_object(
    spark: SparkSession, path: str, split_above_bytes: int = SPLIT_THRESHOLD_BYTES
) -> DataFrame:
    """Read a CSV object into string columns named after its header.

    Quotes are escaped by doubling, quoted fields may span lines, and records end at LF, CRLF or CR. Blank
    records are skipped, extra fields are ignored, and empty or missing fields are null. Files larger
    than ``split_above_bytes`` are split across tasks, which does not affect the result.
    """
    if not SharedPath(spark, path).exists():
        raise UnreadableObjectError(f"there is no object at {path}")
    text = F.col("record_text")
    with reporting_unreadable(path):
        records = read_records(spark, path, split_above_bytes)
        header = records.where("is_header").select(OBJECT_CSV.fields(text)).first()
    if header is None:
        raise UnreadableObjectError(f"the object at {path} has no header")
    names = normalize_column_names(header[0])
    fields_df = records.where(~records.is_header & ~is_blank(text)).select(
        OBJECT_CSV.fields_once(text).alias("fields")
    )
    return fields_df.select(
        *(null_if_empty(F.get(fields_df.fields, i)) for i in range(len(names)))
    ).toDF(*names)


@contextmanager
def reporting_unreadable(path: str) -> Iterator[None]:
    """Raise ``UnreadableObjectError`` if a Spark job inside the block fails on a truncated or corrupt object."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if UNCLOSED_QUOTE_MESSAGE in str(error):
            raise UnreadableObjectError(
                f"in the object at {path}, {UNCLOSED_QUOTE_MESSAGE}"
            ) from error
        if "FAILED_READ_FILE" in str(error):
            raise UnreadableObjectError(
                f"the object at {path} cannot be read"
            ) from error
        raise


def filter_data_records(records: DataFrame) -> DataFrame:
    """Drop the header and blank records from raw records with ``record_no`` and ``record_text``."""
    return records.where((F.col("record_no") > 0) & ~is_blank(F.col("record_text")))


def normalize_column_names(header: list[str]) -> list[str]:
    """Return unique, pandas-style column names: ``Unnamed: 3`` for an empty name, ``tag.1`` for a duplicate."""
    names, name_counts = [], Counter()
    for position, field in enumerate(header):
        name = base_name = field or f"Unnamed: {position}"
        while name_counts[name.lower()]:
            name = f"{base_name}.{name_counts[base_name.lower()]}"
            name_counts[base_name.lower()] += 1
        name_counts[name.lower()] += 1
        names.append(name)
    return names
