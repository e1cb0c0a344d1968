"""The staging folder that batch jobs and producers write to and streaming queries read from."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from quayside.errors import FolderInUseError, QuaysideError
from quayside.functions.csv_fields import (
    STAGED_CSV,
    normalize_header_names,
    is_blank,
    null_if_empty,
    strict_integer,
)
from quayside.operators.rows import as_schema, quote_name
from quayside.session import get_state_partition_count
from quayside.sources.numbered_lines import (
    SPLIT_THRESHOLD_BYTES,
    is_first_line,
    is_large_file,
    whole_text_without_bom,
)
from quayside.storage import SharedPath, escape_glob

# The columns of a staged people row, in positional order.
PEOPLE_COLUMNS = ("id", "name", "age", "gender")
PEOPLE_SCHEMA = "id int, name string, age int, gender string"

# Reader and writer options that each format needs for a lossless round trip.
FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": STAGED_CSV.escape,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
    "json": {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    "orc": {},
    "parquet": {},
}

_SPARK_ARTIFACT_NAMES = {"_SUCCESS", "_temporary"}

# Above this many paths (32 by default), Spark launches a job with one task per file just to list a batch's files.
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_MAX_DRIVER_LISTED_PATHS = 100
# Maximum number of tasks in a listing job (10,000 by default). Launching a task costs far more than a file lookup.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

ReaderFactory = Callable[[], DataFrameReader | DataStreamReader]


@dataclass(frozen=True)
class StagingFolder:
    """A folder of files in a single format, and the schema used to read them.

    CSV fields map to the schema by position; with ``check_header``, a mismatched header raises an
    error. Empty, missing or unparsable fields are null, and extra fields are ignored. Files
    and subfolders whose names start with ``_`` or a dot are skipped.

    In producer files, every non-blank line after the header is a row, so files larger than
    ``split_above_bytes`` are split across tasks. Multiline quoted values are supported only in part
    files written by Spark, whose size is bounded by a single task's output.
    """

    spark: SparkSession
    path: str
    schema: StructType | str = PEOPLE_SCHEMA
    file_format: str = "csv"
    check_header: bool = False
    max_files_per_batch: int | None = None
    split_above_bytes: int = SPLIT_THRESHOLD_BYTES

    def __post_init__(self) -> None:
        if self.file_format not in FORMAT_OPTIONS:
            raise ValueError(
                f"{self.file_format!r} is not one of {', '.join(FORMAT_OPTIONS)}"
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the folder with ``df``, using new file names.

        Spark's overwrite mode deletes all existing content, so this raises ``FolderInUseError`` unless
        the folder is new, empty, or was initialized by this class.
        """
        if not self._is_ours():
            raise FolderInUseError(
                f"{self.path} holds files but was not created by staging: name a new or empty one"
            )
        self._mark()
        self._writer(df).mode("overwrite").save(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df``, keeping existing files so that a lagging stream does not miss data."""
        if self._is_ours():
            self._mark()
        self._writer(df).mode("append").save(self.path)

    def read(self) -> DataFrame:
        """Read the currently staged rows as a batch DataFrame."""
        return self._rows(lambda: self.spark.read)

    def stream(self) -> DataFrame:
        """Stream the rows of existing and newly staged files, reading each file once."""
        return self._rows(self._stream_reader)

    def stream_lines(self) -> DataFrame:
        """Like ``stream``, but return the ``file_path`` and raw ``line_text`` of each CSV data line."""
        if self.file_format != "csv":
            raise QuaysideError(f"{self.file_format} files have no lines to read")
        return self._data_lines(self._stream_reader, F.lit(True))

    def _load(
        self,
        get_reader: ReaderFactory,
        file_format: str,
        schema: StructType | str,
        **options: object,
    ) -> DataFrame:
        options |= FORMAT_OPTIONS.get(file_format, {})
        return get_reader().load(
            escape_glob(self.path),
            file_format,
            schema,
            recursiveFileLookup=True,
            **options,
        )

    def _rows(self, get_reader: ReaderFactory) -> DataFrame:
        if self.file_format != "csv":
            return self._load(get_reader, self.file_format, self.schema)
        schema = as_schema(self.schema)
        is_part = _is_spark_part(F.col("_metadata.file_name"))
        lines = self._data_lines(get_reader, ~is_part)
        parsed = lines.select(STAGED_CSV.fields_once(lines.line_text).alias("fields"))
        producer_df = parsed.select(
            *(
                _cast_field(F.get(parsed.fields, i), field)
                for i, field in enumerate(schema)
            )
        )

        string_schema = StructType(
            [StructField(name, StringType()) for name in schema.names]
        )
        raw_df = self._load(
            get_reader,
            "csv",
            string_schema,
            multiLine=True,
            enforceSchema=not self.check_header,
        )
        parts_df = raw_df.filter(is_part).select(
            *(_cast_field(F.col(quote_name(field.name)), field) for field in schema)
        )
        return producer_df.union(parts_df)

    def _lines(self, get_reader: ReaderFactory, file_filter: Column) -> DataFrame:
        """Read all lines of the matching files, with an ``is_header`` flag. Lines end at LF, CRLF or CR."""
        is_large = is_large_file(self.split_above_bytes)
        path = F.col("_metadata.file_path")
        large_df = self._load(get_reader, "text", "line_text string").filter(
            file_filter & is_large
        )
        small_df = self._load(
            get_reader, "text", "line_text string", wholetext=True
        ).filter(file_filter & ~is_large)
        small_file_lines = small_df.select(
            path, F.posexplode(F.split(whole_text_without_bom(), r"\r\n?|\n"))
        )
        large_file_lines = large_df.select(
            path, "line_text", is_first_line().alias("is_header")
        )
        return large_file_lines.union(
            small_file_lines.selectExpr("file_path", "col", "pos = 0")
        )

    def _data_lines(self, get_reader: ReaderFactory, file_filter: Column) -> DataFrame:
        lines = self._lines(get_reader, file_filter)
        header_filter = F.lit(False)
        if self.check_header:
            expected_names = F.lit(
                [name.lower() for name in as_schema(self.schema).names]
            )
            error_message = F.concat(
                F.lit("CSV header does not conform to the schema in "), "file_path"
            )
            matches_schema = (
                normalize_header_names(STAGED_CSV.fields(lines.line_text))
                == expected_names
            )
            header_filter = F.when(matches_schema, False).otherwise(
                F.raise_error(error_message)
            )
        line_filter = F.when(lines.is_header, header_filter).otherwise(
            ~is_blank(lines.line_text)
        )
        return lines.filter(line_filter).drop("is_header")

    @property
    def _folder(self) -> SharedPath:
        return SharedPath(self.spark, self.path)

    @property
    def _marker(self) -> SharedPath:
        """The ownership marker, stored next to the folder so that an interrupted overwrite cannot delete it."""
        return self._folder.beside(".{}.staging")

    def _is_ours(self) -> bool:
        return (
            self._marker.exists() or set(self._folder.names()) <= _SPARK_ARTIFACT_NAMES
        )

    def _mark(self) -> None:
        if not self._marker.exists():
            self._marker.create_json({"format": self.file_format})

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = FORMAT_OPTIONS[self.file_format]
        if self.file_format == "csv" and len(df.columns) == 1:
            # Without quoting, a single null or space would be written as a blank line, which readers skip.
            df = (
                df.toDF("only")
                .select(F.coalesce(F.col("only").cast("string"), F.lit("")))
                .toDF(*df.columns)
            )
            options = options | {"quoteAll": True}
        return df.write.format(self.file_format).options(**options)

    def _stream_reader(self) -> DataStreamReader:
        """Return a stream reader, creating the folder so that a query can start before any files arrive."""
        self._folder.make_folder()
        # The file source reads this session's config on every batch, not the query's copy, so these must remain set.
        settings = {
            _LISTING_THRESHOLD_KEY: _MAX_DRIVER_LISTED_PATHS,
            _LISTING_PARALLELISM_KEY: get_state_partition_count(self.spark),
        }
        for key, value in settings.items():
            if self.spark.conf.get(key, None) is None:
                self.spark.conf.set(key, value)
        if not self.max_files_per_batch:
            return self.spark.readStream
        return self.spark.readStream.option(
            "maxFilesPerTrigger", self.max_files_per_batch
        )


def _is_spark_part(name: Column) -> Column:
    """Return whether a name matches ``part-<task>-<uuid>-c<file>.csv``. Avoids a regex because it runs on every row."""
    prefix = F.substring_index(name, "-", 7)
    return (
        name.startswith("part-")
        & name.endswith(".csv")
        & name.startswith(F.concat(prefix, F.lit("-c")))
    )


def _cast_field(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return strict_integer(value, field.dataType.simpleString()).alias(field.name)
    return null_if_empty(value).try_cast(field.dataType).alias(field.name)
