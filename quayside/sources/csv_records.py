"""Split CSV files into records, with support for multiline quoted fields.

The same rule applies at every file size: a record ends at LF, CRLF or CR outside a quoted field, and a quote
opens a quoted field only at the start of a field. The rule is applied to *chunks*, file segments that begin
and end outside quotes. A small file is a single chunk. In a large file each line is a chunk, so the file can
be processed in parallel; lines are numbered and merged first only if a field spans multiple lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_fields import OBJECT_CSV
from quayside.sources.numbered_lines import (
    COMPRESSED_EXTENSIONS,
    SPLIT_THRESHOLD_BYTES,
    is_first_line,
    is_large_file,
    number_lines,
    whole_text_without_bom,
)
from quayside.storage import SharedPath, escape_glob, materialize

UNCLOSED_QUOTE_MESSAGE = "a quoted field is never closed"

_QUOTING_PATTERN = rf'(?<![^,\r\n]){OBJECT_CSV.quoted_field}|(?<=[^,\r\n])"'
_CLOSED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_QUOTING_PATTERN})*+\z'
_RECORD_PATTERN = rf'\G(?!\z)((?:[^"\r\n]++|{_QUOTING_PATTERN})*+)(?:\r\n?|\n|\z)'


def read_records(
    spark: SparkSession, path: str, split_threshold_bytes: int = SPLIT_THRESHOLD_BYTES
) -> DataFrame:
    """Read a file or folder, returning ``record_text`` and an ``is_header`` flag for each record.

    An unclosed quoted field fails the job that reads it with ``UNCLOSED_QUOTE_MESSAGE``.
    """
    whole_text_df = _scan_text(spark, path, wholetext=True)
    is_large = is_large_file(split_threshold_bytes)
    text = F.col("line_text")
    chunks_df = whole_text_df.filter(~is_large).select(
        F.lit(True).alias("is_first"), whole_text_without_bom().alias("chunk")
    )

    exceeds_threshold = SharedPath(spark, path).usage().n_bytes > split_threshold_bytes
    if exceeds_threshold or any(
        file.endswith(COMPRESSED_EXTENSIONS) for file in whole_text_df.inputFiles()
    ):
        separator = _detect_line_separator(spark, path)
        lines_df = _scan_text(spark, path, lineSep=separator).filter(is_large)
        if lines_df.filter(_ends_inside_quotes(text)).isEmpty():
            chunks_df = chunks_df.union(
                lines_df.select(is_first_line(), F.concat(text, F.lit(separator)))
            )
        else:
            chunks_df = chunks_df.union(
                materialize(
                    _merge_multiline_records(lines_df, separator).select(
                        F.col("line_no") == 0, "chunk"
                    )
                )
            )
    return _split(chunks_df).select(
        (F.col("is_first") & (F.col("place") == 0)).alias("is_header"), "record_text"
    )


def read_ordered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a single file, returning each ``record_text`` with its sort keys, ``line_no`` and ``place``."""
    separator = _detect_line_separator(spark, path)
    return _split(
        _merge_multiline_records(_scan_text(spark, path, lineSep=separator), separator)
    ).drop("chunk")


def _scan_text(spark: SparkSession, path: str, **options: object) -> DataFrame:
    return spark.read.schema("line_text string").text(escape_glob(path), **options)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Sample the start of one file to choose a separator for splitting large files. Parsed records are unaffected."""
    sample_path = SharedPath(spark, path)
    if not sample_path.is_file():
        sample_path /= next(
            (name for name in sample_path.names() if name[0] not in "_."), ""
        )
    sample = (
        sample_path.read_start(2**16)
        if sample_path.is_file() and not sample_path.uri.endswith(COMPRESSED_EXTENSIONS)
        else b""
    )
    return "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"


def _ends_inside_quotes(text: Column) -> Column:
    """Check whether text that begins outside quotes ends inside a quoted field."""
    return text.contains('"') & ~text.rlike(_CLOSED_QUOTES_PATTERN)


def _split(chunks_df: DataFrame) -> DataFrame:
    records = F.regexp_extract_all("chunk", F.lit(_RECORD_PATTERN), 1)
    validated = F.when(
        _ends_inside_quotes(F.col("chunk")), F.raise_error(UNCLOSED_QUOTE_MESSAGE)
    ).otherwise(records)
    return chunks_df.select("*", F.posexplode(validated).alias("place", "record_text"))


def _merge_multiline_records(scan_df: DataFrame, separator: str) -> DataFrame:
    """Merge lines spanned by quoted fields and return all chunks, each with its starting ``line_no``.

    Each line preserves the quote state, flips it, or resets it to a fixed value. The state before a line
    therefore depends only on the last reset and the flips since then, which can be counted in parallel.
    """
    line = F.col("line_text")
    open_from_outside = _ends_inside_quotes(line)
    open_from_inside = ~line.contains('"') | _ends_inside_quotes(
        F.concat(F.lit('"'), line)
    )
    transitions = {
        "flips": open_from_outside & ~open_from_inside,
        "resets": open_from_outside == open_from_inside,
        "closings": ~open_from_outside & ~open_from_inside,
    }
    lines_df = number_lines(
        scan_df,
        **{name: condition.cast("int") for name, condition in transitions.items()},
    )
    parity_mismatches_df = lines_df.filter(
        transitions["resets"] & (open_from_outside != (F.col("flips") % 2 == 1))
    )
    parity_offsets_df = parity_mismatches_df.selectExpr(
        "file_path", "resets + 1 AS resets", "1 AS phase"
    )
    quote_state_df = lines_df.join(
        materialize(parity_offsets_df), ["file_path", "resets"], "left"
    )

    starts_inside = (F.col("flips") + F.zeroifnull("phase")) % 2 == 1
    chunk_id = (
        F.col("flips")
        + F.col("closings")
        + (~starts_inside & transitions["flips"]).cast("int")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", line))).line_text
    merged_df = (
        quote_state_df.filter(starts_inside | open_from_outside)
        .groupBy("file_path", chunk_id)
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, separator).alias("line_text"),
        )
    )
    chunks_df = quote_state_df.filter(~starts_inside & ~open_from_outside).unionByName(
        merged_df, allowMissingColumns=True
    )
    return chunks_df.select("line_no", F.concat(line, F.lit(separator)).alias("chunk"))
