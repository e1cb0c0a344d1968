"""Column expressions for splitting raw CSV records and strictly parsing their fields."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Missing-value markers written by spreadsheets and data tools, matching the pandas.read_csv defaults.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Anchor with \z because $ would also accept a trailing newline.
INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
BOOLEAN_PATTERN = r"^(?i:true|false)\z"


@dataclass(frozen=True)
class CsvDialect:
    """A CSV dialect, defined by how quotes are escaped inside quoted fields.

    The patterns use possessive quantifiers to avoid backtracking and stack overflows on long fields.
    """

    escape: str
    quoted_field: str
    escaped_character: str

    def raw_fields(self, text: Column) -> Column:
        """Split a record into an array of fields, preserving their quotes."""
        return F.when(text.contains('"'), self._split_quoted(text)).otherwise(
            F.split(text, ",")
        )

    def _split_quoted(self, text: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(F.lit(","), text), F.lit(f"(?s),({self.quoted_field}|[^,]*+)"), 1
        )

    def raw_fields_once(self, text: Column) -> Column:
        """Wrap ``raw_fields`` in a single-row generator, to be selected as a top-level column.

        Spark inlines a regular column's expression into every downstream filter on it, which would
        split each record several times. Using a generator blocks that predicate pushdown.
        """
        return F.explode(F.array(self.raw_fields(text)))

    def unquote(self, raw: Column) -> Column:
        """Strip the enclosing quotes from a quoted field and unescape its contents."""
        inner = raw.substr(F.lit(2), F.length(raw) - 2)
        return F.when(
            raw.like('"%"'), F.regexp_replace(inner, self.escaped_character, "$1")
        ).otherwise(raw)

    def field(self, raw_fields: Column, index: Column | int) -> Column:
        """Return the unquoted field at a zero-based index, or null if the index is out of bounds."""
        return self.unquote(F.get(raw_fields, index))

    def fields(self, text: Column) -> Column:
        """Split a record into unquoted fields, without trimming, casting or null conversion."""
        unquoted_fields = F.transform(self._split_quoted(text), self.unquote)
        return F.when(text.contains('"'), unquoted_fields).otherwise(F.split(text, ","))

    def fields_once(self, text: Column) -> Column:
        """Wrap ``fields`` in a single-row generator, like ``raw_fields_once``. Use when every field is needed."""
        return F.explode(F.array(self.fields(text)))


# Object store CSVs escape quotes by doubling them. Staged files use a backslash, as Spark does.
OBJECT_CSV = CsvDialect('"', r'"[^"]*+(?:""[^"]*+)*+"', r'"(")')
STAGED_CSV = CsvDialect("\\", r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', r'\\(["\\])')


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces."""
    return F.trim(text) == ""


def null_if_empty(value: Column) -> Column:
    return F.nullif(value, F.lit(""))


def is_missing_marker(value: Column) -> Column:
    """Check for a missing-value marker. The markers are sent as one literal to limit overhead on wide schemas."""
    return F.array_contains(F.split(F.lit(",".join(MISSING_MARKERS)), ","), value)


def null_if_missing(value: Column) -> Column:
    """Replace empty strings and missing-value markers with null."""
    return F.when((value != "") & ~is_missing_marker(value), value)


def strict_integer(value: Column, integer_type: str = "int") -> Column:
    """Parse digits with an optional sign. Return null on overflow or any other input, including padded values."""
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(integer_type))


def parse_lenient_integer(value: Column, integer_type: str = "int") -> Column:
    """Parse like ``strict_integer``, but accept spreadsheet formatting: space padding and values such as 30.0."""
    return strict_integer(F.regexp_replace(F.trim(value), r"\.0++\z", ""), integer_type)


def header_index(names: Column, name: str) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in the header, or null if not found."""
    return F.nullifzero(F.array_position(names, name)).cast("int") - 1


def normalize_header_names(names: Column) -> Column:
    """Lowercase header names and trim surrounding spaces."""
    return F.transform(names, lambda name: F.lower(F.trim(name)))


def strip_byte_order_mark(text: Column) -> Column:
    return F.regexp_replace(text, f"^{BYTE_ORDER_MARK}", "")
