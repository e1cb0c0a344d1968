"""Column expressions for word tokenization and the tab-separated word count format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only space, tab, line feed, carriage return and form feed delimit words. Other whitespace does not.
WORD_PATTERN = r"[^ \t\n\r\f]++"

# Matches word<TAB>count. Counts are capped at 15 digits so thousands can be summed without 64-bit overflow.
COUNT_LINE_PATTERN = r"^[^\t]++\t[0-9]{1,15}\z"

_LETTER_MARK_OR_NUMBER = r"[\p{L}\p{M}\p{N}]"


def words_of(line: Column) -> Column:
    """Split a line into words, preserving order, case and punctuation."""
    return F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)


def fold_word(word: Column) -> Column:
    """Lowercase a word and strip surrounding punctuation. Punctuation-only input becomes an empty string."""
    pattern = f"(?s){_LETTER_MARK_OR_NUMBER}(?:.*{_LETTER_MARK_OR_NUMBER})?"
    return F.lower(F.regexp_extract(word, pattern, 0))


def format_count_line(key: Column, count: Column) -> Column:
    return F.concat_ws("\t", key, count)


def is_tally(line: Column) -> Column:
    return line.rlike(COUNT_LINE_PATTERN)
