"""Tokenisation, word and bigram counts, and inverse document frequency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import words_of
from quayside.operators.grouping import count_by_key
from quayside.operators.skew import with_key_totals
from quayside.storage import materialize


def tokenize(lines: DataFrame) -> DataFrame:
    """Explode ``line_text`` into one row per ``word``, with its 1-based position in ``word_no``."""
    words = lines.select(
        "*", F.posexplode(words_of(F.col("line_text"))).alias("word_no", "word")
    )
    return words.drop("line_text").withColumn("word_no", F.col("word_no") + 1)


def count_words(lines: DataFrame, *group_by: str) -> DataFrame:
    """Return the ``count`` of each ``word``, optionally grouped by the ``group_by`` columns."""
    return count_by_key(tokenize(lines), *group_by, "word")


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return the ``count`` of each (``word``, ``next_word``) pair. ``next_word`` is null at the end of a line."""
    tokenized = lines.select(words_of(F.col("line_text")).alias("word"))
    shifted = tokenized.withColumn("next_word", F.slice("word", 2, F.size("word")))
    return count_by_key(
        shifted.select(F.inline(F.arrays_zip("word", "next_word"))), "word", "next_word"
    )


def with_idf(counts: DataFrame) -> DataFrame:
    """Add document frequency ``n_files`` and IDF ``rarity``, ln(N / n_files), to each (``text_id``, ``word``) row."""
    counts = materialize(counts)
    n_texts = counts.select("text_id").distinct().count()
    with_doc_freq = with_key_totals(counts, ["word"], n_files=F.count("*"))
    return with_doc_freq.withColumn("rarity", F.ln(n_texts / F.col("n_files")))
