"""Search, sort, index and profile a text corpus.

``lines`` holds the corpus as ``text_id``, ``line_no`` and ``line_text``; ``files`` lists each ``text_id``
with its ``folder``. Processing is per line, so even a very large file is distributed across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import fold_word, words_of
from quayside.operators.graphs import page_rank
from quayside.operators.grouping import top_per_key
from quayside.operators.skew import with_key_totals
from quayside.operators.sorting import sort_and_number
from quayside.operators.words import count_bigrams, count_words, tokenize, with_idf
from quayside.sources.text import write_lines
from quayside.storage import materialize, require_absent


def count_normalized_words(lines: DataFrame) -> DataFrame:
    """Count words, ignoring case and surrounding punctuation. Each distinct spelling is normalized only once."""
    return (
        count_words(lines)
        .select(
            F.explode(F.array_remove(F.array(fold_word(F.col("word"))), "")).alias(
                "word"
            ),
            "count",
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"), F.count("*").alias("n_spellings"))
    )


def with_folders(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the listed files' lines with their ``folder``. AQE splits partitions skewed by large files."""
    return lines.join(files.select("text_id", "folder"), "text_id")


def top_words(files: DataFrame, lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent words per folder, with their share of the folder's word count."""
    counts = count_words(with_folders(files, lines), "folder")
    folder_totals = counts.groupBy(F.col("folder").alias("sized_folder")).agg(
        F.sum("count").alias("n_words")
    )
    return (
        top_per_key(counts, ["folder"], [F.desc("count"), F.asc("word")], top_n)
        .join(folder_totals, F.col("folder").eqNullSafe(F.col("sized_folder")))
        .select(
            "folder",
            "place",
            "word",
            "count",
            (F.col("count") / F.col("n_words")).alias("word_share"),
        )
    )


def build_inverted_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with term frequency, first position and document frequency per word and file."""
    # Encode the position as one number to allow hash aggregation; a struct would force sort aggregation.
    position = F.col("line_no").cast("decimal(19)") * 2**31 + F.col("word_no")
    postings = (
        tokenize(lines)
        .withColumn("position", position)
        .groupBy("word", "text_id")
        .agg(
            F.count("*").alias("count"),
            F.min("line_no").alias("first_line_no"),
            F.min_by("word_no", "position").alias("first_word_no"),
        )
    )
    return with_key_totals(materialize(postings), ["word"], n_files=F.count("*"))


def bigram_frequencies(lines: DataFrame) -> DataFrame:
    """Return each bigram's count and its share of all bigrams with the same first word."""
    bigrams = materialize(count_bigrams(lines).dropna(subset=["next_word"]))
    with_totals = with_key_totals(bigrams, ["word"], n_pairs=F.sum("count"))
    return with_totals.select(
        "word",
        "next_word",
        "count",
        (F.col("count") / F.col("n_pairs")).alias("next_share"),
    )


def grep(lines: DataFrame, pattern: str) -> DataFrame:
    """Return each distinct match of a Java regular expression with its occurrence, line and file counts."""
    matches = F.regexp_extract_all("line_text", F.lit(pattern), 0)
    return (
        lines.select("text_id", "line_no", F.explode(matches).alias("matched_text"))
        .groupBy("matched_text", "text_id")
        .agg(F.count("*").alias("count"), F.count_distinct("line_no").alias("n_lines"))
        .groupBy("matched_text")
        .agg(
            F.sum("count").alias("count"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_files"),
        )
    )


def sort_text(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write globally sorted lines across files in file name order, and return each line's sort position."""
    require_absent(lines.sparkSession, output_folder)
    numbered = sort_and_number(
        lines, "line_text", "text_id", "line_no", number="sort_no"
    )
    write_lines(numbered, output_folder)
    return numbered


def file_statistics(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute line, word, distinct word and byte counts and maximum word length per listed file in one pass."""
    line = F.col("line_text")
    words = lines.select(
        "text_id",
        (F.octet_length(line) + 1).alias("line_bytes"),
        F.posexplode_outer(words_of(line)),
    )
    # Count each line once: on its first word, or on the null row emitted for a line without words.
    is_line_start = F.coalesce("pos", F.lit(0)) == 0
    statistics = (
        words.groupBy("text_id", F.col("col").alias("word"))
        .agg(
            F.count_if(is_line_start).alias("n_lines"),
            F.count("col").alias("n_words"),
            F.sum(F.when(is_line_start, F.col("line_bytes"))).alias("n_bytes"),
        )
        .groupBy("text_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_words").alias("n_words"),
            F.count("word").alias("n_distinct"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max(F.length("word")).alias("longest_word"),
        )
    )
    return files.select("text_id").join(statistics, "text_id", "left").fillna(0)


def extract_keywords(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` words per file by TF-IDF score."""
    scored = with_idf(count_words(lines, "text_id")).withColumn(
        "score", F.col("count") * F.col("rarity")
    )
    keywords = top_per_key(scored, ["text_id"], [F.desc("score"), F.asc("word")], top_n)
    return keywords.select("text_id", "word", "count", "score")


def rank_words(lines: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each word's PageRank ``score`` in the directed bigram graph."""
    return page_rank(
        count_bigrams(lines).toDF("node", "target", "weight"), iterations
    ).toDF("word", "score")
