"""Plans that process the text corpus and the tally files from previous word count runs."""

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import text_reports, word_counts
from quayside.operators import sorting, words
from quayside.plans.shared_sql import TALLIES_SQL, WORDS_SQL
from quayside.plans.workspace import MONTHLY_CUTOFFS, Workspace
from quayside.sources.archive import Archive
from quayside.sources.restore import restore_tally_runs
from quayside.sources.text import (
    parse_tallies,
    read_lines,
    read_tallies,
    write_lines,
    write_tallies,
)
from quayside.storage import scratch_folder
from quayside.streaming.run import await_termination
from quayside.streaming.words import start_word_totals

LOG_CODE_PATTERN = "(?:ERR|WARN)-[0-9]+"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).spread("text_lines")


def _load_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("text_files")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in the text files, write the counts as tally files, and read them back."""
    workspace = Workspace(spark, folder)
    write_lines(_lines(spark, folder), workspace.path("input"))
    word_counts.run_word_count(spark, workspace.path("input"), workspace.path("output"))
    return read_tallies(spark, workspace.path("output"))


WORD_COUNTS_SQL = (
    f'WITH {WORDS_SQL} SELECT word, count(*) AS "count" FROM words GROUP BY word'
)


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to a folder of text files and read its lines back."""
    workspace = Workspace(spark, folder)
    write_lines(workspace.archive.table("text_lines"), workspace.path("input"))
    return read_lines(spark, workspace.path("input"))


LINES_SQL = "SELECT line_text FROM text_lines"


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Return every word with its file, line and position."""
    return words.tokenize(_lines(spark, folder))


TOKENS_SQL = f"WITH {WORDS_SQL} SELECT * FROM words"


def count_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Count words directly from the lines, without intermediate files."""
    return words.count_words(_lines(spark, folder))


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return word counts globally sorted by word in UTF-8 byte order."""
    return sorting.sort_by_key(words.count_words(_lines(spark, folder)), "word")


def kv_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write word counts as tally files and read them back."""
    output_path = f"{scratch_folder(spark)}/output"
    write_tallies(words.count_words(_lines(spark, folder)), output_path)
    return read_tallies(spark, output_path)


def kv_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid lines of all previous runs' tally files into one DataFrame."""
    workspace = Workspace(spark, folder)
    restore_tally_runs(workspace.archive.table("tally_lines"), workspace.path("runs"))
    return read_tallies(spark, workspace.path("runs"))


VALID_TALLIES_SQL = f'WITH {TALLIES_SQL} SELECT word, "count" FROM tallies'


def word_count_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the word counts across all previous runs' tally files."""
    workspace = Workspace(spark, folder)
    restore_tally_runs(workspace.archive.table("tally_lines"), workspace.path("runs"))
    return word_counts.merge_word_counts(
        spark,
        workspace.path("runs"),
        workspace.path("output"),
        workspace.path("rejects"),
    )


MERGED_TALLIES_SQL = f"""
WITH {TALLIES_SQL}
SELECT word, CAST(sum("count") AS BIGINT) AS "count", count(DISTINCT run_id) AS n_runs FROM tallies GROUP BY word
"""


def word_count_update(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the stored totals from previous runs with the corpus's word counts."""
    workspace = Workspace(spark, folder)
    totals = workspace.warehouse.versioned(workspace.name("word_totals"))
    word_counts.add_word_counts(
        totals, parse_tallies(workspace.archive.table("tally_lines")), "earlier runs"
    )
    word_counts.add_word_counts(
        totals, words.count_words(_lines(spark, folder)), "new text"
    )
    return word_counts.get_latest_increments(totals)


UPDATED_TOTALS_SQL = f"""
WITH {TALLIES_SQL}, {WORDS_SQL}
SELECT word, coalesce(stored, 0) AS old_count, coalesce(added, 0) AS added_count, old_count + added_count AS "count"
FROM (SELECT word, CAST(sum("count") AS BIGINT) AS stored FROM tallies GROUP BY word)
FULL JOIN (SELECT word, count(*) AS added FROM words GROUP BY word) USING (word)
"""


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running word totals over three monthly batches, restarting the stream between them."""
    workspace = Workspace(spark, folder)
    totals = workspace.warehouse.upserted(workspace.name("word_totals"))
    lines_df = (
        _lines(spark, folder)
        .join(_load_text_files(spark, folder), "text_id")
        .select("line_text", "arrived_at")
    )
    for staging in workspace.deliver("text", lines_df, *MONTHLY_CUTOFFS):
        await_termination(start_word_totals(staging.stream(), totals, workspace.run))
    return totals.read()


WORD_TOTALS_SQL = f"""
WITH {WORDS_SQL}
SELECT word, count(*) AS "count", min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM words JOIN text_files USING (text_id) GROUP BY word
"""


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Count words, ignoring case and leading or trailing punctuation."""
    return text_reports.count_normalized_words(_lines(spark, folder))


NORMALIZED_WORD_COUNTS_SQL = rf"""
WITH {WORDS_SQL},
folded AS (
    SELECT word AS spelling, lower(regexp_replace(word, '^[^\pL\pM\pN]+|[^\pL\pM\pN]+$', '', 'g')) AS core FROM words)
SELECT core AS word, count(*) AS "count", count(DISTINCT spelling) AS n_spellings
FROM folded WHERE core <> '' GROUP BY core
"""


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most frequent words in each folder."""
    return text_reports.top_words(
        _load_text_files(spark, folder), _lines(spark, folder)
    )


TOP_WORDS_SQL = f"""
WITH {WORDS_SQL}
SELECT folder, CAST(row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, word) AS INT) AS place, word,
       count(*) AS "count", count(*) / sum(count(*)) OVER (PARTITION BY folder) AS word_share
FROM words JOIN text_files USING (text_id) GROUP BY folder, word QUALIFY place <= 20
"""


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store an inverted index mapping each word to the files that contain it."""
    workspace = Workspace(spark, folder)
    index = workspace.warehouse.table(workspace.name("word_index"))
    index.append(
        sorting.sort_by_key(
            text_reports.build_inverted_index(_lines(spark, folder)),
            "word",
            total=False,
        )
    )
    return index.read()


INVERTED_INDEX_SQL = f"""
WITH {WORDS_SQL}
SELECT word, text_id, count(*) AS "count", min(line_no) AS first_line_no,
       first(word_no ORDER BY line_no, word_no) AS first_word_no, count(*) OVER (PARTITION BY word) AS n_files
FROM words GROUP BY word, text_id
"""


def word_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bigram frequencies."""
    return text_reports.bigram_frequencies(_lines(spark, folder))


WORD_PAIRS_SQL = f"""
WITH {WORDS_SQL},
neighbours AS (SELECT word, lead(word) OVER (PARTITION BY text_id, line_no ORDER BY word_no) AS next_word FROM words)
SELECT word, next_word, count(*) AS "count", count(*) / sum(count(*)) OVER (PARTITION BY word) AS next_share
FROM neighbours WHERE next_word IS NOT NULL GROUP BY word, next_word
"""


def word_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each word's PageRank in the bigram graph."""
    return text_reports.rank_words(_lines(spark, folder))


_RANK_STEP_SQL = """
scores_{step} AS MATERIALIZED (
    SELECT word, 0.15 / n_words + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{last} ANTI JOIN pairs USING (word)) / n_words) AS score
    FROM vocabulary LEFT JOIN (
        SELECT next_word AS word, sum(score * next_share) AS received
        FROM pairs JOIN scores_{last} USING (word) GROUP BY next_word) USING (word))
"""
WORD_RANK_SQL = f"""
WITH pairs AS MATERIALIZED ({WORD_PAIRS_SQL}),
vocabulary AS MATERIALIZED (SELECT word, count(*) OVER () AS n_words FROM ({WORD_COUNTS_SQL})),
scores_0 AS (SELECT word, 1 / n_words AS score FROM vocabulary),
{", ".join(_RANK_STEP_SQL.format(step=step, last=step - 1) for step in range(1, 11))}
SELECT * FROM scores_10
"""


def text_grep(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each error and warning code in the text."""
    return text_reports.grep(
        Archive(spark, folder).table("text_lines"), LOG_CODE_PATTERN
    )


LOG_CODES_SQL = f"""
SELECT matched_text, count(*) AS "count", count(DISTINCT (text_id, line_no)) AS n_lines,
       count(DISTINCT text_id) AS n_files
FROM (SELECT *, unnest(regexp_extract_all(line_text, '{LOG_CODE_PATTERN}')) AS matched_text FROM text_lines) GROUP BY 1
"""


def text_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all lines globally, write them as text files, and return them with their sort positions."""
    return text_reports.sort_text(
        Archive(spark, folder).table("text_lines"), f"{scratch_folder(spark)}/sorted"
    )


SORTED_LINES_SQL = "SELECT row_number() OVER (ORDER BY line_text, text_id, line_no) AS sort_no, * FROM text_lines"


def text_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute size and vocabulary statistics for each text file."""
    return text_reports.file_statistics(
        _load_text_files(spark, folder), _lines(spark, folder)
    )


FILE_STATISTICS_SQL = f"""
WITH {WORDS_SQL}
SELECT text_id, coalesce(l.n, 0) AS n_lines, coalesce(w.n, 0) AS n_words, coalesce(different, 0) AS n_distinct,
       CAST(coalesce(bytes, 0) AS BIGINT) AS n_bytes, CAST(coalesce(longest, 0) AS INT) AS longest_word
FROM text_files
LEFT JOIN (SELECT text_id, count(*) AS n, sum(strlen(line_text) + 1) AS bytes
           FROM text_lines GROUP BY 1) l USING (text_id)
LEFT JOIN (SELECT text_id, count(*) AS n, count(DISTINCT word) AS different, max(length(word)) AS longest
           FROM words GROUP BY 1) w USING (text_id)
"""


def text_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five keywords for each file by TF-IDF score."""
    return text_reports.extract_keywords(_lines(spark, folder))


KEYWORDS_SQL = f"""
WITH {WORDS_SQL},
scored AS (
    SELECT text_id, word, count(*) AS "count",
           count(*) * ln((SELECT count(DISTINCT text_id) FROM words) / count(*) OVER (PARTITION BY word)) AS score
    FROM words GROUP BY text_id, word)
SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY text_id ORDER BY score DESC, word) <= 5
"""
