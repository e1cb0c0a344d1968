"""Query plans that run each operator on a full corpus table, plus DuckDB reference SQL for exact results.

A corpus folder contains the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
Texts and token ids are reported as digests, so two runs can be compared without transferring the full data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.bpe import BytePairCodec
from quayside.llm.embedding_dedup import find_near_duplicate_vectors
from quayside.llm.language import LanguageModel
from quayside.llm.lines import drop_repeated_lines
from quayside.llm.main_text import extract_main_text
from quayside.llm.neighbours import find_nearest_neighbours
from quayside.llm.packing import pack_documents, with_checksums
from quayside.llm.quality import score_documents
from quayside.llm.simhash import find_near_duplicate_groups
from quayside.llm.substrings import remove_repeated_passages
from quayside.llm.tokens import ID_TYPE
from quayside.sources.archive import Archive


def _is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to measure model accuracy."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("documents").select("doc_id", "text")


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def neighbour_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product, using every twentieth embedding id as a query."""
    embeddings = Archive(spark, folder).table("embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    docs = (
        Archive(spark, folder)
        .table("documents")
        .select("doc_id", "text", "lang", _is_held_out().alias("held_out"))
    )
    model = LanguageModel.fit(docs.filter(~docs.held_out))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(Archive(spark, folder).table("pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 35 or more words; return word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(_read_texts(spark, folder))
    normalized_text = F.trim(
        F.regexp_replace(
            "text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
        )
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _digest(normalized_text).alias("kept_sha256")
    )


WORDS_OUTSIDE_REPEATS_SQL = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
starts AS (SELECT *, count(phrase) OVER (PARTITION BY phrase) > 1 AS recurs FROM windows),
judged AS (SELECT *, bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate group, using a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(Archive(spark, folder).table("embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents into chunks of up to 2,048 tokens, with one sequence per chunk."""
    return with_checksums(pack_documents(_read_texts(spark, folder))).drop("ids")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities and a ``keep`` flag.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    corpus = Archive(spark, folder)
    labels = corpus.table("labels").filter(~_is_held_out())
    scored = score_documents(
        corpus.table("documents"),
        labels,
        F.col("source"),
        F.col("lang"),
        ("quality", "toxic"),
    )
    return scored.select(
        "doc_id",
        F.expr("quality_score >= 0.5 AND toxic_score <= 0.5").alias("keep"),
        *(
            f"{target}_{level}"
            for target in ("quality", "toxic")
            for level in ("score", "text", "host", "path")
        ),
        *("host", "path"),
        _is_held_out().alias("held_out"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary; return token counts and digests."""
    encoded = _read_texts(spark, folder).withColumn(
        "trip", BytePairCodec(spark).round_trip("text")
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("trip.ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents; return line counts and a digest of the result."""
    cleaned = drop_repeated_lines(_read_texts(spark, folder))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", _digest(cleaned.text).alias("kept_sha256")
    )


LINES_OUTSIDE_BOILERPLATE_SQL = r"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
shared AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
),
judged AS (SELECT *, coalesce(doc_id != owner, false) AS gone FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
