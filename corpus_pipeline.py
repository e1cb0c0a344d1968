"""Pipeline from raw documents to training sequences: language ID, three deduplication stages, and packing.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages except
the last preserve the input columns and update ``n_chars`` when the text changes.
Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.documents import rewrite_texts
from quayside.llm.language import LanguageModel
from quayside.llm.lines import drop_repeated_lines
from quayside.llm.packing import pack_documents, with_checksums
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.substrings import remove_repeated_passages
from quayside.storage import release_materialized, materialize_step


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the documents' language tags and drop rows whose text is null or matches no known language."""
    return LanguageModel.fit(docs).keep_recognised(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate boilerplate lines across documents. All rows are kept, even if their text becomes empty."""
    return rewrite_texts(docs, drop_repeated_lines)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of near duplicates. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the remaining long duplicate substrings. All rows are kept, even if their text becomes empty."""
    return rewrite_texts(docs, remove_repeated_passages)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of token ids. Null or empty text produces only the end token."""
    return with_checksums(pack_documents(docs))


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each intermediate result is materialized to shared scratch storage and released once the next stage has run.
    A stage's temporary tables are released as soon as it finishes.
    """
    *filter_stages, (_, final_stage) = STAGES
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    materialized = []
    for _, stage in filter_stages:
        docs = materialize_step(stage, spark, docs, sf_dir)
        release_materialized(*materialized)
        materialized = [docs]
    return final_stage(spark, docs, sf_dir)
