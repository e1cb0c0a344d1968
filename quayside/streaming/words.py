"""Stateful streaming word count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.words import tokenize
from quayside.streaming.run import StreamRun
from quayside.warehouse import UpsertTable


def start_word_totals(
    lines_df: DataFrame, totals_table: UpsertTable, run: StreamRun
) -> StreamingQuery:
    """Start a query that maintains each word's count and its earliest and latest ``arrived_at``.

    State is never evicted. Each micro-batch upserts totals only for the words it contains.
    """
    word_totals_df = (
        tokenize(lines_df)
        .groupBy("word")
        .agg(
            F.count("*").alias("count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    totals_table.create(word_totals_df.schema, keys=["word"])
    return run.commit_batches(
        word_totals_df, {totals_table: totals_table.upsert}, "update"
    )
