"""Small test corpora. All texts and vectors are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Simulate cluster-scale joins, where nothing is small enough to broadcast and AQE splits skewed partitions.
SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}

# With auto-broadcast and AQE disabled, only the library's own salting can mitigate join skew.
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "One two",
    "É é ß İ",
    "a\u00a0b\u2003c d",
    "12 34 !?",
    "\0",
    "😀 日本語のテキスト",
    "it's we'll  \n\n  end ",
    "<|endoftext|>",
    "x" * 5000,
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [float("nan")] * 16,
    [float("-inf")] + [1.0] * 15,
    [1.0] * 3,
]

SYLLABLES = {
    "en": "th er ing on an wh st ed ly the".split(),
    "de": "sch ung ei ch keit ü tz pf ver ß".split(),
    "ru": "на по ст ов ени ть пр ко ый ся".split(),
}


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def make_embeddings_df(spark: SparkSession, rows) -> DataFrame:
    records = [
        (vec_id, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for vec_id, vector in rows
    ]
    return make_df(spark, "vec_id long, embedding array<float>", records).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names need quoting or collide with operators' internal columns. Each holds its own name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in ("a.b", "carried_2", "id", "count", *names)
        )
    )
