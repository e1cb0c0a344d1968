"""Tests comparing substring deduplication with a reference that counts every sliding window."""

import random
from collections import Counter

import pytest

from quayside.llm import plans
from quayside.llm.documents import alias_passthrough_columns
from quayside.llm.substrings import _candidate_excerpts, remove_repeated_passages
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.helpers import configured, max_partition_rows, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SHUFFLE_JOIN_CONF,
    NO_BROADCAST_NO_AQE_CONF,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def reference_remove_substrings(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    ngram_counts = Counter(
        words[start : start + window]
        for _, words in tokenized
        for start in range(len(words) - window + 1)
    )
    results = []
    for doc_id, words in tokenized:
        removed_indices = {
            start + offset
            for start in range(len(words))
            if ngram_counts[words[start : start + window]] > 1
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                tuple(word for i, word in enumerate(words) if i not in removed_indices),
            )
        )
    return results


def assert_matches_reference(spark, rows: list[tuple], window: int, **settings) -> None:
    with configured(spark, SHUFFLE_JOIN_CONF):
        cleaned_df = remove_repeated_passages(
            make_documents_df(spark, rows), window, **settings
        )
        actual = collect_rows(
            cleaned_df.select("doc_id", "n_words", "n_removed", "text")
        )
    assert_rows(
        [(*row[:3], split_words(row[3])) for row in actual],
        reference_remove_substrings(rows, window),
    )


@pytest.mark.parametrize(
    "shard_excerpts", [1024, 2], ids=["roomy shards", "crowded anchors"]
)
def test_injected_passages_of_varying_length_match_reference(spark, shard_excerpts):
    rng = random.Random(1)
    source_words = generate_text(rng, 1500).split()

    def sample_passage() -> str:
        start = rng.randrange(len(source_words))
        return rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + rng.choice([20, 34, 35, 36, 90])]
        )

    texts = [
        " ".join(
            f"{generate_text(rng, rng.randrange(40))} {sample_passage()}"
            for _ in range(2)
        )
        for _ in range(40)
    ]
    repeated_passage = generate_text(rng, 35)
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 35,
        "b " * 36,
        "c d e " * 900,
        f"{repeated_passage} {generate_text(rng, 60_000)} {repeated_passage}",
        repeated_passage.upper(),
    ]
    duplicate_row = (100, generate_text(rng, 50))
    edge_case_id_rows = [
        (101, sample_passage()),
        (101, generate_text(rng, 80)),
        (None, texts[0]),
    ]
    assert_matches_reference(
        spark,
        [*enumerate(texts), duplicate_row, duplicate_row, *edge_case_id_rows],
        35,
        shard_excerpts=shard_excerpts,
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(1, "abcdefgh"), (7, "abcd"), (14, "ab")]
)
def test_random_overlapping_repeats_match_reference(spark, window, alphabet):
    rng = random.Random(window)
    rows = [
        (i, " ".join(rng.choices(alphabet, k=rng.randrange(70)))) for i in range(80)
    ]
    assert_matches_reference(spark, [*rows, (80, "once")], window, shard_excerpts=16)


def test_preserves_remaining_text_byte_for_byte(spark):
    rows = [
        (1, "x y z\nkept  é\tx y z\nend "),
        (2, " x y z "),
        (3, " left\r\n alone "),
        (4, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "covered", "text_hash", "n_words", "cut"
    )
    cleaned_df = remove_repeated_passages(docs, window=3)
    assert cleaned_df.columns == [*docs.columns, "n_removed", "removed"]
    expected = [
        (1, "kept  é\nend ", [0, 5], [3, 8]),
        (2, "", [0], [3]),
        (*rows[2], [], []),
        (*rows[3], [], []),
    ]
    assert_rows(
        cleaned_df.select("doc_id", "text", "removed.start", "removed.end"), expected
    )


def test_common_phrase_does_not_cause_shard_skew(spark):
    rng = random.Random(1)
    phrase = generate_text(rng, 30)
    docs = make_documents_df(
        spark,
        [
            (i, f"{generate_text(rng, 12)} {phrase} {generate_text(rng, 12)}")
            for i in range(1500)
        ],
    )
    excerpts = _candidate_excerpts(
        alias_passthrough_columns(docs).selectExpr("*", "hash(text) AS text_hash"),
        35,
        shard_excerpts=32,
    )
    assert excerpts.groupBy("anchor").count().agg({"count": "max"}).first()[0] < 300


def test_texts_are_shuffled_only_once(spark, data_dir):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        cleaned_df = plans.substring_dedup(spark, str(data_dir / "sf0.001"))
        cleaned_df.collect()
    assert (
        get_query_plan(cleaned_df).split("Initial Plan")[0].count("documents.parquet")
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        plans.substring_dedup(spark, input_dir),
        plans.WORDS_OUTSIDE_REPEATS_SQL,
        input_dir,
    )


@pytest.mark.parametrize(
    "shard_excerpts", [2**20, 1], ids=["hot anchor", "crowded anchor"]
)
def test_passage_in_every_document_does_not_cause_partition_skew(spark, shard_excerpts):
    passage = generate_text(random.Random(6), 35)
    docs = make_documents_df(spark, ((i, passage) for i in range(6000))).selectExpr(
        "*", "hash(text) AS text_hash"
    )
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        excerpts = _candidate_excerpts(docs, 35, shard_excerpts)
        assert excerpts.count() == 6000 and max_partition_rows(excerpts) < 2000
