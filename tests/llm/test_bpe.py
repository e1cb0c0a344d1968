"""Tests for the BPE prefix encoder, using tiktoken as the reference implementation."""

import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm import plans
from quayside.llm.bpe import DEFAULT_RANK_FILE, BytePairCodec, PrefixCoder
from quayside.llm.tokens import ID_TYPE, SPLIT_PATTERN, read_vocabulary
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text(
    "aaeilstv'1.-= \n\t\r\u00a0\u2003\u3000\x1c\x85éж日😀", max_size=40
)
HYPOTHESIS_SETTINGS = settings(max_examples=400, deadline=None, database=None)


def make_rank_file_encoder(rank_file: bytes):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), ID_TYPE
    ).tobytes()


@pytest.fixture(scope="module")
def ids_of():
    return make_rank_file_encoder(read_vocabulary(DEFAULT_RANK_FILE))


@pytest.fixture(scope="module")
def coder() -> PrefixCoder:
    return PrefixCoder(read_vocabulary(DEFAULT_RANK_FILE))


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
@example(["ends in blanks\n\n", "next"])
def test_encode_matches_tiktoken_and_round_trips(coder, ids_of, texts):
    encoded = coder.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(ids_of, texts))
    assert coder.decode(encoded).to_pylist() == [text.encode() for text in texts]


@HYPOTHESIS_SETTINGS
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_edit_matches_full_reencoding(coder, ids_of, prefix, removed, inserted, suffix):
    edited_ids = coder.edit(
        ids_of(prefix + removed + suffix),
        len(prefix.encode()),
        len(removed.encode()),
        inserted,
    )
    assert edited_ids == ids_of(prefix + inserted + suffix)


def test_incrementally_extended_table_encodes_every_prefix(coder, ids_of):
    word = generate_text(random.Random(1), 60).replace(" ", "").encode()
    prefix_table = [None]
    for n_bytes in range(1, len(word) + 1):
        coder.extend(prefix_table, word[:n_bytes])
    for n_bytes in range(len(word) + 1):
        assert np.array(
            coder.read_back(prefix_table, n_bytes), ID_TYPE
        ).tobytes() == ids_of(word[:n_bytes].decode())


@pytest.mark.parametrize("seed", range(20))
def test_encode_handles_unreachable_tokens_and_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)}
    )
    tokens = [bytes([value]) for value in range(256)] + rng.sample(
        multibyte_tokens, len(multibyte_tokens)
    )
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(300)]
    assert PrefixCoder(rank_file).encode(pa.array(texts)).to_pylist() == list(
        map(make_rank_file_encoder(rank_file), texts)
    )


def test_codec_handles_edge_case_and_very_long_texts(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 400_000),
        "ab" * 20_000,
        " " * 20_000,
    ]
    rows = [*enumerate(texts), (None, "again"), (None, "again")]
    codec = BytePairCodec(spark)
    encoded_df = with_conflicting_columns(
        make_documents_df(spark, rows), "value"
    ).select("doc_id", codec.encode("text").alias("ids"))
    result_df = encoded_df.select(
        "*",
        codec.decode("ids").alias("decoded"),
        codec.append("ids", F.lit("s")).alias("longer"),
    )
    assert_rows(
        result_df,
        [
            (doc_id, ids_of(text), (text or "").encode(), ids_of(f"{text or ''}s"))
            for doc_id, text in rows
        ],
    )
    assert make_documents_df(spark, []).select(codec.encode("text")).isEmpty()


def test_bpe_round_trip_on_sample_corpus(spark, data_dir, ids_of):
    folder = str(data_dir / "sf0.01")
    expected = [
        (
            doc_id,
            len(ids_of(text)) // 4,
            *(
                hashlib.sha256(data).hexdigest()
                for data in (ids_of(text), text.encode())
            ),
        )
        for doc_id, text in collect_rows(
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
        )
    ]
    assert_rows(plans.bpe_round_trip(spark, folder), expected)
