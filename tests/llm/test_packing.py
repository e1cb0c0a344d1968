"""Tests that packed sequences reassemble into the token IDs of the full documents."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quayside.llm import plans
from quayside.llm.packing import (
    DEFAULT_TOKENIZER_FILE,
    split_power_of_two_lengths,
    pack_documents,
    write_buckets,
)
from quayside.llm.tokens import ID_TYPE, read_vocabulary
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_buffer(read_vocabulary(DEFAULT_TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_splits_lengths_into_powers_of_two():
    doc_indices, lengths = split_power_of_two_lengths(
        np.array([1, 8, 21]), max_length=8
    )
    assert (doc_indices.tolist(), lengths.tolist()) == (
        [0, 1, 2, 2, 2, 2],
        [1, 8, 8, 8, 4, 1],
    )


def test_each_token_is_in_exactly_one_sequence(spark, ids_of):
    rng = random.Random(1)
    # Synthetic text with many characters that the split pattern treats specially.
    noise = [
        "".join(rng.choices("ast1'.é  \n\t\u00a0\u2003\x1c\x85日😀", k=200))
        for _ in range(200)
    ]
    texts = [*EDGE_CASE_TEXTS, *noise, generate_text(rng, 30_000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "length", "ids", "task"
    )
    sequences = pack_documents(docs).orderBy("doc_id", "start").collect()

    tokens_by_doc = defaultdict(list)
    for seq in sequences:
        assert seq.start == len(
            tokens_by_doc[seq.doc_id]
        ) and seq.length in 2 ** np.arange(12)
        assert len(seq.ids) == 4 * seq.length
        tokens_by_doc[seq.doc_id] += np.frombuffer(seq.ids, ID_TYPE).tolist()
    assert tokens_by_doc == dict(enumerate(map(ids_of, texts)))
    assert all(seq.doc_tokens == len(tokens_by_doc[seq.doc_id]) for seq in sequences)

    sequences.sort(key=lambda seq: (-seq.length, seq.bucket_place))
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))


def test_packs_duplicate_and_null_id_rows_and_partitions_by_length(spark, tmp_path):
    sequences = pack_documents(
        make_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)])
    )
    assert_rows(
        sequences.select("doc_id", "start", "length"),
        [*[(1, 0, 2), (1, 2, 1)] * 2, (None, 0, 1)],
    )
    write_buckets(sequences, str(tmp_path / "buckets"))
    assert sorted(path.name for path in tmp_path.glob("buckets/length=*")) == [
        "length=1",
        "length=2",
    ]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"max_length": 1000}, {"tokenizer": "word_bpe_49k.json"}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        pack_documents(make_documents_df(spark, []), **settings)


def test_sample_corpus_checksums_match_reference(spark, data_dir, ids_of):
    input_dir = str(data_dir / "sf0.001")
    texts = collect_rows(
        spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    )
    tokens_by_doc = {doc_id: np.array(ids_of(text), ID_TYPE) for doc_id, text in texts}
    sequences = plans.packed_sequences(spark, input_dir).collect()
    assert sum(seq.length for seq in sequences) == sum(map(len, tokens_by_doc.values()))
    assert all(
        seq.ids_crc32
        == zlib.crc32(tokens_by_doc[seq.doc_id][seq.start :][: seq.length])
        for seq in sequences
    )
