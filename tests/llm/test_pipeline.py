"""End-to-end tests that the corpus pipeline's output sequences reflect every stage."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm.__main__ import main
from quayside.llm.packing import DEFAULT_TOKENIZER_FILE
from quayside.llm.tokens import ID_TYPE, read_vocabulary
from quayside.storage import materialize
from tests.helpers import make_arrow_table, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def add_document_metadata(rows) -> list[tuple]:
    return [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in rows
    ]


@pytest.fixture
def run_over(spark, tmp_path):
    def run_pipeline(rows):
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, add_document_metadata(rows)),
            tmp_path / "documents.parquet",
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_removes_injected_noise_and_preserves_clean_text(run_over):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(9)}
    boilerplate = generate_text(rng, 12)
    passage = generate_text(rng, 60)
    noisy_texts = {
        doc_id: f"{clean_texts[doc_id]}\n{boilerplate}" for doc_id in range(5)
    }
    noisy_texts |= {
        5: f"{passage} {clean_texts[5]}",
        6: f"{clean_texts[6]} {passage}",
        20: clean_texts[7].upper(),
        21: "404",
        22: None,
    }

    tokens_by_doc = {}
    for seq in run_over((clean_texts | noisy_texts).items()).orderBy("start").collect():
        tokens_by_doc.setdefault(seq.doc_id, []).extend(
            np.frombuffer(seq.ids, ID_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_buffer(read_vocabulary(DEFAULT_TOKENIZER_FILE))
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == clean_texts | {4: noisy_texts[4]}


def test_stages_handle_edge_cases_and_filters_preserve_schema(spark):
    text = generate_text(random.Random(1), 80)
    rows = [
        *add_document_metadata(
            [*enumerate(EDGE_CASE_TEXTS), (None, text), (50, text), (50, text)]
        ),
        (None,) * 5,
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows),
        "score",
        "n_lines",
        "component_id",
        "removed",
        "length",
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, "unused"))
        assert filtered_df.dtypes == docs.dtypes and not filtered_df.isEmpty()
        assert filtered_df.filter(
            "NOT n_chars <=> length(text) OR n_lines != 'n_lines' OR removed != 'removed'"
        ).isEmpty()
    assert packing_stage(spark, docs, "unused").filter("start = 0").count() == len(rows)


def test_empty_corpus_returns_no_sequences(run_over):
    assert run_over([]).isEmpty()


def test_cli_runs_single_operator(spark, data_dir, tmp_path):
    main(["page_texts", str(data_dir / "sf0.001"), str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]
