"""Tests for boilerplate removal against a pure Python reference, and for the line index lifecycle."""

import random
from collections import defaultdict

import pytest

from quayside.errors import QuaysideError
from quayside.llm import plans
from quayside.llm.lines import LineIndex, BoilerplateRule, drop_repeated_lines
from quayside.storage import SharedPath, materialize
from tests.compare import assert_matches_sql, assert_rows
from tests.helpers import configured, max_partition_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SHUFFLE_JOIN_CONF,
    NO_BROADCAST_NO_AQE_CONF,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

NOTICE = "All rights reserved by the makers of this made-up site."


def reference_deduplicate_lines(rows: list[tuple]) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    owner_by_line = {
        key: max(doc_ids)
        for key, doc_ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(doc_ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    line_pool = [
        *(generate_text(rng, 9) for _ in range(60)),
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        f"\u00a0{NOTICE}",
    ]

    def make_variant(line: str) -> str:
        return (
            rng.choice(["", " \t"])
            + rng.choice([line, line.encode().upper().decode()])
            + rng.choice(["", "\r"])
        )

    texts = [
        "\n".join(
            map(
                make_variant,
                rng.choices(line_pool + [NOTICE] * 12, k=rng.randint(1, 6)),
            )
        )
        for _ in range(110)
    ]
    texts += [*EDGE_CASE_TEXTS, NOTICE, "\n".join([NOTICE, "short"] * 30_000)]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *documents,
        *documents[:30],
        (None, NOTICE),
        (2**63 - 1, f"{NOTICE}\n{NOTICE}"),
        (-(2**63), NOTICE),
    ]


@pytest.mark.parametrize("n_batches", [1, 4])
def test_line_dedup_matches_reference_for_any_batch_count(spark, rows, n_batches):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "unwanted", "n_lines", "owner"
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        cleaned_df = drop_repeated_lines(docs_df, n_batches=n_batches)
        assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
        assert_rows(
            cleaned_df.select("doc_id", "text", "n_lines", "n_dropped"),
            reference_deduplicate_lines(rows),
        )


def test_index_resumes_and_compacts_with_out_of_order_batches(spark, rows, tmp_path):
    level_sizes = []
    for batch_no in range(5):
        index = LineIndex(spark, str(tmp_path), runs_per_level=2)
        index.add(
            make_documents_df(
                spark, [row for row in rows if (row[0] or 0) % 5 == batch_no]
            )
        )
        level_sizes.append([len(level) for level in index.levels])
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert_rows(
        index.clean(make_documents_df(spark, rows)), reference_deduplicate_lines(rows)
    )
    with pytest.raises(QuaysideError):
        LineIndex(spark, str(tmp_path), BoilerplateRule(min_docs=2))


def test_known_boilerplate_is_excluded_from_later_runs(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    index.add(make_documents_df(spark, [(doc_id, NOTICE) for doc_id in range(10, 15)]))
    index.add(make_documents_df(spark, [(1, NOTICE), (2, NOTICE[::-1])]))
    assert [
        spark.read.parquet(str(index.folder / run)).count() for run in index.levels[0]
    ] == [1, 1]


def test_retry_after_failed_manifest_write_does_not_double_count(
    spark, tmp_path, monkeypatch
):
    batch_df = make_documents_df(spark, [(doc_id, NOTICE) for doc_id in range(3)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SharedPath, "create_json", lambda path, content: 1 / 0)
        LineIndex(spark, str(tmp_path)).add(batch_df)
    index = LineIndex(spark, str(tmp_path))
    index.add(batch_df)
    assert index.boilerplate().isEmpty()


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_lines(make_documents_df(spark, [])).isEmpty()


def test_line_dedup_matches_sql_on_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(
        plans.line_dedup(spark, folder), plans.LINES_OUTSIDE_BOILERPLATE_SQL, folder
    )


def test_hot_line_key_is_spread_across_partitions(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path))
    occurrences_df = materialize(
        index.rule.sightings(
            make_documents_df(spark, ((doc_id, NOTICE) for doc_id in range(6000)))
        )
    )
    index.add_sightings(occurrences_df)
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        duplicates_df = index.surplus(occurrences_df)
        assert (
            duplicates_df.count() == 5999 and max_partition_rows(duplicates_df) < 2000
        )
