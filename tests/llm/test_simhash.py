"""Tests comparing SimHash near-duplicate groups with a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from quayside.llm import plans
from quayside.llm.links import with_component_ids
from quayside.llm.simhash import (
    HammingIndex,
    drop_near_duplicates,
    compute_fingerprints,
    find_near_duplicate_groups,
)
from quayside.storage import materialize
from tests.compare import assert_rows, collect_rows
from tests.helpers import configured, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SHUFFLE_JOIN_CONF,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            fingerprints[left] ^ fingerprints[right]
        ).bit_count() <= max_distance and components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b C d E",
        generate_text(random.Random(1), 40_000),
        "tie " * 70_000,
    ]
    expected = [
        (i, to_signed_int64(reference_fingerprint(text)))
        for i, text in enumerate(texts)
    ]
    assert_rows(
        compute_fingerprints(make_documents_df(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize(
    "index",
    [
        HammingIndex(),
        HammingIndex(short_list=3, block_rows=40),
        HammingIndex(max_distance=7, short_list=20),
    ],
    ids=["short lists", "intersected and tiled", "one shared byte"],
)
def test_connected_components_match_brute_force(spark, index):
    rng, values = random.Random(1), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(8):
            # Build a chain where each step flips one bit in each of 3-5 bytes, near the default distance threshold.
            value ^= sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.choice([3, 4, 4, 5]))
            )
            values.add(value)
    values |= {
        value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for _ in range(250)
    }
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    fingerprints_df = make_df(
        spark,
        "id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )
    with configured(spark, SHUFFLE_JOIN_CONF):
        components_df = with_component_ids(
            fingerprints_df.select("id"), materialize(index.edges(fingerprints_df))
        )
        assert_rows(
            components_df,
            reference_connected_components(fingerprints, index.max_distance).items(),
        )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(1)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 50)
    rows = [(7, text), (3, text.upper()), (3, text.upper()), (9, f"{text} end")]
    rows += [(5, other_text), (None, other_text), (2, None), (4, "")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id"
    )
    groups = find_near_duplicate_groups(docs).drop("fingerprint")
    assert_rows(groups, [(7, 3), (3, 3), (3, 3), (9, 3), (5, 5), (2, 2), (4, 2)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "component_id"),
        [(doc_id, "component_id") for doc_id in (3, 5, None, 2)],
    )


def test_texts_with_same_id_are_grouped_and_deduplicated_independently(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 80) for seed in range(3)
    )
    docs = make_documents_df(
        spark, [(1, text_a), (5, text_a), (5, text_b), (5, text_c), (8, text_c)]
    )
    assert_rows(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        [(1, 1), (5, 1), (5, 5), (5, 5), (8, 5)],
    )
    assert_rows(drop_near_duplicates(docs), [(1, text_a), (5, text_b), (5, text_c)])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_rejects_max_distance_without_guaranteed_matching_byte():
    with pytest.raises(ValueError):
        HammingIndex(max_distance=8)


def test_sample_corpus_groups_match_reference(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    texts = collect_rows(
        spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(fingerprints).items()
    ]
    assert_rows(plans.simhash_groups(spark, input_dir), expected)
