"""Tests for language profile computation and language identification accuracy on held-out texts."""

import random

import numpy as np
import pytest

from quayside.errors import QuaysideError
from quayside.llm import language, plans
from quayside.llm.arrays import splitmix64
from quayside.llm.language import LanguageModel, profile
from tests.compare import assert_rows, collect_rows
from tests.helpers import make_df
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tagged(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 100, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    return make_df(
        spark,
        "text string, lang string",
        [*rows, (None, "en"), ("untagged", None), ("123", "digits")],
    )


@pytest.fixture(scope="module")
def model(tagged) -> LanguageModel:
    return LanguageModel.fit(tagged)


def test_profile_is_weighted_sum_of_trigram_vectors():
    def make_letter_vector(letter: str) -> np.ndarray:
        packed = splitmix64(
            np.uint64(ord(letter) << 32) | np.arange(4, dtype=np.uint64)
        )
        return 1 - 2 * np.unpackbits(packed.view(np.uint8)).astype(int)

    trigram_counts = {"\0ab": 2, "abé": 1, "bé\0": 1, "ab\0": 1}
    vectors = [
        np.roll(make_letter_vector(a), 128)
        * np.roll(make_letter_vector(b), 64)
        * make_letter_vector(c)
        for a, b, c in trigram_counts
    ]
    for n_repeats in (1, 70_000):
        expected = sum(
            round((n_repeats * count) ** 0.5) * vector
            for count, vector in zip(trigram_counts.values(), vectors)
        )
        assert (profile("AbÉ, 12 ab " * n_repeats, 256) == expected).all()


@pytest.mark.parametrize("stretch", [1, 2, 7])
def test_profile_is_independent_of_chunk_size(stretch, monkeypatch):
    text = generate_text(random.Random(4), 30, "de")
    expected = profile(text)
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", stretch)
    assert (profile(text) == expected).all()


def test_prototype_is_normalized_profile_of_all_text_in_language(tagged, model):
    german_profile = profile(
        " ".join(text for text, lang in collect_rows(tagged) if lang == "de")
    )
    assert model.prototypes[0] == pytest.approx(
        german_profile / np.linalg.norm(german_profile)
    )


def test_repeated_word_does_not_dominate_prediction(spark, model):
    docs_df = make_documents_df(
        spark, [(1, generate_text(random.Random(5), 200, "de") + " the" * 200)]
    )
    assert_rows(model.identify(docs_df).select("lang_pred"), [("de",)])


def test_fit_ignores_partitioning_and_languages_without_letters(tagged, model):
    assert model.languages == ("de", "en", "ru")
    assert (
        LanguageModel.fit(tagged.repartition(5)).prototypes == model.prototypes
    ).all()


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    rng = random.Random(2)
    mostly_german = (
        f"{generate_text(rng, 5000, 'en')} {generate_text(rng, 50_000, 'de')}"
    )
    rows = [
        (1, generate_text(rng, 8, "ru").upper()),
        (2, mostly_german),
        (None, None),
        (4, ""),
        (4, ""),
        (5, "12 -- 😀"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "score", "verdict"
    )
    predictions_df = model.identify(docs_df)
    assert predictions_df.columns == [*docs_df.columns, "lang_pred"]
    expected = [
        (1, "ru", True),
        (2, "de", True),
        *((doc_id, "und", False) for doc_id in (None, 4, 4, 5)),
    ]
    assert_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0 AND score <= 1"),
        expected,
    )


def test_text_in_unknown_script_is_filtered_out(spark, model):
    rows = [
        (1, generate_text(random.Random(3), 5)),
        (2, "Αυτό είναι ένα κείμενο σε άλλη γραφή"),
        (3, None),
        (4, "404"),
    ]
    assert_rows(model.keep_recognised(make_documents_df(spark, rows)), rows[:1])


def test_ties_are_broken_alphabetically(spark):
    tied_df = make_df(
        spark, "text string, lang string", [("same words", "b"), ("same words", "a")]
    )
    assert_rows(
        LanguageModel.fit(tied_df).identify(tied_df).select("lang_pred"),
        [("a",), ("a",)],
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark, tagged):
    empty_model = LanguageModel.fit(tagged.limit(0))
    docs_df = make_documents_df(spark, [(1, "word"), (2, "7")])
    assert_rows(
        empty_model.identify(docs_df), [(1, "word", "und", 0.0), (2, "7", "und", 0.0)]
    )
    assert_rows(empty_model.keep_recognised(docs_df), [(1, "word")])
    assert empty_model.identify(docs_df.limit(0)).isEmpty()


def test_fit_raises_on_too_many_languages(tagged, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(QuaysideError):
        LanguageModel.fit(tagged)


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    predictions_df = plans.language_id(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id"
    )
    matches = [
        is_correct
        for (is_correct,) in collect_rows(
            predictions_df.filter("held_out").selectExpr("lang = lang_pred")
        )
    ]
    assert len(matches) > 150 and np.mean(matches) >= 0.98
