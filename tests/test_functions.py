"""Tests comparing column functions with hand-written expected values and Python's CSV writer."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.column_types import infer_column_type
from quayside.functions.csv_fields import (
    MISSING_MARKERS,
    OBJECT_CSV,
    STAGED_CSV,
    null_if_missing,
    strict_integer,
)
from quayside.functions.people import DEFAULT_AGE_RULES, AgeRules, fold_name, given_name
from quayside.functions.ranges import band, in_range
from quayside.functions.text import fold_word, is_tally, words_of
from tests.compare import assert_rows
from tests.helpers import timestamp_at, make_df


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert_rows(
        input_df.select("value", column_fn(F.col("value")).alias("result")),
        expected.items(),
    )


@pytest.mark.parametrize(
    ("dialect", "options"),
    [
        (OBJECT_CSV, {}),
        (
            STAGED_CSV,
            {"doublequote": False, "escapechar": "\\", "quoting": csv.QUOTE_ALL},
        ),
    ],
)
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a,"\\ \né', max_size=6), min_size=1, max_size=5), min_size=30
    )
)
def test_csv_fields_round_trip(spark, dialect, options, records):
    def encode(fields: list[str]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, **options).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert_maps(spark, dialect.fields, {encode(fields): fields for fields in records})


def test_long_quoted_field_does_not_cause_stack_overflow(spark):
    assert_maps(
        spark,
        OBJECT_CSV.fields,
        {'1,"' + 'a""' * 100_000 + '",': ["1", 'a"' * 100_000, ""]},
    )
    assert_maps(
        spark, STAGED_CSV.fields, {'"' + 'a\\"' * 100_000 + '"': ['a"' * 100_000]}
    )


def test_missing_markers_match_whole_fields_exactly(spark):
    unchanged = {text: text for text in (" ", " NA", "na", "Null", "none", "NAN")}
    assert_maps(
        spark, null_if_missing, dict.fromkeys([None, "", *MISSING_MARKERS]) | unchanged
    )


def test_strict_integer_parsing(spark):
    valid = {
        "+030": 30,
        "-0": 0,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 30 + "7": 7,
    }
    invalid = dict.fromkeys(
        ["", "30.0", " 30", "30\n", "1e3", "+", "2147483648", "٣٠", None]
    )
    assert_maps(spark, strict_integer, valid | invalid)


def test_infers_first_type_compatible_with_all_values(spark):
    expected_types = {
        ("1", "+030", None): "bigint",
        ("1", "9223372036854775808"): "double",
        ("-.5", "5.", "1E3", "2"): "double",
        ("True", "fALSE"): "boolean",
        ("true", "1"): "string",
        ("T", "F"): "string",
        ("1d",): "string",
        (" 1",): "string",
        ("1\n",): "string",
        (".",): "string",
        ("2025-01-01",): "string",
        (None,): "string",
    }
    values_df = make_df(
        spark,
        "no int, value string",
        [(i, value) for i, values in enumerate(expected_types) for value in values],
    )
    assert_rows(
        values_df.groupBy("no").agg(infer_column_type(F.col("value"))),
        enumerate(expected_types.values()),
    )


def test_ranges_are_half_open(spark):
    assert_maps(
        spark,
        lambda age: in_range(age, 35, 50),
        {34: False, 35: True, 49: True, 50: False},
        "int",
    )
    assert_maps(
        spark, lambda age: in_range(age, None, None), {-1: True, None: False}, "int"
    )


def test_age_bands(spark):
    expected = {
        24: "under-25",
        25: "young",
        34: "young",
        35: "middle-aged",
        49: "middle-aged",
        50: "senior",
    }
    assert_maps(spark, DEFAULT_AGE_RULES.band_of_any, expected | {None: None}, "int")
    assert_maps(
        spark,
        AgeRules(18, (), ("adult",)).band_of_any,
        {17: "under-18", 18: "adult"},
        "int",
    )


@pytest.mark.parametrize(
    ("edges", "labels"), [((1, 2), ("a", "b")), ((2, 2), ("a", "b", "c"))]
)
def test_rejects_inconsistent_bands(spark, edges, labels):
    with pytest.raises(ValueError):
        band(F.col("age"), edges, labels)


def test_normalizes_names_and_extracts_given_name(spark):
    assert_maps(
        spark,
        fold_name,
        {"  Ada   RAY ": "ada ray", "a\u00a0\tB": "a\u00a0\tb", " ": None, None: None},
    )
    assert_maps(
        spark,
        given_name,
        {"  Ada Ray": "ada", "Ray, Ada": "ray,", "A\u00a0B C": "a\u00a0b", " ": None},
    )


def test_splits_words_on_only_five_whitespace_characters(spark):
    expected = {
        ' a\t"B",\f\r\nc ': ["a", '"B",', "c"],
        "a\u00a0b\vc\u2003d": ["a\u00a0b\vc\u2003d"],
        " ": [],
    }
    assert_maps(spark, words_of, expected)


def test_word_normalization_strips_only_outer_punctuation(spark):
    assert_maps(
        spark,
        fold_word,
        {'"Don\'t!"': "don't", "(E\u0301)": "e\u0301", "#7": "7", "...": "", "😀": ""},
    )


def test_validates_word_count_lines(spark):
    # The malformed lines are synthetic test data.
    invalid = ["", "\t1", "a", "a\t", "a\t1\t2", "a\t-1", "a\t1 ", "a\t" + "9" * 16]
    assert_maps(
        spark,
        is_tally,
        dict.fromkeys(invalid, False) | {'" a\t007': True, "a\t" + "9" * 15: True},
    )
