"""Tests for the output files written by the text jobs."""

import random
from collections import Counter

import pytest

from quayside.errors import FolderInUseError
from quayside.jobs.text_reports import sort_text
from quayside.jobs.word_counts import merge_word_counts, run_word_count
from quayside.sources.text import read_tallies
from tests.compare import assert_rows
from tests.helpers import (
    configured,
    list_data_files,
    make_df,
    read_file_lines,
    write_file,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def generate_random_words(count: int) -> list[str]:
    """Generate words with quotes, unusual whitespace and characters whose sort order depends on the encoding."""
    rng = random.Random(1)
    return [
        "".join(rng.choices('aZé"#\\0ｚ😀\u00a0\v', k=rng.randint(1, 3)))
        for _ in range(count)
    ]


def test_word_count_files_are_sorted_with_no_duplicate_words(spark, tmp_path):
    words = generate_random_words(3000)
    write_file(tmp_path / "input/a.txt", " \t".join(words[:1000]) + "\r\n\n")
    write_file(tmp_path / "input/deeper/b.txt", "\f\n".join(words[1000:]))
    with configured(spark, NO_COALESCE_CONF):
        run_word_count(spark, str(tmp_path / "input"), str(tmp_path / "output"))

    words_by_file = [
        [line.split("\t")[0] for line in read_file_lines(file)]
        for file in list_data_files(tmp_path / "output")
    ]
    assert len(words_by_file) > 1
    assert all(
        file_words == sorted(file_words, key=str.encode) for file_words in words_by_file
    )
    assert_rows(
        read_tallies(spark, str(tmp_path / "output/part-*")), Counter(words).items()
    )


def test_rejects_existing_output_folder_even_if_empty(spark, tmp_path):
    write_file(tmp_path / "input/a.txt", "word")
    (tmp_path / "output").mkdir()
    with pytest.raises(FolderInUseError):
        run_word_count(spark, str(tmp_path / "input"), str(tmp_path / "output"))
    assert not list((tmp_path / "output").iterdir())


def test_merge_writes_invalid_lines_to_rejects_unchanged(spark, tmp_path):
    # The word count files and their malformed lines are synthetic test data.
    write_file(tmp_path / "runs/one/part-0", '"b\t1\nno tab \n')
    write_file(tmp_path / "runs/one/part 1 (é)", '"b\t4294967296\na\t1\n')
    write_file(tmp_path / "runs/two/part-0", "a\t2\n\na\t1\t1\n")
    totals_df = merge_word_counts(
        spark,
        str(tmp_path / "runs"),
        str(tmp_path / "output"),
        str(tmp_path / "rejects"),
    )

    def read_output_lines(folder: str) -> list[str]:
        return [
            line
            for file in list_data_files(tmp_path / folder)
            for line in read_file_lines(file)
        ]

    assert_rows(totals_df, [('"b', 4294967297, 1), ("a", 3, 2)])
    assert read_output_lines("output") == ['"b\t4294967297', "a\t3"]
    assert sorted(read_output_lines("rejects")) == ["", "a\t1\t1", "no tab "]


def test_sort_text_output_is_globally_sorted_in_filename_order(spark, tmp_path):
    texts = generate_random_words(2000) + [""] * 1000
    with configured(spark, NO_COALESCE_CONF):
        sort_text(
            make_df(
                spark, "text_lines", [(1, i, text) for i, text in enumerate(texts)]
            ),
            str(tmp_path / "out"),
        )
    lines_by_file = [
        read_file_lines(file) for file in list_data_files(tmp_path / "out")
    ]
    assert max(map(len, lines_by_file)) < 1000
    assert [line for lines in lines_by_file for line in lines] == sorted(
        texts, key=str.encode
    )
