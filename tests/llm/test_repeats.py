"""Tests for line and passage deduplication against brute-force reference implementations."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    replace_words,
    make_docs_df,
    sort_rows,
    random_words,
)
from tests.support import physical_plan, rows
from tillwise.llm import repeated_passages
from tillwise.llm.repeated_lines import remove_repeated_lines
from tillwise.llm.repeated_passages import remove_repeated_passages


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    lines = ["a", " a\r", "b", "c", "d", "é", "f", "", "  "]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    docs = list(
        enumerate([*texts, "\n".join(random_words("long", 30_000) * 2)], start=-5)
    )
    result_df = remove_repeated_lines(make_docs_df(spark, docs), window=window)
    assert rows(
        result_df, "doc_id", "text", "n_removed_lines"
    ) == brute_force.without_repeated_lines(docs, window)
    assert "Arrow" not in physical_plan(result_df)


def test_line_dedup_counts_duplicate_rows_once_and_ignores_null_ids(spark):
    menu = "home\nabout\ncontact"
    docs_df = make_docs_df(
        spark,
        [
            (1, menu),
            (1, menu),
            (2, f"title\n{menu}\nend\n"),
            (3, menu),
            (3, menu),
            (None, menu),
        ],
    )
    result_df = remove_repeated_lines(
        docs_df.withColumnRenamed("hits", "N_Removed_Lines")
    )
    assert result_df.columns == [
        *(name for name in docs_df.columns if name != "hits"),
        "n_removed_lines",
    ]
    assert rows(result_df, "doc_id", "text") == [
        (None, menu),
        (1, menu),
        (1, menu),
        (2, "title\nend\n"),
        (3, ""),
        (3, ""),
    ]


def assert_passages_equal_brute_force(spark, docs, window):
    result_df = remove_repeated_passages(make_docs_df(spark, docs), window=window)
    actual = [
        (*row[:3], brute_force.words(row[3]))
        for row in rows(result_df, "doc_id", "n_words", "n_removed", "text")
    ]
    expected = brute_force.without_repeated_passages(docs, window)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert sort_rows(actual) == sort_rows(expected)


@pytest.mark.parametrize(
    ("window", "letters"), [(1, "abcdefghijklmnopqrstuvwxyz"), (6, "abcd"), (11, "ab")]
)
def test_overlapping_passages_match_brute_force_across_shards_and_automata(
    spark, monkeypatch, window, letters
):
    monkeypatch.setattr(repeated_passages, "STRETCHES_PER_SHARD", 16)
    monkeypatch.setattr(repeated_passages, "PHRASES_PER_AUTOMATON", 5)
    rng = random.Random(window)
    docs = [
        (rng.randrange(-50, 100), " ".join(rng.choices(letters, k=rng.randrange(50))))
        for _ in range(120)
    ]
    assert_passages_equal_brute_force(
        spark, [*docs, docs[0], (None, docs[1][1])], window
    )


def test_long_passages_match_brute_force(spark):
    rng = random.Random(2)
    source_words = random_words("source", 1500)
    long_doc = random_words("long", 80_000)
    texts = [
        long_doc,
        replace_words(long_doc, range(0, 80_000, 997)),
        ["la"] * 200,
        ["la"] * 49,
        ["la"] * 50,
    ]
    for i in range(80):
        start = rng.randrange(1300)
        length = rng.choice([49, 50, 51, 99, 100, 101, 200])
        passage = replace_words(
            source_words[start : start + length], rng.sample(range(200), i % 3), i
        )
        texts.append(
            random_words((i, "before"), i % 4)
            + passage
            + random_words((i, "after"), i % 5)
        )
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    assert_passages_equal_brute_force(
        spark, list(zip(rng.sample(range(1000), len(texts)), texts)), 50
    )


def test_passage_dedup_preserves_remaining_text_and_other_columns(spark):
    docs_df = make_docs_df(
        spark, [(1, "a b c"), (2, " né\n\na  b\tc  x\n"), (3, "y a b c"), (4, None)]
    )
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    expected = [
        (1, "a b c", 3, 0),
        (2, " né\n\nx\n", 5, 3),
        (3, "y ", 4, 3),
        (4, None, 0, 0),
    ]
    assert rows(result_df) == [
        (*row[:2], *CONFLICTING_COLUMNS, *row[2:]) for row in expected
    ]


@pytest.mark.parametrize("remove", [remove_repeated_lines, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert rows(remove(make_docs_df(spark, []))) == []
