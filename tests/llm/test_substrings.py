"""Tests for substring deduplication against brute force."""

from random import Random

import pytest

from spellclock.llm.substrings import remove_duplicate_substrings
from tests.compare import assert_same_rows, plan_of
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


@pytest.mark.parametrize("window", [1, 8, 35])
def test_removes_exactly_the_duplicate_windows_regardless_of_block_alignment(
    spark, window
):
    rng, texts = Random(window), list(EDGE_CASE_TEXTS)
    for offset in range(window + 2):
        passage = prose(rng, window - 1 + offset % 3, 10**9)
        texts += [
            f"{prose(rng, offset)} {passage}",
            f"{prose(rng, rng.randrange(40))}\n{passage} tail{offset}",
        ]
    common_suffix = prose(rng, 60)
    texts += [f"{prose(rng, 20)} {common_suffix}" for _ in range(300)] + [
        prose(rng, 400, 2),
        prose(rng, 30_000),
    ]
    rows = [*enumerate(texts), (None, prose(rng, 50)), *[(-1, prose(rng, 50))] * 2]

    result_rows = remove_duplicate_substrings(
        documents(spark, rows), window, segment_bytes=20_000
    ).collect()
    expected_words = brute_force.remove_repeated_ngrams(
        [text for _, text in rows], window
    )
    word_counts = [len(brute_force.split_on_whitespace(text)) for _, text in rows]
    expected = [
        (doc_id, count, count - len(words), words)
        for (doc_id, _), count, words in zip(rows, word_counts, expected_words)
    ]
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.split_on_whitespace(row.text),
        )
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_duplicate_spans_are_maximal_and_all_passes_reuse_one_text_shuffle(spark):
    result_df = remove_duplicate_substrings(
        documents(spark, [(1, "x\na b c d e y"), (2, "a b c d e"), (3, "A b c")]), 3
    )
    rows = sorted(result_df.collect())
    assert [(row.text, [tuple(span) for span in row.repeats]) for row in rows] == [
        ("x\ny", [(1, 6)]),
        ("", [(0, 5)]),
        ("A b c", []),
    ]
    assert plan_of(result_df).count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(remove_duplicate_substrings(documents(spark, [])), [])
