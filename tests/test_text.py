"""Tests for text cleaning, tokenisation and word comparison. All texts, names and links are synthetic."""

import random
import time

from pyspark.sql import functions as F

from spellclock.functions import edits
from spellclock.functions.text import clean_text, token_count, tokens
from tests import brute_force
from tests.awkward import EDGE_CASE_TEXTS
from tests.builders import make_df
from tests.compare import assert_same_rows


def evaluate_on_texts(spark, texts, expression) -> dict:
    return dict(
        make_df(spark, [(text,) for text in texts], "text STRING")
        .select("text", expression)
        .collect()
    )


def test_default_cleaning_removes_text_following_a_tag(spark):
    expected = {
        "Hi @bo how are you?": "hi you",
        "a #tag": "a tag",
        "RT @a: Hello World! it's": " its",
        "a #x\nsecond line @y z end": "a second line end",
        "#foo\r\nbar baz": "bar baz",
        "#\nnext line": "\nnext line",
        "ONE\u2028#two three\u2028four five": "one\u2028five",
        "x #y\x1cz w\x1cq": "x q",
        "see https://example.invalid/AbC now": "see httpsexampleinvalidabc now",
        "éRT RTé RT": "ért rté ",
        "don’t “quote” a &amp; b_c-d": "don’t “quote” a amp bcd",
        "": "",
        None: None,
    }
    assert evaluate_on_texts(spark, expected, clean_text("text")) == expected


def test_cleaning_by_word_keeps_words_following_a_tag(spark):
    expected = {
        "Hi @bo how are you?": "hi  how are you",
        "mail@example.invalid and #one#two # three": "mail and   three",
        "see https://example.invalid/AbC now": "see  now",
        "HTTP://kept http:// RThttp://x": "httpkept http ",
    }
    assert (
        evaluate_on_texts(
            spark, expected, clean_text("text", by_word=True, strip_links=True)
        )
        == expected
    )


def test_cleaning_and_tokenisation_match_python_reference_on_random_unicode(spark):
    rng = random.Random(0)
    fragments = [
        *"aZé😀𝐀²İ_#@#@.'-    \n\r\t\x0b\x1f\x85\xa0\u0301\u200b\u2028\u3000",
        "RT",
        "RT",
    ]
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(4000)
    } | set(EDGE_CASE_TEXTS[1:])
    assert evaluate_on_texts(spark, texts, clean_text("text")) == {
        text: brute_force.clean(text) for text in texts
    }
    assert evaluate_on_texts(spark, texts, tokens(clean_text("text"))) == {
        text: brute_force.tokens(text) for text in texts
    }


def test_very_long_text_is_not_truncated(spark):
    text = "word😀 " * 50_000 + "x" * 50_000 + " #tag " + "😀y" * 50_000 + " last"
    assert evaluate_on_texts(spark, [text, None], token_count(clean_text("text"))) == {
        text: 50_002,
        None: 0,
    }


def test_long_tag_sequences_are_fully_cleaned_in_linear_time(spark):
    expected = {
        "a " + "#" * 200_000 + "z": "a z",
        "#x" * 100_000: "x" * 100_000,
        "@" * 200_000 + " z": "z",
    }
    evaluate_on_texts(spark, ["warm up"], clean_text("text"))
    start = time.perf_counter()
    assert evaluate_on_texts(spark, expected, clean_text("text")) == expected
    assert time.perf_counter() - start < 10


def test_letter_signature_filter_has_no_false_negatives(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("aabcé😀A1", k=rng.randint(1, 7))) for _ in range(4000)
    ]
    pairs = [
        (left, right, brute_force.distance(left, right))
        for left, right in zip(words[::2], words[1::2])
    ]
    signatures_df = make_df(
        spark, pairs, "one STRING, other STRING, apart INT"
    ).withColumns(
        {
            "one_letters": edits.letter_signature("one"),
            "other_letters": edits.letter_signature("other"),
        }
    )
    result_df = signatures_df.select(
        edits.may_be_within_distance("one_letters", "other_letters", "apart"),
        "apart",
        edits.bounded_levenshtein("one", "other", 3),
    )
    assert_same_rows(
        result_df,
        [
            (True, distance, distance if distance <= 3 else None)
            for _, _, distance in pairs
        ],
    )


def test_swap_detection_and_common_affix_stripping(spark):
    expected = [
        ("form", "from", True, "or"),
        ("a😀b", "ab😀", True, "😀b"),
        ("same", "same", False, ""),
        ("helllo", "hello", False, "l"),
        ("helo", "hello", False, ""),
        ("abcd", "badc", False, "abcd"),
    ]
    word, other = F.col("word"), F.col("other")
    pairs_df = make_df(
        spark, [row[:2] for row in expected], "word STRING, other STRING"
    )
    assert_same_rows(
        pairs_df.select(
            "*", edits.is_swap(word, other), edits.strip_common_affixes(word, other)
        ),
        expected,
    )
