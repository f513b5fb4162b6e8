"""Tests for the parameter sweep over spell-check thresholds. All texts and typos are synthetic."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from spellclock.operators.scoring import score
from spellclock.rules import MatchRules
from spellclock.stats.sensitivity import THRESHOLD_NAMES, run_parameter_sweep
from tests.builders import DAY_1, DAY_2, low_broadcast_session, make_dictionary, make_df
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.traffic import measure_shuffle_rows

CLEANED_POSTS_SCHEMA = (
    "day STRING, id BIGINT, lang STRING, clean_text STRING, time_bucket STRING"
)
WORDS = ["cat", "hello", "world", "letters"]
# Enough typos for the match results to exceed the broadcast limit of low_broadcast_session.
TYPOS = [f"hel{first}{second}" for first, second in product("abcdefg", repeat=2)]


@pytest.mark.parametrize(
    "listed", [WORDS, WORDS + TYPOS[5:]], ids=["short list", "long list"]
)
def test_sweep_totals_match_scoring_each_setting_separately(either_spark, listed):
    rows = [
        *[(DAY_1, 1, "en", "hello wrld cat", "night")] * 2,
        (DAY_1, 1, "en", "letrs letters", "morning"),
        (DAY_1, 1, "en", None, "evening"),
        (DAY_1, 1, None, "hello", None),
        (DAY_2, 1, "en", "cta zzzzzz", "night"),
        (DAY_1, 2, "en", "", "afternoon"),
        (DAY_1, 3, "zen", "hello", "afternoon"),
        (DAY_1, None, "en", "hello", "afternoon"),
        (None, 4, "en", "hello", "afternoon"),
        (DAY_1, 5, "en", " ".join(TYPOS), "dusk"),
        *[(DAY_2, 6, "en", "world worlds zzzzzz", "morning")] * 150,
    ]
    cleaned_df = make_df(either_spark, rows, CLEANED_POSTS_SCHEMA)
    dictionary = make_dictionary(either_spark, en=listed)
    settings = [MatchRules(3, 2, 2), MatchRules(6, 1, 1), MatchRules(3, 0, 1)]
    expected = []
    for rules in settings:
        by_bucket = score(cleaned_df, dictionary, rules).groupBy("time_bucket")
        totals_df = by_bucket.agg(
            F.count("*"),
            F.sum("num_words"),
            F.sum("num_mistakes"),
            F.avg("mistake_ratio"),
        )
        expected += [
            (*(getattr(rules, name) for name in THRESHOLD_NAMES), *row)
            for row in collect_sorted_rows(totals_df)
        ]
    assert_same_rows(run_parameter_sweep(cleaned_df, dictionary, settings), expected)


def test_sweep_shuffles_posts_once_without_shuffling_in_dictionary_tokens(
    spark, tmp_path
):
    session = low_broadcast_session(spark)
    texts = ["hello world cat letters " * 3] * 2000 + TYPOS
    cleaned_df = make_df(
        session,
        [(DAY_1, i, "en", text, "night") for i, text in enumerate(texts)],
        CLEANED_POSTS_SCHEMA,
    )
    dictionary = make_dictionary(session, en=WORDS)
    assert measure_shuffle_rows(
        session,
        tmp_path / "log",
        lambda: run_parameter_sweep(cleaned_df, dictionary).collect(),
    ) < 2 * len(texts)
