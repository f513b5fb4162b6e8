"""Tests for computing mistake ratios from posts. All texts and typos are synthetic."""

from pyspark import TaskContext

from spellclock.operators.scoring import prepare_posts, score
from spellclock.operators.spellings import (
    spell_check,
    spellings_by_day,
    find_spellings_with_days,
)
from spellclock.rules import MatchRules
from tests.builders import DAY_1, DAY_2, post, make_posts_df
from tests.compare import assert_same_rows

SCORE_COLUMNS = ("day", "tweet_id", "num_words", "num_mistakes", "mistake_ratio")

POSTS = [
    post(1, 1, 1, "Helo helo, the world! zzzzzz"),
    post(2, 1, 7, "a cat"),
    post(3, 1, 7, "hello"),
    post(3, 1, 13, "wrld"),
    post(3, 1, 13, None),
    post(None, 1, 19, "hous"),
    post(4, 1, 19, "hello", lang="zen"),
    post(3, 1, 1, "huiz", DAY_2, lang="nl"),
    post(5, 1, 7, "hello", DAY_2),
    post(6, 2, 7, "mose"),
]
EXPECTED = [
    (DAY_1, 1, 3, 2, 2 / 3),
    *[(DAY_1, 3, 2, 1, 0.5)] * 3,
    (DAY_2, 3, 1, 1, 1.0),
    (DAY_2, 5, 1, 0, 0.0),
]


def test_score_counts_repeated_words_and_aggregates_by_day_and_id(spark, dictionary):
    assert_same_rows(
        score(prepare_posts(make_posts_df(spark, POSTS)), dictionary).select(
            *SCORE_COLUMNS
        ),
        EXPECTED,
    )


def test_task_retries_do_not_change_scores(spark, dictionary):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    posts_df = make_posts_df(spark, POSTS)
    flaky_df = posts_df.mapInArrow(fail_on_first_attempt, posts_df.schema)
    assert_same_rows(
        score(prepare_posts(flaky_df), dictionary).select(*SCORE_COLUMNS), EXPECTED
    )


def test_thresholds_control_which_words_are_checked(spark, dictionary):
    scored_df = score(
        prepare_posts(make_posts_df(spark, POSTS[:2])), dictionary, MatchRules(3, 0, 0)
    )
    assert_same_rows(
        scored_df.select(*SCORE_COLUMNS), [(DAY_1, 1, 2, 0, 0.0), (DAY_1, 2, 1, 0, 0.0)]
    )


def test_spell_check_returns_scores_and_daily_spellings(spark, dictionary):
    scored_df, spellings_df = spell_check(
        prepare_posts(make_posts_df(spark, POSTS)), dictionary
    )
    assert_same_rows(scored_df.select(*SCORE_COLUMNS), EXPECTED)
    assert_same_rows(
        spellings_df,
        [
            (DAY_1, "en", "helo", ["held", "hell", "hello", "help"], 1),
            (DAY_1, "en", "world", ["world"], 0),
            (DAY_1, "en", "hello", ["hello"], 0),
            (DAY_1, "en", "wrld", ["world"], 1),
            (DAY_1, "en", "hous", ["house"], 1),
            (DAY_2, "nl", "huiz", ["huid", "huis"], 1),
            (DAY_2, "en", "hello", ["hello"], 0),
        ],
    )


def test_daily_spellings_can_exclude_correct_words(spark, dictionary):
    spellings_df = find_spellings_with_days(
        prepare_posts(make_posts_df(spark, POSTS)), dictionary
    )
    mistakes_df = spellings_by_day(spellings_df, only_mistakes=True)
    assert sorted(row.tweet_word for row in mistakes_df.collect()) == [
        "helo",
        "hous",
        "huiz",
        "wrld",
    ]
