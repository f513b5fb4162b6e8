"""Test queries on small tables against hand-computed results. All posts and typos are synthetic."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from math import erfc, exp, pi, sqrt

import pytest

from spellclock.catalog import get_all_queries
from tests.builders import DAY_1, DAY_2, make_timestamp, post, write_tables
from tests.compare import assert_same_rows

# Number of misspellings in each four-word post, by day, user and hour. Users 1 and 4 are verified.
MISTAKES = {
    (DAY_1, 1): {7: 0, 13: 1, 19: 2, 0: 4},
    (DAY_1, 2): {7: 1, 13: 1, 19: 3, 0: 2},
    (DAY_1, 3): {7: 0, 13: 2, 19: 1, 0: 3},
    (DAY_1, 4): {7: 3, 0: 1},
    (DAY_2, 1): {7: 2, 0: 2},
}
TABLES = {
    "ratios": {
        "english_words": [("hello",)],
        "posts": [
            *(
                post(
                    post_id,
                    user,
                    hour,
                    "hellp " * typos + "hello " * (4 - typos),
                    day,
                    verified=user in (1, 4),
                )
                for index, ((day, user), typos_by_hour) in enumerate(
                    MISTAKES.items(), start=1
                )
                for post_id, (hour, typos) in enumerate(
                    typos_by_hour.items(), start=100 * index
                )
            ),
            # Unscored posts that flag user 3 as automated, remove user 2's sleep gap and cut user 1's to five hours.
            *(post(1000 + i, 3, 0, "hola", lang="es") for i in range(20)),
            post(1100, 2, 4, "hola", lang="es"),
            post(1101, 1, 2, "hola", lang="es"),
        ],
        "delete_notices": [
            (400, 4, None, make_timestamp(8)),
            (300, 4, None, make_timestamp(8)),
        ],
    },
    "words": {
        "english_words": [
            (word,) for word in "boat card cart cat house mouse water".split()
        ],
        "posts": [
            post(1, 1, 1, "carx cart cart huose"),
            post(2, 1, 7, "louse houseboat zzzz a"),
            post(3, 1, 13, "watr #tag carts boat"),
            post(4, 1, 1, "carx card", DAY_2),
            post(5, 1, 7, "boats wafer", DAY_2),
            post(6, 2, 1, "boats"),
            post(7, 3, 1, "boats"),
        ],
        "word_reviews": [
            (i, "en", word, is_typo, None)
            for i, (word, is_typo) in enumerate(
                {"Carx": True, "boats": False, "cart": True, "cat": None}.items()
            )
        ],
    },
    "faults": {
        "english_words": [("hello",), ("water",)],
        "dutch_words": [("hallo",), ("water",)],
        "posts": [
            post(1, 1, 1, "hello", utc_offset=3600, time_zone="East"),
            post(2, 1, 7, "zzzz", utc_offset=7200, time_zone="East"),
            post(None, 1, 7, "hallo water", utc_offset=10800, time_zone="East"),
            post(3, 1, 7, "water", utc_offset=None),
            post(4, 1, 1 - 1 / 6, None, utc_offset=None),
            post(5, 2, 1, None, utc_offset=3600, time_zone="East"),
            post(6, None, 1, None, utc_offset=50401),
            post(7, 3, 1, "hello", lang="en-gb", utc_offset=None),
            post(None, None, 1, None),
        ],
    },
}


def below(z: float) -> tuple[float, float]:
    """Return the z-score and its lower-tail probability under the standard normal distribution."""
    return z, erfc(-z / sqrt(2)) / 2


def expected_holm_result(
    z: float, multiplier: int, adjustment_z: float
) -> tuple[float, float, float]:
    """Return the z-score, its two-sided p-value and the Holm-adjusted p-value derived from `adjustment_z`."""
    return z, erfc(abs(z) / sqrt(2)), multiplier * erfc(abs(adjustment_z) / sqrt(2))


# The ranks within the three complete user-days are 1 2 3 4, 1.5 1.5 4 3 and 1 3 2 4.
FRIEDMAN = 3 * 31.5 / (89.5 - 75)
FRIEDMAN_P = erfc(sqrt(FRIEDMAN / 2)) + sqrt(2 * FRIEDMAN / pi) * exp(-FRIEDMAN / 2)
# The paired differences (morning minus night) are -4/4, -1/4, -3/4, 2/4 and 0.
MORNING_NIGHT = "bucket_1 = 'morning' AND bucket_2 = 'night'"
PAIR = ("morning", "night")
ALL_FIVE_USERS_RESULT = (*PAIR, 5, 4, 2.0, *below(-3 / sqrt(7.5)))
# The share of "carx" attributed to "cart" starts at 0.5 and is updated to (3 + 2 * share) / 7 for ten iterations.
CART_SHARE = 0.6 - 0.1 * (2 / 7) ** 10

# Query name -> (input dataset, result filter, expected rows).
KNOWN_ANSWERS = {
    "friedman_test": (
        "ratios",
        "true",
        [
            (bucket, 3, rank_sum, FRIEDMAN, FRIEDMAN_P)
            for bucket, rank_sum in {
                "morning": 3.5,
                "afternoon": 6.5,
                "evening": 9.0,
                "night": 11.0,
            }.items()
        ],
    ),
    "verified_rank_sum_test": (
        "ratios",
        "true",
        [
            ("morning", 2, 2, 3.5, *below(1.5 / sqrt(1.5))),
            ("afternoon", 1, 2, 0.5, *below(-0.5 / sqrt(0.5))),
            ("evening", 1, 2, 1.0, 0.0, 0.5),
            ("night", 2, 2, 1.5, *below(-0.5 / sqrt(1.5))),
        ],
    ),
    "signed_rank_by_hour_pair": (
        "ratios",
        "true",
        [
            (
                0,
                13,
                3,
                3,
                6.0,
                *expected_holm_result(3 / sqrt(3.375), 6, 3 / sqrt(3.375)),
            ),
            (
                7,
                19,
                3,
                3,
                0.0,
                *expected_holm_result(-3 / sqrt(3.375), 6, 3 / sqrt(3.375)),
            ),
            (
                7,
                13,
                3,
                2,
                0.0,
                *expected_holm_result(-1.5 / sqrt(1.25), 4, 1.5 / sqrt(1.25)),
            ),
            (0, 7, 5, 4, 8.0, *expected_holm_result(3 / sqrt(7.5), 3, 3 / sqrt(7.5))),
            (
                0,
                19,
                3,
                3,
                5.0,
                *expected_holm_result(2 / sqrt(3.375), 3, 3 / sqrt(7.5)),
            ),
            (
                13,
                19,
                3,
                3,
                1.5,
                *expected_holm_result(-1.5 / sqrt(3.375), 3, 3 / sqrt(7.5)),
            ),
        ],
    ),
    "paired_effect_sizes": (
        "ratios",
        MORNING_NIGHT,
        [
            (
                *PAIR,
                5,
                3,
                1,
                -0.3,
                -0.25,
                sqrt(1.425 / 4),
                -0.3 / sqrt(1.425 / 4),
                -0.6,
            ),
        ],
    ),
    "signed_rank_per_user": (
        "ratios",
        MORNING_NIGHT,
        [(*PAIR, 4, 4, 2.5, *below(-2.5 / sqrt(7.375)))],
    ),
    "signed_rank_by_day": (
        "ratios",
        MORNING_NIGHT,
        [
            (DAY_1, *PAIR, 4, 4, 2.0, -3 / sqrt(7.5), 3 / 16),
            (DAY_2, *PAIR, 1, 0, 0.0, None, None),
        ],
    ),
    "signed_rank_without_automated": (
        "ratios",
        MORNING_NIGHT,
        [(*PAIR, 4, 3, 2.0, *below(-1 / sqrt(3.5)))],
    ),
    "signed_rank_by_segment": (
        "ratios",
        MORNING_NIGHT,
        [
            ("en", *ALL_FIVE_USERS_RESULT),
            ("own_posts", *ALL_FIVE_USERS_RESULT),
            ("nl", *PAIR, 0, 0, 0.0, None, None),
            ("verified", *PAIR, 3, 2, 1.0, *below(-0.5 / sqrt(1.25))),
            ("unverified", *PAIR, 2, 2, 0.0, -1.5 / sqrt(1.25), 1 / 4),
            ("three_buckets", *PAIR, 3, 3, 0.0, -3 / sqrt(3.5), 1 / 8),
            ("four_buckets", *PAIR, 3, 3, 0.0, -3 / sqrt(3.5), 1 / 8),
        ],
    ),
    "hourly_mistake_curve": (
        "ratios",
        "hour = 7",
        [("en", 7, 5, 4, 0.3, 0.3125, sqrt(0.296875 / 3) / 2)],
    ),
    "rolling_mistake_rate": (
        "ratios",
        "minute_of_day IN (420, 450, 451, 1409, 1410)",
        [
            (420, 5, 5, 0.3),
            (450, 0, 5, 0.3),
            (451, 0, 0, None),
            (1409, 0, 0, None),
            (1410, 0, 5, 0.6),
        ],
    ),
    "mistakes_by_time_awake": (
        "ratios",
        "true",
        [(0, 15, 4, 27 / 60), (7, 1, 1, 0.25)],
    ),
    "mistake_rate_cube": (
        "ratios",
        "day = 'all' AND lang = 'all' AND time_bucket = 'night'",
        [
            ("all", "all", "night", "all", 5, 4, 20, 12, 12 / 20),
            ("all", "all", "night", "verified", 3, 2, 12, 7, 7 / 12),
            ("all", "all", "night", "unverified", 2, 2, 8, 5, 5 / 8),
        ],
    ),
    "length_adjusted_rates": (
        "ratios",
        "time_bucket = 'morning'",
        [("morning", 20, 6, 20 * 28 / 64, 6 / 8.75)],
    ),
    "deletions_by_mistakes": (
        "ratios",
        "time_bucket = 'morning'",
        [
            ("morning", False, 2, 0, 0.0),
            ("morning", True, 3, 1, 1 / 3),
        ],
    ),
    "user_spelling_profiles": (
        "ratios",
        "true",
        [
            (3, 4, 1, 6 / 16, 0.0, "night", 0.75),
            (2, 4, 1, 7 / 16, 0.25, "evening", 0.75),
            (1, 6, 2, 11 / 24, 0.5, "night", 0.75),
            (4, 2, 1, 4 / 8, 0.75, "morning", 0.75),
        ],
    ),
    "bucket_mean_of_means": (
        "ratios",
        "time_bucket = 'morning'",
        [
            (DAY_1, "morning", 4, 0.25),
            (DAY_2, "morning", 1, 0.5),
            ("all", "morning", 5, 0.3),
        ],
    ),
    "threshold_sweep": (
        "words",
        "min_word_len = 4 AND max_length_diff = 1 AND time_bucket = 'night'",
        [
            (4, 1, 1, "night", 2, 5, 2, (1 / 3 + 1 / 2) / 2),
            (4, 1, 2, "night", 2, 6, 3, 0.5),
            (4, 1, 3, "night", 2, 6, 3, 0.5),
        ],
    ),
    "score_posts_by_word_length": (
        "words",
        "tweet_id <= 2",
        [(DAY_1, 1, 3, 1, 1 / 3, 1)],
    ),
    "score_posts_strict": (
        "words",
        "true",
        [
            (DAY_1, 1, 1, "en", "night", 3, 4, 2, 0.5),
            (DAY_1, 3, 1, "en", "afternoon", 3, 3, 2, 2 / 3),
        ],
    ),
    "mistake_occurrences": (
        "words",
        "tweet_id IN (1, 2, 6)",
        [
            (DAY_1, 1, 1, "en", "night", 1, "carx", 1, ["card", "cart"]),
            (DAY_1, 1, 1, "en", "night", 4, "huose", 2, ["house"]),
        ],
    ),
    "word_frequencies": (
        "words",
        "word IN ('a', 'boats', 'cart', 'carts')",
        [
            ("en", "a", "a", 1, 1, 1),
            ("en", "boats", "b", 5, 3, 3),
            ("en", "cart", "c", 4, 2, 1),
        ],
    ),
    "top_misspellings": (
        "words",
        "true",
        [
            ("en", 1, "boats", 3, 3, 1, ["boat"]),
            ("en", 2, "carx", 1, 2, 1, ["card", "cart"]),
            ("en", 3, "huose", 1, 1, 2, ["house"]),
            ("en", 4, "wafer", 1, 1, 1, ["water"]),
            ("en", 5, "watr", 1, 1, 1, ["water"]),
        ],
    ),
    "hardest_dictionary_words": (
        "words",
        "true",
        [
            ("en", "boat", 1, 3.0, 1, 3 / 4),
            ("en", "card", 1, 1.0, 1, 1 / 2),
            ("en", "cart", 2, 1.0, 1, 1 / 3),
            ("en", "house", 0, 1.0, 1, 1.0),
            ("en", "water", 0, 2.0, 2, 1.0),
        ],
    ),
    "checker_coverage": (
        "words",
        "word_length IN (1, 5)",
        [
            ("en", 1, "too_short", 1, 1, 1.0),
            ("en", 5, "distance_1", 4, 2, 4 / 6),
            ("en", 5, "distance_2", 1, 1, 1 / 6),
            ("en", 5, "no_candidate", 1, 1, 1 / 6),
        ],
    ),
    "checker_accuracy": (
        "words",
        "true",
        [("en", "distance_1", 2, 1, 0.5, 0.5), ("en", "correct", 1, 1, 1.0, 0.5)],
    ),
    "letter_confusions": ("words", "true", [("en", "t", "f", 1, 1, 1.0)]),
    "typo_kinds_by_bucket": (
        "words",
        "true",
        [
            ("en", "night", "wrong_letter", 2, 1, 2 / 3),
            ("en", "night", "swap", 1, 1, 1 / 3),
            ("en", "morning", "extra_letter", 1, 1, 0.5),
            ("en", "morning", "wrong_letter", 1, 1, 0.5),
            ("en", "afternoon", "missing_letter", 1, 1, 1.0),
        ],
    ),
    "habitual_misspellings": ("words", "true", [(1, "en", "carx", 2, 2, 1, 3)]),
    "first_letter_misses": (
        "words",
        "true",
        [("en", "louse", ["house", "mouse"], None, 1)],
    ),
    "split_compounds": (
        "words",
        "true",
        [("en", "houseboat", "house", "boat", False, 1)],
    ),
    "suggest_wordlist_additions": ("words", "true", [("en", "boats", 3, 3, 2, 1)]),
    "approx_nearest_spellings": (
        "words",
        "word IN ('boats', 'watr', 'zzzz', 'houseboat', 'cart')",
        [
            ("en", "boats", "boat", 1),
            ("en", "watr", "water", 1),
        ],
    ),
    "correct_post_text": (
        "words",
        "id <= 3",
        [
            (DAY_1, 1, "en", "cart cart cart house", 2),
            (DAY_1, 2, "en", "louse houseboat zzzz a", 0),
            (DAY_1, 3, "en", "water boat", 1),
        ],
    ),
    "tied_correction_shares": (
        "words",
        "true",
        [
            ("en", "carx", "cart", CART_SHARE),
            ("en", "carx", "card", 1 - CART_SHARE),
        ],
    ),
    "spelling_variant_families": (
        "words",
        "family != 'wafer'",
        [
            ("en", "boat", "boat", 2, True),
            ("en", "boats", "boat", 2, False),
            ("en", "card", "card", 3, True),
            ("en", "cart", "card", 3, True),
            ("en", "carx", "card", 3, False),
        ],
    ),
    "cleaning_loss": (
        "words",
        "true",
        [
            (DAY_1, "en", "plain", 4, 10, 10, 0, 0),
            (DAY_1, "en", "tagged", 1, 2, 3, 1, 0),
            (DAY_2, "en", "plain", 2, 4, 4, 0, 0),
        ],
    ),
    "automated_accounts": ("ratios", "true", [(3, 24, 5, 4, True)]),
    "archive_gaps": (
        "faults",
        "true",
        [(make_timestamp(1), make_timestamp(7), 6 * 3600, 3)],
    ),
    "filter_drop_reasons": (
        "faults",
        "true",
        [
            (DAY_1, "not_a_post", 1, 0, 1 / 9),
            (DAY_1, "language", 1, 1, 1 / 9),
            (DAY_1, "no_offset", 2, 1, 2 / 9),
            (DAY_1, "no_user", 1, 0, 1 / 9),
            (DAY_1, "few_buckets", 1, 1, 1 / 9),
            (DAY_1, "no_id", 1, 1, 1 / 9),
            (DAY_1, "no_checked_word", 1, 1, 1 / 9),
            (DAY_1, "scored", 1, 1, 1 / 9),
        ],
    ),
    "fill_missing_offsets": (
        "faults",
        "true",
        [
            (3, 1, make_timestamp(7), 7200, "earlier"),
            (4, 1, make_timestamp(5 / 6), 3600, "later"),
            (7, 3, make_timestamp(1), None, "none"),
        ],
    ),
    "implausible_offsets": (
        "faults",
        "true",
        [
            ("East", 10800, 1, 1, 3600, "unlike_zone"),
            (None, 50401, 1, 0, None, "impossible"),
        ],
    ),
    "language_tag_check": (
        "faults",
        "true",
        [
            ("en", "en", 1, 1, 0.25),
            ("en", "nl", 1, 0, 0.25),
            ("en", "unknown", 2, 0, 0.5),
            ("en-gb", "en", 1, 1, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected queries four at a time and yield their futures, keyed by query name."""
    data_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **tables)
        for name, tables in TABLES.items()
    }

    def run_query(name: str):
        dataset, condition, _ = KNOWN_ANSWERS[name]
        return (
            get_all_queries()[name](spark.newSession(), data_dirs[dataset])
            .filter(condition)
            .toArrow()
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", KNOWN_ANSWERS)
def test_query_matches_known_answer(results, name):
    assert_same_rows(results[name].result(), KNOWN_ANSWERS[name][2])
