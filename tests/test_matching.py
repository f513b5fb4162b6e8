"""Test the fuzzy joins against a brute-force comparison of every word with every dictionary word."""

import random

import pytest

from spellclock.operators import dictionary as dictionary_module
from spellclock.operators.matching import candidates, closest_spellings, mark_mistakes
from spellclock.operators.neighbours import find_neighbours
from spellclock.rules import MatchRules
from tests import brute_force
from tests.builders import make_dictionary, make_words_df
from tests.compare import assert_same_rows, plan_of


def random_words(count: int, seed: int) -> set[str]:
    """Generate random words from a small alphabet so that many pairs have a low edit distance."""
    rng = random.Random(seed)
    return {
        "".join(rng.choices("aabcdeé😀", k=rng.randint(1, 9))) for _ in range(count)
    }


DICTIONARY_WORDS = {"en": random_words(250, 1), "nl": random_words(60, 2), "de": set()}
INPUT_WORDS = {
    "en": random_words(250, 3)
    | DICTIONARY_WORDS["nl"]
    | set(sorted(DICTIONARY_WORDS["en"])[::9]),
    "nl": {"aaaa"},
    "de": {"aaaa"},
}
KEYS = [(lang, word) for lang, words in INPUT_WORDS.items() for word in words]


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(1, 0, 0), MatchRules(2, 3, 2)], ids=repr
)
def test_spell_checker_matches_brute_force(either_spark, rules):
    words_df = make_words_df(either_spark, **INPUT_WORDS)
    dictionary = make_dictionary(either_spark, **DICTIONARY_WORDS)
    expected_pairs = [
        (*key, *candidate)
        for key in KEYS
        for candidate in brute_force.candidates(
            key[1], DICTIONARY_WORDS[key[0]], rules
        ).items()
    ]
    expected_closest = [
        (
            lang,
            word,
            word in DICTIONARY_WORDS[lang],
            *brute_force.find_closest(word, DICTIONARY_WORDS[lang], rules),
        )
        for lang, word in KEYS
    ]
    expected_flags = [
        (lang, word, None if min_distance is None else min_distance > 0)
        for lang, word, _, min_distance, _ in expected_closest
    ]

    assert_same_rows(candidates(words_df, dictionary, rules), expected_pairs)
    assert_same_rows(closest_spellings(words_df, dictionary, rules), expected_closest)
    assert_same_rows(mark_mistakes(words_df, dictionary, rules), expected_flags)


@pytest.mark.parametrize("reach", [1, 2])
def test_neighbours_are_found_regardless_of_first_letter(either_spark, reach):
    neighbours_df = find_neighbours(
        make_words_df(either_spark, **INPUT_WORDS),
        make_dictionary(either_spark, **DICTIONARY_WORDS),
        reach,
    )
    pairs = [
        (lang, word, candidate, brute_force.distance(word, candidate))
        for lang, word in KEYS
        for candidate in DICTIONARY_WORDS[lang]
    ]
    assert_same_rows(
        neighbours_df.distinct(), [pair for pair in pairs if pair[-1] <= reach]
    )


def test_ties_are_preserved_across_chunks_of_large_block(spark, monkeypatch):
    monkeypatch.setattr(dictionary_module, "MAX_BLOCK_WORDS", 2)
    dictionary = make_dictionary(
        spark, en=["help", "held", "Held!", "hell", "helm", "hello", "heap", "hero"]
    )
    assert max(len(block.members) for block in dictionary.blocks.collect()) == 2
    assert_same_rows(
        closest_spellings(make_words_df(spark, en=["helo", "held"]), dictionary).select(
            "word", "correct_words"
        ),
        [
            ("helo", ["held", "hell", "hello", "helm", "help", "hero"]),
            ("held", ["held"]),
        ],
    )


def test_shuffles_words_once_without_shuffling_candidate_pairs(spark, dictionary):
    plan = plan_of(closest_spellings(make_words_df(spark, en=["helo"]), dictionary))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("thresholds", [(0, 1, 3), (4, -1, 3), (4, 1, -1)])
def test_match_rules_rejects_invalid_thresholds(thresholds):
    with pytest.raises(ValueError):
        MatchRules(*thresholds)
