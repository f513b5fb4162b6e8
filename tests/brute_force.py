"""Brute-force Python reference implementations of the study's definitions, used to validate the Spark jobs."""

import math
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby

from spellclock.rules import DEFAULT_MATCH, MatchRules


def clean(text: str) -> str:
    """Apply the default text cleaning, character by character."""
    runs = (
        "".join(run)
        for _, run in groupby(text, lambda char: char.isalnum() or char == "_")
    )
    remaining = "".join(run for run in runs if run != "RT").lower()
    cleaned_chars = []
    while remaining:
        line = "".join(remaining.partition("\n")[:2]) if remaining[0] in "#@" else ""
        last_space = max(
            (pos for pos, char in enumerate(line) if char.isspace()), default=0
        )
        if remaining[0] not in string.punctuation:
            cleaned_chars.append(remaining[0])
        remaining = remaining[last_space + 1 :] if last_space >= 2 else remaining[1:]
    return "".join(cleaned_chars)


def tokens(text: str | None) -> list[str]:
    return clean(text or "").split()


@cache
def distance(left: str, right: str) -> int:
    """Return the Levenshtein distance between two short words."""
    if not left or not right:
        return len(left) + len(right)
    substitution_cost = distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost, distance(left[1:], right) + 1, distance(left, right[1:]) + 1
    )


def candidates(
    word: str, dictionary_words: Iterable[str], rules: MatchRules = DEFAULT_MATCH
) -> dict[str, int]:
    """Map each candidate spelling of a word to its edit distance."""
    return {
        candidate: distance(word, candidate)
        for candidate in dictionary_words
        if len(word) >= rules.min_word_len
        and candidate[0] == word[0]
        and abs(len(candidate) - len(word)) <= rules.max_length_diff
        and distance(word, candidate) <= rules.max_edit_dist
    }


def find_closest(
    word: str, dictionary_words: Iterable[str], rules: MatchRules = DEFAULT_MATCH
) -> tuple[int | None, list[str]]:
    """Return a word's minimum edit distance to any candidate, and all candidates at that distance."""
    distances = candidates(word, dictionary_words, rules)
    min_dist = min(distances.values(), default=None)
    return min_dist, sorted(
        candidate for candidate, dist in distances.items() if dist == min_dist
    )


def real_word_errors(
    posts: Sequence[tuple[int, str, str]],
    dictionary_words: Sequence[str],
    typo_prob: float,
) -> list[tuple]:
    """Return (post ID, position, intended word, odds) for each real-word error.

    An error is an in-dictionary token that has an adjacent token and is less likely in context than a candidate word.
    """
    totals = Counter()
    unigram_counts = Counter()
    bigram_counts = Counter()
    for lang, text in {post[1:] for post in posts}:
        words = tokens(text)
        totals[lang] += len(words)
        unigram_counts.update((lang, word) for word in words)
        for left, right in zip(words, words[1:]):
            bigram_counts.update([(lang, left, 1, right), (lang, right, -1, left)])

    def compute_lift(count: float, lang: str, word: str, neighbour: str) -> float:
        expected_count = (
            unigram_counts[lang, word] * unigram_counts[lang, neighbour] / totals[lang]
        )
        return (
            1
            + max(count - expected_count - 2 * math.sqrt(expected_count), 0)
            / expected_count
        )

    def compute_odds(lang: str, words: list[str], pos: int, candidate: str) -> float:
        word = words[pos]
        odds = typo_prob * unigram_counts[lang, candidate] / unigram_counts[lang, word]
        for offset in (-1, 1):
            if 0 <= pos + offset < len(words):
                neighbour = words[pos + offset]
                candidate_count = bigram_counts[lang, candidate, offset, neighbour]
                adjusted_count = (
                    bigram_counts[lang, word, offset, neighbour]
                    - 1
                    - 0.1 * candidate_count
                )
                odds *= compute_lift(
                    candidate_count - 0.5, lang, candidate, neighbour
                ) / compute_lift(adjusted_count, lang, word, neighbour)
        return odds

    errors = []
    for post_id, lang, text in posts:
        words = tokens(text)
        for pos, word in enumerate(words):
            if (
                len(words) > 1
                and word in dictionary_words
                and len(word) >= DEFAULT_MATCH.min_word_len
            ):
                transpositions = {
                    word[:i] + word[i + 1] + word[i] + word[i + 2 :]
                    for i in range(len(word) - 1)
                } - {word}
                variants = [
                    other
                    for other in dictionary_words
                    if other in transpositions or distance(word, other) == 1
                ]
                scored = [
                    (compute_odds(lang, words, pos, candidate), candidate)
                    for candidate in variants
                    if unigram_counts[lang, candidate]
                ]
                best_odds, intended_word = max(scored, default=(0, None))
                if best_odds > 1:
                    errors.append((post_id, pos + 1, intended_word, best_odds))
    return errors


def mean_ranks(values: Sequence[float]) -> list[float]:
    """Return 1-based ranks, assigning tied values their average rank."""
    return [
        sum(other < value for other in values) + (values.count(value) + 1) / 2
        for value in values
    ]
