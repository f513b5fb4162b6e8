"""Spell checking as a blocked fuzzy join between distinct words and the dictionary.

Each word is compared only with dictionary blocks of the same language, same first character and similar length.
Letter signatures prune most of a block before any distance is computed. Most words are in the dictionary or one edit
away, so a first pass checks only the few entries with nearly the same letters. Its minimum distance bounds the second,
exact pass. Words are hash-partitioned once; with a broadcast dictionary, candidate pairs are never shuffled.

`words` must have one row per `(lang, word)`. Any other columns are preserved.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spellclock.functions.edits import (
    bounded_levenshtein,
    letter_signature,
    may_be_within_distance,
)
from spellclock.operators.dictionary import CORRECT_KEY, WORD_KEY, Dictionary
from spellclock.rules import DEFAULT_MATCH, MatchRules
from spellclock.sources.workspace import repartition_by_keys


def candidates(
    words: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Return one row per word and candidate spelling, with `correct_word` and `edit_distance`."""
    probes_df = _build_probes(words, rules).filter("is_long_enough")
    pairs_df = _join_candidates(
        probes_df, dictionary, rules, reach=str(rules.max_edit_dist)
    )
    return pairs_df.select(*words.columns, "correct_word", "edit_distance").dropna(
        subset="edit_distance"
    )


def match_unlisted_words(
    words: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Pair out-of-dictionary words with their candidates, adding `is_listed`, `correct_word` and `edit_distance`.

    A dictionary word is its own closest spelling, so it skips matching. Every word keeps at least one
    row; rows without a valid candidate have a null distance.
    """
    probes_df = dictionary.mark_listed(_build_probes(words, rules))
    pairs_df = _join_candidates(
        probes_df,
        dictionary,
        rules,
        f"if(is_long_enough AND NOT is_listed, {rules.max_edit_dist}, NULL)",
    )
    return pairs_df.select(*words.columns, "is_listed", "correct_word", "edit_distance")


def closest_spellings(
    words: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Add `is_listed`, the minimum `edit_distance` and all `correct_words` at that distance, sorted ascending.

    A word that is too short or has no candidate keeps its row, with a null distance and an empty array.
    """
    bounded_df = _estimate_distance_bound(words, dictionary, rules)
    max_distance_expr = (
        f"if(is_long_enough, nullif(coalesce(guess, {rules.max_edit_dist}), 0), NULL)"
    )
    matches_df = (
        _join_candidates(bounded_df, dictionary, rules, max_distance_expr)
        .filter("opens_block OR edit_distance <= reach")
        .groupBy(*bounded_df.columns)
        .agg(
            F.expr("min(edit_distance) AS best"),
            F.expr("collect_list(struct(edit_distance, correct_word)) AS found"),
        )
    )
    is_correct = "is_long_enough AND guess = 0"
    closest_words_expr = "sort_array(filter(found, candidate -> candidate.edit_distance = best).correct_word)"
    return matches_df.selectExpr(
        *words.columns,
        "guess <=> 0 AS is_listed",
        f"if({is_correct}, 0, best) AS edit_distance",
        f"if({is_correct}, array(word), {closest_words_expr}) AS correct_words",
    )


def mark_mistakes(
    words: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Add `is_mistake`: false for dictionary words, true for other words with a candidate, null for unchecked words.

    This is sufficient for scoring and cheaper than `closest_spellings`: any candidate is enough, so the second
    pass only searches for words that the first pass left unmatched.
    """
    bounded_df = _estimate_distance_bound(words, dictionary, rules)
    matches_df = (
        _join_candidates(
            bounded_df,
            dictionary,
            rules,
            f"if(is_long_enough AND guess IS NULL, {rules.max_edit_dist}, NULL)",
        )
        .groupBy(*bounded_df.columns)
        .agg(F.expr("min(edit_distance) AS best"))
    )
    return matches_df.selectExpr(
        *words.columns,
        "if(is_long_enough, coalesce(guess, best) > 0, NULL) AS is_mistake",
    )


def with_correct_uses(
    candidate_pairs: DataFrame, word_counts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Add `correct_uses`: the `occurrences` of each row's `correct_word` in `word_counts`, or 0 if absent."""
    counts_df = dictionary.listed(word_counts.select(*WORD_KEY, "occurrences")).toDF(
        *CORRECT_KEY, "correct_uses"
    )
    return dictionary.join(candidate_pairs, counts_df, CORRECT_KEY, "left").fillna(
        0, ["correct_uses"]
    )


def _build_probes(words: DataFrame, rules: MatchRules) -> DataFrame:
    is_long_enough = F.expr(f"length(word) >= {rules.min_word_len}")
    partitioned_df = repartition_by_keys(words, "word", tasks=rules.tasks)
    return partitioned_df.withColumns(
        {"letters": letter_signature("word"), "is_long_enough": is_long_enough}
    )


def _estimate_distance_bound(
    words: DataFrame, dictionary: Dictionary, rules: MatchRules
) -> DataFrame:
    """Add `guess`: the minimum distance to a candidate with similar letters, if any; 0 for a dictionary word."""
    probes_df = _build_probes(words, rules)
    pairs_df = _join_candidates(probes_df, dictionary, rules, reach="1")
    # Spark sorts by a prefix of the first key, so put the highest-cardinality key first.
    return pairs_df.groupBy("word", *probes_df.drop("word").columns).agg(
        F.expr("min(edit_distance) AS guess")
    )


def _join_candidates(
    probes: DataFrame, dictionary: Dictionary, rules: MatchRules, reach: str
) -> DataFrame:
    """Join words to a superset of their candidates within `reach` edits (a SQL expression; null skips matching).

    `edit_distance` is null for pairs that are not valid candidates. The first entry of each block (`opens_block`)
    is always retained, so every input word keeps at least one row.
    """
    keyed_df = probes.selectExpr(
        "*",
        f"{reach} AS reach",
        f"if({reach} IS NULL, NULL, left(word, 1)) AS first_char",
    )
    has_similar_length = F.expr(
        f"abs(length(word) - correct_length) <= {rules.max_length_diff}"
    )
    return (
        dictionary.join(
            keyed_df,
            dictionary.blocks,
            ["lang", "first_char"],
            "left",
            has_similar_length,
        )
        .selectExpr("*", "posexplode_outer(signatures) AS (place, correct_letters)")
        .selectExpr("*", "coalesce(place, 0) = 0 AS opens_block")
        .filter(
            F.col("opens_block")
            | may_be_within_distance("letters", "correct_letters", "reach")
        )
        .selectExpr(
            *probes.columns,
            "reach",
            "opens_block",
            "get(members, place) AS correct_word",
        )
        .withColumn(
            "edit_distance",
            bounded_levenshtein("word", "correct_word", rules.max_edit_dist),
        )
    )
