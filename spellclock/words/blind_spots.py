"""Out-of-dictionary words that the checker misclassifies: first-letter typos, compounds and missing valid words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.text import first_char, is_repost
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.matching import closest_spellings, mark_mistakes
from spellclock.operators.neighbours import find_neighbours
from spellclock.operators.vocabulary import word_uses
from spellclock.rules import DEFAULT_MATCH
from spellclock.sources.workspace import materialize
from spellclock.words.corrections import explode_closest_with_usage


def find_first_letter_typos(words: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Find out-of-dictionary words that are one edit from a dictionary word with a different first letter.

    The edit must be at the start, so the words are equal after dropping the first letter of one or both. This
    allows an equi-join.
    """

    def explode_join_keys(word_col: str) -> Column:
        return F.explode(F.array(word_col, F.substr(word_col, F.lit(2))))

    unlisted = dictionary.unlisted(
        words.filter(F.length("word") >= DEFAULT_MATCH.min_word_len)
    )
    pairs = dictionary.join(
        unlisted.withColumn("body", explode_join_keys("word")),
        dictionary.entries.withColumn("body", explode_join_keys("correct_word")),
        ["lang", "body"],
        condition=first_char("word") != F.col("first_char"),
        rows_per_word=2,
    )
    typos = pairs.groupBy(*words.columns).agg(
        F.sort_array(F.collect_set("correct_word")).alias("missed_words")
    )
    return closest_spellings(typos, dictionary).select(
        *WORD_KEY,
        "missed_words",
        F.col("edit_distance").alias("checker_distance"),
        "occurrences",
    )


def find_compounds(
    words: DataFrame, dictionary: Dictionary, min_part_len: int = 4
) -> DataFrame:
    """Find out-of-dictionary words that concatenate two dictionary words, preferring the longest left part."""
    length = F.length("word")
    candidates = dictionary.unlisted(
        words.filter(length.between(2 * min_part_len, 2 * dictionary.longest))
    )
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(min_part_len), length - min_part_len))
    ).withColumns(
        {
            "left_word": F.left("word", "cut"),
            "right_word": F.substr("word", F.col("cut") + 1),
        }
    )
    for part in ("left_word", "right_word"):
        splits = dictionary.join(
            splits,
            dictionary.words.withColumnRenamed("word", part),
            ["lang", part],
            "left_semi",
        )
    best_splits = splits.groupBy(*words.columns).agg(F.max("cut").alias("cut"))
    return best_splits.select(
        *words.columns,
        F.left("word", "cut").alias("left_word"),
        F.substr("word", F.col("cut") + 1).alias("right_word"),
    )


def check_compounds(words: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return compound words and whether the checker flags them as mistakes."""
    checked = mark_mistakes(find_compounds(words, dictionary), dictionary).fillna(
        False, ["is_mistake"]
    )
    return checked.select(
        *WORD_KEY, "left_word", "right_word", "is_mistake", "occurrences"
    )


def suggest_additions(
    cleaned: DataFrame, dictionary: Dictionary, min_users: int = 3, min_days: int = 2
) -> DataFrame:
    """Suggest new dictionary words: those used by several users on several days, more than any closest spelling.

    Reposts are excluded because they would attribute one user's typo to many users.
    """
    tokens = dictionary.mark_listed(
        word_uses(cleaned.filter(~is_repost("text")), "user_id", "day")
    )
    is_unlisted = ~F.col("is_listed")
    usage = materialize(
        tokens.groupBy(*WORD_KEY, "is_listed").agg(
            F.count("*").alias("occurrences"),
            F.count_distinct(F.when(is_unlisted, F.col("user_id"))).alias("num_users"),
            F.count_distinct(F.when(is_unlisted, F.col("day"))).alias("num_days"),
        )
    )
    is_word = F.col("word").rlike(rf"\A\p{{L}}{{{DEFAULT_MATCH.min_word_len},}}\z")
    candidates = usage.filter(
        (F.col("num_users") >= min_users) & (F.col("num_days") >= min_days) & is_word
    )
    matches = explode_closest_with_usage(
        closest_spellings(candidates.drop("is_listed"), dictionary), usage, dictionary
    )
    return (
        matches.groupBy(*WORD_KEY, "occurrences", "num_users", "num_days")
        .agg(F.max("correct_uses").alias("rival_occurrences"))
        .filter(F.col("occurrences") > F.col("rival_occurrences"))
    )


def find_nearest_spellings(
    words: DataFrame, dictionary: Dictionary, max_distance: int = 2
) -> DataFrame:
    """Find each out-of-dictionary word's nearest spelling, ignoring the checker's first-letter and length rules."""
    neighbours = find_neighbours(
        dictionary.unlisted(words.select(*WORD_KEY)), dictionary, max_distance
    )
    nearest = neighbours.groupBy(*WORD_KEY).agg(
        F.min(F.struct("edit_distance", "correct_word")).alias("nearest")
    )
    return nearest.select(
        *WORD_KEY,
        F.col("nearest.correct_word").alias("suggestion"),
        "nearest.edit_distance",
    )
