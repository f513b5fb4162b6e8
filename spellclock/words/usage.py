"""Vocabulary reports. Most take `spellings`, a DataFrame of words with `occurrences` and their closest spellings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spellclock.functions.edits import char_at, first_mismatch_position
from spellclock.functions.shares import share_of_group
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import WORD_KEY, Dictionary, clean_entries
from spellclock.operators.matching import closest_spellings
from spellclock.rules import DEFAULT_MATCH, MatchRules


def count_occurrences_and_users(tokens_df: DataFrame) -> DataFrame:
    """Aggregate tokens into `occurrences` and `num_users` per word."""
    return tokens_df.groupBy(*WORD_KEY).agg(
        F.count("*").alias("occurrences"),
        F.count_distinct("user_id").alias("num_users"),
    )


def top_mistakes_by_users(spellings: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top mistakes per language by user count. Each task keeps only its local top N before the shuffle."""
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("num_users"), F.desc("occurrences"), "word"
    )
    return (
        spellings.filter(F.col("edit_distance") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "lang",
            "place",
            "word",
            "num_users",
            "occurrences",
            "edit_distance",
            "correct_words",
        )
    )


def error_shares(spellings: DataFrame) -> DataFrame:
    """Compute correct and misspelled occurrences, variant count and error share per dictionary word.

    A mistake's occurrences are split evenly among its closest spellings.
    """
    is_mistake = F.col("edit_distance") > 0
    allocated_mistakes = F.when(
        is_mistake, F.col("occurrences") / F.size("correct_words")
    ).otherwise(0.0)
    totals = (
        spellings.withColumn("word", F.explode("correct_words"))
        .groupBy(*WORD_KEY)
        .agg(
            F.sum(F.when(is_mistake, 0).otherwise(F.col("occurrences"))).alias(
                "correct_uses"
            ),
            F.sum(allocated_mistakes).alias("mistaken_uses"),
            F.count_if(is_mistake).alias("variants"),
        )
    )
    return totals.withColumn(
        "error_share",
        F.col("mistaken_uses") / (F.col("correct_uses") + F.col("mistaken_uses")),
    )


def outcomes_by_length(
    spellings: DataFrame, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Count the words the checker skips, accepts or flags at each edit distance, per language and word length."""
    totals = spellings.groupBy(
        "lang", F.length("word").alias("word_length"), _outcome(rules)
    ).agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("distinct_words")
    )
    return totals.withColumn(
        "share", share_of_group("occurrences", "lang", "word_length")
    )


def outcomes_against_labels(
    labels: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Count manually labelled words and true typos per language and checker outcome.

    `typo_share` is the fraction of the outcome's labels that are typos; `share_of_typos` is the fraction of the
    language's typos that have that outcome.
    """
    valid_labels = labels.filter(
        has_study_language(exact=True) & F.col("is_typo").isNotNull()
    )
    words = (
        clean_entries(valid_labels)
        .groupBy(*WORD_KEY)
        .agg(F.count("*").alias("labels"), F.count_if("is_typo").alias("typos"))
    )
    totals = (
        closest_spellings(words, dictionary, rules)
        .groupBy("lang", _outcome(rules))
        .agg(F.sum("labels").alias("labels"), F.sum("typos").alias("typos"))
    )
    shares = {
        "typo_share": F.col("typos") / F.col("labels"),
        "share_of_typos": share_of_group("typos", "lang"),
    }
    return totals.withColumns(shares)


def count_letter_substitutions(spellings: DataFrame) -> DataFrame:
    """Count (intended, typed) letter pairs for mistakes whose only closest spelling is one substitution away."""
    word = F.col("word")
    intended_word = F.get("correct_words", 0)
    is_unambiguous_edit = (F.col("edit_distance") == 1) & (F.size("correct_words") == 1)
    substitutions = spellings.filter(
        is_unambiguous_edit & (F.length(intended_word) == F.length(word))
    )
    pos = first_mismatch_position(word, intended_word)
    totals = substitutions.groupBy(
        "lang",
        char_at(intended_word, pos).alias("intended"),
        char_at(word, pos).alias("typed"),
    ).agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("distinct_words")
    )
    return totals.withColumn("share", share_of_group("occurrences", "lang", "intended"))


def _outcome(rules: MatchRules) -> Column:
    distance = F.col("edit_distance")
    return (
        F.when(F.length("word") < rules.min_word_len, "too_short")
        .when(distance.isNull(), "no_candidate")
        .when(distance == 0, "correct")
        .otherwise(F.concat(F.lit("distance_"), distance))
        .alias("outcome")
    )
