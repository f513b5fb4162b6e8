"""Find the closest spellings of the words in posts, per day and per misspelled token."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spellclock.functions.text import tokens
from spellclock.operators.activity import has_study_language
from spellclock.operators.dictionary import WORD_KEY, Dictionary
from spellclock.operators.lookup import Lookup
from spellclock.operators.matching import closest_spellings
from spellclock.operators.scoring import aggregate_post_counts, with_scores
from spellclock.operators.vocabulary import vocabulary
from spellclock.rules import DEFAULT_MATCH, MatchRules
from spellclock.sources.workspace import materialize, repartition_by_keys


def find_spellings_with_days(
    cleaned_posts: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Return each word's closest spellings and the `days` it occurs on. Each word is checked once across all days."""
    daily_words_df = repartition_by_keys(
        vocabulary(cleaned_posts, "day", min_length=rules.min_word_len),
        "word",
        tasks=rules.tasks,
    )
    words_df = daily_words_df.groupBy("word", "lang").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sort_array(F.collect_list("day")).alias("days"),
    )
    return closest_spellings(words_df, dictionary, rules)


def spellings_by_day(spellings: DataFrame, only_mistakes: bool = False) -> DataFrame:
    """Explode the output of `find_spellings_with_days` into one row per day and checked word."""
    return spellings.filter(
        F.col("edit_distance") >= (1 if only_mistakes else 0)
    ).select(
        F.explode("days").alias("day"),
        "lang",
        F.col("word").alias("tweet_word"),
        "correct_words",
        "edit_distance",
    )


def spell_check(
    cleaned_posts: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> tuple[DataFrame, DataFrame]:
    """Return the scored posts and each day's closest spellings, using a single fuzzy join."""
    spellings_df = materialize(
        find_spellings_with_days(cleaned_posts, dictionary, rules)
    )
    verdicts_df = spellings_df.select(
        *WORD_KEY, "occurrences", (F.col("edit_distance") > 0).alias("is_mistake")
    )
    verdicts = Lookup(
        verdicts_df, WORD_KEY, "occurrences", where=F.col("is_mistake").isNotNull()
    )
    return with_scores(
        cleaned_posts, aggregate_post_counts(cleaned_posts, verdicts, rules)
    ), spellings_by_day(spellings_df)


def build_mistake_lookup(
    cleaned_posts: DataFrame,
    dictionary: Dictionary,
    value_cols: Sequence[Column | str],
    rules: MatchRules = DEFAULT_MATCH,
) -> Lookup:
    """Build a lookup of misspelled words, with `value_cols` derived from `edit_distance` and `correct_words`."""
    spellings_df = closest_spellings(
        vocabulary(cleaned_posts, min_length=rules.min_word_len), dictionary, rules
    )
    lookup_df = spellings_df.select(
        *WORD_KEY, "occurrences", F.expr("edit_distance > 0 AS is_mistake"), *value_cols
    )
    return Lookup(lookup_df, WORD_KEY, "occurrences", where=F.col("is_mistake"))


def locate_mistakes(
    cleaned_posts: DataFrame, dictionary: Dictionary, rules: MatchRules = DEFAULT_MATCH
) -> DataFrame:
    """Return one row per misspelled token, with its position among all tokens in the post and its closest spellings."""
    tokens_df = cleaned_posts.filter(has_study_language(exact=True)).select(
        "*", F.posexplode(tokens("clean_text")).alias("position", "word")
    )
    mistake_lookup = build_mistake_lookup(
        cleaned_posts, dictionary, ["edit_distance", "correct_words"], rules
    )
    return mistake_lookup.join(
        tokens_df.filter(F.length("word") >= rules.min_word_len)
    ).select(
        "day",
        F.col("id").alias("tweet_id"),
        "user_id",
        "lang",
        "time_bucket",
        (F.col("position") + 1).alias("word_no"),
        F.col("word").alias("tweet_word"),
        "edit_distance",
        "correct_words",
    )
