"""Queries on words and their misspellings. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spellclock.functions.text import first_char
from spellclock.inputs import (
    load_dictionary,
    load_prepared,
    load_texts,
    load_vocabulary,
)
from spellclock.operators.dictionary import WORD_KEY
from spellclock.operators.matching import closest_spellings
from spellclock.operators.spellings import locate_mistakes
from spellclock.operators.vocabulary import (
    get_checkable_tokens,
    with_clean_text,
    word_uses,
)
from spellclock.rules import DEFAULT_MATCH
from spellclock.sources.day_table import DayTable
from spellclock.sources.tables import read_posts, read_table
from spellclock.sources.workspace import repartition_if_small, new_folder_path
from spellclock.words import blind_spots, corrections, mistakes, sketches, usage


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word frequencies across the posts.

    Returns one row per language tag and word, with its occurrence count and distinct user count.
    """
    posts = with_clean_text(
        repartition_if_small(read_posts(spark, data_dir)).filter(
            F.col("lang").isNotNull()
        )
    )
    feature_cols = [
        first_char("word").alias("first_char"),
        F.length("word").alias("word_length"),
    ]
    return usage.count_occurrences_and_users(word_uses(posts, "user_id")).select(
        *WORD_KEY, *feature_cols, "occurrences", "num_users"
    )


def top_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 misspellings per language.

    Misspellings are ranked by distinct users rather than occurrences, so that one repetitive account cannot top
    the list.
    """
    dictionary = load_dictionary(spark, data_dir)
    tokens_df = get_checkable_tokens(load_texts(spark, data_dir), "user_id")
    return usage.top_mistakes_by_users(
        closest_spellings(
            usage.count_occurrences_and_users(dictionary.unlisted(tokens_df)),
            dictionary,
        )
    )


def hardest_dictionary_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the misspelling rate of dictionary words.

    Returns one row per dictionary word that occurs in the posts or is a closest spelling of a mistake. A mistake with
    several closest spellings is split evenly among them.
    """
    return usage.error_shares(closest_spellings(*load_vocabulary(spark, data_dir)))


def checker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spell checker outcomes by word length.

    Returns one row per language, length and outcome: too short, no candidate, correct, or a mistake at a given edit
    distance. Shows how much of the text the scores are based on.
    """
    return usage.outcomes_by_length(
        closest_spellings(*load_vocabulary(spark, data_dir))
    )


def checker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate spell checker outcomes against manual labels.

    Returns one row per language and outcome. Shows how many flagged words are true typos and how many typos are
    missed.
    """
    return usage.outcomes_against_labels(
        read_table(spark, data_dir, "word_reviews"), load_dictionary(spark, data_dir)
    )


def letter_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-letter substitutions.

    Returns one row per language, intended letter and typed letter. Only mistakes with a single possible correction are
    counted, so the intended letter is unambiguous.
    """
    return usage.count_letter_substitutions(
        closest_spellings(*load_vocabulary(spark, data_dir))
    )


def typo_kinds_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count typo types by time of day.

    Returns one row per language, time-of-day bucket and type: substitution, deletion, insertion, transposition or
    multiple edits.
    """
    return mistakes.count_typo_types(*load_prepared(spark, data_dir))


def habitual_misspellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find habitual misspellings, which come from not knowing a word and are unrelated to the time of day.

    Returns one row per user and mistake that recurs across multiple posts and days, with how often that user spells
    the word correctly.
    """
    cleaned, dictionary = load_prepared(spark, data_dir)
    return mistakes.find_recurring_mistakes(
        locate_mistakes(cleaned, dictionary), cleaned, dictionary
    )


def sample_mistakes_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified sample of flagged words for manual review.

    Samples up to 20 per language, time-of-day bucket and edit distance, so that rare strata are represented. Use
    `weight` to extrapolate from the sample to all mistakes.
    """
    return mistakes.stratified_sample(locate_mistakes(*load_prepared(spark, data_dir)))


def first_letter_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find first-letter typos, which the checker cannot match to the intended word.

    Returns one row per typo, with the dictionary words the checker missed and the edit distance of the match it found
    instead, if any.
    """
    return blind_spots.find_first_letter_typos(
        *load_vocabulary(spark, data_dir, DEFAULT_MATCH.min_word_len)
    )


def split_compounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlisted words that are compounds of two dictionary words, as is common in Dutch.

    Returns one row per compound, with its two parts and whether the checker flags it as a mistake.
    """
    return blind_spots.check_compounds(
        *load_vocabulary(spark, data_dir, DEFAULT_MATCH.min_word_len)
    )


def suggest_wordlist_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest words to add to the word lists.

    Returns one row per unlisted word that is used by at least three users, on at least two days, and more often than
    any of its closest spellings.
    """
    return blind_spots.suggest_additions(
        load_texts(spark, data_dir), load_dictionary(spark, data_dir)
    )


def approx_nearest_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections for unlisted words without the checker's first-letter and length constraints.

    Returns one row per word that has a dictionary word within two edits. The search has no false negatives; ties go to
    the lexicographically smallest word.
    """
    return blind_spots.find_nearest_spellings(
        *load_vocabulary(spark, data_dir, DEFAULT_MATCH.min_word_len)
    )


def correct_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the spelling mistakes in English and Dutch posts.

    Returns one row per post. Each mistake is replaced with the closest spelling that is most frequent in the posts.
    """
    return corrections.correct_texts(
        load_texts(spark, data_dir), load_dictionary(spark, data_dir)
    )


def tied_correction_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of each correction when several are tied on edit distance.

    Returns one row per ambiguous mistake and spelling. `share` increases with how often that spelling is the intended
    word elsewhere.
    """
    words, dictionary = load_vocabulary(spark, data_dir)
    return corrections.estimate_tie_probabilities(
        closest_spellings(words, dictionary), dictionary
    )


def spelling_variant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words that are connected by single edits.

    Returns one row per cluster member, whether or not it is in the dictionary. Corrections within a large cluster are
    unreliable.
    """
    words, dictionary = load_vocabulary(spark, data_dir)
    return corrections.cluster_variants(
        closest_spellings(words, dictionary), dictionary
    )


def approx_daily_distincts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct user and word counts per day and for the whole period.

    Returns one row per day and language, plus a total per language with day `all`. The counts come from stored
    sketches, so any date range can be aggregated without rescanning the posts.
    """
    table = DayTable(
        spark,
        output or new_folder_path(spark, "daily-sketches"),
        sketches.DAILY_SKETCHES_SCHEMA,
    )
    table.replace(sketches.daily_sketches(load_texts(spark, data_dir)))
    return sketches.estimate_distincts(table.read())


def approx_frequent_unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unlisted words, where word list changes would have the most impact.

    Returns one row per word that accounts for roughly 1 in 500 or more of its language's unlisted tokens. The counts
    are approximate.
    """
    return sketches.estimate_frequent_unlisted(
        load_texts(spark, data_dir), load_dictionary(spark, data_dir)
    )
