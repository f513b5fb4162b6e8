"""Queries for the individual steps of the study. Each takes a Spark session and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spellclock.functions.clock import CLOCK_BUCKETS
from spellclock.functions.text import token_count
from spellclock.inputs import (
    load_differences,
    load_prepared,
    load_scored,
    load_vocabulary,
    load_with_dictionary,
)
from spellclock.operators import (
    activity,
    matching,
    pairing,
    spellings,
    strict,
    vocabulary,
)
from spellclock.rules import DEFAULT_MATCH, DEFAULT_RULES, STRICT_RULES, StudyRules
from spellclock.sources.tables import read_posts
from spellclock.sources.workspace import repartition_if_small


def local_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author's local time for each post.

    One row per post that has a UTC offset, in any language. If the timestamp cannot be parsed, the time fields are
    null and the time bucket is `evening`.
    """
    local_times_df = activity.with_bucket_flags(
        activity.with_local_time(read_posts(spark, data_dir))
    )
    return local_times_df.select(
        "day",
        "id",
        "user_id",
        "ts",
        "hour",
        "minute",
        "second",
        *CLOCK_BUCKETS,
        "time_bucket"
    )


def user_window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time buckets in which each user posted.

    One row per archive day and user. Users who fail the activity filter are included, to show what a different
    threshold would keep.
    """
    return activity.window_coverage(
        activity.eligible_posts(read_posts(spark, data_dir))
    )


def filter_active_posts(
    spark: SparkSession, data_dir: str, min_buckets: int = DEFAULT_RULES.min_buckets
) -> DataFrame:
    """Return the posts included in the study, with their local time.

    Keeps English and Dutch posts whose author posted in at least `min_buckets` time buckets on that archive day,
    since only those authors allow a within-user comparison.
    """
    return activity.active_posts(
        read_posts(spark, data_dir).drop("received_at"),
        StudyRules(min_buckets=min_buckets),
    )


def clean_post_text(
    spark: SparkSession, data_dir: str, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Clean each post's text for spell checking.

    One row per post, with its token count. By default, removing a tag or mention also removes nearly all the rest
    of its line.
    """
    cleaned_df = vocabulary.with_clean_text(
        repartition_if_small(read_posts(spark, data_dir)), rules
    )
    return cleaned_df.select(
        "day", "id", "clean_text", token_count("clean_text").alias("num_tokens")
    )


def clean_post_text_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove links, tags and mentions from each post's text, keeping the words that follow them.

    One row per post, with its token count. This less aggressive cleaning leaves more text to check.
    """
    return clean_post_text(spark, data_dir, STRICT_RULES)


def spelling_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate spellings for each word in the posts.

    One row per language, word and candidate, with the edit distance. Correct words also keep their other candidates.
    """
    words_df, dictionary = load_vocabulary(spark, data_dir, DEFAULT_MATCH.min_word_len)
    return matching.candidates(
        words_df.drop("occurrences"), dictionary
    ).withColumnRenamed("word", "tweet_word")


def mistake_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the spelling mistakes in the filtered posts.

    One row per misspelled token, with its position in the post (`word_no`) and its closest spellings.
    """
    return spellings.locate_mistakes(*load_prepared(spark, data_dir))


def score_posts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score posts under stricter rules, to check that the finding does not depend on the lenient defaults.

    One row per day and post. Language tags must match exactly, authors need three time buckets, text is cleaned word
    by word, and posts are deduplicated to their first delivery.
    """
    posts_df = read_posts(spark, data_dir)
    return strict.score_strict_posts(
        *load_with_dictionary(
            spark, data_dir, lambda: strict.prepare_strict_posts(posts_df)
        )
    )


def user_bucket_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean mistake ratio per day and time bucket.

    One row per day, user and time bucket that has scores. Posts are weighted equally, regardless of length.
    """
    return pairing.bucket_averages(load_scored(spark, data_dir))


def bucket_mean_of_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean mistake ratio of each time bucket, for a bar chart.

    One row per day and time bucket, plus one per bucket with day `all`. Averaging the per-user means prevents a
    high-volume account from dominating the result.
    """
    return pairing.mean_of_means(user_bucket_averages(spark, data_dir))


def bucket_pair_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paired observations for the six signed-rank tests.

    One row per day, user and pair of time buckets in which the user has scores; `diff` is the first mean minus the
    second.
    """
    return load_differences(spark, data_dir)
